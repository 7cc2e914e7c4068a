"""Declared schemas of every table the jobs read or write.

Nothing is inferred from data: readers bind these schemas so that a file
with a drifted type fails loudly instead of silently changing a plan.
"""

from pyspark.sql import types as T

# One message of the GPS topic, as stored or as delivered by a stream source.
MESSAGES = T.StructType(
    [
        T.StructField("msg_key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("kafka_ts", T.TimestampType()),
    ]
)

# The eight point columns written by the ingest jobs.
POINT_FIELDS = [
    T.StructField("trip_id", T.StringType()),
    T.StructField("call_id", T.StringType()),
    T.StructField("taxi_id", T.StringType()),
    T.StructField("timestamp_trip_id", T.LongType()),
    T.StructField("day_id", T.StringType()),
    T.StructField("missing_data", T.StringType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
]
POINT_COLUMNS = [f.name for f in POINT_FIELDS]

# Append log of the point table: each write carries its arrival order.
POINT_LOG = T.StructType(
    POINT_FIELDS
    + [
        T.StructField("seq", T.LongType()),
        T.StructField("written_at", T.TimestampType()),
    ]
)
POINT_LOG_COLUMNS = [f.name for f in POINT_LOG.fields]

# Point table kept by the ingest jobs: the eight point columns plus the
# arrival position of the message that wrote the row.
ARRIVAL_COLUMNS = ["kafka_ts", "kafka_partition", "kafka_offset"]
STREAM_POINTS = T.StructType(
    POINT_FIELDS
    + [
        T.StructField("kafka_ts", T.TimestampType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
    ]
)

# Latest known position of each taxi.
TAXI_POSITIONS = T.StructType([STREAM_POINTS[name] for name in ("taxi_id", "trip_id", "timestamp_trip_id", "lon", "lat", *ARRIVAL_COLUMNS)])

# Whole-trip export: every field is text.
TRIP_RECORDS = T.StructType(
    [
        T.StructField(name, T.StringType())
        for name in (
            "trip_id",
            "call_type",
            "origin_call",
            "origin_stand",
            "taxi_id",
            "start_time",
            "day_type",
            "missing_data",
            "polyline",
        )
    ]
)

TRIPS = T.StructType(
    [
        T.StructField("trip_id", T.StringType()),
        T.StructField("taxi_id", T.StringType()),
        T.StructField("distance", T.DoubleType()),
    ]
)

TRIP_HOURS = T.StructType(
    [
        T.StructField("trip_id", T.StringType()),
        T.StructField("hour_start", T.LongType()),
        T.StructField("n_points", T.LongType()),
        T.StructField("first_ts", T.LongType()),
        T.StructField("first_lon", T.DoubleType()),
        T.StructField("first_lat", T.DoubleType()),
        T.StructField("last_ts", T.LongType()),
        T.StructField("last_lon", T.DoubleType()),
        T.StructField("last_lat", T.DoubleType()),
        T.StructField("km", T.DoubleType()),
        T.StructField("first_seq", T.LongType()),
        T.StructField("taxi_id", T.StringType()),
    ]
)

TAXI_AVG = T.StructType(
    [
        T.StructField("taxi_id", T.StringType()),
        T.StructField("avg_distance", T.DoubleType()),
    ]
)

# Taxi table kept by the streaming jobs: totals are updated by differences.
TAXI_TOTALS = T.StructType(
    [
        T.StructField("taxi_id", T.StringType()),
        T.StructField("trip_count", T.LongType()),
        T.StructField("total_distance", T.DoubleType()),
        T.StructField("avg_distance", T.DoubleType()),
    ]
)

# Point log kept by the streaming trip jobs: the point log plus the slice
# (an hour) and the block (a day) of fix time each point falls in; blocks are
# stored as folders so that reads of late data can skip the other blocks.
BLOCKED_POINT_LOG = T.StructType(
    POINT_LOG.fields + [T.StructField("fix_slice", T.LongType()), T.StructField("fix_block", T.LongType())]
)

# Per (trip, slice of fix time) with a stored point: the length of the legs
# between its complete points, its first and last complete point, the
# first-arrived complete point's taxi, the number of complete points and the
# highest arrival seq stored in the slice (complete or not), and the block of
# fix time the slice lies in (stored as a folder).
_SLICE_POINT = T.StructType(
    [
        T.StructField("timestamp_trip_id", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
    ]
)
TRIP_SLICES = T.StructType(
    [
        T.StructField("trip_id", T.StringType()),
        T.StructField("fix_slice", T.LongType()),
        T.StructField("km", T.DoubleType()),
        T.StructField("head", _SLICE_POINT),
        T.StructField("tail", _SLICE_POINT),
        T.StructField(
            "first",
            T.StructType([T.StructField("seq", T.LongType()), T.StructField("taxi_id", T.StringType())]),
        ),
        T.StructField("n_points", T.LongType()),
        T.StructField("max_seq", T.LongType()),
        T.StructField("fix_block", T.LongType()),
    ]
)

TAXI_COUNT_AVG = T.StructType(
    [
        T.StructField("taxi_id", T.StringType()),
        T.StructField("trip_count", T.LongType()),
        T.StructField("avg_distance", T.DoubleType()),
    ]
)

LOOKUP = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("description", T.StringType()),
    ]
)

LOOKUP_CHANGES = T.StructType(
    [
        T.StructField("lookup_name", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("changed_at", T.TimestampType()),
    ]
)

# Table name -> schema, for readers that take a folder of tables.
TABLES = {
    "gps_messages": MESSAGES,
    "gps_points": POINT_LOG,
    "trip_records": TRIP_RECORDS,
    "stored_trips": TRIPS,
    "call_type": LOOKUP,
    "day_type": LOOKUP,
    "lookup_changes": LOOKUP_CHANGES,
}
