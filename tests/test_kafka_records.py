"""Records as Spark's Kafka source gives them, read by the ingest's parser."""

from datetime import datetime

from taxitrace import schemas
from taxitrace.operators.wire import from_kafka, parse_messages

RECORDS = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"


def test_records_become_messages_and_points(spark):
    # A made-up line, once with a key and once without, and a record without a value.
    line = '1767571200x1,C,,,x1,1767571200,A,False,"[-8.61, 41.15]"'
    at = datetime(2026, 1, 5)
    rows = [(b"x1", line.encode(), "gps", 3, 7, at, 0), (None, line.encode(), "gps", 0, 8, at, 0), (b"x1", None, "gps", 3, 9, at, 0)]
    messages = from_kafka(spark.createDataFrame(rows, RECORDS))
    assert [(f.name, f.dataType) for f in messages.schema] == [(f.name, f.dataType) for f in schemas.MESSAGES]
    assert [tuple(r) for r in messages.orderBy("kafka_offset").collect()] == [("x1", line, 3, 7, at), (None, line, 0, 8, at), ("x1", None, 3, 9, at)]
    points = parse_messages(messages, "sanitized", "drop").collect()
    assert [(p.trip_id, p.taxi_id, p.timestamp_trip_id, p.lon, p.lat) for p in points] == [("1767571200x1", "x1", 1767571200, -8.61, 41.15)] * 2
