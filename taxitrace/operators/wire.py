"""Wire lines to typed GPS points, and back.

A wire line carries nine CSV fields::

    TRIP_ID,CALL_TYPE,ORIGIN_CALL,ORIGIN_STAND,TAXI_ID,TIMESTAMP,DAY_TYPE,MISSING_DATA,"[lon, lat]"

Splitting ignores quoting, so the coordinate pair becomes tokens 8 and 9.
Two dialects exist, because older readers disagreed on dirty lines:

``positional``
    Delete trailing commas, split on every comma; under ten tokens is an
    error.  Text tokens 0, 1, 4, 6, 7 are kept verbatim (quotes included);
    tokens 8 and 9 lose ``[`` ``]`` and turn ``"`` into a space.  Extra tokens
    are ignored, so a multi-point polyline yields its first point.
``sanitized``
    Delete every ``"``, ``[`` and ``]`` first, then trailing commas; only lines
    with exactly ten tokens are points, the rest are dropped silently.

In both, token 5 must be a 64-bit integer and tokens 8 and 9 decimals, after
trimming characters up to U+0020.  Parsing is one projection of native
expressions: no per-row Python, no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxitrace.functions.text import decimal_from_trimmed, long_from_trimmed, strip_control_edges
from taxitrace.schemas import POINT_COLUMNS

DIALECTS = ("positional", "sanitized")
ON_ERROR = ("drop", "fail")
MESSAGE_COLUMNS = ["kafka_partition", "kafka_offset"]


def classify(messages: DataFrame, dialect: str = "positional", prefix: str = "") -> DataFrame:
    """Add the eight point columns and a reject ``reason`` (null when the line parses).

    The reason is ``too_few_tokens`` / ``wrong_token_count``, else
    ``bad_timestamp``, else ``bad_coordinate``.  The work is staged in three
    projections -- tokens, trimmed tokens, typed values -- each referenced
    several times by the next, so the optimizer keeps them apart and every
    line is split and every token trimmed exactly once.
    """
    if dialect not in DIALECTS:
        raise ValueError(f"dialect must be one of {DIALECTS}, got {dialect!r}")
    p = prefix
    line = F.coalesce(F.col("value"), F.lit(""))
    if dialect == "sanitized":
        line = F.translate(line, '"[]', "")
    tokens = messages.withColumn(f"{p}_tok", F.split(F.rtrim(line, F.lit(",")), ",", -1))
    t = F.col(f"{p}_tok")
    if dialect == "positional":
        lon_raw = F.translate(F.get(t, 8), '"[]', " ")
        lat_raw = F.translate(F.get(t, 9), '"[]', " ")
        shape_reason, bad_shape = "too_few_tokens", F.size(t) < 10
    else:
        lon_raw, lat_raw = F.get(t, 8), F.get(t, 9)
        shape_reason, bad_shape = "wrong_token_count", F.size(t) != 10
    fields = tokens.withColumns(
        {
            f"{p}trip_id": F.get(t, 0),
            f"{p}call_id": F.get(t, 1),
            f"{p}taxi_id": F.get(t, 4),
            f"{p}_ts_s": strip_control_edges(F.get(t, 5)),
            f"{p}day_id": F.get(t, 6),
            f"{p}missing_data": F.get(t, 7),
            f"{p}_lon_s": strip_control_edges(lon_raw),
            f"{p}_lat_s": strip_control_edges(lat_raw),
            f"{p}_bad_shape": bad_shape,
        }
    ).drop(f"{p}_tok")
    typed = fields.withColumns(
        {
            f"{p}timestamp_trip_id": long_from_trimmed(F.col(f"{p}_ts_s")),
            f"{p}lon": decimal_from_trimmed(F.col(f"{p}_lon_s")),
            f"{p}lat": decimal_from_trimmed(F.col(f"{p}_lat_s")),
        }
    )
    reason = (
        F.when(F.col(f"{p}_bad_shape"), F.lit(shape_reason))
        .when(F.col(f"{p}timestamp_trip_id").isNull(), F.lit("bad_timestamp"))
        .when(F.col(f"{p}lon").isNull() | F.col(f"{p}lat").isNull(), F.lit("bad_coordinate"))
    )
    out = typed.withColumn(f"{p}reason", reason)
    return out.drop(f"{p}_ts_s", f"{p}_lon_s", f"{p}_lat_s", f"{p}_bad_shape")


def keep_rows(df: DataFrame, condition: Column, columns: Sequence[str]) -> DataFrame:
    """Rows of ``df`` meeting ``condition``, projected to ``columns``.

    Written as a generator rather than ``where``: a plain filter would be
    pushed below the staged parse projections with every parse expression
    inlined into it, evaluating the whole parse a second time per line.
    """
    row = F.struct(*[F.col(c).alias(c) for c in columns])
    return df.select(F.inline(F.filter(F.array(row), lambda _: condition)))


def parse_messages(
    messages: DataFrame,
    dialect: str = "positional",
    on_error: str = "drop",
    keep: Sequence[str] = MESSAGE_COLUMNS,
) -> DataFrame:
    """Typed points from wire lines, one per line that parses, plus the ``keep`` columns.

    ``on_error="fail"`` stops the job at the first malformed line instead of
    dropping it (the sanitized dialect still drops wrong-length lines silently,
    as it always has).
    """
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}, got {on_error!r}")
    staged = classify(messages.select("value", *keep), dialect)
    reason = F.col("reason")
    if on_error == "drop":
        ok = reason.isNull()
    else:
        ok = (
            F.when(reason.isNull(), F.lit(True))
            .when(reason == F.lit("wrong_token_count"), F.lit(False))
            .otherwise(F.raise_error(F.concat(F.lit("malformed wire line ("), reason, F.lit("): "), F.col("value"))))
        )
    return keep_rows(staged, ok, [*POINT_COLUMNS, *keep])


def ingest_rejects(messages: DataFrame) -> DataFrame:
    """Every (message, dialect) that yields no point, with the reason and the line verbatim.

    Both dialects are evaluated in one pass over the messages.
    """
    both = classify(
        classify(messages.select("kafka_partition", "kafka_offset", "value"), "positional", "p_"),
        "sanitized",
        "s_",
    )
    tagged = both.select(
        "kafka_partition",
        "kafka_offset",
        "value",
        F.explode(
            F.filter(
                F.array(
                    F.struct(F.lit("positional").alias("dialect"), F.col("p_reason").alias("reason")),
                    F.struct(F.lit("sanitized").alias("dialect"), F.col("s_reason").alias("reason")),
                ),
                lambda r: r["reason"].isNotNull(),
            )
        ).alias("_r"),
    )
    return tagged.select("kafka_partition", "kafka_offset", "_r.dialect", "_r.reason", "value")


def parse_dialect_diff(messages: DataFrame) -> DataFrame:
    """Lines on which the two dialects disagree: one parses and the other not, or values differ."""
    both = classify(
        classify(messages.select("kafka_partition", "kafka_offset", "value"), "positional", "p_"),
        "sanitized",
        "s_",
    )
    differing = F.filter(
        F.array(*[F.when(~F.col(f"p_{c}").eqNullSafe(F.col(f"s_{c}")), F.lit(c)) for c in POINT_COLUMNS]),
        lambda c: c.isNotNull(),
    )
    staged = both.select(
        "kafka_partition",
        "kafka_offset",
        "value",
        F.col("p_reason").isNull().alias("positional_ok"),
        F.col("s_reason").isNull().alias("sanitized_ok"),
        differing.alias("_diff"),
    )
    pos_ok, san_ok = F.col("positional_ok"), F.col("sanitized_ok")
    diffs = staged.withColumn(
        "diff_columns", F.when(pos_ok & san_ok, F.col("_diff")).otherwise(F.array().cast("array<string>"))
    )
    return keep_rows(
        diffs,
        (pos_ok != san_ok) | (pos_ok & san_ok & (F.size("diff_columns") > 0)),
        ["kafka_partition", "kafka_offset", "value", "positional_ok", "sanitized_ok", "diff_columns"],
    )


def message_dedup(messages: DataFrame) -> DataFrame:
    """One record per (partition, offset): redelivered copies collapse, retries stay.

    ``dropDuplicates`` is an aggregate with a map-side step, so a burst of
    redeliveries is combined before it is shuffled.
    """
    return messages.dropDuplicates(["kafka_partition", "kafka_offset"]).select(
        "msg_key", "value", "kafka_partition", "kafka_offset", "kafka_ts"
    )


def _six_decimals(c: Column) -> Column:
    return F.when(c.isNotNull(), F.format_string("%.6f", c)).otherwise(F.lit(""))


def encode_line(trip_id, call_id, taxi_id, ts, day_id, missing_data, lon, lat) -> Column:
    """The wire line of a point; null fields become empty text."""
    def text(c: Column) -> Column:
        return F.coalesce(c.cast("string"), F.lit(""))

    pair = F.concat(F.lit('"['), _six_decimals(lon), F.lit(", "), _six_decimals(lat), F.lit(']"'))
    return F.concat_ws(
        ",",
        text(trip_id),
        text(call_id),
        F.lit(""),
        F.lit(""),
        text(taxi_id),
        text(ts),
        text(day_id),
        text(missing_data),
        pair,
    )


def encode_points(points: DataFrame) -> DataFrame:
    """Stored points back to wire lines that the positional parse reads back."""
    c = F.col
    return points.select(
        "seq",
        encode_line(
            c("trip_id"), c("call_id"), c("taxi_id"), c("timestamp_trip_id"),
            c("day_id"), c("missing_data"), c("lon"), c("lat"),
        ).alias("value"),
    )


def from_kafka(records: DataFrame) -> DataFrame:
    """Normalise records of Spark's Kafka source to the message columns.

    The key is only ever shown; the value is the wire line.
    """
    return records.selectExpr(
        "CAST(key AS STRING) AS msg_key",
        "CAST(value AS STRING) AS value",
        "partition AS kafka_partition",
        "offset AS kafka_offset",
        "timestamp AS kafka_ts",
    )
