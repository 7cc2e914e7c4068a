"""Mix sources to target weights by repeating each document a Poisson number of times.

A source whose target share is r times its present share gets r repetitions of
each document on average.  A document's own number is the Poisson distribution
with that mean, inverted at a uniform number hashed from the document and a
seed: no state, no pass over the data for sampling, and the same result on
every run.  The copies are then shuffled globally.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxitrace.sources import broadcast_if_small

# Target share of a source without given weights: its share of all characters to this power.
FLATTENING = 0.7
SEED = 17
BROADCAST_SOURCES = 10_000


def poisson_steps(mean: Column) -> Column:
    """Cumulative Poisson probabilities P(0), P(<=1), ... up to far beyond the ``mean``."""
    last = F.ceil(mean + 12 * F.sqrt(mean) + 20).cast("int")
    # In logarithms, so that a large mean doesn't underflow.
    start = F.struct((-mean).alias("log_p"), F.array(F.exp(-mean)).alias("steps"))
    return F.aggregate(
        F.sequence(F.lit(1), last),
        start,
        lambda acc, k: F.struct(
            (acc["log_p"] + F.log(mean / k)).alias("log_p"),
            F.concat(acc["steps"], F.array(F.element_at(acc["steps"], -1) + F.exp(acc["log_p"] + F.log(mean / k)))).alias("steps"),
        ),
        lambda acc: acc["steps"],
    )


def repetition_rates(docs: DataFrame, weights: Mapping[str, float] | None = None, size: float = 1.0) -> DataFrame:
    """Per source, the mean number of repetitions that brings it to its target share.

    Shares are of characters.  ``weights`` need not add up to 1; a source that
    it lacks gets none.  ``size`` is the mixed corpus's size relative to ``docs``.
    Returns mixed_source (null for rows without a source) and rate.
    """
    sources = docs.groupBy(F.col("source").cast("string").alias("mixed_source")).agg(
        F.sum(F.coalesce(F.char_length("text"), F.lit(0))).cast("double").alias("chars")
    )
    if weights is None:
        weight = F.pow("chars", F.lit(FLATTENING))
    else:
        weight = F.lit(0.0)
        for name, value in weights.items():
            weight = F.when(F.col("mixed_source") == name, float(value)).otherwise(weight)
    weighted = sources.withColumn("weight", weight)
    totals = weighted.agg(F.sum("chars").alias("all_chars"), F.sum("weight").alias("all_weight"))
    share = F.try_divide("weight", "all_weight") * F.col("all_chars") * size
    return weighted.join(F.broadcast(totals)).select("mixed_source", F.coalesce(F.try_divide(share, "chars"), F.lit(0.0)).alias("rate"))


def mix_sources(
    docs: DataFrame, weights: Mapping[str, float] | None = None, size: float = 1.0, seed: int = SEED
) -> DataFrame:
    """``docs`` with each document repeated to its source's target share, in a random order.

    Adds copy (1, 2, ... for a document's copies) and shuffle_key, by which the
    rows of each partition are sorted; input columns of these names are
    replaced.  Rows without a source form a source of their own.  A null text
    has no characters; a source without any characters has no share and goes.
    An empty table gives no rows.
    """
    rates = repetition_rates(docs, weights, size).withColumn("steps", F.when(F.col("rate") > 0, poisson_steps(F.col("rate"))))
    rates = broadcast_if_small(rates.select("mixed_source", "steps"), BROADCAST_SOURCES)
    columns = [c for c in docs.columns if c not in ("copy", "shuffle_key")]
    rows = docs.select(F.struct(*columns).alias("row"))
    who = F.xxhash64(F.lit(seed), "row.doc_id", "row.text")
    uniform = F.shiftrightunsigned(who, 11) * F.lit(2.0**-53)
    return (
        rows.join(rates, F.col("row.source").cast("string").eqNullSafe(F.col("mixed_source")))
        .withColumn("times", F.size(F.filter("steps", lambda p: p <= uniform)))
        .filter("times > 0")
        .select("row", F.explode(F.sequence(F.lit(1), F.col("times"))).alias("copy"))
        .withColumn("shuffle_key", F.xxhash64(F.lit(seed + 1), "row.doc_id", "row.text", "copy"))
        .repartition("shuffle_key")
        .sortWithinPartitions("shuffle_key")
        .select("row.*", F.col("copy").cast("long").alias("copy"), "shuffle_key")
    )
