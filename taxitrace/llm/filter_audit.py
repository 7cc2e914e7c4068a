"""What each filter of a corpus removes, in every order in which the filters could run.

A document that fails several filters is removed by whichever comes first, so a
filter's cost depends on the order.  The states of a run are the subsets of
filters already applied, each order is a path through these states, and every
path that applies a filter in the same state removes the same documents there.
It is therefore enough to count removals once for each edge between two states.
The figures of every order are read from its edges.  A filter's total over all
orders weighs each edge by the number of paths through it: those that reach its
first state (counted forwards) times those that leave its second (backwards).
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxitrace.llm.stored import stored
from taxitrace.sources import broadcast_if_small

# Short, repetitive, shouting, symbols, copy of an earlier document; a filter's bit is its place.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
LEAST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 2
SYMBOLS = "[#$%&*|]"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
FIGURES = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def path_counts(n: int) -> tuple[list[int], list[int]]:
    """For each subset of ``n`` filters: orders that lead to it from none, and from it to all."""
    states = range(1 << n)
    to, onward = [1] + [0] * (len(states) - 1), [0] * (len(states) - 1) + [1]
    for state in states:
        for f in range(n):
            if state >> f & 1:
                to[state] += to[state ^ 1 << f]
            before = states[-1] - state
            if not before >> f & 1:
                onward[before] += onward[before | 1 << f]
    return to, onward


def failed_by_text(text: Column) -> Column:
    """Bits of the filters A to D that a text fails."""
    words = F.regexp_extract_all(text, F.lit(r"[^ \t-\r]+"), F.lit(0))
    n, chars = F.size(words), F.char_length(text)
    capitals = chars - F.char_length(F.translate(text, CAPITALS, ""))
    fails = (
        n < LEAST_WORDS,
        F.size(F.array_distinct(words)) * 100 < n * LEAST_DISTINCT_PERCENT,
        capitals.cast("long") * 100 > chars.cast("long") * MOST_CAPITALS_PERCENT,
        text.rlike(SYMBOLS),
    )
    return sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(fails)), F.lit(0))


def _failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """How many documents of each part fail each combination of filters, and how many of them are good and toxic."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    judged = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        failed_by_text(text).alias("fails"),
    )
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        *(F.max(F.when(F.col(c) == 1, 1).otherwise(0)).alias(name) for name, c in (("good", "quality"), ("toxic", "toxic")))
    )
    rows = stored(judged.join(broadcast_if_small(marks, 1_000_000), "doc_id", "left").fillna(0, ["good", "toxic"]), "judged")
    # Of each text the first document is no copy; summing up before the exchange keeps very common texts apart.
    firsts = rows.groupBy("digest").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "part", "fails", "good", "toxic")).alias("first")).select("first.*")

    def counted(some: DataFrame, fails: Column, sign: int) -> DataFrame:
        return some.groupBy("part", fails.alias("fails")).agg(*(F.sum(sign * x).alias(name) for name, x in (("n", F.lit(1)), ("good", F.col("good")), ("toxic", F.col("toxic")))))

    copy = F.col("fails") + COPY
    parts = counted(rows, copy, 1).union(counted(firsts, F.col("fails"), 1)).union(counted(firsts, copy, -1))
    return parts.groupBy("part", "fails").agg(*(F.sum(c).alias(c) for c in ("n", "good", "toxic")))


def filter_audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per part, order of the five filters and step: what the step's filter removes and what it shares with others.

    Filters, by what fails them: A fewer than 200 words, B less than half of
    them different, C capitals above 2 % of the characters, D any of #$%&*|,
    E the same text as a document with a smaller id.  Returns part (the source,
    empty where null), filter_order, step, kept, removed, redundant (failing,
    but removed before), unique_fails (failing nothing else), good_lost and
    toxic_lost (removed though labelled so) and shapley (removed by the filter,
    summed over all orders).  A null text counts as empty.  Documents without an
    id come last; of rows that repeat an id and its text, one is the first.  A
    document with several labels counts as good or toxic if one of them says
    so.  An empty table gives no rows.
    """
    to, onward = path_counts(len(FILTERS))
    state, bit, fails = F.col("state"), F.col("bit"), F.col("fails")
    # A few rows for each part, from here on.
    edges = (
        _failures(docs, labels)
        .withColumn("state", F.explode(F.sequence(F.lit(0), F.lit((1 << len(FILTERS)) - 1))))
        .withColumn("filter", F.explode(F.sequence(F.lit(0), F.lit(len(FILTERS) - 1))))
        .withColumn("bit", F.expr("shiftleft(1, filter)"))
        .filter(state.bitwiseAND(bit) == 0)
    )
    alive, failing = fails.bitwiseAND(state) == 0, fails.bitwiseAND(bit) != 0
    figures = zip(
        FIGURES,
        (alive & ~failing, alive & failing, ~alive & failing, fails == bit, alive & failing, alive & failing),
        ("n", "n", "n", "n", "good", "toxic"),
    )
    edges = edges.groupBy("part", "state", "filter", "bit").agg(*(F.sum(F.when(here, F.col(c)).otherwise(0)).alias(name) for name, here, c in figures))
    edges = stored(edges, "edges")

    def looked_up(values: list[int], at: Column) -> Column:
        return F.get(F.array(*map(F.lit, values)), at)

    paths = looked_up(to, state) * looked_up(onward, state + bit)
    totals = edges.groupBy("part", "filter").agg(F.sum(F.col("removed") * paths).alias("shapley"))
    steps = [
        ("".join(FILTERS[f] for f in order), i + 1, sum(1 << f for f in order[:i]), order[i])
        for order in permutations(range(len(FILTERS)))
        for i in range(len(FILTERS))
    ]
    orders = docs.sparkSession.createDataFrame(steps, "filter_order string, step int, state int, filter int")
    return edges.join(F.broadcast(orders), ["state", "filter"]).join(totals, ["part", "filter"]).select("part", "filter_order", "step", *FIGURES, "shapley")
