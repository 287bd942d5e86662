"""Mixing sources to target sizes by entropy balancing.

Every document gets a rate, the number of copies it should have on average.  The rates stay
as close to one as they can (in relative entropy, a document weighing the square root of its
words) while each source's words meet its target.  The dual of that problem is convex, with
one multiplier a source, and makes the rates an exponential tilt:
``rate = min(most, exp(multiplier * sqrt(words)))``.  Newton steps find the multipliers; each
step is an aggregate over the counts of documents by source and size.

Rates become whole copies by rounding up the documents whose fraction exceeds a hash of
their id by most.  The cut is set for long documents first and short ones last, so that short
documents make up for what rounding long ones adds or leaves out.

What a document needs from this is one small row for its source, so texts are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docforge.runtime import persist_cut
from docforge.sources.tables import table

WORD = r"[^\x20\x09-\x0D]+"

#: No document is taken more often than this.
MOST_COPIES = 3

#: Relative error at which a source's multiplier is accurate enough, and the most Newton steps.
TOLERANCE, MOST_STEPS = 1e-4, 60

#: Steps of the rounding priority between -1 and 1 for which words are summed up.
PRIORITY_STEPS = 1024

#: Length classes for rounding, by the share of the source's mean size that they exceed.
CLASS_FLOORS = (1.0, 0.125, 0.0)

#: Sources up to which their table is broadcast: a row takes about 200 bytes.
BROADCAST_SOURCES = 100_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def weighted_targets(sources: DataFrame, most: float = MOST_COPIES) -> DataFrame:
    """Add a ``target`` to a table of ``(source, source_size, weight)`` rows.

    The targets share the sum of all sizes by weight.  A target stops at ``most`` times its
    source's size, and what lies above is shared by the others, by weight, until none is above.
    The table has one row a source, and is ordered as a whole.
    """
    # With the sources in the order in which they reach their limit, the common level is
    # highest where exactly those that stop have been taken out.
    full = F.col("source_size") * most
    before = Window.orderBy(full / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    taken_out = F.sum(full).over(before) - full
    left = F.sum("weight").over(everything) - F.sum("weight").over(before) + F.col("weight")
    level = (F.sum("source_size").over(everything) - taken_out) / left
    return (
        sources.withColumn("_level", level).withColumn("_level", F.max("_level").over(everything))
        .withColumn("target", F.least(full.cast("double"), F.col("_level") * F.col("weight"))).drop("_level")
    )


def rotating_weights(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """``(source, source_size, n_docs, weight)``: the sources in code-point order, null last,
    take the weights in turn."""
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))


def _join(rows: DataFrame, sources: DataFrame, few: bool = False) -> DataFrame:
    """Add the columns of each row's source; a table of ``few`` sources is broadcast."""
    named = sources.withColumnRenamed("source", "_source")
    return rows.join(F.broadcast(named) if few else named, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def _tilt() -> Column:
    return F.sqrt(F.col("size") * F.col("n_docs") / F.greatest(F.col("source_size"), F.lit(1)))


def _rate(most: float) -> Column:
    raw = F.exp(F.least(F.col("multiplier") * _tilt(), F.lit(50.0)))
    full = F.col("target") >= F.col("source_size") * most
    return F.round(F.when(full, F.lit(float(most))).otherwise(F.least(raw, F.lit(float(most)))), 9)


def solve_multipliers(sizes: DataFrame, sources: DataFrame, few: bool, most: float = MOST_COPIES) -> DataFrame:
    """Add each source's ``multiplier`` to the table of sources.

    Newton's method on the dual, kept within the bounds that the signs of earlier errors set.
    All sources take their step in the same pass over the counts.
    """
    cores = sizes.sparkSession.sparkContext.defaultParallelism
    counts = persist_cut(sizes.where("size > 0").groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")).coalesce(cores))
    state = sources.withColumns({"multiplier": F.lit(0.0), "low": F.lit(None).cast("double"),
                                 "high": F.lit(None).cast("double"), "solved": F.col("source_size") == 0})
    words, rate = F.col("n") * F.col("size"), _rate(most)
    error = F.col("reached") - F.col("target")
    low = F.when(error < 0, F.col("multiplier")).otherwise(F.col("low"))
    high = F.when(error > 0, F.col("multiplier")).otherwise(F.col("high"))
    newton = F.col("multiplier") - error / F.nullif(F.col("slope"), F.lit(0.0))
    # Without a bound on one side, a step goes no further than twice as far out.
    reach = 1 + F.abs("multiplier")
    halfway = F.coalesce((F.col("low") + F.col("high")) / 2, F.col("multiplier") - F.signum("error") * reach)
    inside = (newton > F.coalesce("low", F.col("multiplier") - reach)) & (newton < F.coalesce("high", F.col("multiplier") + reach))
    for _ in range(MOST_STEPS):
        sums = _join(counts, state, few).groupBy("source").agg(
            F.sum(words * rate).alias("reached"),
            F.sum(F.when(rate < most, words * rate * _tilt()).otherwise(0.0)).alias("slope"))
        moved = (
            _join(sums, state, few).withColumns({"error": error, "low": low, "high": high})
            .withColumn("solved", F.col("solved") | (F.abs("error") <= TOLERANCE * F.col("target")))
            .withColumn("multiplier", F.when(F.col("solved"), F.col("multiplier")).when(inside, newton).otherwise(halfway))
            .select(state.columns)
        )
        state = persist_cut(moved.coalesce(1) if few else moved)
        if state.where("not solved").isEmpty():
            break
    solved = state.select("source", "multiplier")
    empty = sources.where("source_size = 0").select("source", F.lit(0.0).alias("multiplier"))
    return _join(sources, solved.unionByName(empty), few)


def _rounding(most: float) -> dict[str, Column]:
    """A document's whole copies, its length class and its place in the order of rounding up."""
    rate, mean = _rate(most), F.col("source_size") / F.col("n_docs")
    part = rate - F.floor(rate)
    chance = F.pmod(F.xxhash64("doc_id", "size"), F.lit(1 << 53)) / float(1 << 53)
    kind = F.lit(len(CLASS_FLOORS) - 1)
    for i, floor in reversed(list(enumerate(CLASS_FLOORS[:-1]))):
        kind = F.when(F.col("size") > mean * floor, i).otherwise(kind)
    return {"part": part, "whole": F.floor(rate), "kind": kind,
            "step": F.when(part > 0, F.floor((part - chance) * PRIORITY_STEPS))}


def set_cuts(sizes: DataFrame, sources: DataFrame, few: bool, most: float = MOST_COPIES) -> DataFrame:
    """Add ``cuts`` to the table of sources: per length class, the lowest step that is rounded up."""
    rated = _join(sizes, sources, few).withColumns(_rounding(most))
    sums = persist_cut(rated.groupBy("source", "kind", "step").agg(
        F.sum("size").alias("words"), F.sum(F.col("size") * F.col("part")).alias("expected"),
        F.sum(F.col("size") * F.col("whole")).alias("certain")))
    totals = sums.groupBy("source").agg(
        F.sum("certain").alias("certain"),
        *[F.sum(F.when(F.col("kind") == i, F.col("expected")).otherwise(0.0)).alias(f"expected{i}") for i in range(len(CLASS_FLOORS))])
    later = sum((F.col(f"expected{i}") for i in range(1, len(CLASS_FLOORS))), F.lit(0.0))
    state = _join(sources, totals, few).withColumn("need", F.col("target") - F.col("certain") - later).withColumn(
        "cuts", F.array().cast("array<bigint>"))
    upward = Window.partitionBy("source").orderBy(F.desc("step"))
    for i in range(len(CLASS_FLOORS)):
        none = state.select("source", F.lit(PRIORITY_STEPS + 1).cast("bigint").alias("step"), F.lit(0).cast("bigint").alias("words"))
        steps = sums.where((F.col("kind") == i) & F.col("step").isNotNull()).select("source", "step", "words").unionByName(none)
        reached = _join(steps.withColumn("sum", F.sum("words").over(upward)), state.select("source", "need"), few)
        best = reached.groupBy("source").agg(
            F.min(F.struct(F.abs(F.col("sum") - F.col("need")).alias("error"), "sum", "step")).alias("best"))
        following = F.col(f"expected{i + 1}") if i + 1 < len(CLASS_FLOORS) else F.lit(0.0)
        state = (
            _join(state, best, few).withColumn("need", F.col("need") - F.col("best.sum") + following)
            .withColumn("cuts", F.concat("cuts", F.array("best.step"))).drop("best")
        )
        state = persist_cut(state.coalesce(1) if few else state)
    return state.select(*sources.columns, "cuts")


def copies(most: float = MOST_COPIES) -> Column:
    """Copies of a row that has ``doc_id``, ``size`` and the columns of its source."""
    r = _rounding(most)
    up = F.coalesce(r["step"] >= F.element_at("cuts", (r["kind"] + 1).cast("int")), F.lit(False))
    return (r["whole"] + up.cast("bigint")).cast("int")


def mix(rows: DataFrame, sizes: DataFrame, most: float = MOST_COPIES) -> DataFrame:
    """Add ``copies`` and the columns of its source's plan to each row.

    ``sizes`` holds ``doc_id``, ``source`` and ``size`` of the rows, which have them too.
    """
    sources = persist_cut(weighted_targets(rotating_weights(sizes), most))
    few = sources.count() <= BROADCAST_SOURCES
    plan = set_cuts(sizes, solve_multipliers(sizes, sources, few, most), few, most)
    return _join(rows, plan, few).withColumn("copies", copies(most))


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, how many words the mix takes from it, beside its source's target."""
    docs = table(spark, base_dir, "documents")
    sizes = persist_cut(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    return mix(sizes, sizes).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                                    "source", "copies")


def mix_sources(docs: DataFrame) -> DataFrame:
    """The training mix: each row of ``docs`` as often as the mix takes it, with all its columns.

    A null text has no words and a null source is a source of its own.  Documents without words
    cost nothing, so one copy of them stays.  An empty table gives an empty mix.
    """
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "source", word_count(F.col("text")).alias("size"))
    mixed = mix(rows, persist_cut(rows.drop("row"))).withColumn("copies", F.when(F.col("size") > 0, F.col("copies")).otherwise(1))
    return mixed.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
