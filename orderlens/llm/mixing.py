"""Mixing sources to target weights by hash thresholds.

Every document has a fixed point: a hash of its id and text. A source fills its budget with
the documents whose points lie below a threshold, so nothing is sorted, reruns agree, and a
smaller budget takes a subset of what a larger one takes. The threshold comes from word
counts by source and hash bucket: the running total shows in which bucket the budget runs
out, and only that bucket is cut finer in the next round.

Budgets above a source's size take all of it once or more, and the threshold decides the
rest. Sizes are words (runs of anything but ASCII white space); a null text has none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.text import WORD, documents
from orderlens.session import store

#: Points have POINT_BITS bits; each round tells ROUND_BITS more of them apart.
POINT_BITS, ROUND_BITS = 48, 12
#: The most copies of a document in a mix.
MAX_REPEATS = 3


def _point():
    return F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - POINT_BITS)


def measured(docs: DataFrame) -> DataFrame:
    """(doc_id, source, size, point) of every document."""
    return docs.select(
        "doc_id",
        "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        _point().alias("point"),
    )


def hash_thresholds(points: DataFrame, budgets: DataFrame) -> DataFrame:
    """``budgets`` (source, budget) with the ``threshold`` that fills each: the documents of
    ``points`` (source, size, point) with a smaller point hold about ``budget`` words.

    A source may have several budgets; what a smaller one takes, a larger one takes too.
    The total misses the budget by half a document at most, or by half of the rows that
    share one point, such as a row listed many times.
    """
    last_round = POINT_BITS // ROUND_BITS
    open_ = budgets.select("source", "budget", F.col("budget").cast("double").alias("left"), F.lit(0).cast("long").alias("prefix"))
    for n in range(1, last_round + 1):
        open_ = store(open_)
        above, here = POINT_BITS - ROUND_BITS * (n - 1), POINT_BITS - ROUND_BITS * n
        limits = open_.select(F.col("source").alias("_source"), "budget", "left", "prefix")
        inside = points.join(
            limits,
            F.col("source").eqNullSafe(F.col("_source")) & (F.shiftright("point", above) == F.col("prefix")),
        )
        buckets = inside.groupBy("source", "budget", "left", F.shiftright("point", here).alias("bucket")).agg(
            F.sum("size").alias("size")
        )
        upto = Window.partitionBy("source", "budget").orderBy("bucket")
        before = F.coalesce(F.sum("size").over(upto.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        # The bucket in which the budget runs out, or the last one.
        cut = (
            buckets.withColumn("before", before)
            .filter(F.col("before") <= F.col("left"))
            .groupBy("source", "budget")
            .agg(F.max(F.struct("bucket", "before", "size", "left")).alias("at"))
        )
        open_ = cut.select(
            "source", "budget", (F.col("at.left") - F.col("at.before")).alias("left"), F.col("at.bucket").alias("prefix"),
            F.col("at.size").alias("size"),
        )
    taken = (F.col("left") > 0) & (F.col("left") * 2 >= F.col("size"))
    return open_.select("source", "budget", (F.col("prefix") + taken.cast("long")).alias("threshold"))


def share(sources: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``sources`` (source, source_size, weight) with each one's ``target``.

    The targets share the size of all sources by weight. None exceeds ``max_repeats`` times
    its source's size; the excess goes to the others by weight, until none is above.
    """
    most, weight = F.col("source_size") * max_repeats, F.col("weight")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, None
    while True:
        at_most = most <= level * weight if full is not None else F.lit(False)
        row = sources.agg(
            F.coalesce(F.sum(F.when(at_most, most)), F.lit(0)).alias("given"),
            F.coalesce(F.sum(F.when(~at_most, weight)), F.lit(0)).alias("weights"),
            F.count(F.when(at_most, 1)).alias("full"),
        ).first()
        if row["full"] == full or not row["weights"]:
            break
        level, full = (total - row["given"]) / row["weights"], row["full"]
    return sources.withColumn("target", F.least(most.cast("double"), weight * F.lit(float(level))))


def alternating_weights(points: DataFrame) -> DataFrame:
    """The sources of ``points`` with their sizes and the weights 1, 2, 3, 1, ... in code
    point order, null last. The order is taken over one row per source."""
    sizes = points.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sizes.withColumn("weight", place % 3 + 1)


def mix_plan(points: DataFrame, sources: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """For each source: its size and target, how many ``whole`` copies the mix takes of every
    document, and the ``threshold`` below which it takes one more."""
    shared = store(share(store(sources), max_repeats))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    split = shared.withColumn("whole", whole).withColumn("budget", F.col("target") - F.col("whole") * F.col("source_size"))
    limits = hash_thresholds(points, split).select(F.col("source").alias("_source"), "threshold")
    joined = split.join(limits, F.col("source").eqNullSafe(F.col("_source")), "left")
    return store(joined.select("source", "source_size", "target", "whole", F.coalesce("threshold", F.lit(0)).alias("threshold")))


def _copies():
    return (F.col("plan.whole") + (F.col("point") < F.col("plan.threshold")).cast("long")).alias("copies")


def mixed(docs: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The documents in the mix, with all their columns and ``copies``: how often the mix
    repeats each. An input column of that name is replaced.

    The plan has one row per source, and a document is kept or dropped by comparing its
    point with its source's threshold, so texts are not shuffled."""
    points = store(measured(docs))
    plan = mix_plan(points, alternating_weights(points), max_repeats).select(F.struct("*").alias("plan"))
    rows = docs.select(F.struct(*(c for c in docs.columns if c != "copies")).alias("row"), "source", _point().alias("point"))
    joined = rows.join(plan, F.col("source").eqNullSafe(F.col("plan.source")))
    return joined.select("row.*", _copies()).filter("copies > 0")


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    points = store(measured(documents(spark, source_dir)))
    plan = mix_plan(points, alternating_weights(points)).select(F.struct("*").alias("plan"))
    joined = points.join(plan, F.col("source").eqNullSafe(F.col("plan.source")))
    return joined.select(
        "doc_id",
        "size",
        F.col("plan.source_size").alias("source_size"),
        F.col("plan.target").alias("target"),
        (F.col("size") * _copies()).alias("taken"),
        "source",
    )
