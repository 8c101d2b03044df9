"""Mixing of sources to target weights by weighted fair queueing.

Each source is a queue of its documents in a shuffled order. A document's virtual finish time is the
number of words its source has served up to and including it, divided by the source's target. All
documents are then served in the order of their finish times until the word budget is spent, so
every source advances at the speed of its target. The budget is the sum of all targets, so it is spent
at time 1; a document that is being served then counts if half of it is. A source whose target exceeds its size is served
again from its start, up to ``max_repeats`` times.

Running totals never pass through one task: they are sums within buckets of the shuffled order, plus
the totals of the buckets before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.llm.text import joined, stored, word_count

#: Rows that one bucket of a running total holds on average.
ROWS_PER_BUCKET = 20_000
#: Range of the shuffled order.
SPREAD = 1 << 40


def source_targets(sized: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """Words that each source shall give: source, source_rank, source_docs, source_size, target.

    ``sized`` has the columns source and size. Sources in the order of their code points, null last,
    take the weights in turn and share the sum of all sizes. No target exceeds ``max_repeats`` times
    the source's size; what a source can't give is shared among the others by weight.
    """
    everyone = Window.partitionBy(F.lit(0))
    by_name = everyone.orderBy(F.col("source").asc_nulls_last())
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_docs"))
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("source_rank") % len(weights) + 1).cast("int"))
    ranked = (
        totals.withColumn("source_rank", F.row_number().over(by_name) - 1)
        .withColumn("weight", weight)
        .withColumn("most", F.col("source_size") * float(max_repeats))
    )
    # In the order of most / weight, a source is full if the words left for it and those after it,
    # shared by weight, exceed what it has. The level of the first that isn't full is the largest.
    filling = everyone.orderBy(F.col("most") / F.col("weight"), "source_rank").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda name: F.coalesce(F.sum(name).over(filling), F.lit(0.0))
    level = (F.sum("source_size").over(everyone) - before("most")) / (F.sum("weight").over(everyone) - before("weight"))
    return (
        ranked.withColumn("level", level)
        .withColumn("target", F.least(F.max("level").over(everyone) * F.col("weight"), F.col("most")))
        .select("source", "source_rank", "source_docs", "source_size", "target")
    )


def finish_times(sized: DataFrame, seed: int = 0, weights: Sequence[float] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """The documents with source_size, target and ``finishes``, the finish time of each serving.

    ``sized`` has doc_id, source and size; other columns stay, but for those named like new ones.
    Sources without words have null finish times.
    """
    targets = source_targets(sized.select("source", "size"), weights, max_repeats)
    order = F.pmod(F.xxhash64(F.col("doc_id"), F.lit(seed)), F.lit(SPREAD))
    n_buckets = F.ceil(F.col("source_docs") / F.lit(ROWS_PER_BUCKET))
    added = ("source_rank", "source_docs", "source_size", "target")
    names = targets.withColumnRenamed("source", "mix_source")
    queued = (
        sized.drop(*added)
        .join(names, F.col("source").eqNullSafe(F.col("mix_source")))
        .drop("mix_source")
        .withColumn("mix_order", order)
        .withColumn("mix_bucket", F.floor(F.col("mix_order") * n_buckets / F.lit(SPREAD)))
    )
    buckets = queued.groupBy("source_rank", "mix_bucket").agg(F.sum("size").alias("bucket_size"))
    earlier = Window.partitionBy("source_rank").orderBy("mix_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = buckets.select("source_rank", "mix_bucket", F.coalesce(F.sum("bucket_size").over(earlier), F.lit(0)).alias("bucket_start"))
    within = Window.partitionBy("source_rank", "mix_bucket").orderBy("mix_order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    served = F.col("bucket_start") + F.sum("size").over(within)
    return (
        queued.join(starts, ["source_rank", "mix_bucket"])
        .withColumn("served", served)
        .withColumn(
            "finishes",
            F.when(F.col("target") > 0, F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)), lambda turn: (F.col("served") + turn * F.col("source_size")) / F.col("target"))),
        )
        .drop("served", "bucket_start", "mix_bucket", "mix_order", "source_rank", "source_docs")
    )


def mix(sized: DataFrame, seed: int = 0, weights: Sequence[float] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """The documents with source_size, target, finishes, servings and taken.

    ``servings`` says how often the document is in the mix, from 0 to ``max_repeats``, and ``taken``
    how many words that makes. The same seed gives the same mix. Of rows with equal doc_id, source
    and size, any may be the one that is taken.
    """
    queued = finish_times(sized, seed, weights, max_repeats)
    in_time = F.filter("finishes", lambda finish: finish * F.col("target") - F.col("size") / 2 <= F.col("target"))
    servings = F.when(F.col("finishes").isNull(), 0).otherwise(F.size(in_time))
    return queued.withColumn("servings", servings).withColumn("taken", F.col("servings") * F.col("size"))


def mix_amounts(documents: DataFrame, seed: int = 0, weights: Sequence[float] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """doc_id, source, size, source_size, target, servings and taken for each document. A null text has no words."""
    sized = stored(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    return mix(sized, seed, weights, max_repeats).select("doc_id", "source", "size", "source_size", "target", "servings", "taken")


def mixed_documents(documents: DataFrame, seed: int = 0, weights: Sequence[float] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """The mix itself: the documents' own columns, a row for each serving, sorted by finish time over all partitions."""
    key, size = F.monotonically_increasing_id().alias("key"), word_count(F.col("text")).alias("size")
    own = stored(documents.select(key, "doc_id", "source", size, F.struct("*").alias("document")), "sizes")
    # Only keys and sizes are queued; the documents join once the mix is known.
    served = mix(own.drop("document"), seed, weights, max_repeats).where("servings > 0")
    served = served.select("key", F.explode(F.slice("finishes", F.lit(1), F.col("servings"))).alias("finish"))
    return joined(own.select("key", "document"), served, ["key"]).orderBy("finish", "document.doc_id").select("document.*")
