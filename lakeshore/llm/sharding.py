"""Sharding by extendible hashing: shards split bit by bit until each is within its size.

A document's address is a string of hash bits. The directory begins with one bucket for all
documents; a bucket over the byte limit splits in two on the next bit, others stay as they are. The
splits of several bits are worked out together, from the sizes of the cells that these bits make.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.text import joined, kept, stored

#: Bits of an address: first those of the document's id, then those of its row, which part rows of equal ids.
ID_BITS, ROW_BITS = 40, 22
BITS = ID_BITS + ROW_BITS
#: Bits that one pass over the sizes can split on.
BITS_A_PASS = 10


def _addressed(documents: DataFrame, columns: list[str]) -> DataFrame:
    bits = lambda value, n: F.pmod(F.xxhash64(value), F.lit(1 << n))
    address = bits(F.col("doc_id"), ID_BITS) * F.lit(1 << ROW_BITS) + bits(F.monotonically_increasing_id(), ROW_BITS)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return documents.select(F.struct(*columns).alias("row"), size.alias("n_bytes"), address.alias("address"))


def _sharded(documents: DataFrame, columns: list[str], max_bytes: int) -> DataFrame:
    """These columns of each document as ``row``, with n_bytes and its shard's name, depth, bytes and documents."""
    rows = stored(_addressed(documents, columns), "addresses")
    waiting = rows.select("n_bytes", "address")
    placed, depth = [], 0
    while depth < BITS:
        deep = min(depth + BITS_A_PASS, BITS)
        with_cell = waiting.withColumn("cell", F.shiftright("address", BITS - deep))
        cells = with_cell.groupBy("cell").agg(F.sum("n_bytes").alias("n_bytes"), F.count("*").alias("n_docs"))
        prefixes = cells.withColumn("depth", F.explode(F.sequence(F.lit(depth), F.lit(deep)))).withColumn("prefix", F.expr(f"shiftright(cell, {deep} - depth)"))
        buckets = kept(
            prefixes.groupBy("depth", "prefix")
            .agg(F.sum("n_bytes").alias("shard_bytes"), F.sum("n_docs").alias("shard_docs"))
            .withColumn("fits", (F.col("shard_bytes") <= max_bytes) | (F.col("shard_docs") == 1) | (F.col("depth") == BITS))
        )
        halves = buckets.where("not fits").select((F.col("depth") + 1).alias("depth"), F.explode(F.array(F.col("prefix") * 2, F.col("prefix") * 2 + 1)).alias("prefix"))
        fitting = buckets.where("fits").drop("fits")
        shards = fitting.where("depth = 0").unionByName(fitting.join(halves, ["depth", "prefix"]))
        directory = prefixes.select("cell", "depth", "prefix").join(shards, ["depth", "prefix"])
        placed.append(joined(rows.withColumn("cell", F.shiftright("address", BITS - deep)), directory, ["cell"]))
        if buckets.where(f"not fits and depth = {deep}").isEmpty():
            break
        waiting = stored(with_cell.join(directory, "cell", "left_anti").drop("cell"), "addresses")
        depth = deep
    name = F.expr("concat('b', lpad(if(depth = 0, '', bin(prefix)), depth, '0'))")
    return reduce(DataFrame.unionByName, placed).select("row", "n_bytes", name.alias("shard"), F.col("depth").alias("shard_depth"), "shard_bytes", "shard_docs")


def assign_shards(documents: DataFrame, max_bytes: int = 128 << 20) -> DataFrame:
    """doc_id, n_bytes, shard, shard_depth, shard_bytes, shard_docs for each document.

    ``shard`` is the shard's hash prefix, ``b`` and then ``shard_depth`` bits. No shard holds more
    than ``max_bytes`` of UTF-8 text, but for one that is a single longer document. A null text has
    0 bytes. An empty table gives no rows.
    """
    return _sharded(documents, ["doc_id"], max_bytes).select("row.doc_id", "n_bytes", "shard", "shard_depth", "shard_bytes", "shard_docs")


def write_shards(documents: DataFrame, path: str, max_bytes: int = 128 << 20) -> DataFrame:
    """Write the documents as Parquet, a folder ``shard=<prefix>`` for each shard, and return them as read from there.

    Every row is written once, also if its ``doc_id`` is null or repeats.
    """
    documents = documents.drop("shard")
    rows = _sharded(documents, documents.columns, max_bytes).select("row.*", "shard")
    rows.repartition("shard").write.partitionBy("shard").parquet(path)
    return documents.sparkSession.read.schema(rows.schema).parquet(path)


def shard_sizes(written: DataFrame) -> DataFrame:
    """The columns of ``assign_shards`` for each document of written shards, measured on what they hold."""
    rows = written.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "shard")
    sizes = rows.groupBy("shard").agg(F.sum("n_bytes").alias("shard_bytes"), F.count("*").alias("shard_docs"))
    return joined(rows, sizes, ["shard"]).select("doc_id", "n_bytes", "shard", (F.length("shard") - 1).alias("shard_depth"), "shard_bytes", "shard_docs")
