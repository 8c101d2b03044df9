"""What the corpus operators share: the documents table, words, and intermediate tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.session import ensure_checkpoint_dir, fresh_dir, ship_package

#: A word is a run of characters other than blank, tab, newline, vertical tab, form feed and return.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table of a data folder."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def words_of(text: Column) -> Column:
    """Array of the words of a text; empty for a null or blank text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE), lambda word: word != "")


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def kept(frame: DataFrame) -> DataFrame:
    """The frame computed once and kept in the shared checkpoint folder, safe from lost executors."""
    ensure_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


#: Whether Spark deletes the shuffle files of a query when it ends, instead of some time after its last use.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(frame: DataFrame, label: str) -> DataFrame:
    """The frame written as Parquet in the shared folder and read again, so that columns can be pruned.

    Texts take most of the room, and zstd packs them closer than Spark's default. What was shuffled for the
    frame is deleted once it is written.
    """
    spark = frame.sparkSession
    path = fresh_dir(spark, label) + "/rows"
    before = spark.conf.get(FREE_SHUFFLES, None)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        # The setting counts for frames that are made under it.
        frame.select("*").write.option("compression", "zstd").parquet(path)
    finally:
        if before is None:
            spark.conf.unset(FREE_SHUFFLES)
        else:
            spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(frame.schema).parquet(path)


#: Rows of keys that are sent to every executor instead of shuffling the table they select from.
FEW_KEYS = 2_000_000


def joined(table: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """Join a wide table to a narrow one of keys, which is broadcast if its count is small and shuffled otherwise."""
    keys = kept(keys)
    return table.join(F.broadcast(keys) if keys.count() <= FEW_KEYS else keys, on)


def with_python(spark: SparkSession) -> None:
    """Let the executors' Python import this package."""
    ship_package(spark)
