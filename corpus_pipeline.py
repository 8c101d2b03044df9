"""From raw documents to the token ids of a training mix, stage by stage.

Each stage takes the documents that the one before kept, as written to Parquet, and all but the last
return the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm import mixing, pieces, repeats, shingle_join, weak_labels
from lakeshore.llm.text import read_documents, stored
from lakeshore.llm.token_files import default_tokenizer


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the weakly labelled classifier rejects."""
    return weak_labels.classify(docs).where("kept").select(*docs.columns)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each component of near copies."""
    return shingle_join.without_near_copies(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occur earlier in the corpus out of the texts; a text that is cut whole goes."""
    cut = repeats.without_repeats(docs).where("text != ''")
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw the sources to their target weights; a document has a row for each time it is served."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the mix into vocabulary pieces."""
    return pieces.encode_documents(docs, default_tokenizer("piece_bpe_32k.model"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near copies", keep_one_near_copy),
    ("repeated passages", cut_repeats),
    ("source mix", mix_sources),
    ("piece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), "corpus")
    return STAGES[-1][1](spark, docs, sf_dir)
