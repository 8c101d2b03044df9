"""The corpus jobs over a data folder: each applies one operator to its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeshore.llm import alignment, host_rules, lattice, mixing, passages, pieces, repeats, sharding, shingle_join, token_files, weak_labels
from lakeshore.llm.text import read_documents
from lakeshore.session import fresh_dir


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SentencePiece ids, and whether they decode to its text."""
    return pieces.encode_documents(read_documents(spark, data_dir), token_files.default_tokenizer("piece_bpe_32k.model"))


def hash_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, read back from written shards of 64 MB of text at most."""
    written = sharding.write_shards(read_documents(spark, data_dir), fresh_dir(spark, "shards") + "/all", max_bytes=64 << 20)
    return sharding.shard_sizes(written)


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures, rule failures and the joint verdict of document and host for every document."""
    return host_rules.apply_host_rules(read_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix of sources with weights 1, 2, 3 takes."""
    amounts = mixing.mix_amounts(read_documents(spark, data_dir))
    return amounts.select("doc_id", "source", "size", "source_size", "target", "servings", "taken")


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, length and checksum of every document's token ids, read back from the written files."""
    tokenizer = token_files.default_tokenizer("word_bpe_49k.json")
    return token_files.token_digests(read_documents(spark, data_dir), fresh_dir(spark, "tokens"), tokenizer, end_id=2)


def spelling_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 likelihood of every document under the subword lattice model and under word frequencies."""
    return lattice.score_documents(read_documents(spark, data_dir), token_files.default_tokenizer("piece_bpe_32k.model"), lattice.one_in_seven())


def weakly_labelled_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and verdict of every document, from a scorer trained on voting heuristics."""
    return weak_labels.classify(read_documents(spark, data_dir)).select("doc_id", "quality_score", "kept")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes, spans and remains of every document once each 100-byte string that also starts earlier is cut."""
    return repeats.repeat_digests(read_documents(spark, data_dir))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The component of near copies of every document, by five-word shingles with a Jaccard similarity of 0.8 or more."""
    return shingle_join.link_documents(read_documents(spark, data_dir))


def repeated_word_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words, removed words and remains of every document once each window of 20 words that also starts earlier is cut."""
    return passages.passage_digests(read_documents(spark, data_dir))


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens, groups and links of every document in two vocabularies, with the links' counts over the corpus."""
    files = token_files.default_tokenizer("byte_bpe_50k.json"), token_files.default_tokenizer("piece_bpe_32k.model")
    return alignment.align_documents(read_documents(spark, data_dir), *files)
