"""Quality rules that judge hosts by their documents, in DataFrame functions only.

Each document is measured and held against rules. The failures are counted by host, and each host's
failure rate is shrunk towards the rate of all hosts with a beta prior fitted to them, so that a
host with few documents isn't condemned by one of them. A document is kept if it passes the rules
and its host passes too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.llm.text import kept, words_of

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\x0c\r"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _length_without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def measure(documents: DataFrame) -> DataFrame:
    """The documents with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words (long).

    word_chars counts the characters in words, n_symbols those of ``SYMBOLS``, n_dup_lines the lines
    with a word that equal an earlier line, and n_repeat_words the words in windows of three words
    that occur twice or more in the text. A null text counts as an empty one, with 0 for each.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, SPACES, "")) > 0)
    spread = (
        documents.withColumn("_words", words_of(F.col("text")))
        .withColumn("_lines", lines)
        .withColumn("word_chars", _length_without(text, SPACES).cast("long"))
        .withColumn("n_symbols", (F.length(text) - _length_without(text, SYMBOLS)).cast("long"))
        .withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
    )
    word = lambda i: F.get("_words", i)
    windows = F.transform(
        F.slice("_words", F.lit(1), F.greatest(F.size("_words") - 2, F.lit(0))),
        lambda first, i: F.struct(F.xxhash64(first, word(i + 1), word(i + 2)).alias("window"), i.alias("at")),
    )
    # Equal windows are neighbours once sorted; each repeated one covers three words from its start.
    near = lambda i: F.get("_windows", i)["window"]
    repeated = F.filter("_windows", lambda x, i: (x["window"] == near(i + 1)) | ((i > 0) & (x["window"] == near(i - 1))))
    covered = F.transform("_starts", lambda at, i: F.when(i == 0, 3).otherwise(F.least(F.lit(3), at - F.get("_starts", i - 1))))
    return (
        spread.withColumn("_windows", F.array_sort(windows))
        .withColumn("_starts", F.array_sort(F.transform(repeated, lambda x: x["at"])))
        .withColumn("n_repeat_words", F.aggregate(covered, F.lit(0), lambda total, x: total + x).cast("long"))
        .drop("_words", "_lines", "_windows", "_starts")
    )


def host_verdicts(judged: DataFrame, host: str, most_failures: float = 0.5) -> DataFrame:
    """Each host's documents, failures, shrunk failure rate and verdict: host, host_docs, host_failures, host_rate, host_ok.

    ``judged`` has the host's column and a boolean ``failed``. The beta prior has the mean and variance
    of the hosts' rates; a single host, or hosts of equal rates, get a prior of 1 document.
    """
    everyone = Window.partitionBy(F.lit(0))
    rates = judged.groupBy(F.col(host).alias("host")).agg(F.count("*").alias("host_docs"), F.sum(F.col("failed").cast("long")).alias("host_failures"))
    rate = F.col("host_failures") / F.col("host_docs")
    mean = F.sum("host_failures").over(everyone) / F.sum("host_docs").over(everyone)
    spread = F.var_pop(rate).over(everyone)
    return (
        rates.withColumn("_mean", mean)
        .withColumn("_strength", F.greatest(F.lit(1.0), F.when(spread > 0, F.col("_mean") * (1 - F.col("_mean")) / spread - 1).otherwise(1.0)))
        .withColumn("host_rate", (F.col("host_failures") + F.col("_mean") * F.col("_strength")) / (F.col("host_docs") + F.col("_strength")))
        .withColumn("host_ok", F.col("host_rate") <= most_failures)
        .drop("_mean", "_strength")
    )


def apply_host_rules(
    documents: DataFrame,
    host: str = "source",
    least_words: int = 50,
    most_repeated_percent: int = 50,
    most_symbols_percent: int = 10,
    most_host_failures: float = 0.5,
) -> DataFrame:
    """doc_id, the host, the measures, base_failed, failed, host_rate and kept, for each document.

    base_failed: fewer than ``least_words`` words, or too many repeated ones. failed: that, or more
    symbols than ``most_symbols_percent`` of the words. kept: neither the document nor its host failed.
    Documents without a host are judged together, as one host.
    """
    measured = measure(documents.select("doc_id", host, "text")).drop("text")
    base = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated_percent * F.col("n_words"))
    judged = kept(
        measured.withColumn("base_failed", base).withColumn("failed", base | (100 * F.col("n_symbols") > most_symbols_percent * F.col("n_words")))
    )
    verdicts = host_verdicts(judged, host, most_host_failures).select(F.col("host").alias("_host"), "host_rate", "host_ok")
    return (
        judged.join(verdicts, F.col(host).eqNullSafe(F.col("_host")))
        .withColumn("kept", ~F.col("failed") & F.col("host_ok"))
        .select("doc_id", host, *MEASURES, "base_failed", "failed", "host_rate", "kept")
    )
