"""A quality classifier trained without labels, from heuristics that vote.

Each heuristic labels a document as junk, as fine, or not at all. Expectation maximisation over the
counts of all vote patterns estimates how often each heuristic votes how on junk and on fine
documents, and so how likely a pattern is junk. These posteriors then train a linear scorer on hashed
word shapes, which also judges documents that no heuristic speaks of.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.text import words_of

JUNK, FINE, SILENT = 1, 0, 2
HEURISTICS = ("symbols", "capitals", "repeats", "plain_words", "variety")
#: Documents that the scorer is fitted on, about; votes are counted over all documents.
TRAINING_DOCS = 20_000
FEATURES = 1 << 14
ROUNDS = 50


def _vote(junk: Column, fine: Column | None = None) -> Column:
    vote = F.when(junk, JUNK)
    return (vote if fine is None else vote.when(fine, FINE)).otherwise(SILENT)


def _repeats(words: str) -> Column:
    """For each word of an array, whether it is the one before again."""
    before = F.concat(F.array(F.lit("")), F.slice(words, F.lit(1), F.greatest(F.size(words) - 1, F.lit(0))))
    return F.zip_with(words, before, lambda word, last: F.coalesce(word == last, F.lit(False)))


def with_votes(documents: DataFrame) -> DataFrame:
    """The documents with a column for each heuristic's vote: JUNK, FINE or SILENT. Texts without words get none."""
    text = F.coalesce("text", F.lit(""))
    words = documents.withColumn("_words", words_of(F.col("text"))).withColumn("_n", F.nullif(F.size("_words"), F.lit(0)))
    share = lambda n: n / F.col("_n")
    symbols = share(F.length(text) - F.length(F.translate(text, "#*$%&|<>", "")))
    capitals = 1 - F.length(F.regexp_replace(text, r"\p{Lu}+", "")) / F.nullif(F.length(text), F.lit(0))
    repeats = share(F.size(F.filter(_repeats("_words"), lambda again: again)))
    plain = share(F.regexp_count(text, F.lit(r"(?<!\S)\p{L}+[.,;:?!]?(?!\S)")))
    variety = share(F.size(F.array_distinct("_words")))
    return (
        words.withColumn("symbols", _vote(symbols > 0.2))
        .withColumn("capitals", _vote(capitals > 0.3))
        .withColumn("repeats", _vote(repeats > 0.2))
        .withColumn("plain_words", _vote(plain < 0.5, plain > 0.8))
        .withColumn("variety", _vote(variety < 0.2, variety > 0.35))
        .drop("_words", "_n")
    )


def junk_posteriors(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How likely each vote pattern (a row) is junk, by expectation maximisation over the patterns' counts.

    It starts from the share of junk among the votes of each pattern. Within a class, heuristics count
    as independent.
    """
    junk = np.clip((patterns == JUNK).sum(1) / np.maximum((patterns != SILENT).sum(1), 1), 0.001, 0.999)
    votes = np.eye(3)[patterns]  # pattern, heuristic, vote
    for _ in range(ROUNDS):
        weights = np.stack([counts * (1 - junk), counts * junk])
        often = np.einsum("cp,phv->chv", weights, votes) + 0.1
        often /= often.sum(2, keepdims=True)
        fits = np.einsum("phv,chv->cp", votes, np.log(often)) + np.log((weights.sum(1) + 0.1) / (counts.sum() + 0.2))[:, None]
        junk = 1 / (1 + np.exp(np.clip(fits[0] - fits[1], -500, 500)))
    return junk


def with_shapes(documents: DataFrame) -> DataFrame:
    """The documents with ``shapes``: words with runs of capitals as A and of other letters as a, and = if a word repeats the one before."""
    text = F.coalesce("text", F.lit(""))
    shaped = F.regexp_replace(F.regexp_replace(text, r"\p{Lu}+", "A"), r"[\p{L}&&\P{Lu}]+", "a")
    marked = lambda shape, again: F.when(again, F.concat(shape, F.lit("="))).otherwise(shape)
    return (
        documents.withColumn("_words", words_of(F.col("text")))
        .withColumn("_shaped", words_of(shaped))
        .withColumn("shapes", F.zip_with("_shaped", _repeats("_words"), marked))
        .withColumn("shapes", F.filter("shapes", lambda shape: shape.isNotNull()))
        .drop("_words", "_shaped")
    )


def train_scorer(documents: DataFrame, training_docs: int = TRAINING_DOCS) -> PipelineModel | None:
    """The scorer, trained on the posteriors of the documents' vote patterns; None for an empty table.

    Votes are counted over all documents. The linear model is fitted on about ``training_docs`` of
    them, taken by a hash of their ids.
    """
    voted = with_votes(documents.select("doc_id", "text"))
    # There are 3 ** 5 patterns at most.
    rows = voted.groupBy(*HEURISTICS).count().orderBy(*HEURISTICS).collect()
    if not rows:
        return None
    patterns, counts = np.array([row[:-1] for row in rows]), np.array([row[-1] for row in rows], float)
    junk = junk_posteriors(patterns, counts)
    known = documents.sparkSession.createDataFrame([(*map(int, p), float(j)) for p, j in zip(patterns, junk, strict=True)], ", ".join(f"{h} int" for h in HEURISTICS) + ", junk double")
    share = min(1.0, training_docs / counts.sum())
    sample = voted.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    posteriors = with_shapes(sample).join(F.broadcast(known), list(HEURISTICS))
    sides = F.explode(F.array(F.struct(F.lit(1.0).alias("label"), F.col("junk").alias("weight")), F.struct(F.lit(0.0).alias("label"), (1 - F.col("junk")).alias("weight"))))
    features = PipelineModel([HashingTF(inputCol="shapes", outputCol="counts", numFeatures=FEATURES), Normalizer(inputCol="counts", outputCol="features", p=1.0)])
    training = features.transform(posteriors.select("shapes", "junk")).select("features", sides.alias("side")).select("features", "side.*").where("weight > 0").cache()
    scorer = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=50, probabilityCol="side_odds", rawPredictionCol="side_raw", predictionCol="side_label").fit(training)
    training.unpersist()
    return PipelineModel([*features.stages, scorer])


def classify(documents: DataFrame, training_docs: int = TRAINING_DOCS) -> DataFrame:
    """The documents with quality_score, the likelihood that they are fine, and kept (it is at least a half).

    Texts without words have the score 0 and aren't kept. Other columns stay, but for those two names.
    """
    own = documents.drop("quality_score", "kept")
    scorer = train_scorer(documents, training_docs)
    if scorer is None:
        return own.withColumns({"quality_score": F.lit(0.0), "kept": F.lit(False)})
    # The scorer sees the document as one struct, so its own columns clash with none.
    shaped = with_shapes(own.select(F.struct("*").alias("row"), "text"))
    # Exploding a single array stops filters on the score from being moved below it, where the shapes
    # would be worked out again for each use.
    scored = scorer.transform(shaped.select("row", F.explode(F.array("shapes")).alias("shapes")))
    score = F.when(F.size("shapes") > 0, vector_to_array("side_odds")[0]).otherwise(0.0)
    return scored.select("row.*", score.alias("quality_score")).withColumn("kept", F.col("quality_score") >= 0.5)
