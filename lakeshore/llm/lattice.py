"""A subword language model that sums over every way to spell a word.

A word's pieces, from an existing vocabulary, form a lattice; its likelihood is the sum over all paths,
worked out in log space by forward recursion. The vocabulary's scores are where the pieces'
likelihoods start; expectation maximisation fits them to the training texts' distinct words. Words seen
in training are paths of their own, with their discounted frequency, and the words' discounts pay for
the spelled paths. No piece reaches over white space, so a text's likelihood is the product of its
words' and of the end's.

Documents are tabulated in blocks. Only a block's distinct words are looked up in the corpus-wide
table, which is never gathered in one place.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.text import stored, with_python

#: Bytes of text in a block, about.
BLOCK_BYTES = 16 << 20
#: Rounds of expectation maximisation.
ROUNDS = 2
#: Letters of words whose paths are summed without logarithms: 24 pieces of 1e-12 are still a float.
SHORT = 24
LOG10 = math.log(10)


class Lattice:
    """The pieces of a vocabulary that has byte pieces, and the paths through words."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.automaton = ahocorasick.Automaton()
        self.of_byte, scores = [0] * 256, []
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            # The file ranks its pieces; by Zipf's law a piece's frequency falls with its rank.
            scores.append(-math.log(2 - model.get_score(i)))
            if model.is_byte(i):
                self.of_byte[int(piece[3:5], 16)] = i
                scores[-1] = -math.log(model.get_piece_size())
            elif model.is_control(i) or model.is_unknown(i):
                scores[-1] = -math.inf
            else:
                self.automaton.add_word(piece, (len(piece), i))
        self.automaton.make_automaton()
        self.letters = frozenset(piece for piece in self.automaton.keys() if len(piece) == 1)
        self.start = np.array(scores) - math.log(np.exp(scores).sum())

    def arcs(self, word: str) -> list[tuple[int, int, int]]:
        """(start, end, piece) in the order of the ends; for a letter that is no piece, minus its code point stands for its bytes."""
        spelled = f"▁{word}"
        found = [(last + 1 - length, last + 1, i) for last, (length, i) in self.automaton.iter(spelled)]
        if not self.letters.issuperset(spelled):
            found += [(k, k + 1, -ord(c)) for k, c in enumerate(spelled) if c not in self.letters]
            found.sort(key=lambda arc: arc[1])
        return found

    def pieces(self, arc: int) -> list[int]:
        """The pieces that an arc stands for."""
        return [arc] if arc >= 0 else [self.of_byte[b] for b in chr(-arc).encode()]

    def forward(self, arcs: list, scores: list[float], size: int) -> list[float]:
        """Log likelihood of all paths to each position."""
        reached = [0.0] + [-math.inf] * size
        log, exp = math.log, math.exp
        for start, end, i in arcs:
            path = reached[start] + (scores[i] if i >= 0 else sum(scores[k] for k in self.pieces(i)))
            other = reached[end]
            if path < other:
                path, other = other, path
            reached[end] = path + log(1.0 + exp(other - path)) if other > path - 40 else path
        return reached

    def spell(self, word: str, scores: list[float]) -> float:
        """Log likelihood of a word, over all its segmentations."""
        return self.forward(self.arcs(word), scores, len(word) + 1)[-1]

    def total(self, arcs: list, scores: list[float], likelihoods: list[float], size: int) -> float:
        """Log likelihood of all paths; without logarithms on the way if none gets too small for a float."""
        if size > SHORT or min(i for _, _, i in arcs) < 0:
            return self.forward(arcs, scores, size)[-1]
        reached = [1.0] + [0.0] * size
        for start, end, i in arcs:
            reached[end] += reached[start] * likelihoods[i]
        return math.log(reached[size])

    def expect(self, word: str, scores: list[float], likelihoods: list[float], counts: list[float]) -> None:
        """Add how often each piece is expected in the word."""
        arcs, size = self.arcs(word), len(word) + 1
        if size <= SHORT and min(arcs, key=lambda arc: arc[2])[2] >= 0:  # no likelihood gets too small for a float
            reached, ahead = [1.0] + [0.0] * size, [0.0] * size + [1.0]
            for start, end, i in arcs:
                reached[end] += reached[start] * likelihoods[i]
            for start, end, i in reversed(arcs):
                ahead[start] += ahead[end] * likelihoods[i]
            total = reached[size]
            for start, end, i in arcs:
                counts[i] += reached[start] * likelihoods[i] * ahead[end] / total
            return
        reached = self.forward(arcs, scores, size)
        ahead = self.forward([(size - end, size - start, i) for start, end, i in reversed(arcs)], scores, size)
        for start, end, arc in arcs:
            pieces = self.pieces(arc)
            share = math.exp(reached[start] + sum(scores[i] for i in pieces) + ahead[size - end] - reached[-1])
            for i in pieces:
                counts[i] += share


@lru_cache(maxsize=1)
def lattice(model_file: str) -> Lattice:
    """The lattice of a model file, built once in each Python process."""
    return Lattice(model_file)


class Corpus(NamedTuple):
    """Totals of the training texts: tokens with ends, distinct tokens, documents, and words seen once and twice."""

    tokens: int
    distinct: int
    docs: int
    once: int
    twice: int


def _blocks(documents: DataFrame, held_out: Column) -> DataFrame:
    """A row for each block: its documents, their tokens as indexes into its words, and the words' training counts."""

    def tabulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = batch.to_pydict()
            at = 0
            while at < batch.num_rows:
                size, first, index, lengths, tokens = 0, at, {}, [], []
                while at < batch.num_rows and size < BLOCK_BYTES:
                    text = columns["text"][at].encode()
                    size += len(text)
                    words = text.lower().split()  # bytes: A to Z are lowered, white space is ASCII's
                    lengths.append(len(words))
                    tokens.append(np.fromiter((index.setdefault(word, len(index)) for word in words), np.int32, len(words)))
                    at += 1
                held = np.array(columns["held_out"][first:at], bool)
                flat = np.concatenate(tokens)
                seen = np.bincount(flat[np.repeat(~held, lengths)], minlength=len(index))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([uuid.uuid4().hex]),
                        pa.array([columns["doc_id"][first:at]], pa.list_(pa.int64())),
                        pa.array([held]),
                        pa.array([lengths], pa.list_(pa.int32())),
                        pa.ListArray.from_arrays(pa.array([0, len(flat)], pa.int32()), pa.array(flat)),
                        pa.array([list(index)], pa.list_(pa.string())),
                        pa.array([seen], pa.list_(pa.int64())),
                    ],
                    ["block", "doc_ids", "held", "lengths", "tokens", "words", "seen"],
                )

    rows = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), held_out.alias("held_out"))
    fields = "block string, doc_ids array<long>, held array<boolean>, lengths array<int>, tokens array<int>, words array<string>, seen array<long>"
    return stored(rows.mapInArrow(tabulate, fields), "word-blocks")


def _corpus(blocks: DataFrame, counts: DataFrame) -> Corpus:
    known = F.col("seen") > 0
    once, twice = (F.sum((F.col("seen") == n).cast("long")) for n in (1, 2))
    words, distinct, once, twice = (x or 0 for x in counts.agg(F.sum("seen"), F.sum(known.cast("long")), once, twice).first())
    docs = blocks.agg(F.sum(F.size(F.filter("held", lambda held: ~held)))).first()[0] or 0
    return Corpus(words + docs, distinct + (docs > 0), docs, once, twice)


def _fit_pieces(counts: DataFrame, model_file: str, rounds: int) -> np.ndarray:
    """Log likelihoods of the pieces, fitted to the distinct training words."""
    scores = lattice(model_file).start
    for _ in range(rounds):
        now = scores.tolist()

        def expect(batches: Iterator[pa.RecordBatch], now: list[float] = now) -> Iterator[pa.RecordBatch]:
            model, expected = lattice(model_file), [0.0] * len(now)
            likelihoods = np.exp(now).tolist()
            for batch in batches:
                for word in batch.column("word").to_pylist():
                    model.expect(word, now, likelihoods, expected)
            yield pa.RecordBatch.from_arrays([pa.array(range(len(now)), pa.int32()), pa.array(expected)], ["piece", "expected"])

        found = counts.where("seen > 0").select("word").mapInArrow(expect, "piece int, expected double").groupBy("piece").agg(F.sum("expected"))
        fitted = np.where(np.isfinite(scores), 0.01, 0.0)
        for piece, expected in found.collect():  # as many rows as the vocabulary has pieces, at most
            fitted[piece] += expected
        with np.errstate(divide="ignore"):
            scores = np.log(fitted / fitted.sum())
    return scores


def _likelihoods(counts: DataFrame, corpus: Corpus, scores: np.ndarray, model_file: str) -> DataFrame:
    """word, seen and log10 likelihood of every distinct word, and that of its segmentations under the vocabulary's own scores."""
    words = corpus.tokens - corpus.docs
    discount = min(0.95, max(0.05, corpus.once / max(1, corpus.once + 2 * corpus.twice)))
    spelled_share = discount * (corpus.distinct - (corpus.docs > 0)) / words if words else 1.0
    goes_on = math.log10(1 - _end_share(corpus))
    now = scores.tolist()

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = lattice(model_file)
        start, likelihoods = model.start.tolist(), np.exp(model.start).tolist()
        for batch in batches:
            paths = [(model.arcs(word), len(word) + 1) for word in batch.column("word").to_pylist()]
            spelled = np.array([model.forward(arcs, now, size)[-1] for arcs, size in paths], float) + math.log(spelled_share)
            unfitted = np.array([model.total(arcs, start, likelihoods, size) for arcs, size in paths], float) / LOG10
            seen = batch.column("seen").to_numpy()
            with np.errstate(divide="ignore"):
                whole = np.log(np.maximum(seen - discount, 0) / max(words, 1))
            yield pa.RecordBatch.from_arrays([batch.column("word"), batch.column("seen"), *(pa.array(x.astype(np.float32)) for x in (np.logaddexp(spelled, whole) / LOG10 + goes_on, unfitted))], ["word", "seen", "log10", "unfitted"])

    return counts.mapInArrow(weigh, "word string, seen long, log10 float, unfitted float")


def _end_share(corpus: Corpus) -> float:
    return (corpus.docs + 0.5) / (corpus.tokens + 1)


def score_documents(documents: DataFrame, model_file: str, held_out: Column, rounds: int = ROUNDS) -> DataFrame:
    """Log10 likelihood of every document under a model of those that aren't ``held_out``.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score and lattice_score. Tokens are the words,
    with A to Z lowered, and an end. n_known counts those seen in training. base_score is the likelihood
    under single-word frequencies with one added to each. A null text counts as an empty one, which has
    only its end. Without training texts all likelihood is spelled by the vocabulary's own scores.
    lattice_score is what these scores alone give: the sum over all segmentations of the words, without an end, so
    0 for a text without words. It learns nothing from the corpus.
    """
    with_python(documents.sparkSession)
    blocks = _blocks(documents, held_out)
    listed = blocks.select("block", F.posexplode(F.arrays_zip("words", "seen")).alias("at", "entry")).select("block", "at", F.col("entry.words").alias("word"), F.col("entry.seen").alias("seen"))
    counts = stored(listed.groupBy("word").agg(F.sum("seen").alias("seen")), "word-counts")
    corpus = _corpus(blocks, counts)
    scores = _fit_pieces(counts, model_file, rounds)
    weighed = _likelihoods(counts, corpus, scores, model_file)
    asked = listed.select("block", "at", "word").join(weighed, "word").select(F.col("block").alias("asked_by"), "at", "seen", "log10", "unfitted")
    end, apart = math.log10(_end_share(corpus)), math.log10(corpus.tokens + corpus.distinct + 1)

    def total(texts: pa.Table, looked_up: pa.Table) -> pa.Table:
        at = looked_up.column("at").to_numpy()
        seen, log10, unfitted = np.zeros(len(at), np.int64), np.zeros(len(at)), np.zeros(len(at))
        for of_word, name in ((seen, "seen"), (log10, "log10"), (unfitted, "unfitted")):
            of_word[at] = looked_up.column(name).to_numpy()
        row = {name: texts.column(name).combine_chunks().flatten() for name in ("doc_ids", "held", "lengths", "tokens")}
        lengths, tokens = row["lengths"].to_numpy(), row["tokens"].to_numpy()
        document = np.repeat(np.arange(len(lengths)), lengths)
        summed = lambda of_word: np.bincount(document, of_word[tokens], len(lengths))
        ends = corpus.docs > 0
        return pa.table(
            {
                "doc_id": row["doc_ids"],
                "held_out": row["held"],
                "n_tokens": pa.array(lengths.astype(np.int64) + 1),
                "n_known": pa.array(summed(seen > 0).astype(np.int64) + ends),
                "train_tokens": pa.array(np.full(len(lengths), corpus.tokens)),
                "base_score": pa.array(summed(np.log10(seen + 1)) + math.log10(corpus.docs + 1) - apart * (lengths + 1)),
                "score": pa.array(summed(log10) + end),
                "lattice_score": pa.array(summed(unfitted)),
            }
        )

    fields = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, lattice_score double"
    return blocks.select("block", "doc_ids", "held", "lengths", "tokens").groupBy("block").cogroup(asked.groupBy("asked_by")).applyInArrow(total, fields)


def one_in_seven(doc_id: str = "doc_id") -> Column:
    """Holds out the documents whose id, as text, has a CRC-32 that leaves 2 when divided by 7."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 7 == 2, F.lit(False))
