"""Removal of word passages that repeat anywhere in the corpus.

Every window of ``WINDOW`` consecutive words that also starts earlier is cut, wherever its copies lie. One
suffix automaton of the whole corpus would fit no machine, and streaming every document past every shard
of it would grow with the square of the corpus. So windows meet by anchor:

1. A window's anchor is the string of GRAM words in it with the smallest hash. Equal windows have equal
   anchors. Neighbouring windows mostly share one, so a text falls into short runs of windows. Strings
   that are frequent in the whole corpus are anchors only of windows that hold no other, so no anchor
   gathers the different surroundings of a common line.
2. Runs with an anchor of their own have no repeats. Of equal runs the first one stands for all, and
   what holds for it holds for its copies, which start later and are cut.
3. The different runs of an anchor are the reference. It is dealt into shards of SHARD_WORDS words, in the
   order of the corpus. Each shard has a suffix automaton, and the runs from that shard on are streamed
   through it: the matching statistics show which windows it holds, and where each was first.

Rows with equal doc_id and text are one document. Documents without an id come last, in the order of their
texts' hashes. A null text is an empty one. Texts with fewer than WINDOW words keep all; very long texts are
handled like others, in one task each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.llm.hashing import Hashed, mixed, packed, smallest_ahead, word_bounds
from lakeshore.llm.repeats import LAST, merged
from lakeshore.llm.text import stored, with_python

WINDOW, GRAM = 20, 8
#: Words of one automaton, about.
SHARD_WORDS = 100_000
#: Frequent strings that are known to all tasks. A string outside them makes up one in so many of all strings at most.
FREQUENT = 16_384


class SuffixAutomaton:
    """All word strings of some texts, each with the place where it first ends."""

    def __init__(self, texts: Iterable[Sequence[bytes]]):
        self.next: list[dict] = [{}]
        self.link, self.length, self.first_end = [-1], [0], [-1]
        self.last = 0
        self.size = 0
        for text in texts:
            for word in text:
                self._extend(word)
            self._extend(self.size)  # a number ends each text, which no word equals

    def _state(self, following: dict, link: int, length: int, first_end: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        self.first_end.append(first_end)
        return len(self.next) - 1

    def _extend(self, word: bytes | int) -> None:
        new = self._state({}, 0, self.length[self.last] + 1, self.size)
        self.size += 1
        at, self.last = self.last, new
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at < 0:
            return
        known = self.next[at][word]
        if self.length[known] > self.length[at] + 1:
            part = self._state(dict(self.next[known]), self.link[known], self.length[at] + 1, self.first_end[known])
            self.link[known] = part
            while at >= 0 and self.next[at].get(word) == known:
                self.next[at][word] = part
                at = self.link[at]
            known = part
        self.link[new] = known

    def first_ends(self, text: Sequence[bytes], length: int) -> Iterator[int]:
        """For each string of ``length`` words in the text, where it first ends in the automaton's texts, or -1."""
        state = matching = 0
        for seen, word in enumerate(text, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                matching = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                matching += 1
            while state and self.length[self.link[state]] >= length:
                state = self.link[state]
                matching = self.length[state]
            if seen >= length:
                yield self.first_end[state] if matching >= length else -1


def earlier_windows(texts: Sequence[Sequence[bytes]], length: int = WINDOW, shard_words: int = SHARD_WORDS) -> list[set[int]]:
    """For each text, the starts of those strings of ``length`` words that also start earlier, in it or in a text before."""
    found: list[set[int]] = [set() for _ in texts]
    first = 0
    while first < len(texts):
        end, size = first, 0
        while end < len(texts) and (end == first or size + len(texts[end]) <= shard_words):
            size += len(texts[end])
            end += 1
        automaton, before = SuffixAutomaton(texts[first:end]), 0
        for k in range(first, len(texts)):
            for start, place in enumerate(automaton.first_ends(texts[k], length)):
                if 0 <= place and (k >= end or place < before + start + length - 1):
                    found[k].add(start)
            before += len(texts[k]) + 1
        first = end
    return found


def _grams(data: np.ndarray, sizes: np.ndarray) -> tuple[Hashed | None, np.ndarray, np.ndarray]:
    """The texts' words to hash strings of, where each text's words begin, and the hash of every GRAM words."""
    starts, stops, edges = word_bounds(data, sizes)
    if len(starts) < WINDOW:
        return None, edges, np.empty(0, np.uint64)
    words = Hashed(np.arange(len(starts)), Hashed(data).of(starts, stops))
    at = np.arange(len(starts) - GRAM + 1)
    return words, edges, words.of(at, at + GRAM)


def frequent_grams(texts: DataFrame, most: int = FREQUENT) -> np.ndarray:
    """Sorted hashes of at most ``most`` strings of GRAM words, among them all that make up over one in ``most`` of the corpus.

    Every task counts its strings in ``most`` counters; when there are more, all lose what the smallest has.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, counts = np.empty(0, np.uint64), np.empty(0, np.int64)
        for _, data, sizes in packed(batches):
            new = _grams(data, sizes)[2]
            grams, place = np.unique(np.concatenate([grams, new]), return_inverse=True)
            counts = np.bincount(place, np.concatenate([counts, np.ones(len(new), np.int64)]), len(grams)).astype(np.int64)
            if len(grams) > most:
                counts -= np.partition(counts, -most - 1)[-most - 1]
                grams, counts = grams[counts > 0], counts[counts > 0]
        yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(counts)], ["gram", "seen"])

    seen = texts.select("text").mapInArrow(count, "gram long, seen long").groupBy("gram").agg(F.sum("seen").alias("seen"))
    rows = seen.where("seen > 1").orderBy(F.desc("seen"), "gram").limit(most).collect()
    return np.sort(np.array([row.gram for row in rows], np.int64).view(np.uint64))


def anchored_windows(data: np.ndarray, sizes: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows with a common anchor in texts that lie end to end: anchor's hash, words' hash, text, first word in it and windows."""
    words, edges, grams = _grams(data, sizes)
    if words is None:
        return (np.empty(0, np.int64),) * 5
    low = np.uint64((1 << len(grams).bit_length()) - 1)
    keys = ((grams >> np.uint64(1)) & ~low) | np.arange(len(grams), dtype=np.uint64)
    if len(frequent):
        common = frequent[np.minimum(np.searchsorted(frequent, grams), len(frequent) - 1)] == grams
        keys |= common.astype(np.uint64) << np.uint64(63)
    anchors = (smallest_ahead(keys, WINDOW - GRAM + 1) & low).astype(np.int64)
    text = np.repeat(np.arange(len(sizes)), np.diff(edges))[: len(anchors)]
    inside = np.flatnonzero(np.arange(len(anchors)) + WINDOW <= edges[text + 1])
    anchors = anchors[inside]
    new = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1])) if len(inside) else np.empty(0, np.int64)
    first, windows = inside[new], np.diff(np.append(new, len(inside)))
    run = words.of(first, first + windows + WINDOW - 1)
    return grams[anchors[new]].view(np.int64), run.view(np.int64), text[first], first - edges[text[first]], windows


def _runs(texts: DataFrame) -> DataFrame:
    """anchor, run, id, version, start, windows and cut of each run. A run whose like was met earlier in the same task is cut at once."""
    frequent = texts.sparkSession.sparkContext.broadcast(frequent_grams(texts))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = set(frequent.value.view(np.int64).tolist())
        met: dict[int, tuple[int, int, int]] = {}  # runs of frequent anchors: they are few, and may be in any document
        for rows, data, sizes in packed(batches):
            anchor, run, text, start, windows = anchored_windows(data, sizes, frequent.value)
            ids, versions = rows.column("id").to_numpy()[text], rows.column("version").to_numpy()[text]
            order = np.lexsort((start, versions, ids, run))
            leader = np.maximum.accumulate(np.where(np.append(True, run[order][1:] != run[order][:-1])[: len(order)], np.arange(len(order)), 0))
            lead = order[leader]
            cut = np.zeros(len(order), bool)
            # Rows that are the same document aren't each other's repeats.
            cut[order] = (ids[order] != ids[lead]) | (versions[order] != versions[lead]) | (start[order] != start[lead])
            for k in np.flatnonzero(~cut & np.isin(anchor, frequent.value.view(np.int64))).tolist() if common else ():
                place = int(ids[k]), int(versions[k]), int(start[k])
                if met.setdefault(int(run[k]), place) < place:
                    cut[k] = True
                else:
                    met[int(run[k])] = place
            anchor = np.where(cut, run ^ mixed((versions * 31 + start).view(np.uint64)).view(np.int64), anchor)  # no need to meet others
            columns = (anchor, run, ids, versions, start.astype(np.int32), windows.astype(np.int32), cut)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["anchor", "run", "id", "version", "start", "windows", "cut"])

    return texts.mapInArrow(find, "anchor long, run long, id long, version long, start int, windows int, cut boolean")


def _shared(runs: DataFrame) -> DataFrame:
    """The runs that are cut, and the first of each of several different runs of an anchor."""
    place = F.struct("id", "version", "start")
    in_order = Window.partitionBy("anchor").orderBy("run", "id", "version", "start")
    first = F.first(place).over(Window.partitionBy("anchor", "run").orderBy("id", "version", "start"))
    return (
        runs.withColumn("first", first)
        .withColumn("new", F.coalesce(F.lag("run").over(in_order) != F.col("run"), F.lit(True)))
        .withColumn("kinds", F.count_if("new").over(Window.partitionBy("anchor")))
        .withColumn("cut", F.col("cut") | (F.col("first") != place))
        .where("cut or (kinds > 1 and new)")
        .select("id", "version", "start", "windows", "cut", "anchor")
    )


def _matched(texts: DataFrame, reference: DataFrame) -> DataFrame:
    """id, version, start and windows of what the automata find earlier, among different runs of the same anchor."""
    asked = reference.groupBy("id", "version").agg(F.sort_array(F.collect_list(F.struct("start", "windows", "anchor"))).alias("runs"))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, doc, version, runs in zip(batch.column("text"), *(batch.column(x).to_pylist() for x in ("id", "version", "runs")), strict=True):
                words = text.as_buffer().to_pybytes().split()
                rows += ((run["anchor"], doc, version, run["start"], b" ".join(words[run["start"] : run["start"] + run["windows"] + WINDOW - 1])) for run in runs)
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            types = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, types, strict=True)], ["anchor", "id", "version", "start", "words"])

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
        spans: list[tuple[int, int, int, int]] = []
        for _, group in groupby(rows, key=lambda row: row[0]):
            runs = {row[1:4]: row[4].split() for row in group}  # rows that are the same document count once
            for (doc, version, start), found in zip(runs, earlier_windows(list(runs.values())), strict=True):
                spans += ((doc, version, start + first, end - first) for first, end in merged(sorted(found), [k + 1 for k in sorted(found)]))
            if len(spans) > 100_000:
                yield batch_of(spans)
                spans = []
        yield batch_of(spans)

    def batch_of(spans: list[tuple[int, int, int, int]]) -> pa.RecordBatch:
        columns = zip(*spans, strict=True) if spans else [[]] * 4
        types = (pa.int64(), pa.int64(), pa.int32(), pa.int32())
        return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, types, strict=True)], ["id", "version", "start", "windows"])

    runs = texts.join(asked, ["id", "version"]).mapInArrow(collect, "anchor long, id long, version long, start int, words binary")
    return runs.repartition("anchor").sortWithinPartitions("anchor", "id", "version", "start").mapInArrow(match, "id long, version long, start int, windows int")


def repeated_passages(documents: DataFrame) -> DataFrame:
    """The documents' own columns as ``document``, with ``text`` and ``cuts``, the sorted spans (start, end) of words to cut.

    Spans may touch or overlap. ``cuts`` is null where nothing repeats.
    """
    with_python(documents.sparkSession)
    text = F.coalesce("text", F.lit(""))
    keys = [F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("id"), F.xxhash64(text).alias("version")]
    texts = documents.select(*keys, text.alias("text"))
    found = stored(_shared(_runs(texts)), "passage-runs")
    cuts = found.where("cut").select("id", "version", "start", "windows").unionByName(_matched(texts, found.where("not cut")))
    span = F.struct("start", (F.col("start") + F.col("windows") + (WINDOW - 1)).alias("end"))
    spans = cuts.groupBy("id", "version").agg(F.sort_array(F.collect_list(span)).alias("cuts"))
    whole = documents.select(*keys, text.alias("text"), F.struct(*[c for c in documents.columns if c != "text"]).alias("document"))
    return whole.join(spans, ["id", "version"], "left").select("document", "text", "cuts")


def _kept_words(text: bytes, cuts: list[dict] | None) -> tuple[list[bytes], int]:
    """The words that stay of a text, and how many it has."""
    words = text.split()
    if not cuts:
        return words, len(words)
    spans = merged([x["start"] for x in cuts], [x["end"] for x in cuts])
    edges = [0, *(x for span in spans for x in span), len(words)]
    return [word for a, b in zip(edges[::2], edges[1::2], strict=True) for word in words[a:b]], len(words)


def passage_digests(documents: DataFrame) -> DataFrame:
    """doc_id, n_words, n_removed and kept_sha256, the checksum of the words that stay with a blank between, of each document."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, cuts in zip(batch.column("text"), batch.column("cuts").to_pylist(), strict=True):
                kept, n_words = _kept_words(text.as_buffer().to_pybytes(), cuts)
                rows.append((n_words, n_words - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest()))
            counts = [pa.array([row[k] for row in rows], pa.int64()) for k in range(2)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *counts, pa.array([row[2] for row in rows], pa.string())], ["doc_id", "n_words", "n_removed", "kept_sha256"])

    found = repeated_passages(documents.select("doc_id", "text")).select(F.col("document.doc_id").cast("long").alias("doc_id"), "text", "cuts")
    return found.mapInArrow(digest, "doc_id long, n_words long, n_removed long, kept_sha256 string")


def without_passages(documents: DataFrame) -> DataFrame:
    """The documents without their repeated passages. A text that loses words has one blank between those that stay; others are unchanged."""

    @F.pandas_udf("string")
    def keep(text, cuts):
        import pandas as pd

        return pd.Series([b" ".join(_kept_words(x.encode(), list(c))[0]).decode() for x, c in zip(text, cuts, strict=True)])

    cut = repeated_passages(documents).withColumn("text", F.when(F.col("cuts").isNull(), F.col("text")).otherwise(keep("text", F.coalesce("cuts", F.array().cast("array<struct<start:int,end:int>>")))))
    return cut.select(*("text" if c == "text" else F.col("document")[c].alias(c) for c in documents.columns))
