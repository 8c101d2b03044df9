"""Removal of byte strings that repeat anywhere in the corpus.

Every string of ``LENGTH`` bytes that also starts earlier is cut, wherever its copies lie. The suffixes
of the whole corpus are never sorted together. Three steps leave little to sort:

1. Each string of LENGTH bytes has an anchor, the GRAM-byte string in it with the smallest hash. Equal
   strings have equal anchors. Neighbouring strings mostly share one, so a text falls into short runs
   of strings, and only the runs' hashes are shuffled.
2. Of runs with equal bytes all but the first are cut. An anchor found in one run only has no repeats.
3. What is left are runs that share an anchor but differ, at the edges of repeated passages. Their bytes
   are collected by anchor and their suffixes bucketed by bucket-pointer refinement: buckets of short
   strings are refined by sorting on the bucket identifiers of later offsets, and each refinement
   uses the identifiers of the one before, so the strings' length doubles.

Rows with equal doc_id and text are one document. Documents without an id come last. A null text is an
empty one. Texts under LENGTH bytes keep all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.llm.hashing import RUN_BYTES, Hashed, mixed, packed, smallest_ahead
from lakeshore.llm.text import stored, with_python

LENGTH, GRAM = 100, 32
#: Strings of a run that anchor on one gram, at most.
REACH = LENGTH - GRAM + 1
#: Differing runs of one anchor that are compared together; more are dealt out string by string.
MOST_TOGETHER = 20_000
FIRST_BUCKETS = 8

LAST = (1 << 63) - 1


def anchored_runs(data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of strings with a common anchor in texts that lie end to end: anchor's hash, bytes' hash, text, first and last start."""
    none = np.empty(0, np.int64)
    if len(data) < LENGTH:
        return none, none, none, none, none
    hashed = Hashed(data)
    at = np.arange(len(data) - GRAM + 1)
    grams = hashed.of(at, at + GRAM)
    low = np.uint64((1 << len(data).bit_length()) - 1)
    anchors = (smallest_ahead((grams & ~low) | at.astype(np.uint64), REACH) & low).astype(np.int64)
    text = np.repeat(np.arange(len(sizes)), sizes)
    ends = np.cumsum(sizes)
    starts = np.arange(len(anchors))
    starts = starts[starts + LENGTH <= ends[text[: len(anchors)]]]
    if not len(starts):
        return none, none, none, none, none
    anchors = anchors[starts]
    new = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
    first, last = starts[new], starts[np.append(new[1:], len(starts)) - 1]
    return grams[anchors[new]].view(np.int64), hashed.of(first, last + LENGTH).view(np.int64), text[first], first, last


def _runs(documents: DataFrame) -> DataFrame:
    """anchor, run, id, version, start, strings and cut of each run. A run whose like lies earlier in the same bytes is cut at once."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, sizes in packed(batches):
            anchor, run, text, first, last = anchored_runs(data, sizes)
            ids, versions = rows.column("id").to_numpy()[text], rows.column("version").to_numpy()[text]
            start = first - (np.cumsum(sizes) - sizes)[text]
            order = np.lexsort((start, versions, ids, run))
            same = run[order][1:] == run[order][:-1]
            # Rows that are the same document aren't each other's repeats.
            leader = np.maximum.accumulate(np.where(np.append(True, ~same), np.arange(len(order)), 0))
            lead = order[leader]
            moved = (ids[order] != ids[lead]) | (versions[order] != versions[lead]) | (start[order] != start[lead])
            cut = np.zeros(len(order), bool)
            cut[order] = moved
            anchor = np.where(cut, run ^ mixed((ids * 31 + start).view(np.uint64)).view(np.int64), anchor)  # no need to meet others
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (anchor, run, ids, versions, start.astype(np.int32), (last - first + 1).astype(np.int32), cut)],
                ["anchor", "run", "id", "version", "start", "strings", "cut"],
            )

    return documents.mapInArrow(find, "anchor long, run long, id long, version long, start int, strings int, cut boolean")


def _sorted_out(runs: DataFrame) -> DataFrame:
    """The runs that are cut or must be compared: id, version, start, strings, cut, anchor and apart (compare string by string)."""
    place = F.struct("id", "version", "start")
    by_anchor = Window.partitionBy("anchor")
    by_run = Window.partitionBy("anchor", "run").orderBy("id", "version", "start")
    other = F.lag("run").over(by_anchor.orderBy("run", "id", "version", "start"))
    return (
        runs.withColumn("first", F.first(place).over(by_run))
        .withColumn("new", F.coalesce(other != F.col("run"), F.lit(True)).cast("int"))
        .withColumn("kinds", F.sum("new").over(by_anchor))
        .withColumn("cut", F.col("cut") | (F.col("first") != place))
        .where("cut or (kinds > 1 and new = 1)")
        .select("id", "version", "start", "strings", "cut", "anchor", (F.col("kinds") > MOST_TOGETHER).alias("apart"))
    )


def equal_strings(data: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """For each offset, a number that equal strings of ``length`` bytes share, or -1 if no other string is equal.

    Bucket-pointer refinement: a string of twice the length is known by the buckets of its halves. A
    string alone in its bucket is done, and so are those that hold it.
    """
    words = data.astype(np.uint64)
    size = 1
    while size < FIRST_BUCKETS:
        words = (words[:-size] << np.uint64(8 * size)) | words[size:]
        size *= 2
    active = np.arange(len(words))
    buckets = np.full(len(data), -1)
    while True:
        _, bucket, members = np.unique(words, return_inverse=True, return_counts=True)
        shared = members[bucket] > 1
        active = active[shared]
        buckets[:] = -1
        buckets[active] = bucket[shared]
        if size == length or not len(active):
            return buckets
        step = min(size, length - size)
        active = active[active + step < len(data)]
        active = active[buckets[active + step] >= 0]
        words = (buckets[active].astype(np.uint64) << np.uint64(32)) | buckets[active + step].astype(np.uint64)
        size += step


def _compared(texts: DataFrame, left: DataFrame) -> DataFrame:
    """id, version, start and strings of the strings that lie earlier, among runs that share an anchor but differ."""
    asked = left.groupBy("id", "version").agg(F.sort_array(F.collect_list(F.struct("start", "strings", "anchor", "apart"))).alias("runs"))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, doc, version, runs in zip(batch.column("text"), *(batch.column(x).to_pylist() for x in ("id", "version", "runs")), strict=True):
                text = text.as_buffer().to_pybytes()
                for run in runs:
                    start, strings = run["start"], run["strings"]
                    if run["apart"]:
                        for at in range(start, start + strings):
                            string = text[at : at + LENGTH]
                            rows.append((int.from_bytes(hashlib.blake2b(string, digest_size=8).digest(), "little", signed=True), doc, version, at, string))
                    else:
                        rows.append((run["anchor"], doc, version, start, text[start : start + strings - 1 + LENGTH]))
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            types = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, types, strict=True)], ["anchor", "id", "version", "start", "bytes"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_anchors(batches):
            table = table.sort_by([("id", "ascending"), ("version", "ascending"), ("start", "ascending")])
            sizes = np.array([len(x.as_buffer()) for x in table.column("bytes")], np.int64)
            data = np.frombuffer(b"".join(x.as_buffer() for x in table.column("bytes")), np.uint8)
            row = np.repeat(np.arange(len(sizes)), sizes)
            offset = np.arange(len(data)) - (np.cumsum(sizes) - sizes)[row]
            equal = equal_strings(data)
            at = np.flatnonzero((equal >= 0) & (offset + LENGTH <= sizes[row]))
            row, offset = row[at], offset[at]
            ids, versions = (table.column(x).to_numpy() for x in ("id", "version"))
            start = table.column("start").to_numpy()[row] + offset
            # The bytes lie in the order of the corpus, so a bucket's first string is its earliest.
            _, earliest, bucket = np.unique(equal[at], return_index=True, return_inverse=True)
            lead = earliest[bucket]
            cut = (ids[row] != ids[row[lead]]) | (versions[row] != versions[row[lead]]) | (start != start[lead])
            row, start = row[cut], start[cut]
            new = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (start[1:] != start[:-1] + 1))) if len(row) else np.empty(0, int)
            strings = np.diff(np.append(new, len(row)))
            yield pa.RecordBatch.from_arrays([pa.array(ids[row[new]]), pa.array(versions[row[new]]), pa.array(start[new].astype(np.int32)), pa.array(strings.astype(np.int32))], ["id", "version", "start", "strings"])

    runs = texts.join(asked, ["id", "version"]).mapInArrow(collect, "anchor long, id long, version long, start int, bytes binary")
    return runs.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, "id long, version long, start int, strings int")


def _whole_anchors(batches: Iterator[pa.RecordBatch], size: int = 4 * RUN_BYTES) -> Iterator[pa.Table]:
    """Tables of about so many bytes from rows sorted by anchor, none of which parts an anchor's rows."""
    held, total = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, 4096):
            part = batch.slice(start, 4096)
            anchors = part.column("anchor").to_numpy()
            if held and total > size:
                cut = int(np.searchsorted(anchors, anchors[0], "right")) if anchors[0] == held[-1].column("anchor")[-1].as_py() else 0
                if cut < part.num_rows:
                    yield pa.Table.from_batches([*held, part.slice(0, cut)])
                    held, total, part = [], 0, part.slice(cut)
            held.append(part)
            total += part.column("bytes").nbytes
    if held:
        yield pa.Table.from_batches(held)


def merged(starts: list[int], ends: list[int]) -> list[tuple[int, int]]:
    """Maximal spans that the given ones, sorted by start, cover together."""
    spans: list[tuple[int, int]] = []
    for start, end in zip(starts, ends, strict=True):
        if spans and start <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(end, spans[-1][1])
        else:
            spans.append((start, end))
    return spans


def repeated_spans(documents: DataFrame) -> DataFrame:
    """The documents' own columns as ``document``, with ``text`` and ``cuts``, the sorted spans (start, end) of bytes to cut.

    Spans may touch or overlap. ``cuts`` is null where nothing repeats.
    """
    with_python(documents.sparkSession)
    text = F.coalesce("text", F.lit(""))
    keys = [F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("id"), F.xxhash64(text).alias("version")]
    texts = documents.select(*keys, text.alias("text"))
    found = stored(_sorted_out(_runs(texts)), "runs")
    later = _compared(texts, found.where("not cut"))
    cuts = found.where("cut").select("id", "version", "start", "strings").unionByName(later)
    span = F.struct("start", (F.col("start") + F.col("strings") + (LENGTH - 1)).alias("end"))
    spans = cuts.groupBy("id", "version").agg(F.sort_array(F.collect_list(span)).alias("cuts"))
    whole = documents.select(*keys, text.alias("text"), F.struct(*[c for c in documents.columns if c != "text"]).alias("document"))
    return whole.join(spans, ["id", "version"], "left").select("document", "text", "cuts")


def _kept_bytes(text: bytes, cuts: list[dict] | None) -> tuple[bytes, int, int]:
    """What is left of a text, the number of bytes cut, and of spans cut."""
    if not cuts:
        return text, 0, 0
    spans = merged([x["start"] for x in cuts], [x["end"] for x in cuts])
    edges = [0, *(x for span in spans for x in span), len(text)]
    kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
    return kept, len(text) - len(kept), len(spans)


def repeat_digests(documents: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept_sha256 of each document."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, cuts in zip(batch.column("text"), batch.column("cuts").to_pylist(), strict=True):
                text = text.as_buffer().to_pybytes()
                kept, removed, spans = _kept_bytes(text, cuts)
                rows.append((len(text), removed, spans, hashlib.sha256(kept).hexdigest()))
            counts = [pa.array([row[k] for row in rows], pa.int64()) for k in range(3)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *counts, pa.array([row[3] for row in rows], pa.string())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    spans = repeated_spans(documents.select("doc_id", "text")).select(F.col("document.doc_id").cast("long").alias("doc_id"), "text", "cuts")
    return spans.mapInArrow(digest, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def without_repeats(documents: DataFrame) -> DataFrame:
    """The documents with their repeated strings cut from ``text``; a letter that a cut would split goes whole."""

    @F.pandas_udf("string")
    def keep(text, cuts):
        import pandas as pd

        return pd.Series([_kept_bytes(x.encode(), None if c is None else list(c))[0].decode(errors="ignore") for x, c in zip(text, cuts, strict=True)])

    cut = repeated_spans(documents).withColumn("text", F.when(F.col("cuts").isNull(), F.col("text")).otherwise(keep("text", "cuts")))
    return cut.select(*("text" if c == "text" else F.col("document")[c].alias(c) for c in documents.columns))
