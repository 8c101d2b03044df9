"""Alignment of two tokenizers over a corpus: which of their tokens cover the same bytes, and how often.

A is a byte-level BPE that encodes a blank and the text, B a SentencePiece model that puts the blank before the
text itself, so both cover the same bytes. Tokens of A and B link where their bytes overlap.

The links are counted with inverted bitmaps. Documents are dealt into chunks of CHUNK_BYTES of text. In each
chunk, every linked pair of ids has a compressed bitmap of the documents that hold it, in multiplicity planes:
plane k has the documents whose number of such links has bit k set. The planes OR-merged and popcounted give the
chunk's document count, and these counts add up over the chunks. The counts then go back to the chunks, whose
postings hand each document the scores of its links. No row is made for a pair and a document.

Neither tokenizer joins letters across a single blank between other characters, so a chunk's texts are cut there
and each distinct piece is encoded once.

A document has no tokens, and zeros, if its text is null or empty or if a tokenizer's bytes differ from it, as
where the text holds U+2581, which B takes for a blank. Repeated rows count one by one. A very long text is a
chunk of its own, in one task. An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.text import stored, with_python

CHUNK_BYTES, CHUNK_DOCUMENTS = 8 << 20, 1 << 16
#: How byte-level BPE parts a text before it merges.
BYTE_LEVEL_PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONE_BLANK = re.compile(r"(?<=\S) (?=\S)")
BLANK = "▁"
#: Bits of a token id in a pair's number.
ID_BITS = 24

PLANE = "struct<pairs: binary, counts: binary, listed: binary, bitsets: binary>"
CHUNK_SCHEMA = (
    "chunk long, doc_id array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, "
    f"groups_sha256 array<string>, pair array<long>, documents array<long>, planes array<{PLANE}>"
)


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: itself if it prints in Latin-1, else one from U+0100 on."""
    printing = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in printing]
    return {chr(byte): byte for byte in printing} | {chr(256 + k): byte for k, byte in enumerate(hidden)}


class Aligner:
    """Encodes texts with both tokenizers and finds the groups and links of their tokens."""

    def __init__(self, byte_level_file: str, sentencepiece_file: str):
        with open(byte_level_file, encoding="utf-8") as source:
            model = json.load(source)
        letters, added = byte_letters(), {token["id"] for token in model["added_tokens"]}
        ranks = {bytes(letters[x] for x in token): i for token, i in model["model"]["vocab"].items() if i not in added}
        self.a = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_PARTS, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=sentencepiece_file)
        self.bytes_a = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes_a[i] = token
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(x[3:5], 16)]) if self.b.is_byte(i) else x.replace(BLANK, " ").encode() for i, x in enumerate(pieces)]
        self.parts = any(BLANK in x.lstrip(BLANK) for x in pieces)  # then a piece may reach over a blank
        self.sizes_a, self.sizes_b = (np.array([len(x) for x in tokens]) for tokens in (self.bytes_a, self.bytes_b))
        numbers = [str(i).encode() for i in range(max(len(self.bytes_a), len(self.bytes_b)))]
        self.digits = np.array([len(x) for x in numbers])
        self.numbers = np.zeros((len(numbers), self.digits.max() + 1), np.uint8)
        for i, number in enumerate(numbers):
            self.numbers[i, : len(number)] = list(number)

    def pieces(self, text: str) -> list[str]:
        """Parts of a text, each of which follows a blank and is encoded alike on its own."""
        return [text] if self.parts else LONE_BLANK.split(text)

    def align(self, pieces: list[str]) -> Pieces:
        """Tokens, groups and links of each piece."""
        ids_a = [self.a.encode_ordinary(f" {piece}") for piece in pieces]
        ids_b = self.b.encode(pieces, num_threads=1)
        flat = lambda ids: np.fromiter(chain.from_iterable(ids), np.int64)
        joined = lambda tokens, ids: b"".join(map(tokens.__getitem__, ids))
        a, b, whole = flat(ids_a), flat(ids_b), " ".join(["", *pieces]).encode()
        good = np.ones(len(pieces), bool)
        if joined(self.bytes_a, a.tolist()) != whole or joined(self.bytes_b, b.tolist()) != whole:
            good = np.array([joined(self.bytes_a, x) == joined(self.bytes_b, y) == f" {piece}".encode() for piece, x, y in zip(pieces, ids_a, ids_b, strict=True)])
            ids_a, ids_b = ([x if ok else [] for x, ok in zip(ids, good, strict=True)] for ids in (ids_a, ids_b))
            a, b = flat(ids_a), flat(ids_b)
        n_a, n_b = (np.fromiter(map(len, ids), np.int64, len(ids)) for ids in (ids_a, ids_b))

        ends_a, ends_b = np.cumsum(self.sizes_a[a]), np.cumsum(self.sizes_b[b])
        both = np.sort(np.concatenate([ends_a, ends_b]), kind="stable")
        again = np.append(False, both[1:] == both[:-1])[: len(both)]
        groups, cuts = both[again], both[~again]  # between two cuts lie the bytes of one link
        links = (a[np.searchsorted(ends_a, cuts)] << ID_BITS) | b[np.searchsorted(ends_b, cuts)]
        piece_ends = np.append(0, ends_a)[np.cumsum(n_a)]
        link_edges, group_edges = (np.append(0, np.searchsorted(x, piece_ends, "right")) for x in (cuts, groups))

        # The groups as text: the ids of A, then those of B, each with the sign that follows it.
        group_a, group_b = np.searchsorted(groups, ends_a), np.searchsorted(groups, ends_b)
        before_b = np.append(0, np.searchsorted(ends_b, groups, "right"))[group_a]
        before_a = np.searchsorted(ends_a, groups, "right")[group_b]
        ids, signs = np.empty(len(a) + len(b), np.int64), np.full(len(a) + len(b), ord(","), np.uint8)
        at_a, at_b = np.arange(len(a)) + before_b, np.arange(len(b)) + before_a
        ids[at_a], ids[at_b] = a, b
        signs[at_a[groups[group_a] == ends_a]], signs[at_b[groups[group_b] == ends_b]] = ord("|"), ord(";")
        written = self.numbers[ids]
        written[np.arange(len(ids)), self.digits[ids]] = signs
        text = written[np.arange(written.shape[1]) <= self.digits[ids, None]].tobytes()
        edges = np.append(0, np.cumsum(self.digits[ids] + 1))[np.append(0, np.cumsum(n_a + n_b))].tolist()
        texts = [text[start:end] for start, end in zip(edges[:-1], edges[1:], strict=True)]
        return Pieces(good, n_a, n_b, np.diff(group_edges), links, link_edges, texts)


class Pieces:
    """What is known of distinct pieces: whether both tokenizers keep its bytes, its tokens, groups, links and the groups as text."""

    def __init__(self, good: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, n_groups: np.ndarray, links: np.ndarray, link_edges: np.ndarray, texts: list[bytes]):
        self.good, self.n_a, self.n_b, self.n_groups, self.links, self.link_edges, self.texts = good, n_a, n_b, n_groups, links, link_edges, texts


@lru_cache(maxsize=1)
def aligner(byte_level_file: str, sentencepiece_file: str) -> Aligner:
    """The aligner of two vocabulary files, built once in each Python process."""
    return Aligner(byte_level_file, sentencepiece_file)


def bitmap_planes(pair: np.ndarray, document: np.ndarray, links: np.ndarray, n_documents: int) -> Iterator[dict[str, bytes]]:
    """The multiplicity planes of a chunk, from the links of each pair and document in order.

    A pair's bitmap lists 16-bit positions, or is a bit set where that is shorter.
    """
    while len(links):
        here = links & 1 == 1
        pairs, first, counts = np.unique(pair[here], return_index=True, return_counts=True)
        dense = counts * 16 > n_documents
        in_set = np.repeat(dense, counts)
        sets = np.zeros((int(dense.sum()), n_documents), bool)
        sets[np.repeat(np.arange(len(sets)), counts[dense]), document[here][in_set]] = True
        yield {
            "pairs": pairs.astype(np.int32).tobytes(),
            "counts": counts.astype(np.int32).tobytes(),
            "listed": document[here][~in_set].astype(np.uint16).tobytes(),
            "bitsets": np.packbits(sets, 1).tobytes(),
        }
        more = links > 1
        pair, document, links = pair[more], document[more], links[more] >> 1


def posted(planes: list[dict[str, bytes]], weights: np.ndarray, n_documents: int) -> np.ndarray:
    """For each document of a chunk, the sum of its links' weights, given the weight of each pair."""
    total = np.zeros(n_documents)
    for bit, plane in enumerate(planes):
        pairs, counts = np.frombuffer(plane["pairs"], np.int32), np.frombuffer(plane["counts"], np.int32)
        dense = counts * 16 > n_documents
        listed = np.repeat(weights[pairs[~dense]], counts[~dense])
        total += (1 << bit) * np.bincount(np.frombuffer(plane["listed"], np.uint16), listed, n_documents)
        sets = np.frombuffer(plane["bitsets"], np.uint8).reshape(int(dense.sum()), -(-n_documents // 8) if dense.any() else 0)
        for at in range(0, len(sets), 1_024):
            total += (1 << bit) * (weights[pairs[dense][at : at + 1_024]] @ np.unpackbits(sets[at : at + 1_024], 1, count=n_documents))
    return total


def _chunk(doc_ids: list[int | None], texts: list[str], align: Aligner) -> dict:
    """The row of a chunk of documents."""
    known: defaultdict[str, int] = defaultdict()
    known.default_factory = known.__len__
    codes = [np.fromiter(map(known.__getitem__, align.pieces(text)), np.int64) if text else np.empty(0, np.int64) for text in texts]
    pieces = align.align(list(known))
    codes = [code if pieces.good[code].all() else code[:0] for code in codes]
    document = np.repeat(np.arange(len(codes)), [len(x) for x in codes])
    code = np.concatenate(codes)
    total = lambda each: np.bincount(document, each[code], len(codes)).astype(np.int64)
    n_each = np.diff(pieces.link_edges)
    n_links = n_each[code]
    at = np.arange(n_links.sum()) + np.repeat(pieces.link_edges[code] - np.cumsum(n_links) + n_links, n_links)
    keys = (pieces.links[at].astype(np.uint64) << np.uint64(16)) | np.repeat(document, n_links).astype(np.uint64)
    del at
    keys.sort()
    new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    links, keys = np.diff(np.append(new, len(keys))), keys[new]
    pair, place, documents = np.unique(keys >> np.uint64(16), return_inverse=True, return_counts=True)
    return {
        "chunk": uuid.uuid4().int >> 65,
        "doc_id": doc_ids,
        "n_a": total(pieces.n_a),
        "n_b": total(pieces.n_b),
        "n_groups": total(pieces.n_groups),
        "n_links": total(n_each),
        "groups_sha256": [hashlib.sha256(b"".join(map(pieces.texts.__getitem__, x.tolist()))[:-1]).hexdigest() if len(x) else "" for x in codes],
        "pair": pair.astype(np.int64),
        "documents": documents,
        "planes": list(bitmap_planes(place, (keys & np.uint64(0xFFFF)).astype(np.int64), links, len(codes))),
    }


def pair_bitmaps(documents: DataFrame, byte_level_file: str, sentencepiece_file: str) -> DataFrame:
    """One row for each chunk of documents: their ids, tokens and groups, and the bitmaps of the pairs that they link."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    with_python(documents.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(CHUNK_SCHEMA))

    def invert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = aligner(byte_level_file, sentencepiece_file)
        row = lambda: pa.RecordBatch.from_pylist([_chunk(doc_ids, texts, align)], schema)
        doc_ids, texts, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(*(batch.column(x) for x in ("doc_id", "text")), strict=True):
                doc_ids.append(doc_id.as_py())
                texts.append(text.as_py() or "")
                size += len(texts[-1])
                if size >= CHUNK_BYTES or len(texts) == CHUNK_DOCUMENTS:
                    yield row()
                    doc_ids, texts, size = [], [], 0
        if texts:
            yield row()

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(invert, CHUNK_SCHEMA)


def pair_counts(chunks: DataFrame) -> DataFrame:
    """pair, a, b, count and best: the documents that hold each pair of ids linked, and whether that is the most for its id of A."""
    each = chunks.select(F.explode(F.arrays_zip("pair", "documents")).alias("x")).select("x.pair", "x.documents")
    counts = stored(each.groupBy("pair").agg(F.sum("documents").alias("count")), "pairs").withColumn("a", F.shiftright("pair", ID_BITS))
    most = counts.groupBy("a").agg(F.max("count").alias("most"))  # as many rows as A has ids
    b = F.col("pair").bitwiseAND((1 << ID_BITS) - 1)
    return counts.join(F.broadcast(most), "a").select("pair", "a", b.alias("b"), "count", (F.col("count") == F.col("most")).alias("best"))


def align_documents(documents: DataFrame, byte_level_file: str, sentencepiece_file: str) -> DataFrame:
    """doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum and groups_sha256 of each document.

    n_best counts the links whose pair is the commonest of its id of A, count_sum adds up all links' counts, and
    groups_sha256 is the checksum of the groups written as ``a1,a2|b1;a3|b2,b3``.
    """
    chunks = stored(pair_bitmaps(documents, byte_level_file, sentencepiece_file), "alignment")
    counts = pair_counts(chunks).select("pair", "count", "best")
    asked = chunks.select(F.col("chunk").alias("of"), F.explode("pair").alias("pair")).join(counts, "pair")
    per_document = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]

    def post(chunk: pa.Table, found: pa.Table) -> pa.Table:
        found = found.sort_by("pair")
        count, best = found.column("count").to_numpy().astype(np.float64), found.column("best").to_numpy().astype(np.float64)
        planes, own = chunk.column("planes")[0].as_py(), {x: chunk.column(x).combine_chunks().flatten() for x in per_document}
        scores = {x: pa.array(posted(planes, weights, len(own["doc_id"])).astype(np.int64)) for x, weights in (("n_best", best), ("count_sum", count))}
        columns = own | scores
        return pa.table({x: columns[x] for x in ("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")})

    by_chunk = chunks.select("chunk", "planes", *per_document).groupBy("chunk").cogroup(asked.groupBy("of"))
    return by_chunk.applyInArrow(post, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")
