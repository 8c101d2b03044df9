"""Encoding of texts into the pieces of a SentencePiece vocabulary, and back.

An Aho-Corasick automaton over the pieces reads a text once. At each position its output links name
every piece that ends there, and each relaxes the best score of that position (Viterbi), so the
encoding is the segmentation with the highest sum of piece scores.

Blanks are the letter ``▁`` in the vocabulary and stand only at the start of pieces, and no longer
piece holds a newline. So a text falls into chunks that can be encoded one by one, and a chunk that
returns isn't encoded again.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.text import with_python

BLANK = "▁"
CHUNK = re.compile(r"\n| *[^ \n]+| +")
#: Chunks that a Python worker remembers.
REMEMBERED = 300_000
ID = np.dtype("<i4")


class PieceCodec:
    """Encodes and decodes texts with the vocabulary of a SentencePiece model that has byte pieces."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.automaton = ahocorasick.Automaton()
        self.of_id: list[bytes] = []
        self.bytes = [b""] * 256
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                value = int(piece[3:5], 16)
                self.bytes[value] = np.array([i], ID).tobytes()
                self.of_id.append(bytes([value]))
            elif model.is_control(i) or model.is_unknown(i):
                self.of_id.append(b"")
            else:
                # The file ranks its pieces; by Zipf's law a piece's frequency falls with its rank.
                self.automaton.add_word(piece, (len(piece), -math.log(2 - model.get_score(i)), i))
                self.of_id.append(piece.replace(BLANK, " ").encode())
        self.automaton.make_automaton()
        self.known: dict[str, bytes] = {}

    def best_path(self, text: str) -> list[int | str]:
        """The pieces' ids of the best segmentation; a character that no piece covers stands for itself."""
        best, back = [0.0] + [-math.inf] * len(text), [(0, -1)] * (len(text) + 1)
        at = 0  # positions up to here are final
        for last, (length, score, i) in self.automaton.iter(text):
            end = last + 1
            while at < last:
                at += 1
                if best[at] == -math.inf:
                    best[at], back[at] = best[at - 1], (at - 1, -1)
            if (found := best[end - length] + score) > best[end]:
                best[end], back[end] = found, (end - length, i)
        while at < len(text):
            at += 1
            if best[at] == -math.inf:
                best[at], back[at] = best[at - 1], (at - 1, -1)
        path: list[int | str] = []
        while at:
            start, i = back[at]
            path.append(text[start:at] if i < 0 else i)
            at = start
        return path[::-1]

    def _encode_chunk(self, chunk: str) -> bytes:
        ids = b""
        for k, part in enumerate(chunk.split(BLANK)):  # a ▁ of the text itself is spelled in bytes
            ids += b"".join(self.bytes[x] for x in BLANK.encode()) if k else b""
            for x in self.best_path(part.replace(" ", BLANK)):
                ids += np.array([x], ID).tobytes() if isinstance(x, int) else b"".join(self.bytes[b] for b in x.encode())
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Piece ids of the text, which gets a blank in front; none for an empty text."""
        chunks = CHUNK.findall(f" {text}" if text else "")
        known = self.known
        if new := set(chunks).difference(known):
            if len(known) > REMEMBERED:
                known.clear()
                new = set(chunks)
            for chunk in new:
                known[chunk] = self._encode_chunk(chunk)
        return np.frombuffer(b"".join(map(known.__getitem__, chunks)), ID)

    def decode(self, ids: np.ndarray) -> str:
        """The text that has these ids."""
        return b"".join(map(self.of_id.__getitem__, ids.tolist()))[1:].decode()


@lru_cache(maxsize=1)
def codec(model_file: str) -> PieceCodec:
    """The codec of a model file, built once in each Python process."""
    return PieceCodec(model_file)


def encode_documents(documents: DataFrame, model_file: str) -> DataFrame:
    """doc_id, n_pieces, pieces (array of ids) and intact for each document.

    ``intact`` says that the decoded pieces are the text again. A null text counts as an empty one,
    which has no pieces. ``model_file`` must exist on every executor.
    """
    with_python(documents.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(model_file)
        for batch in batches:
            ids, intact = [], []
            for text in batch.column("text"):
                text = text.as_py()
                ids.append(coder.encode(text))
                intact.append(coder.decode(ids[-1]) == text)
            counts = np.array([len(x) for x in ids], np.int64)
            offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
            pieces = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.empty(0, ID), *ids])))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts), pieces, pa.array(intact, pa.bool_())], ["doc_id", "n_pieces", "pieces", "intact"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(encode, f"doc_id {id_type}, n_pieces long, pieces array<int>, intact boolean")


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """doc_id and text of documents from their pieces."""
    with_python(encoded.sparkSession)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(model_file)
        for batch in batches:
            texts = [coder.decode(x.values.to_numpy()) for x in batch.column("pieces")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    id_type = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "pieces").mapInArrow(decode, f"doc_id {id_type}, text string")
