"""Token ids in binary files from which single documents can be read.

Each file holds documents in the order of their ids. Every document's id array is compressed on its
own with zstandard, with one dictionary for the whole corpus that was trained on serialized id
arrays, so short documents compress well and can be read without their neighbours. Layout:

    header   8 bytes MAGIC, 8 bytes hash of the dictionary, 1 byte width of an id
    frames   one zstandard frame for each document
    index    offset, token count and document id of each document, three int64 arrays
    footer   int64 number of documents, int64 offset of the index

The dictionary lies beside the files as ``dictionary``.
"""

from __future__ import annotations

import hashlib
import os
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakeshore.llm.text import stored, with_python
from lakeshore.sources.fs import split_root

MAGIC = b"TOKIDS01"
HEADER = len(MAGIC) + 9
#: Documents whose arrays train the dictionary, bytes taken of each, and the dictionary's size.
SAMPLE_DOCS, SAMPLE_BYTES, DICTIONARY_BYTES = 2_000, 8_192, 64 << 10
#: Words that a Python worker remembers.
REMEMBERED = 1_000_000
#: Punctuation that is cut off the end of a word; a quotation mark may belong to the letters after it.
STOPS = b"""!"#$%&()*+,-./:;=?@[]^_`{|}~"""
#: Texts' bytes in one file, about.
FILE_BYTES = 64 << 20


class WordEncoder:
    """Token ids of texts, for tokenizers that lower all letters and never join letters with what follows them.

    So a text's words can be tokenized one by one, without capitals and the punctuation at their end, and
    those that return aren't tokenized again.
    """

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.type = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.known: dict[bytes, bytes] = {}
        # A special token that texts hardly hold parts new words, so that one call takes them all.
        self.fence = next(iter(sorted((i, t.content) for i, t in self.tokenizer.get_added_tokens_decoder().items())), None)

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.type)

    def _tokenize(self, words: list[bytes]) -> None:
        fence = self.fence and self.fence[1].encode()
        alone = [w for w in words if not fence or fence in w]
        joined = [w for w in words if fence and fence not in w]
        for k in range(0, len(joined), 1_000):
            some = joined[k : k + 1_000]
            ids = self._ids(fence.join(some).decode())
            ends = np.append(np.flatnonzero(ids == self.fence[0]), len(ids))
            start = 0
            for word, end in zip(some, ends.tolist(), strict=True):
                self.known[word] = ids[start:end].tobytes()
                start = end + 1
        for word in alone:
            self.known[word] = self._ids(word.decode()).tobytes()

    def _learn(self, words: set[bytes]) -> None:
        parts = {}
        for word in words:
            stem = word.rstrip(STOPS)
            if b"<" not in word and stem[-1:].isalpha():  # of bytes: an ASCII letter
                parts[word] = stem.lower(), word[len(stem) :]
        needed = {part for pair in parts.values() for part in pair if part} | (words - parts.keys())
        self._tokenize([part for part in needed if part not in self.known])
        for word, (stem, stops) in parts.items():
            self.known[word] = self.known[stem] + self.known[stops] if stops else self.known[stem]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The serialized ids of each text."""
        split = [text.encode().split() for text in texts]
        new = set().union(*split).difference(self.known)
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = set().union(*split)
        self._learn(new)
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


@lru_cache(maxsize=1)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """The encoder of a tokenizer file, built once in each Python process."""
    return WordEncoder(tokenizer_file)


def _few(texts: list[str], most: int = 4 << 20) -> Iterator[list[str]]:
    """The texts in runs of about so many characters."""
    run, size = [], 0
    for text in texts:
        run.append(text)
        size += len(text)
        if size > most:
            yield run
            run, size = [], 0
    yield run


def _serialized(documents: DataFrame, tokenizer_file: str, end_id: int, dictionary: bytes | None) -> DataFrame:
    """doc_id, n_tokens and frame; without a dictionary the frame is the serialized array itself."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file)
        end = np.array([end_id], encoder.type).tobytes()
        shrink = (lambda x: x) if dictionary is None else _compressor(dictionary).compress
        for batch in batches:
            texts, at = batch.column("text").to_pylist(), 0
            for run in _few(texts):
                arrays = [ids + end for ids in encoder.encode(run)]
                counts = pa.array([len(x) // encoder.type.itemsize for x in arrays], pa.int64())
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(at, len(run)), counts, pa.array(map(shrink, arrays), pa.binary())], ["doc_id", "n_tokens", "frame"])
                at += len(run)

    return documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(encode, "doc_id long, n_tokens long, frame binary")


def _as_dictionary(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary) if dictionary else None


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=3, dict_data=_as_dictionary(dictionary), write_dict_id=False)


def train_dictionary(documents: DataFrame, tokenizer_file: str, end_id: int, sample_docs: int = SAMPLE_DOCS, sample_bytes: int = SAMPLE_BYTES) -> bytes:
    """A zstandard dictionary from the id arrays of about ``sample_docs`` documents, chosen by hash.

    Of each, ``sample_bytes`` are taken from a place in it that is chosen by hash as well. A corpus too small to train one has the empty dictionary.
    """
    share = min(1.0, sample_docs / max(1, documents.count()))
    some = documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    width = "octet_length(frame) div n_tokens"
    start = f"pmod(xxhash64(doc_id, 'start'), greatest(n_tokens - {sample_bytes} div ({width}), 0) + 1) * ({width})"
    rows = _serialized(some, tokenizer_file, end_id, None).select(F.expr(f"substring(frame, cast({start} + 1 as int), {sample_bytes})")).collect()
    samples = [bytes(row[0]) for row in rows]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def _digest(dictionary: bytes) -> bytes:
    return hashlib.sha256(dictionary).digest()[:8]


def write_token_files(documents: DataFrame, folder: str, tokenizer_file: str, end_id: int, sample_docs: int = SAMPLE_DOCS, sample_bytes: int = SAMPLE_BYTES) -> DataFrame:
    """Encode the documents, write them to ``folder`` and return its files: file, first_doc, n_docs, n_tokens.

    Each document's ids end with ``end_id``. A null text counts as an empty one, which has that id
    alone. Documents without a doc_id come first. A file is written under another name and renamed
    once it is whole, so a task that runs again does no harm.
    """
    spark = documents.sparkSession
    with_python(spark)
    dictionary = train_dictionary(documents, tokenizer_file, end_id, sample_docs, sample_bytes)
    filesystem, base = split_root(folder)
    filesystem.create_dir(base, recursive=True)
    with filesystem.open_output_stream(f"{base}/dictionary") as out:
        out.write(dictionary)
    frames = stored(_serialized(documents, tokenizer_file, end_id, dictionary), "token-frames")
    size = frames.agg(F.sum(F.octet_length("frame"))).first()[0] or 0
    n_files = max(1, -(-4 * size // FILE_BYTES))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = split_root(folder)
        width = word_encoder(tokenizer_file).type.itemsize
        name = uuid.uuid4().hex
        offsets, counts, ids, out, at = [], [], [], None, HEADER
        for batch in batches:
            if out is None and batch.num_rows:
                out = store.open_output_stream(f"{path}/{name}.part")
                out.write(MAGIC + _digest(dictionary) + bytes([width]))
            for frame in batch.column("frame"):
                data = frame.as_buffer()
                offsets.append(at)
                at += data.size
                out.write(data)
            counts.append(batch.column("n_tokens").to_numpy())
            ids.append(batch.column("doc_id").fill_null(NO_ID).to_numpy())
        if out is None:
            return
        counts, ids = np.concatenate(counts), np.concatenate(ids)
        for part in (np.array(offsets), counts, ids, np.array([len(ids), at])):
            out.write(part.astype("<i8").tobytes())
        out.close()
        store.move(f"{path}/{name}.part", f"{path}/{name}.tokens")
        yield pa.RecordBatch.from_pydict({"file": [f"{name}.tokens"], "first_doc": [int(ids[0])], "n_docs": [len(ids)], "n_tokens": [int(counts.sum())]})

    ordered = frames.repartitionByRange(n_files, "doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.mapInArrow(write, "file string, first_doc long, n_docs long, n_tokens long"), "token-files")


#: Stands in a file's index for a document without an id.
NO_ID = -(1 << 63)


class TokenFile:
    """Random access to the documents of one file."""

    def __init__(self, folder: str, name: str):
        store, path = split_root(folder)
        with store.open_input_stream(f"{path}/dictionary") as source:
            dictionary = source.read()
        self.source = store.open_input_file(f"{path}/{name}")
        header = self._read(0, HEADER)
        if header[: len(MAGIC)] != MAGIC or header[len(MAGIC) : -1] != _digest(dictionary):
            raise ValueError(f"{name} is no token file of this folder's dictionary")
        self.type = np.dtype(f"<u{header[-1]}")
        size = self.source.size()
        n, index = np.frombuffer(self._read(size - 16, 16), "<i8").tolist()
        self.offsets, self.counts, self.doc_ids = np.frombuffer(self._read(index, 24 * n), "<i8").reshape(3, n)
        self.ends = np.append(self.offsets[1:], index)
        self.unpack = zstandard.ZstdDecompressor(dict_data=_as_dictionary(dictionary))

    def _read(self, start: int, size: int) -> bytes:
        self.source.seek(start)
        return self.source.read(size)

    def __len__(self) -> int:
        return len(self.doc_ids)

    def ids(self, k: int) -> np.ndarray:
        """Token ids of the file's k-th document."""
        return np.frombuffer(self.unpack.decompress(self._read(int(self.offsets[k]), int(self.ends[k] - self.offsets[k]))), self.type)


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """doc_id, start, n_tokens, ids_crc32 and file of every document in the files that writing returned.

    ``start`` counts the ids of all documents before it; ids_crc32 is the checksum of its ids as
    little-endian unsigned 32-bit integers.
    """
    with_python(files.sparkSession)
    before = Window.partitionBy(F.lit(0)).orderBy("first_doc", "file").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                tokens = TokenFile(folder, row["file"])
                starts = row["start"] + np.cumsum(tokens.counts) - tokens.counts
                for k in range(0, len(tokens), 10_000):
                    few = range(k, min(k + 10_000, len(tokens)))
                    arrays = [tokens.ids(i) for i in few]
                    ids = tokens.doc_ids[k : few.stop]
                    yield pa.RecordBatch.from_pydict(
                        {
                            "doc_id": pa.array(ids, mask=ids == NO_ID),
                            "start": pa.array(starts[k : few.stop]),
                            "n_tokens": pa.array([len(x) for x in arrays], pa.int64()),
                            "ids_crc32": pa.array([zlib.crc32(x.astype("<u4").tobytes()) for x in arrays], pa.int64()),
                            "file": pa.array([row["file"]] * len(few)),
                        }
                    )

    spread = placed.repartition(max(1, files.count()), "file")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long, file string")


def default_tokenizer(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_digests(documents: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> DataFrame:
    """Write the documents' token files to ``folder`` and read every document back from them."""
    return read_token_files(write_token_files(documents, folder, tokenizer_file, end_id), folder)
