"""Alignment of two tokenizers against a plain version that encodes whole texts."""

from __future__ import annotations

import collections
import hashlib
import os
import random

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from lakeshore.llm import alignment

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def made_up_texts() -> list[str | None]:
    chance = random.Random(6)
    parts = "the of Xylophonic unbelievably 's don't été naïve 漢字 漢 12 3,456 ... !! ﬁ \U0001f600 é <s> </s> <|endoftext|> \x1c \x85   \0 ▁".split(" ")
    blanks = [" ", " ", " ", " ", "", "  ", "\n", "\t ", " \n"]
    texts: list[str | None] = ["".join(chance.choice(parts) + chance.choice(blanks) for _ in range(chance.randint(1, 40))) for _ in range(150)]
    texts += [text.replace("▁", "") for text in texts]
    return texts + [texts[200], None, "", " ", "   ", " a", "a ", "x" * 5_000, " ".join(f"w{chance.randrange(10**5)}" for _ in range(50_000))]


def expected(texts: dict[int, str | None]) -> dict[int, tuple]:
    a, b = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    letters, names = alignment.byte_letters(), {i: token for token, i in a.get_vocab().items()}
    piece = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    linked, groups = {}, {}
    for doc_id, text in texts.items():
        linked[doc_id], groups[doc_id] = [], []
        ids = a.encode(f" {text}", add_special_tokens=False).ids if text else [], b.encode(text) if text else []
        tokens = [[bytes(letters[x] for x in names[i]) for i in ids[0]], [piece(i) for i in ids[1]]]
        if not text or any(b"".join(x) != f" {text}".encode() for x in tokens):
            continue
        ends = [np.cumsum([len(x) for x in side]).tolist() for side in tokens]
        i = j = 0
        group = [], []
        while i < len(ends[0]):
            linked[doc_id].append((ids[0][i], ids[1][j]))
            end_a, end_b = ends[0][i], ends[1][j]
            if end_a <= end_b:
                group[0].append(str(ids[0][i]))
                i += 1
            if end_b <= end_a:
                group[1].append(str(ids[1][j]))
                j += 1
            if end_a == end_b:
                groups[doc_id].append("|".join(map(",".join, group)))
                group = [], []
    counts = collections.Counter(pair for links in linked.values() for pair in set(links))
    most = collections.defaultdict(int)
    for (i, _), count in counts.items():
        most[i] = max(most[i], count)
    return {
        doc_id: (
            sum(len(group.split("|")[0].split(",")) for group in groups[doc_id]),
            sum(len(group.split("|")[1].split(",")) for group in groups[doc_id]),
            len(groups[doc_id]),
            len(links),
            sum(counts[pair] == most[pair[0]] for pair in links),
            sum(counts[pair] for pair in links),
            hashlib.sha256(";".join(groups[doc_id]).encode()).hexdigest() if links else "",
        )
        for doc_id, links in linked.items()
    }


def test_alignment(spark):
    texts = dict(enumerate(made_up_texts()))
    rows = [(i, text, 1, 2, 3) for i, text in texts.items()]
    frame = spark.createDataFrame(rows, "doc_id long, text string, chunk int, pair int, count int").repartition(4)
    found = {row.doc_id: tuple(row)[1:] for row in alignment.align_documents(frame, *FILES).collect()}
    assert found == expected(texts)
    assert sum(row[0] == 0 for row in found.values()) > 50 and sum(row[0] > 0 for row in found.values()) > 150
    assert alignment.align_documents(frame.limit(0), *FILES).count() == 0


def test_bitmap_planes_return_weights():
    chance = np.random.default_rng(1)
    for n_documents in (1, 7, 300):
        links = chance.integers(0, 9, (40, n_documents)) * (chance.random((40, n_documents)) < np.linspace(0.01, 1, 40)[:, None])
        pair, document = np.nonzero(links)
        weights = chance.integers(1, 1_000, 40).astype(float)
        planes = list(alignment.bitmap_planes(pair, document, links[pair, document], n_documents))
        assert alignment.posted(planes, weights, n_documents).tolist() == (weights @ links).tolist()


def test_rows_without_an_id_and_repeated_rows(spark):
    frame = spark.createDataFrame([(None, "one two"), (None, "one two"), (4, "one two"), (4, "two")], "doc_id long, text string")
    found = [tuple(row)[:7] for row in alignment.align_documents(frame, *FILES).collect()]
    assert collections.Counter(found) == {(None, 2, 2, 2, 2, 2, 7): 2, (4, 2, 2, 2, 2, 2, 7): 1, (4, 1, 1, 1, 1, 1, 4): 1}
