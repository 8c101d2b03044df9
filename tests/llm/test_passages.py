"""Removal of repeated word passages against a search through all windows."""

from __future__ import annotations

import collections
import hashlib
import random

from lakeshore.llm import passages
from lakeshore.llm.passages import WINDOW


def made_up_texts() -> list[str | None]:
    """Texts made up for these tests: shared and common passages, copies, near copies, periodic and odd texts."""
    chance = random.Random(11)
    words = lambda n: [f"{chance.choice('abcdefgh')}{chance.randrange(400)}" for _ in range(n)]
    common, shared = words(30), [words(chance.randint(15, 60)) for _ in range(6)]
    texts: list[str | None] = []
    for k in range(150):
        parts = words(chance.randint(0, 60))
        parts += common if k % 3 == 0 else chance.choice(shared)[chance.randint(0, 5) :]
        texts.append(chance.choice([" ", "\n", " \t "]).join(parts + words(chance.randint(0, 40))))
    for k in range(30):
        copy = texts[k].split()
        for _ in range(k % 4):
            copy[chance.randrange(len(copy))] = "edited"
        texts.append(" ".join(copy))
    texts += [None, "", "  ", "one", "na " * 100, "na na nu " * 40, "A a " * 30, "a a " * 30, " ".join(common[:20]), " ".join(common[1:20])]
    return texts + ["ä ö\x85ü " * 25, " ".join(words(60_000)), " ".join(common + words(30_000) + common)]


def expected(texts: list[tuple[int, str]]) -> dict[int, tuple[int, int, str]]:
    met, result = set(), {}
    for doc_id, text in texts:
        words, cut = (text or "").encode().split(), set()
        for k in range(len(words) - WINDOW + 1):
            window = tuple(words[k : k + WINDOW])
            if window in met:
                cut.update(range(k, k + WINDOW))
            met.add(window)
        kept = b" ".join(word for k, word in enumerate(words) if k not in cut)
        result[doc_id] = len(words), len(cut), hashlib.sha256(kept).hexdigest()
    return result


def test_repeated_windows_are_cut(spark, monkeypatch):
    texts = [(5 * i - 100, text) for i, text in enumerate(made_up_texts())]
    rows = random.Random(2).sample(texts, len(texts))
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = {row.doc_id: (row.n_words, row.n_removed, row.kept_sha256) for row in passages.passage_digests(frame).collect()}
    assert found == expected(texts)
    assert sum(row[1] > 0 for row in found.values()) > 80


def test_automaton_in_shards():
    chance = random.Random(3)
    texts = [chance.choices("abc", k=chance.randint(0, 30)) for _ in range(60)]
    for shard_words in (1, 50, 10_000):
        found, met = passages.earlier_windows(texts, 4, shard_words), set()
        for text, starts in zip(texts, found, strict=True):
            for k in range(len(text) - 3):
                assert (k in starts) == (tuple(text[k : k + 4]) in met)
                met.add(tuple(text[k : k + 4]))


def test_frequent_strings_are_found(spark):
    line = " ".join(f"line{k}" for k in range(passages.GRAM))
    texts = [(i, f"{line} " + " ".join(f"w{i}x{k}" for k in range(40))) for i in range(50)]
    frame = spark.createDataFrame(texts, "doc_id long, text string").repartition(4)
    assert len(passages.frequent_grams(frame, most=20)) == 1
    assert len(passages.frequent_grams(frame.limit(0))) == 0


def test_columns_nulls_and_repeated_rows(spark):
    passage = " ".join(f"p{k}" for k in range(25))
    other = " ".join(f"q{k}" for k in range(25))
    fields = "doc_id long, text string, id string, version string, start string, cuts string"
    rows = [(1, f"x  {passage}"), (1, f"x  {passage}"), (2, f"{passage} y"), (None, f"{other} 1"), (None, f"{other} 2"), (3, None)]
    frame = spark.createDataFrame([(*row, "own", "own", "own", None) for row in rows], fields)
    found = passages.without_passages(frame)
    assert found.columns == frame.columns
    texts = collections.Counter((row.doc_id, row.text) for row in found.collect())
    # One of the two texts without an id keeps the passage that they share.
    loose = [text for doc_id, text in texts.elements() if doc_id is None]
    assert sorted(map(len, loose))[0] == 1 and len(loose) == 2
    assert {k: n for k, n in texts.items() if k[0]} == {(1, f"x  {passage}"): 2, (2, "y"): 1, (3, ""): 1}
    assert found.where("id = 'own' and start = 'own'").count() == 6
    assert passages.passage_digests(frame.limit(0)).count() == 0


def test_many_texts_without_an_id_keep_what_is_theirs(spark):
    rows = [(None, " ".join(f"{i}w{k}" for k in range(30))) for i in range(1_500)]
    found = passages.passage_digests(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.where("n_removed > 0").count() == 0 and found.count() == 1_500
