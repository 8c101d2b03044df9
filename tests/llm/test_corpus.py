"""The corpus operators against plain Python versions, on small made-up documents with odd rows."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import random
import re
import time
import zlib

import numpy as np
import pytest

from lakeshore.llm import host_rules, lattice, mixing, pieces, repeats, sharding, shingle_join, token_files, weak_labels
from lakeshore.llm.text import stored
from lakeshore.session import fresh_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
FIELDS = "doc_id long, text string, lang string, source string, size string, score string, kept string"


def made_up_texts() -> list[str | None]:
    """Texts made up for these tests: plain ones, exact and near copies, shared passages, junk, odd white space, null and empty."""
    chance = random.Random(5)
    syllables = "ka lo mi tu re so na vel dor ish an é ßu".split()
    word = lambda: "".join(chance.choices(syllables, k=chance.randint(1, 4)))
    prose = lambda n: " ".join(word() + chance.choice(["", "", "", ",", ".\n"]) for _ in range(n))
    texts: list[str | None] = [prose(chance.randint(1, 160)) for _ in range(60)]
    original = prose(150).split(" ")
    for edits in range(1, 40):
        copy = list(original)
        for _ in range(edits % 9):
            copy[chance.randrange(len(copy))] = word()
        texts.append(" ".join(copy))
    passage = prose(40)
    texts += [f"{prose(30)} {passage} {prose(chance.randint(0, 50))}" for _ in range(12)]
    texts += [texts[3], texts[3], texts[5].upper(), "Na Na Na Na " * 30, "!!! ### *** " * 20, "ka | lo | mi | " * 25]
    texts += [None, "", " \t\n", "one", "▁ literal ▁▁ blank", "a\x1fb\x85c d", "x" * 3000, "<|endoftext|> <|ENDOFTEXT|>", prose(4000)]
    return texts


@pytest.fixture(scope="module")
def texts() -> dict[int, str]:
    return {7 * i: text or "" for i, text in enumerate(made_up_texts())}


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(7 * i, text, "xx", None if i % 11 == 0 else f"host{i % 4}", "own", "own", "own") for i, text in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, FIELDS).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], FIELDS)


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def lowered(text: str) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))


def test_likelihoods(documents, nothing, texts):
    model = vocabulary("piece_bpe_32k.model")
    found = {row.doc_id: row for row in lattice.score_documents(documents, model, lattice.one_in_seven()).collect()}
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in texts}
    seen = collections.Counter(token for i, text in texts.items() if not held[i] for token in [*lowered(text), None])
    spelled = lattice.Lattice(model)
    own_scores = spelled.start.tolist()
    total, distinct = sum(seen.values()), len(seen)
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        tokens, row = [*lowered(text), None], found[i]
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (held[i], len(tokens), sum(t in seen for t in tokens), total)
        assert row.base_score == pytest.approx(sum(math.log10((seen[t] + 1) / (total + distinct + 1)) for t in tokens))
        assert -math.inf < row.score < 0
        assert row.lattice_score == pytest.approx(sum(spelled.spell(word, own_scores) for word in tokens[:-1]) / math.log(10))
    assert lattice.score_documents(nothing, model, lattice.one_in_seven()).count() == 0


def test_lattice_sums_over_all_segmentations():
    model = lattice.Lattice(vocabulary("piece_bpe_32k.model"))
    scores = model.start.tolist()
    spelled = "▁relo"
    paths = 0.0
    for cuts in range(1 << (len(spelled) - 1)):
        edges = [0, *(k for k in range(1, len(spelled)) if cuts >> (k - 1) & 1), len(spelled)]
        parts = [spelled[a:b] for a, b in zip(edges, edges[1:], strict=False)]
        if all(part in model.automaton for part in parts):
            paths += math.exp(sum(scores[model.automaton.get(part)[1]] for part in parts))
    assert model.spell("relo", scores) == pytest.approx(math.log(paths))


def test_pieces_decode_to_the_text(documents, nothing, texts):
    model = vocabulary("piece_bpe_32k.model")
    encoded = pieces.encode_documents(documents, model)
    assert encoded.where("not intact").count() == 0
    assert {row.doc_id: row.text for row in pieces.decode_documents(encoded, model).collect()} == texts
    assert pieces.encode_documents(nothing, model).count() == 0


def test_best_path_has_the_highest_score():
    coder = pieces.PieceCodec(vocabulary("piece_bpe_32k.model"))
    text = "▁velish"
    score = lambda parts: sum(coder.automaton.get(part)[1] for part in parts)
    best = -math.inf
    for cuts in range(1 << (len(text) - 1)):
        edges = [0, *(k for k in range(1, len(text)) if cuts >> (k - 1) & 1), len(text)]
        parts = [text[a:b] for a, b in zip(edges, edges[1:], strict=False)]
        if all(part in coder.automaton for part in parts):
            best = max(best, score(parts))
    names = {coder.automaton.get(piece)[2]: piece for piece in coder.automaton.keys()}
    assert score([names[i] for i in coder.best_path(text)]) == pytest.approx(best)


def test_shards_keep_to_their_size(documents, nothing, texts):
    rows = sharding.assign_shards(documents.unionAll(documents.limit(9)), max_bytes=9000).collect()
    assert len(rows) == len(texts) + 9
    for shard in {row.shard for row in rows}:
        own = [row for row in rows if row.shard == shard]
        size = sum(row.n_bytes for row in own)
        assert size == own[0].shard_bytes and (size <= 9000 or len(own) == 1)
        assert not any(other != shard and other.startswith(shard) for other in {row.shard for row in rows})
    assert sharding.assign_shards(nothing).count() == 0


def test_written_shards_hold_every_document(spark, documents, texts):
    path = fresh_dir(spark, "shards") + "/all"
    sharding.write_shards(documents, path, max_bytes=9000)
    assert {row.doc_id for row in spark.read.parquet(path).select("doc_id").collect()} == texts.keys()


def test_written_shards_hold_rows_without_an_id_or_with_a_repeated_one(spark, nothing):
    rows = [(i, f"text {k} " * 9) for k, i in enumerate([None, None, 1, 1, 1, 2])]
    written = sharding.write_shards(spark.createDataFrame(rows, "doc_id long, text string"), fresh_dir(spark, "shards") + "/all", max_bytes=100)
    assert collections.Counter((row.doc_id, row.text) for row in written.collect()) == collections.Counter(rows)
    sizes = sharding.shard_sizes(written).collect()
    assert sorted(row.n_bytes for row in sizes) == sorted(len(text) for _, text in rows)
    assert all(row.shard_bytes <= 100 and row.shard_depth == len(row.shard) - 1 for row in sizes)
    assert sharding.shard_sizes(sharding.write_shards(nothing, fresh_dir(spark, "shards") + "/all")).count() == 0


def without_repeats(texts: dict[int, str]) -> dict[int, tuple[int, int, bytes]]:
    seen, found = set(), {}
    for i in sorted(texts):
        data = texts[i].encode()
        cut = bytearray(len(data))
        for at in range(len(data) - 99):
            string = data[at : at + 100]
            if string in seen:
                cut[at : at + 100] = b"\1" * 100
            seen.add(string)
        found[i] = sum(cut), len(re.findall(b"\1+", bytes(cut))), bytes(b for b, c in zip(data, cut, strict=True) if not c)
    return found


@pytest.mark.parametrize("together", [repeats.MOST_TOGETHER, 3])
def test_repeated_strings_are_cut(documents, nothing, texts, monkeypatch, together):
    monkeypatch.setattr(repeats, "MOST_TOGETHER", together)
    expected = without_repeats(texts)
    for row in repeats.repeat_digests(documents).collect():
        removed, spans, kept = expected[row.doc_id]
        assert (row.n_bytes, row.n_removed, row.n_spans, row.kept_sha256) == (len(texts[row.doc_id].encode()), removed, spans, hashlib.sha256(kept).hexdigest())
    cut = {row.doc_id: row.text for row in repeats.without_repeats(documents).collect()}
    assert cut == {i: kept.decode(errors="ignore") for i, (_, _, kept) in expected.items()}
    assert repeats.repeat_digests(nothing).count() == 0


def test_equal_strings_share_a_bucket():
    data = np.frombuffer(b"abracadabra abracadabra xyz" * 2, np.uint8)
    buckets = repeats.equal_strings(data, 11)
    strings = [data[k : k + 11].tobytes() for k in range(len(data) - 10)]
    for k, string in enumerate(strings):
        alike = [buckets[j] for j, other in enumerate(strings) if other == string]
        assert buckets[k] == -1 if len(alike) == 1 else set(alike) == {buckets[k]} and buckets[k] >= 0


def test_host_rules(documents, nothing, texts):
    for row in host_rules.apply_host_rules(documents).collect():
        text = texts[row.doc_id]
        words = WORD.findall(text)
        windows = collections.Counter(zip(words, words[1:], words[2:], strict=False))
        covered = {k + d for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for d in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        measures = len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)
        assert tuple(row[name] for name in host_rules.MEASURES) == measures
        assert row.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
        assert not (row.kept and row.failed)
    assert host_rules.apply_host_rules(nothing).count() == 0


def test_bad_hosts_are_judged_by_many_documents(spark):
    rows = [(f"{host}", failed) for host, n, bad in (("good", 200, 10), ("bad", 200, 190), ("new", 1, 1)) for failed in [True] * bad + [False] * (n - bad)]
    verdicts = {row.host: row for row in host_rules.host_verdicts(spark.createDataFrame(rows, "source string, failed boolean"), "source").collect()}
    assert verdicts["good"].host_ok and not verdicts["bad"].host_ok
    assert verdicts["new"].host_rate < 0.9


def test_weak_labels_find_junk(documents, nothing, texts):
    rows = {row.doc_id: row for row in weak_labels.classify(documents).collect()}
    junk = {i for i, text in texts.items() if re.search(r"###|Na Na Na|\| lo \|", text) or not WORD.search(text)}
    assert all(not rows[i].kept for i in junk)
    assert sum(rows[i].kept for i in texts.keys() - junk) >= 0.9 * len(texts.keys() - junk)
    assert rows[0].size == "own"
    assert weak_labels.classify(nothing).count() == 0


def test_mix_meets_its_targets(documents, nothing, texts):
    rows = mixing.mix_amounts(documents).collect()
    sizes = {i: len(WORD.findall(text)) for i, text in texts.items()}
    sources = sorted({row.source for row in rows}, key=lambda x: (x is None, x))
    held = {source: sum(row.size for row in rows if row.source == source) for source in sources}
    weights = {source: 1 + k % 3 for k, source in enumerate(sources)}
    targets, free = {}, set(sources)
    while free:  # fill the sources that can't give their share, then share again
        share = (sum(held.values()) - sum(targets.values())) / sum(weights[s] for s in free)
        full = {s for s in free if share * weights[s] > 3 * held[s]}
        targets |= {s: 3 * held[s] for s in full} if full else {s: share * weights[s] for s in free}
        free -= full or free
    for source in sources:
        own = [row for row in rows if row.source == source]
        assert all(row.size == sizes[row.doc_id] and row.taken <= 3 * row.size and row.target == pytest.approx(targets[source]) for row in own)
        assert abs(sum(row.taken for row in own) - targets[source]) <= 2 * max(row.size for row in own)
    key = lambda row: (row.doc_id, str(row))
    assert sorted(rows, key=key) == sorted(mixing.mix_amounts(documents.repartition(7)).collect(), key=key)
    mixed = collections.Counter(row.doc_id for row in mixing.mixed_documents(documents).collect())
    assert all(mixed[row.doc_id] == row.servings for row in rows if row.servings)
    assert mixing.mix_amounts(nothing).count() == 0


def test_texts_are_not_queued_with_their_sizes(documents, monkeypatch):
    queued = []
    whole = mixing.mix
    monkeypatch.setattr(mixing, "mix", lambda sized, *how: queued.extend(sized.columns) or whole(sized, *how))
    assert mixing.mixed_documents(documents).columns == documents.columns
    assert sorted(queued) == ["doc_id", "key", "size", "source"]


def test_stored_texts_take_less_room_than_by_default(spark, documents):
    plain = fresh_dir(spark, "t-plain") + "/rows"
    documents.coalesce(1).write.parquet(plain)
    room = lambda frame: sum(os.path.getsize(file.removeprefix("file://")) for file in frame.inputFiles())
    packed = stored(documents.coalesce(1), "t-stored")
    assert room(packed) < 0.9 * room(spark.read.parquet(plain))
    assert sorted(packed.collect(), key=str) == sorted(documents.collect(), key=str)


def near_copy_labels(texts: dict[int, str]) -> tuple[dict[int, set], list[tuple[int, int]], dict[int, int]]:
    """Each text's shingles, the pairs that link and each text's component, by comparing all pairs."""
    sets = {}
    for i, text in texts.items():
        words = lowered(text)
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    label = {i: i for i in texts}
    linked = [(i, j) for i in texts for j in texts if i < j and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    for _ in texts:
        for i, j in linked:
            label[i] = label[j] = min(label[i], label[j])
    return sets, linked, label


def test_texts_without_an_id_keep_what_is_theirs(spark):
    rows = [(None, " ".join(f"{i}w{k}" for k in range(60))) for i in range(1_500)]
    found = repeats.repeat_digests(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.where("n_removed > 0").count() == 0 and found.count() == 1_500


def test_near_copies(documents, nothing, texts):
    sets, linked, label = near_copy_labels(texts)
    assert len(linked) > 100
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in shingle_join.link_documents(documents).collect()} == {i: (len(sets[i]), label[i]) for i in texts}
    assert shingle_join.without_near_copies(documents).count() == len(set(label.values()))
    assert shingle_join.link_documents(nothing).count() == 0


def test_near_copies_between_two_clusters(spark):
    # Made-up words. Of each 36 texts the first two are near copies that hold parts of two clusters, and each is closer to another one.
    chance, made_up = random.Random(8), []
    block = lambda n: [f"w{chance.randrange(10**6)}" for _ in range(n)]
    for _ in range(3):
        first, shared, second, near_first, near_second = block(116), block(124), block(116), block(12), block(12)
        made_up += [first + shared + second + near + block(24) for near in (near_first, near_second)]
        for cluster in (first + shared + near_first + block(84), shared + second + near_second + block(84)):
            for edits in [0] + [2] * 16:
                copy = list(cluster)
                for k in chance.sample(range(len(copy)), edits):
                    copy[k] = "other"
                made_up.append(copy)
    texts = {i: " ".join(words) for i, words in enumerate(made_up)}
    _, linked, label = near_copy_labels(texts)
    assert {(0, 1), (36, 37), (72, 73)} <= set(linked) and len(set(label.values())) == 9
    found = shingle_join.link_documents(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    assert {row.doc_id: row.component_id for row in found.collect()} == label


def test_every_link_of_a_cluster_counts(spark, monkeypatch):
    # Made-up texts: edited copies of two texts, dealt over several blocks.
    monkeypatch.setattr(shingle_join, "BLOCK_ROOM", 4000)
    drawn, texts = random.Random(3), {}
    for i in range(60):
        words = [f"{'ab'[i % 2]}{k}" for k in range(90)]
        for _ in range(drawn.randrange(4)):
            words[drawn.randrange(90)] = f"new{drawn.randrange(9)}"
        texts[i] = " ".join(words)
    _, linked, _ = near_copy_labels(texts)
    links = collections.Counter(i for pair in {tuple(sorted((texts[i], texts[j]))) for i, j in linked if texts[i] != texts[j]} for i in pair)
    found = shingle_join.link_documents(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    assert {row.doc_id: row.n_links for row in found.collect()} == {i: links[text] for i, text in texts.items()}


def test_shared_shingles_of_common_and_rare_ones(monkeypatch):
    monkeypatch.setattr(shingle_join, "COMMON", 4)
    monkeypatch.setattr(shingle_join, "COLUMNS", 3)
    drawn = np.random.default_rng(1)
    one, two = ([np.unique(np.append(drawn.integers(0, 200, 30), range(8))).astype(np.uint64) for _ in range(n)] for n in (20, 30))
    assert shingle_join.shared_shingles(one, two).tolist() == [[len(np.intersect1d(a, b)) for b in two] for a in one]


def test_one_row_stays_of_near_copies_without_an_id_or_with_a_repeated_one(spark):
    one, two, three = (" ".join(f"{name}{k}" for k in range(40)) for name in ("a", "b", "c"))
    rows = [(None, one), (None, one), (5, two), (5, two), (5, three), (None, three), (4, three)]
    found = shingle_join.without_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert collections.Counter(map(tuple, found)) == collections.Counter([(None, one), (5, two), (4, three)])


def test_token_files(spark, documents, nothing, texts):
    from tokenizers import Tokenizer

    name = vocabulary("word_bpe_49k.json")
    tokenizer, start = Tokenizer.from_file(name), 0
    folder = fresh_dir(spark, "tokens")
    files = token_files.write_token_files(documents, folder, name, end_id=2)
    found = {row.doc_id: row for row in token_files.read_token_files(files, folder).collect()}
    for i in sorted(texts):
        ids = [*tokenizer.encode(texts[i], add_special_tokens=False).ids, 2]
        row = found[i]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    one = token_files.TokenFile(folder, found[7].file)
    assert one.ids(one.doc_ids.tolist().index(7)).tolist() == [*tokenizer.encode(texts[7], add_special_tokens=False).ids, 2]
    assert token_files.token_digests(nothing, fresh_dir(spark, "tokens"), name, end_id=2).count() == 0


def test_dictionary_samples_come_from_anywhere_in_a_document(spark, monkeypatch):
    samples = []
    monkeypatch.setattr(token_files.zstandard, "train_dictionary", lambda size, taken: samples.extend(taken) or token_files.zstandard.ZstdCompressionDict(b"made up"))
    rows = [(i, " ".join(f"{k}" for k in range(900))) for i in range(20)]
    token_files.train_dictionary(spark.createDataFrame(rows, "doc_id long, text string"), vocabulary("word_bpe_49k.json"), end_id=2, sample_bytes=64)
    assert len(samples) == 20 and {len(sample) for sample in samples} == {64}
    assert len(set(samples)) > 10


def test_storing_a_table_leaves_no_shuffle_files(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: {x for x in disk.getAllFiles().mkString("\n").split("\n") if x.endswith(".data")}
    before = shuffled()
    stored(spark.range(1000).repartition(3, "id"), "numbers")
    late = time.time() + 20  # Spark deletes them in the background
    while shuffled() - before and time.time() < late:
        time.sleep(0.1)
    assert not shuffled() - before
