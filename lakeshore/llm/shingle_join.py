"""Near-duplicate documents by an exact set-similarity join on word shingles.

Documents are sets of five-word shingles; two link when 100 * intersection >= 80 * union. The join is a
grouped prefix join:

* All shingles have one order, rare ones first. Linked sets share a shingle among the first fifth of
  each, the prefix.
* Sets with equal prefixes and sizes form a group. Groups meet in the lists of the shingles that their
  prefixes share, and pairs that share too few for their sizes are dropped.
* What is left is expanded to the groups' members, whose whole sets are compared.

A large cluster of near copies would make all its pairs. Instead its sets are compared with a leader, the
set of a list that shares most of its prefix. For sets A and B compared with the same leader L, this
holds: if A and B link, then both link to L, or they share a shingle that L lacks, or the smaller of
their intersections with L is at least 4/9 of their sizes' sum. So only such pairs are made, and of these
only those that aren't connected yet. Pairs inside a component can't change it, so the components are
exact.

Links never leave a component. To count them, each component's sets are dealt into blocks by size, and each
pair of blocks whose sizes can link is compared in one task, as products of matrices that say which set holds which shingle.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.llm.hashing import BASE, hashed_words, mixed, packed
from lakeshore.llm.text import joined, kept, stored, with_python

WORDS = 5
#: Shingles are counted by the first bits of their hashes; the counts only order them.
COUNT_BITS, SLICES = 24, 64
#: Counts below this are all as good.
RARE = 16
#: A task counts a bucket up to this; above it, shingles are as frequent as can be.
MOST = (1 << 16) - 1
#: Sets at least this similar to a leader, in percent, count as compared with it.
NEAR = 50
#: Room of a block of sets that are compared at once, in shingles; each set takes SET_ROOM besides.
BLOCK_ROOM, SET_ROOM = 1 << 20, 256
#: Sets, shingles and pairs that a comparison of blocks works on at a time.
STRIP, COLUMNS, PAIRS = 1024, 1024, 1 << 20
#: A shingle is common if more than one in so many pairs of sets share it.
COMMON = 400


def shingle_sets(data: np.ndarray, sizes: np.ndarray) -> Iterator[np.ndarray]:
    """The sorted shingle hashes of each text, of texts that lie end to end. A text with fewer words has one shingle, one without words none."""
    words, edges = hashed_words(data, sizes)
    for first, last in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
        own = words[first:last]
        width = min(WORDS, len(own))
        total = np.zeros(len(own) - width + 1 if width else 0, np.uint64)
        for k in range(width):
            total = total * np.uint64(BASE) + own[k : k + len(total)]
        yield np.unique(mixed(total + np.uint64(width)))


def _buckets(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNT_BITS)).astype(np.int64)


def shingle_ranks(texts: DataFrame) -> bytes:
    """For each of 2 ** COUNT_BITS buckets of shingles, the logarithm of its count over all documents; 0 for rare ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNT_BITS, np.uint16)
        for _, data, sizes in packed(batches):
            found, seen = np.unique(np.concatenate([_buckets(x) for x in shingle_sets(data, sizes)]), return_counts=True)
            counts[found] = np.minimum(counts[found] + seen, MOST)
        parts = [zlib.compress(part.tobytes(), 1) for part in np.split(counts, SLICES)]
        yield pa.RecordBatch.from_arrays([pa.array(range(SLICES), pa.int32()), pa.array(parts, pa.binary())], ["slice", "counts"])

    def rank(part: pa.Table) -> pa.Table:
        counts = sum(np.frombuffer(zlib.decompress(x.as_py()), np.uint16).astype(np.int64) for x in part.column("counts"))
        ranks = np.where(counts < RARE, 0, np.log2(np.maximum(counts, 1))).astype(np.uint8)
        return pa.table({"slice": part.column("slice")[:1], "ranks": pa.array([ranks.tobytes()], pa.binary())})

    slices = texts.mapInArrow(count, "slice int, counts binary").groupBy("slice").applyInArrow(rank, "slice int, ranks binary")
    found = dict(slices.collect())  # 2 ** COUNT_BITS bytes in all, however many documents there are
    return b"".join(bytes(found.get(k, bytes((1 << COUNT_BITS) // SLICES))) for k in range(SLICES))


def _signed(texts: DataFrame) -> DataFrame:
    """doc_id, size, node (the set's hash), group (its prefix' and size's hash) and prefix of each document."""
    ranks = texts.sparkSession.sparkContext.broadcast(shingle_ranks(texts))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = np.frombuffer(ranks.value, np.uint8)
        fold = lambda x: int(mixed(mixed(x * np.uint64(BASE)).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(x))).view(np.int64)[0]) if len(x) else None
        for rows, data, sizes in packed(batches):
            counts, nodes, groups, prefixes = [], [], [], []
            for shingles in shingle_sets(data, sizes):
                n = len(shingles)
                first = shingles[np.lexsort((shingles, order[_buckets(shingles)]))[: n - (4 * n + 4) // 5 + 1]] if n else shingles
                counts.append(n)
                nodes.append(fold(shingles))
                groups.append(fold(np.append(first, np.uint64(n))) if n else None)
                prefixes.append(first.view(np.int64))
            offsets = pa.array(np.cumsum([0, *map(len, prefixes)]).astype(np.int32))
            flat = pa.array(np.concatenate([np.empty(0, np.int64), *prefixes]))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(counts, pa.int64()), pa.array(nodes, pa.int64()), pa.array(groups, pa.int64()), pa.ListArray.from_arrays(offsets, flat)],
                ["doc_id", "size", "node", "group", "prefix"],
            )

    return stored(texts.mapInArrow(sign, "doc_id long, size long, node long, group long, prefix array<long>"), "signed")


def _enough(shared: str = "shared", a: str = "size_a", b: str = "size_b") -> Column:
    """Whether sets of these sizes can link if their prefixes share so many shingles."""
    return F.expr(
        f"5 * least({a}, {b}) >= 4 * greatest({a}, {b})"
        f" and {shared} >= (4 * ({a} + {b}) + 8) div 9 - (4 * greatest({a}, {b}) + 4) div 5 + 1"
    )


def _shingles_of(asked: DataFrame, texts: DataFrame) -> DataFrame:
    """node and shingles, its sorted set in binary, of nodes given with the doc_id of one of their documents."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, sizes in packed(batches):
            yield pa.RecordBatch.from_arrays([rows.column("node"), pa.array([x.tobytes() for x in shingle_sets(data, sizes)], pa.binary())], ["node", "shingles"])

    found = joined(texts, asked, ["doc_id"]).select("node", "text").mapInArrow(sets, "node long, shingles binary")
    return stored(found.dropDuplicates(["node"]), "shingle-sets")


def _compared(pairs: DataFrame, nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) of nodes whose sets are near: a, b, linked, both (shared shingles), size_a, size_b and lacks (shingles of a that b lacks)."""
    asked = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(nodes.select("node", "doc_id"), "node")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near, rows = [], []
            for one, two in zip(batch.column("set_a"), batch.column("set_b"), strict=True):
                one, two = (np.frombuffer(x.as_buffer(), np.uint64) for x in (one, two))
                both = len(np.intersect1d(one, two, assume_unique=True))
                union = len(one) + len(two) - both
                near.append(100 * both >= NEAR * union)
                if near[-1]:
                    rows.append((100 * both >= 80 * union, both, len(one), len(two), np.setdiff1d(one, two, assume_unique=True).view(np.int64)))
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            types = (pa.bool_(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()))
            own = batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))
            yield pa.RecordBatch.from_arrays([*own.columns, *(pa.array(x, kind) for x, kind in zip(columns, types, strict=True))], ["a", "b", "linked", "both", "size_a", "size_b", "lacks"])

    found = _shingles_of(asked, texts)
    of = lambda side: found.select(F.col("node").alias(side), F.col("shingles").alias(f"set_{side}"))
    with_sets = pairs.select("a", "b").join(of("a"), "a").join(of("b"), "b").select("a", "b", "set_a", "set_b")
    return stored(with_sets.mapInArrow(compare, "a long, b long, linked boolean, both long, size_a long, size_b long, lacks array<long>"), "compared")


def components(links: DataFrame) -> DataFrame:
    """node and component (its smallest node) of all nodes with links (a, b), by spreading the smallest label."""
    both = kept(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = kept(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")))
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        spread = labels.join(near, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("mid"))
        # A label's own label is smaller or the same, which halves the way to the smallest.
        ahead = labels.select(F.col("node").alias("mid"), F.col("component").alias("next"))
        new = kept(spread.join(ahead, "mid").select("node", "old", F.least("mid", "next").alias("component")))
        labels = new.select("node", "component")
        if new.where("component != old").isEmpty():
            return labels


def shared_shingles(one: list[np.ndarray], two: list[np.ndarray]) -> np.ndarray:
    """How many shingles each set of ``one`` shares with each of ``two``."""
    sets = [np.repeat(np.arange(len(x)), [len(y) for y in x]) for x in (one, two)]
    _, column = np.unique(np.concatenate([*one, *two]), return_inverse=True)
    columns = column[: len(sets[0])], column[len(sets[0]) :]
    holders = [np.bincount(x, minlength=column.max() + 1) for x in columns]
    shared = np.zeros((len(one), len(two)), np.float32)
    common = holders[0] * holders[1] * COMMON > shared.size
    place = np.cumsum(common) - 1
    for first in range(0, int(common.sum()), COLUMNS):
        held = []
        for owner, own, n in zip(sets, columns, shared.shape, strict=True):
            here = common[own] & (place[own] >= first) & (place[own] < first + COLUMNS)
            held.append(np.zeros((n, COLUMNS), np.float32))
            held[-1][owner[here], place[own[here]] - first] = 1
        shared += held[0] @ held[1].T
    # Rare shingles: every pair of their holders.
    rare = np.flatnonzero(~common[columns[0]] & (holders[1][columns[0]] > 0))
    by_column = np.argsort(columns[1], kind="stable")
    begins = np.cumsum(holders[1]) - holders[1]
    sizes = holders[1][columns[0][rare]]
    for part in np.split(rare, np.flatnonzero(np.diff(np.cumsum(sizes) // PAIRS)) + 1):
        n = holders[1][columns[0][part]]
        within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        other = sets[1][by_column[np.repeat(begins[columns[0][part]], n) + within]]
        np.add.at(shared, (np.repeat(sets[0][part], n), other), np.float32(1))
    return shared


def _link_counts(members: DataFrame, texts: DataFrame) -> DataFrame:
    """node and n_links, the other sets it links with, of the nodes of components (node, doc_id, size, component)."""
    inside = Window.partitionBy("component")
    members = kept(members.withColumn("members", F.count("*").over(inside)))
    room = F.sum(F.col("size") + SET_ROOM).over(inside.orderBy("size", "node").rowsBetween(Window.unboundedPreceding, -1))
    dealt = kept(members.where("members > 2").select("node", "doc_id", "size", "component", F.floor(F.coalesce(room, F.lit(0)) / BLOCK_ROOM).alias("block")))
    blocks = dealt.groupBy("component", "block").agg(F.min("size").alias("least"), F.max("size").alias("most"))
    side = lambda x: blocks.select("component", *(F.col(c).alias(f"{c}_{x}") for c in ("block", "least", "most")))
    pairs = side("a").join(side("b"), "component").where("block_a <= block_b and 5 * most_a >= 4 * least_b")
    pairs = pairs.select("component", "block_a", "block_b", F.explode(F.array_distinct(F.array("block_a", "block_b"))).alias("block"))
    with_sets = dealt.select("node", "component", "block").join(_shingles_of(dealt.select("node", "doc_id"), texts), "node")

    def count(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        first, nodes = rows.column("block").to_numpy() == key[1].as_py(), rows.column("node").to_numpy()
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in rows.column("shingles")]
        one, two = np.flatnonzero(first), np.flatnonzero(~first)
        alone = not len(two)
        two = one if alone else two
        sizes, links = np.array([len(x) for x in sets]), np.zeros(len(sets), np.int64)
        for at in range(0, len(one), STRIP):
            strip = one[at : at + STRIP]
            shared = shared_shingles([sets[k] for k in strip], [sets[k] for k in two])
            linked = 9 * shared >= 4 * (sizes[strip][:, None] + sizes[two])
            links[strip] += linked.sum(1) - alone  # in its own block, a set also meets itself
            if not alone:
                links[two] += linked.sum(0)
        return pa.table({"node": nodes, "n_links": links})

    counted = pairs.join(with_sets, ["component", "block"]).groupBy("component", "block_a", "block_b").applyInArrow(count, "node long, n_links long")
    return members.where("members = 2").select("node", F.lit(1).cast("long").alias("n_links")).unionByName(counted.groupBy("node").agg(F.sum("n_links").alias("n_links")))


def link_documents(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id and n_links for each document.

    component_id is the smallest doc_id that links lead to, its own included. n_links counts the other sets
    that link directly with the document's. Words are lower-cased from A to Z. Equal sets are one node with all its
    documents. Documents without words have no shingles and are linked with nothing.
    """
    texts = _texts(documents)
    signed, nodes, found = _connected(texts)
    members = nodes.join(found, "node").select("node", "doc_id", "size", "component")
    placed = _placed(signed, nodes, found).join(_link_counts(members, texts), "node", "left")
    return placed.select("doc_id", "n_shingles", "component_id", F.coalesce("n_links", F.lit(0)).alias("n_links"))


def _texts(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))


def _placed(signed: DataFrame, nodes: DataFrame, found: DataFrame) -> DataFrame:
    """doc_id, node, n_shingles and component_id of each document."""
    final = nodes.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = final.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = final.join(smallest, "component").select("node", "component_id")
    return signed.select("doc_id", "size", "node").join(named, "node", "left").select("doc_id", "node", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def _connected(texts: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The signed documents, their distinct sets as nodes, and the component of each node that has links."""
    with_python(texts.sparkSession)
    signed = _signed(texts)
    nodes = stored(signed.where("size > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("group").alias("group"), F.first("size").alias("size")), "nodes")
    groups = nodes.groupBy("group").agg(F.min("node").alias("chief"), F.min("doc_id").alias("doc_id"), F.count("*").alias("members"))

    # The lists of shingles that several sets have in their prefixes, by group.
    entries = joined(signed.select("doc_id", "group", "size", "prefix"), groups.select("doc_id", "group", "members"), ["doc_id", "group"])
    in_list = Window.partitionBy("shingle")
    entries = entries.select(F.explode("prefix").alias("shingle"), "group", "size", "members").withColumn("sets", F.sum("members").over(in_list))
    lists = stored(entries.where("sets > 1").select("shingle", "group", "size"), "lists")

    # Every set against the leaders of its lists.
    common = lists.groupBy("group").agg(F.count("*").alias("common"))
    led = lists.join(common, "group").withColumn("leader", F.max(F.struct("common", "group", "size")).over(in_list))
    led = led.select(F.col("group").alias("group_a"), F.col("size").alias("size_a"), F.col("leader.group").alias("group_b"), F.col("leader.size").alias("size_b")).distinct()
    member, chief = nodes.select(F.col("group").alias("group_a"), F.col("node").alias("a")), groups.select(F.col("group").alias("group_b"), F.col("chief").alias("b"))
    tried = kept(led.where("5 * least(size_a, size_b) >= 4 * greatest(size_a, size_b)").join(member, "group_a").join(chief, "group_b").where("a != b").select("a", "b").distinct())
    to_leader = _compared(tried, nodes, texts)
    links = to_leader.where("linked").select("a", "b")
    # Of several leaders, a set's home is the one that most sets were compared with, so that a cluster has one home.
    known = to_leader.groupBy("b").agg(F.count("*").alias("known"))
    home = to_leader.select("a", "b").join(known, "b").groupBy(F.col("a").alias("node")).agg(F.max_by("b", F.struct("known", "b")).alias("home"))

    placed = nodes.join(components(links), "node", "left").join(home, "node", "left")
    placed = stored(placed.withColumn("component", F.coalesce("component", "node")).withColumn("home", F.coalesce("home", "node")), "placed")
    of = lambda x: placed.select(F.col("node").alias(x), F.col("component").alias(f"component_{x}"))
    apart = "component_a != component_b"

    # Sets with the same leader: pairs that share what it lacks, or that hold enough of it without a link.
    at_home = to_leader.join(placed.select(F.col("node").alias("a"), F.col("home").alias("b"), "component"), ["a", "b"])
    lacking = at_home.select("b", F.explode("lacks").alias("shingle"), "a", "component")
    with_others = Window.partitionBy("b", "shingle")
    lacking = lacking.withColumn("low", F.min("component").over(with_others)).withColumn("high", F.max("component").over(with_others)).where("low != high")
    lacking = lacking.select("b", "shingle", F.struct("a", "component").alias("one"))
    alike = lacking.join(lacking.withColumnRenamed("one", "two"), ["b", "shingle"]).where("one.a < two.a and one.component != two.component").select(F.col("one.a").alias("a"), F.col("two.a").alias("b"))
    smallest = at_home.groupBy("b").agg(F.min("size_a").alias("least"))
    close = at_home.join(smallest, "b").where("9 * both >= 4 * (size_a + least)").select("b", F.struct("a", "component", "linked", "both", F.col("size_a").alias("size")).alias("one"))
    holding = close.where("not one.linked").join(close.withColumnRenamed("one", "two"), "b").where("one.component != two.component and 9 * least(one.both, two.both) >= 4 * (one.size + two.size)")
    holding = holding.select(F.col("one.a").alias("a"), F.col("two.a").alias("b"))

    # Sets with different leaders: groups that share enough of their prefixes. Each list pairs those outside its commonest home with all.
    state = placed.groupBy("group").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.min("home").alias("home"), F.max("home").alias("other_home"))
    state = state.withColumn("home", F.when(F.col("home") == F.col("other_home"), F.col("home")).otherwise(F.col("group"))).drop("other_home")
    in_home = Window.partitionBy("shingle", "home")
    listed = lists.join(state, "group").withColumn("least", F.min("low").over(in_list)).withColumn("most", F.max("high").over(in_list)).where("least != most")
    listed = listed.withColumn("there", F.count("*").over(in_home)).withColumn("main", F.max(F.struct("there", "home")).over(in_list)["home"])
    side = lambda x: listed.select("shingle", *(F.col(c).alias(f"{c}_{x}") for c in ("group", "size", "low", "high", "home", "main")))
    met = side("a").where("home_a != main_a").join(side("b"), "shingle")
    met = met.where("home_a != home_b and (home_b = main_b or group_a < group_b) and 5 * least(size_a, size_b) >= 4 * greatest(size_a, size_b) and (low_a != low_b or high_a != high_b or low_a != high_a)")
    # Lists with different homes meet the same pair from either side; in one order, all that it shares is counted together.
    sides = [F.struct(F.col(f"group_{x}").alias("group"), F.col(f"size_{x}").alias("size")) for x in "ab"]
    met = met.select(F.least(*sides).alias("one"), F.greatest(*sides).alias("two")).groupBy("one", "two").agg(F.count("*").alias("shared"))
    met = met.where(_enough("shared", "one.size", "two.size")).select(F.col("one.group").alias("group_a"), F.col("two.group").alias("group_b"))
    split = state.where("low != high and home = group").select(F.col("group").alias("group_a"), F.col("group").alias("group_b"))
    members = lambda x: placed.select(F.col("group").alias(f"group_{x}"), F.col("node").alias(x))
    foreign = met.unionByName(split).join(members("a"), "group_a").join(members("b"), "group_b").select("a", "b")

    rest = alike.unionByName(holding).unionByName(foreign).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    rest = kept(rest.join(of("a"), "a").join(of("b"), "b").where(apart).select("a", "b"))
    links = links.unionByName(_compared(rest, nodes, texts).where("linked").select("a", "b")).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    return signed, nodes, components(links)


def without_near_copies(documents: DataFrame) -> DataFrame:
    """One row of each component, the one with its smallest doc_id. Rows count one by one, also if their id is null or repeats."""
    rows = stored(documents.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("key")), "rows")
    linked = _placed(*_connected(_texts(rows.select(F.col("key").alias("doc_id"), "row.text")))).select(F.col("doc_id").alias("key"), "component_id")
    named = linked.join(rows.select("key", "row.doc_id"), "key")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key"))
    return joined(rows, named.groupBy("component_id").agg(first.alias("first")).select("first.key"), ["key"]).select("row.*")
