"""Hard negatives for contrastive training: rows of another label that are nearly as close as a positive.

For every anchor the closest rows of its label are its positives. For each positive, the closest rows of
other labels whose score lies in a window below the positive's are its hard negatives. Scores are inner
products of integer vectors.

All rows are written once as Parquet files in the order of a Hilbert curve, so that neighbours share blocks
of BLOCK rows. The zone map of a block has the smallest and largest value of each dimension. From it,
interval arithmetic bounds the scores that an anchor can have with the block's rows, and a task reads only
the blocks that can still change the positives or windows of its anchors, most promising ones first.

The search is exact. Rows take no part if their id, label or vector is null, or if a component is null, not
finite or beyond 32 bits once scaled. Vectors are compared with those of their own length. A row isn't its
own positive, nor are rows that repeat its id; other repeated rows count one by one. Scores are exact up to
2**53. An empty table gives no rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.text import stored, with_python
from lakeshore.session import fresh_dir
from lakeshore.sources.fs import split_root

#: Rows of a block, anchors that a task has at a time, and zone maps that it reads at a time.
BLOCK, TOGETHER, ZONES = 1_024, 512, 1_024
#: Rows of one file, about.
FILE_ROWS = 512 * BLOCK
#: The curve runs through the dimensions that vary most, so many of them, with so many bits each.
CURVE_DIMENSIONS, CURVE_BITS = 8, 7


def curve_places(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places on the Hilbert curve of cells, an array of unsigned coordinates under 2**bits with a row for each cell.

    From the coarsest scale down, each coordinate's bit says how the curve inside is turned: reversed along the
    first axis, or with two axes exchanged.
    """
    axes = cells.astype(np.uint64).T.copy()
    if not len(axes):
        return np.zeros(len(cells), np.int64)
    one = np.uint64(1)
    for bit in range(bits - 1, 0, -1):
        inside = np.uint64((1 << bit) - 1)
        for axis in axes:
            upper = (axis >> np.uint64(bit)) & one == one
            exchanged = np.where(upper, np.uint64(0), (axes[0] ^ axis) & inside)
            axes[0] ^= np.where(upper, inside, exchanged)
            axis ^= exchanged
    axes = np.bitwise_xor.accumulate(axes, 0)
    turned = np.zeros(len(cells), np.uint64)
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where((axes[-1] >> np.uint64(bit)) & one == one, np.uint64((1 << bit) - 1), np.uint64(0))
    axes ^= turned
    places = np.zeros(len(cells), np.uint64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            places = (places << one) | ((axis >> np.uint64(bit)) & one)
    return places.view(np.int64)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, width) if width else np.zeros((len(column), 0), np.int32)


def scaled(vector: Column, scale: int) -> Column:
    """The vector with each component times ``scale``, rounded down to a 32-bit integer; null if that fails for one."""
    whole = F.transform(vector, lambda x: F.when(F.abs(x.cast("double")) * scale < 2**31, F.floor(x.cast("double") * scale).cast("int")))
    return F.when(~F.exists(whole, lambda x: x.isNull()), whole)


def placed_vectors(rows: DataFrame) -> DataFrame:
    """The rows (id, label, vector, asks) with their vectors' width and their place on the curve."""
    spread = rows.select(F.posexplode("vector").alias("axis", "x")).groupBy("axis").agg(F.variance("x").alias("spread"), F.min("x").alias("low"), F.max("x").alias("high"))
    chosen = spread.orderBy(F.desc("spread"), "axis").limit(CURVE_DIMENSIONS).collect()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = batch.column("width").to_numpy()
            places = np.zeros(batch.num_rows, np.int64)
            for width in np.unique(widths).tolist():
                own = np.flatnonzero(widths == width)
                values = _matrix(batch.column("vector").take(pa.array(own)), width)
                axes = [x for x in chosen if x.axis < width]
                cells = [((values[:, x.axis].astype(np.int64) - x.low) << CURVE_BITS) // (x.high - x.low + 1) for x in axes]
                if axes:
                    places[own] = curve_places(np.stack(cells, 1), CURVE_BITS)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(places)], [*batch.schema.names, "place"])

    return rows.withColumn("width", F.size("vector")).mapInArrow(place, "id long, label long, vector array<int>, asks boolean, width int, place long")


def write_blocks(vectors: DataFrame, folder: str, block_rows: int = BLOCK) -> DataFrame:
    """Write placed vectors to Parquet files in ``folder``; returns the zone maps: file, block, width, low and high.

    A file is written under another name and renamed once it is whole, so a task that runs again does no harm.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = split_root(folder)
        name, out, block, zones = uuid.uuid4().hex, None, 0, []
        for rows in _blocks(batches, block_rows):
            if out is None:
                out = pq.ParquetWriter(store.open_output_stream(f"{path}/{name}.part"), rows.schema)
            out.write_table(rows, row_group_size=block_rows)
            width = rows.column("width")[0].as_py()
            values = _matrix(rows.column("vector").combine_chunks(), width)
            zones.append((f"{name}.parquet", block, width, values.min(0), values.max(0)))
            block += 1
        if out is None:
            return
        out.close()
        store.move(f"{path}/{name}.part", f"{path}/{name}.parquet")
        types = (pa.string(), pa.int32(), pa.int32(), pa.list_(pa.int32()), pa.list_(pa.int32()))
        yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*zones, strict=True), types, strict=True)], ["file", "block", "width", "low", "high"])

    n_files = max(1, -(-vectors.count() // FILE_ROWS))
    ordered = vectors.repartitionByRange(n_files, "width", "place").sortWithinPartitions("width", "place", "id")
    return ordered.mapInArrow(write, "file string, block int, width int, low array<int>, high array<int>")


def _blocks(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.Table]:
    """Tables of at most so many rows from sorted ones, each with vectors of one width."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        widths = batch.column("width").to_numpy()
        at = 0
        while at < batch.num_rows:
            if held and held[0].column("width")[0].as_py() != widths[at]:
                yield pa.Table.from_batches(held)
                held = []
            room = most - sum(x.num_rows for x in held)
            end = min(at + room, int(np.searchsorted(widths, widths[at], "right")))
            held.append(batch.slice(at, end - at))
            at = end
            if sum(x.num_rows for x in held) == most:
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)


class Best:
    """The ``most`` best rows for each of some queries: highest scores first, then smallest ids."""

    def __init__(self, queries: int, most: int):
        self.most = most
        self.least = np.full(queries, -np.inf)  # what a further row must reach
        self.query, self.score, self.id = np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64)

    def add(self, query: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        query, score, ids = (np.concatenate(x) for x in ((self.query, query), (self.score, score), (self.id, ids)))
        order = np.lexsort((ids, -score, query))
        query = query[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        kept = order[rank < self.most]
        self.query, self.score, self.id = query[rank < self.most], score[kept], ids[kept]
        last = query[rank == self.most - 1]
        self.least[last] = score[order[rank == self.most - 1]]


class BlockReader:
    """Reads the blocks that the anchors of one task need."""

    def __init__(self, folder: str, zones: str, width: int):
        self.folder, self.width = folder, width
        self.zones = zones
        self.open: tuple[str, pq.ParquetFile] | None = None

    def _zone_maps(self) -> Iterator[pa.Table]:
        store, path = split_root(self.zones)
        import pyarrow.dataset as ds

        for batch in ds.dataset(path, filesystem=store, format="parquet").to_batches(filter=ds.field("width") == self.width, batch_size=ZONES):
            if batch.num_rows:
                yield batch

    def _read(self, file: str, block: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if self.open is None or self.open[0] != file:
            store, path = split_root(self.folder)
            self.open = file, pq.ParquetFile(store.open_input_file(f"{path}/{file}"))
        rows = self.open[1].read_row_group(block, ["id", "label", "vector"]).combine_chunks()
        vectors = _matrix(rows.column("vector").combine_chunks(), self.width)
        return rows.column("id").to_numpy(), rows.column("label").to_numpy(), vectors.astype(np.float64)

    def search(self, anchors: np.ndarray, labels: np.ndarray, same_label: bool, best: Best, query_anchor: np.ndarray, low: np.ndarray, high: np.ndarray, own_ids: np.ndarray) -> None:
        """Add to ``best`` the rows whose scores with a query's anchor lie in its window from low to high."""
        above, below = np.maximum(anchors, 0), np.minimum(anchors, 0)
        for zone in self._zone_maps():
            smallest, largest = (_matrix(zone.column(x), self.width).astype(np.float64) for x in ("low", "high"))
            most = (above @ largest.T + below @ smallest.T)[query_anchor]
            least = (above @ smallest.T + below @ largest.T)[query_anchor]
            files, blocks = zone.column("file").to_pylist(), zone.column("block").to_pylist()
            for k in np.argsort(-most.max(0, initial=-np.inf), kind="stable").tolist():
                asks = np.flatnonzero((most[:, k] >= np.maximum(low, best.least)) & (least[:, k] <= high))
                if not len(asks):
                    continue
                ids, its_labels, vectors = self._read(files[k], blocks[k])
                needed, of = np.unique(query_anchor[asks], return_inverse=True)
                score = (anchors[needed] @ vectors.T)[of]
                fits = (score >= np.maximum(low, best.least)[asks, None]) & (score <= high[asks, None])
                fits &= (its_labels == labels[query_anchor[asks], None]) == same_label
                fits &= ids != own_ids[query_anchor[asks], None]
                row, column = np.nonzero(fits)
                if len(row):
                    best.add(asks[row], score[row, column], ids[column])


def hard_negatives(rows: DataFrame, anchors: Column, scale: int = 256, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90), block_rows: int = BLOCK) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score for the rows where ``anchors`` holds.

    rows has id, label and vector. Each anchor has its ``positives`` closest rows of the same label, and each of
    them its ``negatives`` closest rows of other labels with scores between the two percentages of the
    positive's score that ``window`` gives. Ties go to the smaller id.
    """
    spark = rows.sparkSession
    with_python(spark)
    columns = F.col("id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), scaled(F.col("vector"), scale).alias("vector")
    whole = rows.select(*columns, F.coalesce(anchors, F.lit(False)).alias("asks")).where("id is not null and label is not null and vector is not null")
    placed = stored(placed_vectors(whole), "placed")
    folder, zones = fresh_dir(spark, "blocks"), fresh_dir(spark, "zones") + "/maps"
    write_blocks(placed.drop("asks"), folder, block_rows).write.parquet(zones)

    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = batch.column("width").to_numpy()
            for width in np.unique(widths).tolist():
                own = np.flatnonzero(widths == width)
                for at in range(0, len(own), TOGETHER):
                    yield mined(batch.take(pa.array(own[at : at + TOGETHER])), width)

    def mined(batch: pa.RecordBatch, width: int) -> pa.RecordBatch:
        reader = BlockReader(folder, zones, width)
        ids, labels = batch.column("id").to_numpy(), batch.column("label").to_numpy()
        vectors, all_anchors = _matrix(batch.column("vector"), width).astype(np.float64), np.arange(len(ids))
        near = Best(len(ids), positives)
        anywhere = np.full(len(ids), np.inf)
        reader.search(vectors, labels, True, near, all_anchors, -anywhere, anywhere, ids)
        hard = Best(len(near.query), negatives)
        lowest, highest = np.ceil(window[0] * near.score / 100), np.floor(window[1] * near.score / 100)
        reader.search(vectors, labels, False, hard, near.query, lowest, highest, ids)
        rank = np.arange(len(hard.query)) - np.searchsorted(hard.query, hard.query) + 1
        columns = ids[near.query][hard.query], near.id[hard.query], rank.astype(np.int32), hard.id, near.score[hard.query].astype(np.int64), hard.score.astype(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"])

    asked = placed.where("asks")
    tasks = max(spark.sparkContext.defaultParallelism, -(-asked.count() // TOGETHER))
    near_each_other = asked.repartitionByRange(tasks, "width", "place")
    return near_each_other.mapInArrow(mine, "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
