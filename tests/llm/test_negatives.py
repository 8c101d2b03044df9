"""Hard negatives against a search through all pairs, and the curve that orders the blocks."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeshore.llm import negatives

FIELDS = "id long, label int, vector array<float>, width string, place string, asks string"


def made_up_rows() -> list[tuple]:
    """Vectors made up for this test, around three centres per label, with ties, repeats and rows that take no part."""
    chance = random.Random(4)
    centres = [[chance.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    rows = []
    for i in range(700):
        near = chance.choice(centres)
        rows.append((i * 3, i % 5, [float(np.float32(x + chance.gauss(0, 0.6))) for x in near]))
    rows += [(9_000 + i, i % 2, rows[7][2]) for i in range(30)]
    rows += [(10_000, 1, [0.0] * 6), (10_020, 7, rows[3][2]), (10_040, 2, [1.0, -2.0]), (10_041, 2, [1.0, -1.0]), (10_042, 3, [0.5, -1.0]), (10_060, 4, [])]
    odd = [(None, 1, rows[0][2]), (20, None, rows[0][2]), (40, 1, None), (80, 1, [1.0, None] * 3), (100, 1, [math.nan] * 6), (160, 1, [math.inf] + [0.0] * 5), (200, 1, [1e30] + [0.0] * 5)]
    return [(*row, "own", "own", "own") for row in rows + odd]


def expected(rows: list[tuple], every: int) -> set[tuple]:
    usable = []
    for i, label, vector, *_ in rows:
        if None not in (i, label, vector) and all(x is not None and math.isfinite(x) and abs(x) < 2**23 for x in vector):
            usable.append((i, label, [math.floor(256 * x) for x in vector]))
    found = set()
    for anchor, label, vector in usable:
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, other, strict=True)), i, kind) for i, kind, other in usable if i != anchor and len(other) == len(vector))
        for positive, i, _ in [x for x in scored if x[2] == label][:5]:
            hard = [x for x in scored if x[2] != label and 30 * -positive <= 100 * -x[0] <= 90 * -positive][:10]
            found |= {(anchor, i, rank, j, -positive, -score) for rank, (score, j, _) in enumerate(hard, 1)}
    return found


@pytest.mark.parametrize("block", [16, negatives.BLOCK])
def test_hard_negatives(spark, block):
    rows = made_up_rows()
    frame = spark.createDataFrame(rows, FIELDS).repartition(3)
    found = negatives.hard_negatives(frame, F.col("id") % 20 == 0, block_rows=block).collect()
    assert len(found) > 500
    assert len(found) == len(set(map(tuple, found))) and set(map(tuple, found)) == expected(rows, 20)
    assert negatives.hard_negatives(frame.limit(0), F.col("id") % 20 == 0).count() == 0


def test_curve_visits_neighbours():
    for axes, bits in ((1, 4), (2, 4), (3, 3), (4, 2)):
        cells = np.stack(np.meshgrid(*[range(1 << bits)] * axes), -1).reshape(-1, axes)
        places = negatives.curve_places(cells, bits)
        assert sorted(places.tolist()) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(places)], axis=0)).sum(1) == 1).all()


def test_bounds_spare_blocks(spark, monkeypatch):
    read = []
    # Two far groups of made-up vectors: an anchor needs no block of the other group.
    rows = [(i, i % 2, [10.0 if i < 64 else -10.0, i / 64]) for i in range(128)]
    frame = spark.createDataFrame(rows, "id long, label int, vector array<float>").selectExpr("*", "id = 0 asks")
    placed = negatives.placed_vectors(frame.withColumn("vector", negatives.scaled(F.col("vector"), 256)).select("id", F.col("label").cast("long"), "vector", "asks"))
    folder, zones = negatives.fresh_dir(spark, "t-blocks"), negatives.fresh_dir(spark, "t-zones") + "/maps"
    negatives.write_blocks(placed.drop("asks"), folder, block_rows=8).write.parquet(zones)
    reader = negatives.BlockReader(folder, zones, 2)
    whole_read = reader._read
    monkeypatch.setattr(reader, "_read", lambda *block: read.append(block) or whole_read(*block))
    best = negatives.Best(1, 5)
    reader.search(np.array([[2560.0, 0.0]]), np.array([0]), True, best, np.array([0]), np.array([-np.inf]), np.array([np.inf]), np.array([0]))
    assert best.id.tolist() == [2, 4, 6, 8, 10] and len(read) <= 8
