"""The stream of landing files and the reading of their lines in ranges."""

from __future__ import annotations

import io
import os
import random

import pyarrow as pa

from lakeshore.session import fresh_dir
from lakeshore.sources.fs import local_path
from lakeshore.sources.landing import landing_stream, lines_of_range, read_lines


def _write(root: str, key: str, content: bytes) -> None:
    path = os.path.join(local_path(root), key)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(content)


def _expected(content: bytes) -> list[tuple[int, str]]:
    lines = content.split(b"\n")
    return list(enumerate((x.decode("utf-8", "replace") for x in (lines[:-1] if lines[-1] == b"" else lines)), 1))


def test_ranges_hold_each_line_once():
    chance = random.Random(9)
    for _ in range(300):
        content = b"".join(chance.choice([b"\n", b"a", b"bc", b"\xff", "é".encode()]) for _ in range(chance.randint(0, 30)))
        cuts = [0, *sorted({chance.randint(0, len(content)) for _ in range(chance.randint(0, 5))} - {0, len(content)}), len(content)]
        found = []
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            for batch in lines_of_range(pa.PythonFile(io.BytesIO(content), "r"), "x", start, end, content[:start].count(b"\n")):
                found += zip(batch.column("line_no").to_pylist(), batch.column("line").to_pylist(), strict=True)
        assert found == _expected(content)


def test_stream_names_each_file_once_whatever_its_name(spark):
    root, checkpoint = fresh_dir(spark, "t-land"), fresh_dir(spark, "t-land-ck")
    batches: list[tuple[int, list]] = []
    # Made-up files with names that file readers commonly skip or misread.
    waves = [{"in/_x.jsonl": b"1\n2", "in/.x.jsonl": b"3\n\n", "out/y": b"no"}, {}, {"in/a b/g[1]%20+é.jsonl": b"4", "in/_x.jsonl": b"rewritten"}, {"in/empty": b""}]
    for wave in waves:
        for key, content in wave.items():
            _write(root, key, content)

        def keep(batch, batch_id):
            files = batch.persist()
            lines = read_lines(files, root, range_bytes=2).collect()
            batches.append((batch_id, sorted(r.source_file for r in files.collect()), sorted((r.source_file, r.line_no, r.line) for r in lines)))

        query = landing_stream(spark, root, "in/", checkpoint).writeStream.foreachBatch(keep)
        query.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
    assert [x[1] for x in batches] == [["in/.x.jsonl", "in/_x.jsonl"], ["in/a b/g[1]%20+é.jsonl"], ["in/empty"]]
    assert batches[0][2] == [("in/.x.jsonl", 1, "3"), ("in/.x.jsonl", 2, ""), ("in/_x.jsonl", 1, "1"), ("in/_x.jsonl", 2, "2")]
    assert [x[2] for x in batches[1:]] == [[("in/a b/g[1]%20+é.jsonl", 1, "4")], []]


def test_small_files_share_tasks(spark):
    root = fresh_dir(spark, "t-small")
    for k in range(100):
        _write(root, f"in/{k}", b"x\n")
    files = spark.createDataFrame([(f"in/{k}", 2) for k in range(100)], "source_file STRING, file_size BIGINT")
    lines = read_lines(files, root)
    assert lines.count() == 100 and lines.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
