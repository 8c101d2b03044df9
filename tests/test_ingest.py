"""Folder-to-table loads: each path once, blank and bad lines, restarts and checkpoints."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from lakeshore.session import fresh_dir
from lakeshore.sources import objects
from lakeshore.sources.fs import local_path
from lakeshore.streaming import repair as repair_module
from lakeshore.streaming.repair import merge_tables


def _write(root: str, key: str, text: str) -> None:
    path = os.path.join(local_path(root), key)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_a_stopped_merge_runs_again_without_doubled_rows(spark, monkeypatch):
    spark.sql("DROP TABLE IF EXISTS default.merged")
    place = fresh_dir(spark, "t-merged")

    def run_table(name: str, schema: str, *rows: tuple) -> None:
        spark.createDataFrame(rows, schema).write.option("path", f"{place}/{name}-{rows[0][0]}").saveAsTable(f"default.{name}")

    run_table("run_a", "x INT, y STRING", (1, "a"), (1, "a"))
    run_table("run_b", "y STRING, z INT", ("b", 2))
    whole = repair_module.replace_part

    def stops(rows, name, **part):
        whole(rows, name, **part)
        raise KeyboardInterrupt

    monkeypatch.setattr(repair_module, "replace_part", stops)
    for _ in range(2):
        with pytest.raises(KeyboardInterrupt):
            merge_tables(spark, ["run_a", "run_b"], "merged", f"{place}/all")
    monkeypatch.undo()
    merge_tables(spark, ["run_a", "run_b"], "merged", f"{place}/all")
    run_table("run_a", "x INT, y STRING", (5, "later"))
    merge_tables(spark, ["run_a"], "merged")
    found = sorted(((r.source_table, r.x, r.y, r.z) for r in spark.table("default.merged").collect()), key=str)
    assert found == [("run_a", 1, "a", None), ("run_a", 1, "a", None), ("run_a", 5, "later", None), ("run_b", None, "b", 2)]
    assert not spark.catalog.tableExists("default.run_a") and not spark.catalog.tableExists("default.run_b")
