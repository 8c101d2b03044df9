"""Text and Parquet round trips return exactly what was written."""

from __future__ import annotations

import os

from lakeshore.session import fresh_dir
from lakeshore.sources import files


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_json_lines_round_trip(spark, data_root):
    tasks = spark.read.parquet(os.path.join(data_root, "sf0.001", "gen_tasks.parquet"))
    root = fresh_dir(spark, "t-json")
    files.write_json_lines(tasks, root, "json/gen_tasks.jsonl")
    back = files.read_json(spark, root, "json/gen_tasks.jsonl", schema=tasks.schema)
    assert _same(tasks, back)


def test_csv_round_trip(spark, data_root):
    events = spark.read.parquet(os.path.join(data_root, "sf0.001", "events.parquet"))
    root = fresh_dir(spark, "t-csv")
    files.write_csv(events, root, "csv/events/")
    back = files.read_csv(spark, root, "csv/events/", schema=events.schema)
    assert _same(events, back)


def test_parquet_single_file_and_folder(spark, data_root):
    store = spark.read.parquet(os.path.join(data_root, "sf0.001", "store_objects.parquet"))
    root = fresh_dir(spark, "t-parquet")
    files.write_parquet_file(store, root, "one.parquet")
    files.write_parquet(store.repartition(3), root, "many/")
    files.write_parquet(store.repartition(3), root, "many/")
    assert _same(store, files.read_parquet(spark, root, "one.parquet"))
    assert _same(store, files.read_parquet(spark, root, "many/"))
