"""Changes between versions of a table, on made-up rows and on the task table after its merge."""

from __future__ import annotations

import datetime as dt
import os

from lakeshore.operators.changes import apply_changes, table_changes
from lakeshore.plans.task_events import task_change_feed, task_state_upsert

UTC = dt.timezone.utc
SCHEMA = "id BIGINT, name STRING, size INT, at TIMESTAMP, body BINARY"
AT = dt.datetime(2026, 3, 29, 1, 30, 0, 5, tzinfo=UTC)
# Made-up versions of a small table.
OLD = [(1, "a", 1, AT, b"\xff"), (2, "b ", None, None, None), (3, "gone", 3, None, None), (4, "same", 4, AT, b"")]
NEW = [(1, "A", 1, AT + dt.timedelta(microseconds=1), b"\xfe"), (2, "b", 0, None, None), (4, "same", 4, AT, b""), (5, "", None, AT, None)]


def test_each_differing_value_is_listed(spark):
    old, new = spark.createDataFrame(OLD, SCHEMA), spark.createDataFrame(NEW, SCHEMA)
    got = sorted(tuple(r) for r in table_changes(old, new, "id").collect())
    assert got == sorted([
        (1, "update", "name", "a", "A"),
        (1, "update", "at", "2026-03-29T01:30:00.000005Z", "2026-03-29T01:30:00.000006Z"),
        (1, "update", "body", "FF", "FE"),
        (2, "update", "name", "b ", "b"),
        (2, "update", "size", None, "0"),
        (3, "delete", "name", "gone", None),
        (3, "delete", "size", "3", None),
        (5, "insert", "name", None, ""),
        (5, "insert", "at", None, "2026-03-29T01:30:00.000005Z"),
    ])
    assert table_changes(new, new, "id").count() == 0


def test_times_are_utc_in_any_session(spark):
    old, new = spark.createDataFrame(OLD[:1], SCHEMA), spark.createDataFrame(NEW[:1], SCHEMA)
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")  # where this hour is skipped
    try:
        times = [r.old_value for r in table_changes(old, new, "id").where("column_name = 'at'").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert times == ["2026-03-29T01:30:00.000005Z"]


def test_changes_carry_a_copy_over(spark):
    old, new = spark.createDataFrame(OLD, SCHEMA), spark.createDataFrame(NEW, SCHEMA)
    followed = apply_changes(old, table_changes(old, new, "id"), "id")
    assert followed.columns == old.columns
    assert sorted(map(tuple, followed.collect())) == sorted(map(tuple, new.collect()))


def test_feed_of_the_task_merge(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    tasks = spark.read.parquet(f"{folder}/gen_tasks.parquet")
    merged = {r.task_id: r for r in task_state_upsert(spark, folder).collect()}
    before = {r.task_id: r for r in tasks.collect()}
    changed = {
        (task, column)
        for task, row in merged.items()
        for column in tasks.columns
        if column != "task_id" and row[column] != (before[task][column] if task in before else None)
    }
    feed = task_change_feed(spark, folder).checkpoint()
    rows = feed.collect()
    assert len(rows) == len(changed) > 0
    assert {(r.task_id, r.column_name) for r in rows} == changed
    assert {r.task_id for r in rows if r.action == "insert"} == merged.keys() - before.keys()
    assert sorted(map(tuple, apply_changes(tasks, feed, "task_id").collect()), key=lambda r: r[0]) == sorted((tuple(r) for r in merged.values()), key=lambda r: r[0])
