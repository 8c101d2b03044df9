"""Streams of task events: the exact watermark, late events and the latest state."""

from __future__ import annotations

import json
import os

from lakeshore.session import fresh_dir
from lakeshore.sources.fs import local_path
from lakeshore.streaming import task_streams


def _land(root: str, name: str, *events: tuple) -> None:
    """A made-up landing file of events (event_id, task_id, status, event_time)."""
    folder = os.path.join(local_path(root), "in")
    os.makedirs(folder, exist_ok=True)
    names = ("event_id", "task_id", "status", "event_time")
    with open(os.path.join(folder, name), "w", encoding="utf-8") as out:
        out.writelines(json.dumps(dict(zip(names, event, strict=True))) + "\n" for event in events)


FIRST = ("a", 1, "PENDING", "2026-05-02T12:00:00.500000Z")
SECOND = [
    ("at", 1, "PENDING", "2026-05-01T12:00:00.500000Z"),  # exactly at the watermark
    ("late", 2, "FAILED", "2026-05-01T12:00:00.499999Z"),
    ("a", 1, "PENDING", "2026-05-02T12:00:00.500000Z"),
]


def test_events_at_the_watermark_count_and_late_ones_are_kept(spark):
    root, place = fresh_dir(spark, "t-windows"), fresh_dir(spark, "t-windows-ck")
    windows, passed = (task_streams.new_tables(spark, f"default.t_{name}", name) for name in ("windows", "passed"))
    for table in (windows.result, windows.batches, task_streams.late_table(windows), passed.result, passed.batches):
        spark.sql(f"DROP TABLE IF EXISTS {table}")
    for name, events in (("1", [FIRST]), ("2", SECOND)):
        _land(root, name, *events)
        task_streams.status_windows(spark, task_streams.landed_files(spark, root, "in"), windows, f"{place}/w", run_id=name)
        task_streams.dedupe_events(spark, task_streams.landed_files(spark, root, "in"), passed, f"{place}/d")
    counts = {(str(r.window_start), r.status): r.n_events for r in task_streams.window_counts(spark, windows).collect()}
    assert counts == {("2026-05-02 12:00:00", "PENDING"): 2, ("2026-05-01 12:00:00", "PENDING"): 1}
    late = spark.table(task_streams.late_table(windows)).collect()
    assert [(r.event_id, r.source_file, r.delay_seconds, r.run_id) for r in late] == [("late", "in/2", 86_400, "2")]
    spark.catalog.refreshTable(passed.result)
    assert sorted((r.event_id, r.source_file) for r in spark.table(passed.result).collect()) == [("a", "in/1"), ("at", "in/2")]


def test_files_of_one_batch_arrive_together(spark):
    root, place = fresh_dir(spark, "t-state"), fresh_dir(spark, "t-state-ck")
    tables = task_streams.new_tables(spark, "default.t_state", "state")
    for table in ("default.t_state", "default.t_state_seen", tables.batches):
        spark.sql(f"DROP TABLE IF EXISTS {table}")
    # Two made-up events at one instant: the greater event id decides, not the file that is older.
    _land(root, "1", ("z", 1, "SUCCEEDED", "2026-05-02T12:00:00Z"))
    old = os.path.join(local_path(root), "in", "1")
    os.utime(old, (os.path.getmtime(old) - 500,) * 2)
    _land(root, "2", ("b", 1, "FAILED", "2026-05-02T12:00:00Z"))
    task_streams.latest_state_upsert(spark, task_streams.landed_files(spark, root, "in"), "default.t_state", "default.t_state_seen", tables, place)
    spark.catalog.refreshTable("default.t_state")
    assert [(r.task_id, r.status, r.n_events) for r in spark.table("default.t_state").collect()] == [(1, "SUCCEEDED", 2)]


def test_silent_tasks_are_reported_once(spark):
    root, place = fresh_dir(spark, "t-stalled"), fresh_dir(spark, "t-stalled-ck")
    states, stalled = (task_streams.new_tables(spark, f"default.{name}", name) for name in ("t_silent_state", "t_silent"))
    for table in (states.result, "default.t_silent_seen", states.batches, stalled.result, stalled.batches):
        spark.sql(f"DROP TABLE IF EXISTS {table}")
    # Made-up waves: task 1 falls silent twice, task 2 finishes, task 3 is silent for exactly a day at first.
    waves = [
        [("a", 1, "PENDING", "2026-05-01T00:00:00Z"), ("b", 2, "FAILED", "2026-05-01T00:00:00Z"), ("c", 3, "PENDING", "2026-05-01T12:00:00Z"), ("d", 4, "SUCCEEDED", "2026-05-02T12:00:00Z")],
        [("e", 4, "SUCCEEDED", "2026-05-02T12:00:00.000001Z")],
        [("f", 1, "IN_PROGRESS", "2026-05-02T13:00:00Z"), ("g", 5, "CANCELED", "2026-05-04T00:00:00Z")],
    ]
    for wave, events in enumerate(waves, 1):
        _land(root, f"{wave}", *events)
        task_streams.latest_state_upsert(spark, task_streams.landed_files(spark, root, "in"), states.result, "default.t_silent_seen", states, place)
        for _ in range(2):
            task_streams.report_stalled(spark, states.result, stalled, wave)
    task_streams.report_stalled(spark, states.result, stalled, 1)
    spark.catalog.refreshTable(stalled.result)
    rows = sorted((r.wave, r.task_id, r.status, r.silent_seconds) for r in spark.table(stalled.result).collect())
    assert rows == [(1, 1, "PENDING", 129_600), (2, 3, "PENDING", 86_400), (3, 1, "IN_PROGRESS", 126_000)]


def test_a_stream_needs_no_task_for_each_file(spark, monkeypatch):
    root, place = fresh_dir(spark, "t-many"), fresh_dir(spark, "t-many-ck")
    tables = task_streams.new_tables(spark, "default.t_many", "many")
    for table in (tables.result, tables.batches, task_streams.late_table(tables)):
        spark.sql(f"DROP TABLE IF EXISTS {table}")
    for k in range(50):
        _land(root, f"{k}", (f"{k}", k, "PENDING", "2026-05-02T12:00:00Z"))
    queries, run = [], task_streams._run
    monkeypatch.setattr(task_streams, "_run", lambda *how: queries.append(run(*how)))
    task_streams.status_windows(spark, task_streams.landed_files(spark, root, "in"), tables, place)
    assert [r.n_events for r in task_streams.window_counts(spark, tables).collect()] == [50]
    tracker = spark.sparkContext.statusTracker()
    stages = [stage for job in tracker.getJobIdsForGroup(str(queries[0].runId)) for stage in tracker.getJobInfo(job).stageIds]
    assert stages and max(info.numTasks for info in map(tracker.getStageInfo, stages) if info) < 50
