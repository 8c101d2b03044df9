"""The asset catalog, releases of models, and the hourly backlog, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import hashlib

from lakeshore.operators.assets import asset_catalog, publish_models
from lakeshore.operators.task_events import hourly_backlog
from lakeshore.session import fresh_dir
from lakeshore.sources import objects

STORE = [
    ("assets/u1/7/model.glb", b"model"),
    ("assets/u1/7/meta.json", b'{\n "vertices": 12, "textures": "two"\n}'),
    ("assets/u1/8/meta.json", b'{"vertices": 1} {}'),
    ("assets/u1/", b""),
    ("exports/1/model.glb", b"other"),
]
TASKS = [(9, 1, "remesh", None, "b", "assets/u1/7/model.glb"), (7, 1, "text-to-3d", "bold", "a", "assets/u1/7/model.glb"), (8, 1, "remesh", None, None, "gone/model.glb"), (6, 1, "remesh", None, None, None)]
TASK_FIELDS = "task_id long, user_id long, mode string, art_style string, prompt string, model_key string"


def test_asset_catalog(spark):
    store, tasks = spark.createDataFrame(STORE, "key string, content binary"), spark.createDataFrame(TASKS, TASK_FIELDS)
    rows = sorted(tuple(row) for row in asset_catalog(store, tasks).collect())
    assert rows == [("assets/u1/7/", 2, 43, True, False, 12, None, 7, 1, "text-to-3d", "a"), ("assets/u1/8/", 1, 18, False, False, None, None, None, None, None, None)]


def test_models_are_published_once_per_task(spark):
    root, release = fresh_dir(spark, "release-store"), fresh_dir(spark, "release")
    store = spark.createDataFrame([row for row in STORE if not row[0].endswith("/")], "key string, content binary")
    objects.materialise(objects.put(store, root))
    tasks = spark.createDataFrame(TASKS, TASK_FIELDS)
    first = publish_models(spark, tasks, root, release).collect()
    again = publish_models(spark, tasks, root, release)
    assert sorted(first) == sorted(again.collect())
    assert {row.task_id: row.digest for row in first} == dict.fromkeys((7, 9), hashlib.sha256(b"model").hexdigest())
    assert {row.key for row in objects.list_objects(spark, release, "models/").collect()} == {"models/7.glb", "models/9.glb"}


def test_backlog_counts_unfinished_tasks(spark):
    at = lambda hour, minute: dt.datetime(2026, 5, 1, hour, minute)
    rows = [(1, "PENDING", at(1, 0)), (1, "IN_PROGRESS", at(1, 30)), (2, "PENDING", at(2, 0)), (1, "SUCCEEDED", at(5, 59)), (2, "PENDING", at(5, 0)), (3, "PENDING", at(6, 0))]
    events = spark.createDataFrame([(f"e{k}", *row, row[2]) for k, row in enumerate(rows)], "event_id string, task_id long, status string, event_time timestamp, arrived_at timestamp")
    counts = [(row.hour.hour, row.n_waiting, row.n_running) for row in hourly_backlog(events).orderBy("hour").collect()]
    assert counts == [(1, 0, 1), (2, 1, 1), (5, 1, 0), (6, 2, 0)]
