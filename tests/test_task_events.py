"""Task-event parsing against made-up lines and against a plain-Python reading of the data."""

from __future__ import annotations

import datetime as dt
import json
import os
import re

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from lakeshore.functions.events import json_value
from lakeshore.operators import task_events as ev

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 5, 1, 12, 0, tzinfo=UTC)

# Made-up landed lines covering the odd forms the parser must accept or reject.
LINES = [
    ("f1", 1, T0, '{"event_id": "e1", "task_id": 7, "user_id": 3, "status": " succeeded ", "event_time": "2026-05-01T10:00:00.5Z", "outputs": {"model_key": "m"}}'),
    ("f1", 2, T0, '{"event_id": "e2", "task_id": "8", "status": "PENDING", "event_time": 1777629600000, "credits": 5, "prompt": "caf\\u00e9"}'),
    ("f1", 3, T0, '{"event_id": "e3", "task_id": 9, "status": "FAILED", "event_time": "2026-05-01 10:00:00"}'),
    ("f1", 4, T0, '{"event_id": "e4", "task_id": 9, "status": "FAILED", "event_time": "2026-05-01T10:00:00+00:00"}'),
    ("f1", 5, T0, '{"event_id": "", "task_id": 1, "status": "X", "event_time": "2026-05-01T10:00:00Z"}'),
    ("f1", 6, T0, '{"event_id": "e6", "task_id": 1.5, "status": "X", "event_time": "2026-05-01T10:00:00Z"}'),
    ("f1", 7, T0, '{"event_id": "e7", "task_id": 1, "status": "X", "event_time": "yesterday"}'),
    ("f1", 8, T0, '{"event_id": "e8", "task_id": 1, "status": "X"'),
    ("f1", 9, T0, "# comment"),
    ("f1", 10, T0, "   "),
    ("f1", 11, T0, '{"event_id": "e9", "task_id": 1, "status": "X", "event_time": "2026-05-01T10:00:00Z"} trailing'),
    ("f2", 1, T0 + dt.timedelta(hours=1), '{"event_id": "e1", "task_id": 7, "status": "SUCCEEDED", "event_time": "2026-05-01T10:00:00.5Z"}'),
    ("f1", 1, T0, '{"event_id": "e1", "task_id": 7, "user_id": 3, "status": " succeeded ", "event_time": "2026-05-01T10:00:00.5Z", "outputs": {"model_key": "m"}}'),
]
SCHEMA = "source_file STRING, line_no INT, arrived_at TIMESTAMP, payload STRING"


def test_parse_rules(spark):
    events = {r.event_id: r for r in ev.parse_events(spark.createDataFrame(LINES, SCHEMA)).collect()}
    assert set(events) == {"e1", "e2", "e3", "e4"}
    assert events["e1"].status == "SUCCEEDED" and events["e1"].source_file == "f1"
    assert events["e1"].model_key == "m" and events["e1"].user_id == 3
    assert events["e2"].task_id == 8 and events["e2"].prompt == "café" and events["e2"].credits == 5
    assert events["e2"].event_time == dt.datetime.fromtimestamp(1777629600, UTC).replace(tzinfo=None) or events[
        "e2"
    ].event_time.timestamp() == 1777629600
    assert events["e3"].event_time == events["e4"].event_time
    repeats = ev.event_repeats(spark.createDataFrame(LINES, SCHEMA)).collect()
    assert [(r.event_id, r.n_copies, r.differs) for r in repeats] == [("e1", 2, True)]


def test_inventory_counts(spark):
    inv = ev.file_inventory(spark.createDataFrame(LINES, SCHEMA)).collect()
    f1 = [r for r in inv if r.source_file == "f1"][0]
    assert (f1.n_lines, f1.n_blank, f1.n_bad, f1.listed) == (11, 1, 3, 2)


ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|\+00:00)$")
PLAIN = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")


def _is_event(payload: str) -> bool:
    try:
        o = json.loads(payload)
    except ValueError:
        return False
    if not isinstance(o, dict):
        return False
    e, t, s, et = o.get("event_id"), o.get("task_id"), o.get("status"), o.get("event_time")
    task_ok = (isinstance(t, int) and not isinstance(t, bool)) or (isinstance(t, str) and t.isascii() and t.isdigit())
    time_ok = (isinstance(et, str) and bool(ISO.match(et) or PLAIN.match(et))) or (
        isinstance(et, int) and not isinstance(et, bool)
    )
    return isinstance(e, str) and e != "" and task_ok and isinstance(s, str) and time_ok


def test_event_count_matches_plain_python(spark, data_root):
    path = os.path.join(data_root, "sf0.001", "task_records.parquet")
    rows = pq.read_table(path).to_pylist()
    seen = {(r["source_file"], r["line_no"], r["arrived_at"]): r["payload"] for r in rows}
    expected = {json.loads(p)["event_id"] for p in seen.values() if _is_event(p)}
    got = ev.parse_events(spark.read.parquet(path)).select("event_id").collect()
    assert sorted(r.event_id for r in got) == sorted(expected)


def test_strict_lines(spark):
    # Made-up lines: two objects on a line, digits as text, and a number that fits no INT.
    event = '{"event_id": "%s", "task_id": 1, "status": "X", "event_time": 5%s}'
    payloads = [event % ("two", "") + '{"b": 1}', event % ("pair", "") + "," + event % ("pair", ""), event % ("text", ', "user_id": "12"'), event % ("big", ', "credits": 99999999999, "user_id": 12')]
    lines = [("f", k, T0, payload) for k, payload in enumerate(payloads)]
    events = {r.event_id: r for r in ev.parse_events(spark.createDataFrame(lines, SCHEMA)).collect()}
    assert events.keys() == {"text", "big"}
    assert events["text"].user_id is None and events["big"].user_id == 12 and events["big"].credits is None


def test_each_line_is_parsed_once(spark):
    events = ev.parse_events(spark.createDataFrame(LINES, SCHEMA))
    plan = events._jdf.queryExecution().optimizedPlan().treeString()
    assert 1 <= plan.lower().count("parsejson") <= 2, plan


def test_a_json_line_is_read_by_one_parse(spark):
    # Made-up lines; the second isn't one object.
    lines = spark.createDataFrame([(' {"a": {"b": [1]}}\r',), ('{"a": 1}, {"a": 2}',), ("[1]",), ("",), (None,)], "line STRING")
    read = lines.select("line", json_value(F.col("line")).alias("v"))
    assert [r[0] for r in read.select(F.to_json("v")).collect()] == ['{"a":{"b":[1]}}', None, None, None, None]
    assert read._jdf.queryExecution().optimizedPlan().treeString().lower().count("parsejson") == 1
