"""The event archive: months in order, late events, repeated and stopped runs."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil

import pytest

from lakeshore.operators.archive import archive_month, read_archive
from lakeshore.session import fresh_dir

SCHEMA = "event_id STRING, event_time TIMESTAMP, arrived_at TIMESTAMP"


def at(month: int, day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2026, month, day, hour, tzinfo=dt.timezone.utc)


# Made-up events: some of each day arrive in a later month.
EVENTS = [(f"e{k}", at(1 + k % 3, 1 + k % 4, k % 24), at(min(4, 1 + k % 3 + (k % 7 == 0)), 20)) for k in range(200)]


@pytest.fixture
def archive(spark):
    path = fresh_dir(spark, "archive-test") + "/archive"
    events = spark.createDataFrame(EVENTS, SCHEMA)
    assert read_archive(events, path).count() == 0
    for month in ("2026-01", "2026-02", "2026-03", "2026-04"):
        archive_month(events, path, month, rows_per_file=10)
    return events, path


def rows_of(events, path) -> list:
    return sorted((r.event_id, r.day.isoformat(), r.last_run) for r in read_archive(events, path).collect())


def expected() -> list:
    last: dict = {}
    for _, happened, arrived in EVENTS:
        last[happened.date()] = max(last.get(happened.date(), ""), f"{arrived:%Y-%m}")
    return sorted((e, happened.date().isoformat(), last[happened.date()]) for e, happened, _ in EVENTS)


def files_of(path: str) -> dict[str, list[str]]:
    return {os.path.basename(day): sorted(glob.glob(f"{day}/*.parquet")) for day in glob.glob(f"{path}/day=*")}


def test_months_add_up(archive):
    events, path = archive
    assert rows_of(events, path) == expected()
    sizes: dict[str, int] = {}
    for _, day, _ in expected():
        sizes[f"day={day}"] = sizes.get(f"day={day}", 0) + 1
    assert {day: len(files) for day, files in files_of(path).items()} == {day: -(-n // 10) for day, n in sizes.items()}


def test_a_month_run_again_writes_nothing(archive):
    events, path = archive
    before = files_of(path)
    for month in ("2026-02", "2026-04"):
        archive_month(events, path, month, rows_per_file=10)
    assert files_of(path) == before


def test_a_lost_day_is_mended(archive):
    events, path = archive
    shutil.rmtree(glob.glob(f"{path}/day=*")[0])  # as if a run had stopped while it replaced the day
    for month in ("2026-01", "2026-02", "2026-03", "2026-04"):
        archive_month(events, path, month, rows_per_file=10)
    assert rows_of(events, path) == expected()


def test_late_events_leave_other_days_alone(archive, spark):
    events, path = archive
    before = files_of(path)
    late = spark.createDataFrame([*EVENTS, ("late", at(1, 2), at(5, 1))], SCHEMA)
    archive_month(late, path, "2026-05", rows_per_file=10)
    after = files_of(path)
    assert {day for day in after if after[day] != before[day]} == {"day=2026-01-02"}
    assert {r.last_run for r in read_archive(late, path).where("day = '2026-01-02'").collect()} == {"2026-05"}
