"""Profiles of made-up tables, found through the catalog."""

from __future__ import annotations

import datetime as dt

from lakeshore.operators.profile import profile_schema, profile_tables

AT = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
LONG = "x" * 40
SCHEMA = "id INT, `odd name` STRING, body BINARY, at TIMESTAMP, ratio DOUBLE, tags ARRAY<STRING>"
# Made-up rows with text that differs in case, blanks and Unicode form, and times that differ by a microsecond.
ROWS = [
    (1, "é", b"", AT, 0.0, ["a, b"]),
    (2, "é", b"\xff", AT + dt.timedelta(microseconds=1), -0.0, ["a", "b"]),
    (3, "E", None, AT, 1.5, None),
    (4, "e", b"\xff" * 50, None, None, []),
    (5, "e ", b"\xff" * 50, None, None, [None]),
    (6, "", b"\xff" * 51, None, None, ["null"]),
    (7, LONG, None, None, None, None),
    (8, LONG + " ", None, None, None, None),
]
EXPECTED = {
    "id": (8, 0, 8, True),
    "odd name": (8, 0, 8, True),
    "body": (8, 3, 4, False),
    "at": (8, 5, 2, False),
    "ratio": (8, 5, 2, False),
    "tags": (8, 3, 5, False),
}


def _by_column(profile) -> dict:
    return {r.column_name: (r.n_rows, r.n_nulls, r.n_distinct, r.is_key) for r in profile.collect()}


def test_values_are_told_apart_byte_for_byte(spark):
    assert _by_column(profile_tables({"t": spark.createDataFrame(ROWS, SCHEMA)})) == EXPECTED


def test_doubled_rows_double_the_counts_only(spark):
    rows = spark.createDataFrame(ROWS, SCHEMA)
    doubled = _by_column(profile_tables({"t": rows.unionAll(rows)}))
    assert doubled == {name: (2 * n, 2 * nulls, distinct, False) for name, (n, nulls, distinct, _) in EXPECTED.items()}


def test_schema_is_read_from_the_catalog(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS profiled_here")
    assert profile_schema(spark, "profiled_here").count() == 0
    spark.createDataFrame(ROWS, SCHEMA).select("id", "at").write.mode("overwrite").saveAsTable("profiled_here.filled")
    spark.createDataFrame([], "a INT, b STRING").write.mode("overwrite").saveAsTable("profiled_here.empty")
    got = {(r.table_name, r.column_name): (r.n_rows, r.n_nulls, r.n_distinct, r.is_key) for r in profile_schema(spark, "profiled_here").collect()}
    assert got == {("filled", "id"): EXPECTED["id"], ("filled", "at"): EXPECTED["at"], ("empty", "a"): (0, 0, 0, False), ("empty", "b"): (0, 0, 0, False)}
    spark.sql("DROP DATABASE profiled_here CASCADE")
