"""Names, catalog writes, SQL binding, batches and set filters."""

from __future__ import annotations

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from lakeshore.functions.names import Namespace, normalise_target_name, split_table_name
from lakeshore.operators.sql import filter_in, map_batches, rechunk, run_sql
from lakeshore.session import fresh_dir
from lakeshore.sources.tables import external_location, read_table, write_table


def test_name_rules():
    assert split_table_name("t") == ("spark_catalog", "default", "t")
    assert split_table_name("s.t") == ("spark_catalog", "s", "t")
    assert split_table_name("c.s.t") == ("c", "s", "t")
    assert split_table_name("s.t", schema="x") == ("spark_catalog", "x", "t")
    assert split_table_name("t", Namespace("c", "s"), catalog="k") == ("k", "s", "t")
    with pytest.raises(ValueError):
        split_table_name("a.b.c.d")
    assert normalise_target_name("run-1.out") == "run_1_out"
    assert normalise_target_name("täsk events") == "t_sk_events"


def test_write_modes(spark):
    spark.sql("DROP TABLE IF EXISTS default.t_modes")
    location = fresh_dir(spark, "t-modes")
    first = spark.createDataFrame([(1, "a"), (2, None)], "id BIGINT, v STRING")
    write_table(spark, first, "t_modes", mode="append", path=location)
    write_table(spark, first.select("v", "id"), "t_modes", mode="append")
    assert read_table(spark, "default.t_modes").count() == 4
    with pytest.raises(AnalysisException):
        write_table(spark, first.withColumn("extra", F.lit(1)), "t_modes", mode="append")
    assert read_table(spark, "t_modes").count() == 4
    write_table(spark, first.limit(1), "t_modes", mode="ignore")
    assert read_table(spark, "t_modes").count() == 4
    with pytest.raises(AnalysisException):
        write_table(spark, first, "t_modes", mode="error")
    write_table(spark, read_table(spark, "t_modes").where("id = 1"), "t_modes")
    assert sorted(r.id for r in read_table(spark, "t_modes").collect()) == [1, 1]
    # A pandas frame enters through Arrow: NaN becomes NULL and the index is not stored.
    write_table(spark, pd.DataFrame({"x": [1.0, float("nan")]}), "t_modes")
    rows = read_table(spark, "t_modes").collect()
    assert [r.x for r in rows if r.x is None] == [None]
    assert read_table(spark, "t_modes").columns == ["x"]


def test_run_sql_binds_and_restores(spark):
    spark.createDataFrame([("O'Brien", 1), ("x", 2)], "name STRING, n INT").createOrReplaceTempView("people")
    spark.sql("CREATE DATABASE IF NOT EXISTS elsewhere_t")
    spark.catalog.setCurrentDatabase("elsewhere_t")
    try:
        named = run_sql(spark, "SELECT n FROM people WHERE name = :who", {"who": "O'Brien"})
        positional = run_sql(spark, "SELECT n FROM people WHERE name = ?", ["O'Brien"])
        assert spark.catalog.currentDatabase() == "elsewhere_t"
    finally:
        spark.catalog.setCurrentDatabase("default")
    assert [r.n for r in named.collect()] == [1] == [r.n for r in positional.collect()]
    assert run_sql(spark, "SELECT n FROM people WHERE name = :w", {"w": "'; DROP"}).count() == 0


def test_filter_in_sets(spark):
    df = spark.createDataFrame([(1, "A"), (2, "a"), (3, None), (4, "B ")], "id INT, s STRING")
    assert filter_in(df, "s", []).count() == 0
    assert filter_in(df, "s", (v for v in [])).count() == 0
    assert [r.id for r in filter_in(df, "s", ["A", "A", None]).collect()] == [1]
    big = [f"v{i}" for i in range(5000)] + ["a"]
    assert [r.id for r in filter_in(df, "s", big).collect()] == [2]
    values = spark.createDataFrame([("B ",), ("B ",), (None,)], "v STRING")
    assert [r.id for r in filter_in(df, "s", values).collect()] == [4]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=40), max_size=8), st.integers(min_value=1, max_value=17))
def test_rechunk_bounds(sizes, batch):
    frames = [pd.DataFrame({"x": range(n)}) for n in sizes]
    out = list(rechunk(frames, batch))
    assert all(1 <= len(f) <= batch for f in out)
    assert sum(len(f) for f in out) == sum(sizes)


def test_map_batches(spark):
    df = spark.range(1000).repartition(3)

    def count(batch: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"n": [len(batch)]})

    out = [r.n for r in map_batches(df, count, "n BIGINT", 400).collect()]
    assert sum(out) == 1000 and max(out) <= 400 and min(out) >= 1
    assert map_batches(df.limit(0), count, "n BIGINT", 10).count() == 0


def test_external_table_keeps_its_location(spark):
    place = fresh_dir(spark, "external") + "/rows"
    spark.sql("DROP TABLE IF EXISTS default.outside")
    write_table(spark, spark.range(3), "outside", path=place)
    write_table(spark, spark.range(5).selectExpr("id AS other"), "outside")
    assert spark.read.parquet(place).count() == 5
    assert external_location(spark, "default.outside").endswith(place.removeprefix("file:"))
    spark.sql("DROP TABLE default.outside")


def test_sets_of_any_size_behave_alike(spark):
    rows = spark.range(10)
    many = [1, 2.5, *range(100, 2100)]
    assert filter_in(rows, "id", [1, 2.5]).collect() == filter_in(rows, "id", many).collect() == rows.where("id = 1").collect()
