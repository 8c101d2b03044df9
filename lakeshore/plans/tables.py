"""Table and SQL jobs over the task catalog: writes in every mode, SQL with bound values,
batch-wise user code and set filters. Each job takes (spark, data_dir) and returns a DataFrame.
"""

from __future__ import annotations

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.names import Namespace
from lakeshore.operators.sql import filter_in, map_batches, run_sql
from lakeshore.session import fresh_dir
from lakeshore.sources.tables import drop_table, load_dataset, read_table, write_table

DEFAULT_NS = Namespace()

# Per priority: orders placed after a bound date, and revenue summed exactly in cents.
ORDER_PRIORITY_REVENUE_SQL = """
SELECT o_orderpriority,
       COUNT(*) AS n_orders,
       CAST(SUM(CAST(o_totalprice AS DECIMAL(18,2))) AS DOUBLE) AS revenue
FROM orders
WHERE o_orderdate > :since AND o_orderstatus IN ('F', 'O')
GROUP BY o_orderpriority
"""

# Per mode: tasks created after a bound time with a bound status, and their credits.
TASKS_SINCE_SQL_NAMED = """
SELECT mode, COUNT(*) AS n_tasks, SUM(CAST(credits AS BIGINT)) AS total_credits
FROM gen_tasks_params
WHERE created_at > :since AND status = :st
GROUP BY mode
"""
TASKS_SINCE_SQL_POSITIONAL = """
SELECT mode, COUNT(*) AS n_tasks, SUM(CAST(credits AS BIGINT)) AS total_credits
FROM gen_tasks_params
WHERE created_at > ? AND status = ?
GROUP BY mode
"""

# Each task joined to the stored object its model key names, with the object's byte size.
TASK_MODEL_OBJECTS_SQL = """
SELECT t.task_id, t.user_id, t.model_key, CAST(length(o.content) AS BIGINT) AS size
FROM gen_tasks t JOIN store_objects o ON t.model_key = o.key
"""


# DuckDB reference SQL over the source tables, for tests.
ORDER_PRIORITY_REVENUE_DUCKDB = """
SELECT o_orderpriority, COUNT(*) AS n_orders,
       CAST(SUM(CAST(o_totalprice AS DECIMAL(18,2))) AS DOUBLE) AS revenue
FROM orders
WHERE o_orderdate > TIMESTAMP '1998-01-01' AND o_orderstatus IN ('F', 'O')
GROUP BY o_orderpriority
"""
SUCCEEDED_TASK_CREDITS_DUCKDB = """
SELECT task_id, user_id, mode, credits FROM gen_tasks WHERE status = 'SUCCEEDED'
"""
SUCCEEDED_OR_FAILED_TASKS_DUCKDB = """
SELECT * FROM gen_tasks WHERE status IN ('SUCCEEDED', 'FAILED')
"""
SUCCEEDED_TASK_STATUS_DUCKDB = """
SELECT task_id, status, credits FROM gen_tasks WHERE status = 'SUCCEEDED'
"""
TASK_MODEL_OBJECTS_DUCKDB = """
SELECT t.task_id, t.user_id, t.model_key, CAST(octet_length(o.content) AS BIGINT) AS size
FROM gen_tasks t JOIN store_objects o ON t.model_key = o.key
"""
TASKS_SINCE_BOTH_BINDINGS_DUCKDB = """
SELECT b.binding, mode, COUNT(*) AS n_tasks, SUM(credits)::BIGINT AS total_credits
FROM gen_tasks, (VALUES ('named'), ('positional')) b(binding)
WHERE created_at > TIMESTAMPTZ '2026-06-01 00:00:00+00' AND status = 'SUCCEEDED'
GROUP BY b.binding, mode
"""
STATUS_SET_MATCHES_DUCKDB = """
SELECT 'dup' AS set_name, task_id, status FROM gen_tasks WHERE status IN ('SUCCEEDED', 'CANCELED')
UNION ALL
SELECT 'with_null', task_id, status FROM gen_tasks WHERE status = 'FAILED'
"""


def _fresh_table(spark: SparkSession, name: str) -> str:
    """Drop a previous catalog entry of ``name`` and return a new location for it."""
    drop_table(spark, name)
    return fresh_dir(spark, "table-" + name.replace(".", "-"))


def order_priority_revenue(spark: SparkSession, data_dir: str, since: str = "1998-01-01") -> DataFrame:
    """Save orders as default.orders, then count orders and revenue per priority after ``since``."""
    orders = load_dataset(spark, data_dir, "orders")
    write_table(spark, orders, "default.orders", path=_fresh_table(spark, "default.orders"))
    return run_sql(spark, ORDER_PRIORITY_REVENUE_SQL, {"since": since}, DEFAULT_NS)


def table_write_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace a table's rows and schema: all tasks first, then succeeded tasks in four columns."""
    tasks = load_dataset(spark, data_dir, "gen_tasks")
    write_table(spark, tasks, "default.task_copy", path=_fresh_table(spark, "default.task_copy"))
    succeeded = tasks.where(F.col("status") == "SUCCEEDED").select(
        "task_id", "user_id", "mode", "credits"
    )
    write_table(spark, succeeded, "default.task_copy")
    # Overwriting a table from a read of itself gives the same table.
    write_table(spark, read_table(spark, "default.task_copy"), "default.task_copy")
    return read_table(spark, "default.task_copy")


def table_write_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append succeeded tasks (creating the table), then failed ones with columns reversed.

    A third append with an extra column must fail and leave the table as it was.
    """
    tasks = load_dataset(spark, data_dir, "gen_tasks")
    location = _fresh_table(spark, "default.task_log")
    write_table(
        spark, tasks.where(F.col("status") == "SUCCEEDED"), "default.task_log", mode="append", path=location
    )
    failed = tasks.where(F.col("status") == "FAILED")
    write_table(spark, failed.select(*reversed(failed.columns)), "default.task_log", mode="append")
    try:
        write_table(
            spark,
            tasks.where(F.col("status") == "CANCELED").withColumn("extra", F.lit(1)),
            "default.task_log",
            mode="append",
        )
    except AnalysisException:
        pass
    else:
        raise AssertionError("an append with an extra column was accepted")
    return read_table(spark, "default.task_log").select(*tasks.columns)


def table_write_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a table only when absent: ignore keeps the first rows, error mode raises."""
    tasks = load_dataset(spark, data_dir, "gen_tasks")
    location = _fresh_table(spark, "default.task_once")
    write_table(
        spark, tasks.where(F.col("status") == "SUCCEEDED"), "default.task_once", mode="ignore", path=location
    )
    failed = tasks.where(F.col("status") == "FAILED")
    write_table(spark, failed, "default.task_once", mode="ignore")
    try:
        write_table(spark, failed, "default.task_once", mode="error")
    except AnalysisException:
        pass
    else:
        raise AssertionError("error mode wrote over an existing table")
    return read_table(spark, "default.task_once").select("task_id", "status", "credits")


def sql_bound_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same statement with values bound by name and by position; both give equal rows."""
    tasks = load_dataset(spark, data_dir, "gen_tasks")
    tasks.createOrReplaceTempView("gen_tasks_params")
    since = pd.Timestamp("2026-06-01 00:00:00", tz="UTC").to_pydatetime()
    named = run_sql(spark, TASKS_SINCE_SQL_NAMED, {"since": since, "st": "SUCCEEDED"})
    positional = run_sql(spark, TASKS_SINCE_SQL_POSITIONAL, [since, "SUCCEEDED"])
    return named.select(F.lit("named").alias("binding"), "*").unionByName(
        positional.select(F.lit("positional").alias("binding"), "*")
    )


def credits_per_batch(batch: pd.DataFrame) -> pd.DataFrame:
    """User code for one batch: its row count and the sum of its non-null credits."""
    credits = batch["credits"].dropna()
    return pd.DataFrame(
        {"n_rows": [len(batch)], "credits_sum": [int(credits.astype("int64").sum())]}
    )


def sql_result_batches(spark: SparkSession, data_dir: str, batch_size: int = 1000) -> DataFrame:
    """Hand every task row to user code in batches of at most ``batch_size`` rows."""
    load_dataset(spark, data_dir, "gen_tasks").createOrReplaceTempView("gen_tasks_batches")
    result = run_sql(spark, "SELECT task_id, credits FROM gen_tasks_batches")
    return map_batches(result, credits_per_batch, "n_rows BIGINT, credits_sum BIGINT", batch_size)


def filter_in_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tasks whose status lies in each of three caller sets: with repeats, empty, with NULL."""
    tasks = load_dataset(spark, data_dir, "gen_tasks").select("task_id", "status")
    sets = {
        "dup": ["SUCCEEDED", "CANCELED", "SUCCEEDED"],
        "empty": [],
        "with_null": ["FAILED", None],
    }
    frames = [
        filter_in(tasks, "status", values).select(F.lit(name).alias("set_name"), "task_id", "status")
        for name, values in sets.items()
    ]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def sql_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join tasks to their model objects by short table names under spark_catalog.default.

    The session's current namespace is elsewhere during the call and is restored after it.
    """
    for name in ("gen_tasks", "store_objects"):
        write_table(
            spark, load_dataset(spark, data_dir, name), f"default.{name}", path=_fresh_table(spark, f"default.{name}")
        )
    spark.sql("CREATE DATABASE IF NOT EXISTS elsewhere")
    before = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase("elsewhere")
    try:
        result = run_sql(spark, TASK_MODEL_OBJECTS_SQL, ns=DEFAULT_NS)
        if spark.catalog.currentDatabase() != "elsewhere":
            raise AssertionError("the session namespace was not restored")
    finally:
        spark.catalog.setCurrentDatabase(before)
    return result


def user_sql_passthrough(spark: SparkSession, data_dir: str, sql: str | None = None, params=None) -> DataFrame:
    """Run a user's statement under the default namespace; by default a daily mode summary."""
    write_table(
        spark, load_dataset(spark, data_dir, "gen_tasks"), "default.gen_tasks", path=_fresh_table(spark, "default.gen_tasks")
    )
    sql = sql or (
        "SELECT date_from_unix_date(CAST(floor(unix_seconds(created_at) / 86400) AS INT)) AS day, "
        "mode, COUNT(*) AS n_tasks, COUNT(DISTINCT user_id) AS n_users "
        "FROM gen_tasks GROUP BY 1, 2"
    )
    return run_sql(spark, sql, params, DEFAULT_NS)


def prompt_length_stats(batch: pd.DataFrame) -> pd.DataFrame:
    """User code for one batch: prompt lengths in characters, per mode."""
    lengths = batch.assign(n_chars=batch["prompt"].str.len())
    grouped = lengths.groupby("mode", dropna=False)["n_chars"]
    return pd.DataFrame(
        {
            "mode": grouped.size().index.astype(object),
            "n_rows": grouped.size().values.astype("int64"),
            "n_prompts": grouped.count().values.astype("int64"),
            "max_chars": grouped.max().values,
        }
    )


def user_batch_function(spark: SparkSession, data_dir: str, batch_size: int = 1000) -> DataFrame:
    """Apply user code to each bounded batch of a query result and total what it returns."""
    load_dataset(spark, data_dir, "gen_tasks").createOrReplaceTempView("gen_tasks_user_batches")
    result = run_sql(spark, "SELECT mode, prompt FROM gen_tasks_user_batches")
    per_batch = map_batches(
        result, prompt_length_stats, "mode STRING, n_rows BIGINT, n_prompts BIGINT, max_chars DOUBLE", batch_size
    )
    return per_batch.groupBy("mode").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_prompts").alias("n_prompts"),
        F.max("max_chars").cast("bigint").alias("max_chars"),
    )
