"""Jobs over landed task-event lines and the task catalog. Each takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.functions.events import clean_status, seconds_between, utc_day
from lakeshore.functions.keys import normalise_text
from lakeshore.operators import task_events as ev
from lakeshore.operators.archive import archive_month, read_archive, utc_month
from lakeshore.operators.changes import table_changes
from lakeshore.session import fresh_dir
from lakeshore.sources.tables import drop_table, load_dataset, read_table, write_table

# Accounts at or above this share of events are reported; the share is computed exactly.
HEAVY_SHARE = 0.015


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_dataset(spark, data_dir, "task_records")


def task_event_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.parse_events(_records(spark, data_dir))


def task_event_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.event_repeats(_records(spark, data_dir))


def task_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.latest_state(ev.parse_events(_records(spark, data_dir))).select(
        "task_id", "user_id", "mode", "status", "first_event_time", "last_event_time", "model_key", "n_events"
    )


def task_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.durations(ev.parse_events(_records(spark, data_dir)))


def user_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.daily_activity(ev.parse_events(_records(spark, data_dir)))


def late_task_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.late_events(ev.parse_events(_records(spark, data_dir)))


def task_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.schema_drift(_records(spark, data_dir))


def landing_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.file_inventory(_records(spark, data_dir))


def rewritten_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.rewritten_files(_records(spark, data_dir))


def approx_distinct_users_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct active accounts per UTC day (1% relative error)."""
    events = ev.parse_events(_records(spark, data_dir)).where(F.col("user_id").isNotNull())
    return events.groupBy(utc_day(F.col("event_time")).alias("day")).agg(
        F.approx_count_distinct("user_id", rsd=0.01).cast("double").alias("approx_users")
    )


def approx_task_duration_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    durations = ev.durations(ev.parse_events(_records(spark, data_dir)))
    q = F.percentile_approx("duration_seconds", [0.5, 0.95], accuracy)
    return durations.groupBy("mode").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "mode", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")
    )


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts with a large share of events. Counts come from a partially aggregated groupBy,
    so a heavy account is summed map-side and never lands whole in one task."""
    events = ev.parse_events(_records(spark, data_dir)).where(F.col("user_id").isNotNull())
    counts = events.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    total = counts.agg(F.sum("n")).first()[0] or 0
    return counts.where(F.col("n") >= F.lit(total * HEAVY_SHARE)).select(
        "user_id", F.col("n").cast("double").alias("approx_events")
    )


def mode_status_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tasks by mode and status, with per-mode subtotals and a grand total (ROLLUP)."""
    tasks = load_dataset(spark, data_dir, "gen_tasks").withColumn("status", clean_status(F.col("status")))
    seconds = F.when(F.col("finished_at").isNotNull(), seconds_between(F.col("created_at"), F.col("finished_at")))
    return tasks.rollup("mode", "status").agg(
        F.count(F.lit(1)).alias("n_tasks"),
        F.sum(F.col("credits").cast("bigint")).alias("total_credits"),
        F.avg(seconds).alias("avg_seconds"),
    )


def popular_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised prompts ranked densely by how many tasks used them.

    The dense rank is taken over the distinct task counts, a set far smaller than the prompts,
    so no single task ever sorts all prompts.
    """
    tasks = load_dataset(spark, data_dir, "gen_tasks").where(F.col("prompt").isNotNull())
    normalised = tasks.select("user_id", normalise_text(F.col("prompt")).alias("prompt_norm")).where(
        F.length("prompt_norm") > 0
    )
    per_prompt = normalised.groupBy("prompt_norm").agg(
        F.count(F.lit(1)).alias("n_tasks"), F.countDistinct("user_id").alias("n_users")
    )
    levels = per_prompt.select("n_tasks").distinct()
    ranked = levels.withColumn("rank", F.dense_rank().over(Window.orderBy(F.col("n_tasks").desc())))
    return per_prompt.join(F.broadcast(ranked), "n_tasks").select(
        "prompt_norm", "n_tasks", "n_users", F.col("rank").cast("int").alias("rank")
    )


def task_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save tasks as default.tasks, then merge the latest states from landed events into it.

    Running the merge a second time leaves the table unchanged.
    """
    tasks = load_dataset(spark, data_dir, "gen_tasks")
    drop_table(spark, "default.tasks")
    write_table(spark, tasks, "default.tasks", path=fresh_dir(spark, "table-tasks"))
    updates = ev.task_updates(ev.parse_events(_records(spark, data_dir))).checkpoint()
    for _ in range(2):
        write_table(spark, ev.merge_task_states(read_table(spark, "default.tasks"), updates), "default.tasks")
    return read_table(spark, "default.tasks")


def task_backlog_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many tasks were waiting and running at the end of each hour with events."""
    return ev.hourly_backlog(ev.parse_events(_records(spark, data_dir)))


def task_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value that merging the landed events changes in the task table, for copies that follow it."""
    tasks = load_dataset(spark, data_dir, "gen_tasks")
    merged = ev.merge_task_states(tasks, ev.task_updates(ev.parse_events(_records(spark, data_dir))))
    return table_changes(tasks, merged, "task_id")


def event_day_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all task events by day, month after month as they arrived, and read the archive back."""
    root = fresh_dir(spark, "event-archive")
    ev.parse_events(_records(spark, data_dir)).write.parquet(f"{root}/events")
    events = spark.read.parquet(f"{root}/events")
    months = events.select(utc_month(F.col("arrived_at")).alias("month")).distinct().orderBy("month").collect()
    for row in months:
        archive_month(events, f"{root}/archive", row.month)
    return read_archive(events, f"{root}/archive").select("day", *events.columns, "last_run")
