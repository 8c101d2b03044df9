"""A compact archive of events by day, which grows month by month and takes late events into their own past day."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.functions.events import utc_day
from lakeshore.session import ensure_checkpoint_dir

ROWS_PER_FILE = 1_000_000


def utc_month(ts: Column) -> Column:
    """The UTC calendar month of a timestamp as ``yyyy-mm``."""
    return F.substring(utc_day(ts).cast("string"), 1, 7)


def read_archive(events: DataFrame, path: str) -> DataFrame:
    """The archive of such events: their columns, with ``day`` and ``last_run``. It has no rows before the first run."""
    spark = events.sparkSession
    schema = T.StructType([*events.schema.fields, T.StructField("last_run", T.StringType()), T.StructField("day", T.DateType())])
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def archive_month(events: DataFrame, path: str, month: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Add the events that arrived in a month (``yyyy-mm``, UTC) to the archive, a folder for each day of ``event_time``.

    ``events`` has one row per ``event_id``, and holds what arrived before that month too. A day that lacks some of the
    month's events is written anew from ``events``, whole; other days stay as they are. So running a month again
    changes nothing, and mends a day that a stopped run has left half written. ``last_run`` is the month that last
    added to the day. A day has one file for each ``rows_per_file`` events begun.
    """
    ensure_checkpoint_dir(events.sparkSession)
    dated = events.withColumn("day", utc_day(F.col("event_time"))).withColumn("arrived_month", utc_month(F.col("arrived_at")))
    arrived = dated.where(F.col("arrived_month") == month)
    days = arrived.select("day").distinct()
    held = read_archive(events, path).select("day", "event_id", "last_run").join(F.broadcast(days), "day", "left_semi")
    lacking = arrived.join(held, ["day", "event_id"], "left_anti").select("day").distinct()
    # A day that a later run has added to keeps those events.
    last_held = held.groupBy("day").agg(F.max("last_run").alias("last_held"))
    due = lacking.join(last_held, "day", "left").select("day", F.greatest(F.lit(month), "last_held").alias("up_to"))
    rows = dated.join(F.broadcast(due), "day").where("arrived_month <= up_to")
    sizes = rows.groupBy("day", "up_to").agg(F.count("*").alias("n"), F.max("arrived_month").alias("last_run"))
    files = F.ceil(F.col("n") / F.lit(rows_per_file)).cast("int")
    # One row per day: few enough for one task and for every executor.
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    plan = sizes.select("day", "up_to", "last_run", files.alias("files"), F.coalesce(F.sum(files).over(before), F.lit(0)).alias("first_file")).checkpoint()
    n_files = plan.agg(F.sum("files")).first()[0]
    if not n_files:
        return
    place = (F.col("first_file") + F.pmod(F.xxhash64("event_id"), F.col("files"))).cast("int")
    placed = dated.join(F.broadcast(plan), "day").where("arrived_month <= up_to").repartitionById(n_files, place)
    placed.select(*events.columns, "last_run", "day").write.partitionBy("day").option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(path)
