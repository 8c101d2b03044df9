"""Streaming jobs over task-event files landing in a folder.

Each job follows the folder as a stream of landing files (each path once), reads their lines in ranges
and keeps the lines that are task events, as in batch parsing. Results land in
catalog tables through ``foreachBatch``; every batch is recorded by id, so a batch replayed after
a failure is skipped and never counted twice.

* :func:`status_windows`: events per hour of event time and status. An event-time watermark of 24 hours
  keeps late events out of the counts; they are kept in a table of their own. Each batch notes its greatest
  event time, so the watermark of the next ones is exact to the microsecond and needs no state.
* :func:`dedupe_events`: each event id passes once within the watermark.
* :func:`latest_state_upsert`: each batch is merged into a per-task state table.
* :func:`report_stalled`: after a batch, tasks that have gone silent without finishing are reported once.
* :func:`folder_counts`: a stateful streaming aggregation of files and lines per folder.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.functions.events import FINAL_STATUSES, is_blank, is_object, json_value
from lakeshore.operators.task_events import classify_lines
from lakeshore.session import fresh_dir
from lakeshore.sources.landing import landing_stream, stream_lines
from lakeshore.sources.tables import replace_part, write_table

#: Applied batches, and the greatest event time in each.
BATCHES_SCHEMA = "job STRING, batch_id BIGINT, greatest TIMESTAMP"


class LandedFiles(NamedTuple):
    """The files under ``root/folder``, which a job follows as a stream by its own checkpoint."""

    spark: SparkSession
    root: str
    folder: str

    def lines(self, checkpoint: str, with_files: bool = False) -> DataFrame:
        """Stream of the lines of files that are new to the checkpoint: source_file (key), arrived_at, payload."""
        files = landing_stream(self.spark, self.root, self.folder, checkpoint)
        return stream_lines(files, self.root, with_files).withColumnsRenamed({"file_modified": "arrived_at", "line": "payload"})


def landed_files(spark: SparkSession, root: str, folder: str) -> LandedFiles:
    """The files under ``root/folder``, at any depth and whatever their names, for the jobs below."""
    return LandedFiles(spark, root, folder)


def event_stream(files: LandedFiles, checkpoint: str) -> DataFrame:
    """Task events in the lines of a stream of files, with their file and arrival.

    Only these columns are read from the lines: a micro-batch would compute all that its stream has.
    """
    events = classify_lines(files.lines(checkpoint)).where("is_event")
    return events.select("event_id", "task_id", "status", "event_time", "source_file", "arrived_at")


@dataclass(frozen=True)
class StreamTables:
    """Tables a streaming job writes: its result and its record of applied batches."""

    result: str
    batches: str
    location_root: str


def _ensure(spark: SparkSession, name: str, schema: str, location_root: str, *parts: str) -> None:
    if not spark.catalog.tableExists(name):
        empty = spark.createDataFrame([], schema).write.partitionBy(*parts)
        empty.option("path", f"{location_root}/{name.replace('.', '-')}").saveAsTable(name)


def _fresh(spark: SparkSession, name: str) -> DataFrame:
    """Read a table as it is now: micro-batches write through their own session, so any
    cached file listing of this session is refreshed first."""
    spark.catalog.refreshTable(name)
    return spark.table(name)


def _once(spark: SparkSession, tables: StreamTables, job: str, batch_id: int) -> bool:
    """True the first time a batch id is seen for ``job``."""
    seen = _fresh(spark, tables.batches).where((F.col("job") == job) & (F.col("batch_id") == batch_id))
    return seen.isEmpty()


def _mark(spark: SparkSession, tables: StreamTables, job: str, batch_id: int, greatest: dt.datetime | None = None) -> None:
    spark.createDataFrame([(job, batch_id, greatest)], BATCHES_SCHEMA).write.insertInto(tables.batches)


def _greatest_before(spark: SparkSession, tables: StreamTables, job: str, batch_id: int) -> dt.datetime | None:
    """Greatest event time of all earlier batches."""
    earlier = _fresh(spark, tables.batches).where((F.col("job") == job) & (F.col("batch_id") < batch_id))
    return earlier.agg(F.max("greatest")).first()[0]


def _is_late(greatest: dt.datetime | None, delay: str, time: str = "event_time") -> Column:
    """Whether an event lies below the watermark: further behind the greatest event time than the delay."""
    if greatest is None:
        return F.lit(False)
    return F.col(time) < F.lit(greatest) - F.expr(f"INTERVAL {delay}")


def _run(query_writer, checkpoint: str):
    writer = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    query = writer.start()
    query.awaitTermination()
    return query


WINDOW_PARTIALS = "window_start TIMESTAMP, status STRING, n_events BIGINT, batch_id BIGINT"
LATE_SCHEMA = (
    "event_id STRING, task_id BIGINT, status STRING, event_time TIMESTAMP, source_file STRING, "
    "delay_seconds BIGINT, run_id STRING, batch_id BIGINT"
)


def late_table(tables: StreamTables) -> str:
    """The table of events that the watermark kept out of ``tables.result``."""
    return f"{tables.result}_late"


def status_windows(
    spark: SparkSession, files: LandedFiles, tables: StreamTables, checkpoint: str, delay: str = "24 hours", run_id: str | None = None
) -> None:
    """Drain the stream once, adding per-hour, per-status event counts to ``tables.result``.

    Events behind the watermark go to the late table instead, with their delay behind the greatest event time of
    earlier batches; counted and late events together are all events. A batch that runs again replaces what it wrote.
    """
    _ensure(spark, tables.result, WINDOW_PARTIALS, tables.location_root, "batch_id")
    _ensure(spark, late_table(tables), LATE_SCHEMA, tables.location_root, "batch_id")
    _ensure(spark, tables.batches, BATCHES_SCHEMA, tables.location_root)

    def add_counts(batch: DataFrame, batch_id: int) -> None:
        if not _once(spark, tables, "status_windows", batch_id):
            return
        events, greatest = batch.persist(), _greatest_before(spark, tables, "status_windows", batch_id)
        late = _is_late(greatest, delay)
        hour = F.timestamp_seconds(F.floor(F.unix_seconds("event_time") / 3600) * 3600)
        counts = events.where(~late).groupBy(hour.alias("window_start"), "status").agg(F.count(F.lit(1)).alias("n_events"))
        replace_part(counts, tables.result, batch_id=batch_id)
        behind = F.floor((F.unix_micros(F.lit(greatest).cast("timestamp")) - F.unix_micros("event_time")) / 1_000_000).cast("bigint")
        dropped = events.where(late).select(
            "event_id", "task_id", "status", "event_time", "source_file", behind.alias("delay_seconds"), F.lit(run_id).cast("string").alias("run_id")
        )
        replace_part(dropped, late_table(tables), batch_id=batch_id)
        _mark(spark, tables, "status_windows", batch_id, events.agg(F.max("event_time")).first()[0])
        events.unpersist()

    _run(event_stream(files, checkpoint).writeStream.foreachBatch(add_counts), checkpoint)


def window_counts(spark: SparkSession, tables: StreamTables) -> DataFrame:
    return _fresh(spark, tables.result).groupBy("window_start", "status").agg(
        F.sum("n_events").cast("bigint").alias("n_events")
    )


DEDUPED_SCHEMA = "event_id STRING, task_id BIGINT, status STRING, event_time TIMESTAMP, source_file STRING"


def dedupe_events(spark: SparkSession, files: LandedFiles, tables: StreamTables, checkpoint: str, delay: str = "24 hours") -> None:
    """Drain the stream once, appending each event id's first copy within the watermark.

    Spark's deduplication drops events at its watermark too, and counts in milliseconds. So its watermark lies a
    millisecond further back, and what is late by the exact one is left out of its result.
    """
    _ensure(spark, tables.result, f"{DEDUPED_SCHEMA}, batch_id BIGINT", tables.location_root, "batch_id")
    _ensure(spark, tables.batches, BATCHES_SCHEMA, tables.location_root)
    passed = (
        event_stream(files, checkpoint)
        .withWatermark("event_time", f"{delay} 1 millisecond")
        .dropDuplicatesWithinWatermark(["event_id"])
        .select("event_id", "task_id", "status", "event_time", "source_file")
    )

    def append(batch: DataFrame, batch_id: int) -> None:
        if not _once(spark, tables, "dedupe", batch_id):
            return
        # The greatest event time is never a repeat of an earlier batch's, unless that had it already.
        events, greatest = batch.persist(), _greatest_before(spark, tables, "dedupe", batch_id)
        replace_part(events.where(~_is_late(greatest, delay)), tables.result, batch_id=batch_id)
        _mark(spark, tables, "dedupe", batch_id, events.agg(F.max("event_time")).first()[0])
        events.unpersist()

    _run(passed.writeStream.foreachBatch(append), checkpoint)


STATE_SCHEMA = "task_id BIGINT, status STRING, last_event_time TIMESTAMP, n_events BIGINT"
SEEN_SCHEMA = "task_id BIGINT, event_id STRING, status STRING, event_time TIMESTAMP, arrived_at TIMESTAMP"


def latest_state_upsert(
    spark: SparkSession, files: LandedFiles, state_table: str, seen_table: str, tables: StreamTables, checkpoint: str
) -> None:
    """Drain the stream once, merging every micro-batch into ``state_table`` keyed by task_id.

    Events already merged (by event id) are ignored, so replaying a batch changes nothing. All events of a
    batch count as having arrived together, when its last file did.
    Only tasks touched by a batch are recomputed; the table is then rewritten through a
    checkpointed frame, as a non-transactional table has no row-level MERGE.
    """
    _ensure(spark, state_table, STATE_SCHEMA, tables.location_root)
    _ensure(spark, seen_table, SEEN_SCHEMA, tables.location_root)
    _ensure(spark, tables.batches, BATCHES_SCHEMA, tables.location_root)
    events = event_stream(files, checkpoint).select("task_id", "event_id", "status", "event_time", "arrived_at")

    def merge(batch: DataFrame, batch_id: int) -> None:
        if not _once(spark, tables, "latest_state", batch_id):
            return
        batch = batch.persist()
        arrival = batch.agg(F.max("arrived_at")).first()[0]
        first = Window.partitionBy("event_id").orderBy("event_time", "status", "task_id")
        incoming = batch.withColumn("arrived_at", F.lit(arrival).cast("timestamp")).withColumn("_r", F.row_number().over(first)).where("_r = 1").drop("_r")
        new = incoming.join(_fresh(spark, seen_table).select("event_id"), "event_id", "left_anti").checkpoint()
        batch.unpersist()
        new = new.select("task_id", "event_id", "status", "event_time", "arrived_at")
        touched = new.select("task_id").distinct()
        order = F.struct("event_time", "arrived_at", "event_id")
        recomputed = (
            _fresh(spark, seen_table)
            .unionByName(new)
            .join(touched, "task_id", "left_semi")
            .groupBy("task_id")
            .agg(
                F.max_by("status", order).alias("status"),
                F.max("event_time").alias("last_event_time"),
                F.count(F.lit(1)).alias("n_events"),
            )
        )
        kept = _fresh(spark, state_table).join(touched, "task_id", "left_anti")
        write_table(spark, kept.unionByName(recomputed).checkpoint(), state_table)
        # Events count as seen once the state holds them; a batch that stops in between runs again.
        new.write.insertInto(seen_table)
        _mark(spark, tables, "latest_state", batch_id)

    _run(events.writeStream.foreachBatch(merge), checkpoint)


STALLED_SCHEMA = "task_id BIGINT, status STRING, last_event_time TIMESTAMP, silent_seconds BIGINT, wave INT"


def report_stalled(spark: SparkSession, state_table: str, tables: StreamTables, wave: int, silence: str = "24 hours") -> None:
    """Append the tasks of a state table that have been silent for longer than ``silence`` without a final status.

    Call it after each drain of :func:`latest_state_upsert`, with a number that grows. The clock is the greatest event
    time so far, not the machine's, so old events replayed give the same reports. A task is reported again only if it
    went on in between and fell silent anew. A wave whose report is complete is skipped; one that was
    stopped is written anew.
    """
    _ensure(spark, tables.result, STALLED_SCHEMA, tables.location_root, "wave")
    _ensure(spark, tables.batches, BATCHES_SCHEMA, tables.location_root)
    if not _once(spark, tables, "stalled", wave):
        return
    states = _fresh(spark, state_table)
    clock = states.agg(F.max("last_event_time")).first()[0]
    if clock is not None:
        silent = states.where(~F.col("status").isin(*FINAL_STATUSES) & _is_late(clock, silence, "last_event_time"))
        reported = _fresh(spark, tables.result).where(F.col("wave") != wave).select("task_id", "last_event_time")
        seconds = F.floor((F.unix_micros(F.lit(clock)) - F.unix_micros("last_event_time")) / 1_000_000).cast("bigint")
        new = silent.join(reported, ["task_id", "last_event_time"], "left_anti")
        replace_part(new.select("task_id", "status", "last_event_time", seconds.alias("silent_seconds")).checkpoint(), tables.result, wave=wave)
    _mark(spark, tables, "stalled", wave, clock)


FOLDER_SCHEMA = "folder STRING, n_files BIGINT, n_lines BIGINT, n_bad BIGINT"


def folder_counts(spark: SparkSession, files: LandedFiles, tables: StreamTables, checkpoint: str) -> None:
    """Drain the stream once; a streaming aggregation keeps files and lines per landing folder."""
    _ensure(spark, tables.result, FOLDER_SCHEMA, tables.location_root)
    line = F.col("payload")
    filled = line.isNotNull() & ~is_blank(line)
    totals = files.lines(checkpoint, with_files=True).groupBy(F.array_join(F.slice(F.split("source_file", "/", -1), 1, 2), "/").alias("folder")).agg(
        F.count_if(line.isNull()).alias("n_files"),
        F.count_if(filled).alias("n_lines"),
        F.count_if(filled & ~is_object(json_value(line))).alias("n_bad"),
    )

    def replace(batch: DataFrame, batch_id: int) -> None:
        write_table(spark, batch.select("folder", "n_files", "n_lines", "n_bad"), tables.result)

    _run(totals.writeStream.outputMode("complete").foreachBatch(replace), checkpoint)


def new_tables(spark: SparkSession, result: str, label: str) -> StreamTables:
    return StreamTables(result=result, batches=f"{result}_batches", location_root=fresh_dir(spark, f"stream-{label}"))
