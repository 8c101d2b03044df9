"""Task events landed as JSON lines: parsing, repeats, per-task state, durations and activity.

Input is a frame of landed lines ``(source_file, line_no, arrived_at, payload)``. Identical
repeated rows (same file, line and arrival) are one line. Every reduction here is a grouped
aggregation or a bounded window, so work spreads by event id or task id and partial aggregation
absorbs heavy accounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.functions.events import (
    FINAL_STATUSES,
    clean_status,
    event_time_field,
    field_type,
    integer_field,
    is_blank,
    json_type,
    is_object,
    json_value,
    seconds_between,
    string_field,
    top_fields,
    utc_day,
)

LINE_KEY = ["source_file", "line_no", "arrived_at"]

EVENT_COLUMNS = [
    "event_id",
    "task_id",
    "user_id",
    "mode",
    "status",
    "event_time",
    "arrived_at",
    "source_file",
    "line_no",
    "progress",
    "credits",
    "prompt",
    "art_style",
    "error",
    "model_key",
]


#: Top-level fields that are read from a payload.
FIELDS = ["event_id", "task_id", "user_id", "mode", "status", "event_time", "progress", "credits", "prompt", "art_style", "error"]


def distinct_lines(records: DataFrame) -> DataFrame:
    """One row per landed line: identical repeated rows count once."""
    return records.dropDuplicates(LINE_KEY)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``v`` (parsed payload), ``blank``, ``is_object`` and ``is_event`` plus typed fields."""
    v, field = F.col("v"), lambda name: F.col(f"_fields.{name}")
    # The optimizer would copy the parsing into every field that reads it, but not through an explode.
    parsed = lines.select("*", F.explode(F.array(json_value(F.col("payload")))).alias("v"))
    typed = parsed.select("*", F.explode(F.array(top_fields(v, FIELDS))).alias("_fields")).select(
        "*",
        is_blank(F.col("payload")).alias("blank"),
        is_object(v).alias("is_object"),
        string_field(field("event_id")).alias("event_id"),
        integer_field(field("task_id"), digits_text=True).alias("task_id"),
        integer_field(field("user_id")).alias("user_id"),
        string_field(field("mode")).alias("mode"),
        (field_type(field("status")) == "STRING").alias("_status_is_text"),
        clean_status(string_field(field("status"))).alias("status"),
        event_time_field(field("event_time")).alias("event_time"),
        integer_field(field("progress")).try_cast("int").alias("progress"),
        integer_field(field("credits")).try_cast("int").alias("credits"),
        string_field(field("prompt")).alias("prompt"),
        string_field(field("art_style")).alias("art_style"),
        string_field(field("error")).alias("error"),
        F.when(
            F.schema_of_variant(F.variant_get(v, "$.outputs.model_key", "variant")) == "STRING",
            F.variant_get(v, "$.outputs.model_key", "string"),
        ).alias("model_key"),
    )
    is_event = (
        F.col("is_object")
        & F.coalesce(F.length("event_id") > 0, F.lit(False))
        & F.col("task_id").isNotNull()
        & F.coalesce(F.col("_status_is_text"), F.lit(False))
        & F.col("event_time").isNotNull()
    )
    return typed.withColumn("is_event", is_event).drop("_status_is_text", "_fields")


def event_lines(records: DataFrame) -> DataFrame:
    """Every distinct line that is an event, copies of one event included."""
    return classify_lines(distinct_lines(records)).where("is_event")


def not_event_lines(records: DataFrame) -> DataFrame:
    """Distinct lines that are not events, kept aside with where they came from."""
    return (
        classify_lines(distinct_lines(records))
        .where(~F.col("is_event"))
        .select("source_file", "line_no", "arrived_at", "payload")
    )


def parse_events(records: DataFrame) -> DataFrame:
    """One row per event id, taken from its earliest arrival (then smallest file, then line)."""
    first = Window.partitionBy("event_id").orderBy("arrived_at", "source_file", "line_no")
    # The ranking also leaves one of identical lines, so they needn't be made distinct first.
    return (
        classify_lines(records)
        .where("is_event")
        .withColumn("_rank", F.row_number().over(first))
        .where(F.col("_rank") == 1)
        .select(*EVENT_COLUMNS)
    )


def event_repeats(records: DataFrame) -> DataFrame:
    """Events delivered on two or more distinct lines, and whether their texts differ."""
    return (
        event_lines(records)
        .groupBy("event_id")
        .agg(
            F.count(F.lit(1)).alias("n_copies"),
            F.min("arrived_at").alias("first_arrival"),
            F.max("arrived_at").alias("last_arrival"),
            (F.countDistinct(F.sha2("payload", 256)) > 1).alias("differs"),
        )
        .where(F.col("n_copies") >= 2)
    )


def _latest_order() -> F.Column:
    return F.struct("event_time", "arrived_at", "event_id")


def latest_state(events: DataFrame) -> DataFrame:
    """Each task's current state from its events: the latest by (event_time, arrived_at, event_id)."""
    order = _latest_order()
    return events.groupBy("task_id").agg(
        F.max_by(F.col("user_id"), F.when(F.col("user_id").isNotNull(), order)).alias("user_id"),
        F.max_by(F.col("mode"), F.when(F.col("mode").isNotNull(), order)).alias("mode"),
        F.max_by(F.col("status"), order).alias("status"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
        F.max_by(
            F.col("model_key"),
            F.when((F.col("status") == "SUCCEEDED") & F.col("model_key").isNotNull(), order),
        ).alias("model_key"),
        F.count(F.lit(1)).alias("n_events"),
    )


def _final_rank(status: F.Column) -> F.Column:
    """Tie order at one instant: FAILED first, then CANCELED, then SUCCEEDED."""
    return F.when(status == "FAILED", 0).when(status == "CANCELED", 1).otherwise(2)


def durations(events: DataFrame) -> DataFrame:
    """Per task: first PENDING to first final event, in seconds, with the final status."""
    is_final = F.col("status").isin(*FINAL_STATUSES)
    order = _latest_order()
    per_task = events.groupBy("task_id").agg(
        F.min(F.when(F.col("status") == "PENDING", F.col("event_time"))).alias("start"),
        F.min_by(
            F.struct(F.col("event_time").alias("end"), F.col("status").alias("final_status")),
            F.when(is_final, F.struct("event_time", _final_rank(F.col("status")))),
        ).alias("_final"),
        F.max_by(F.col("mode"), F.when(F.col("mode").isNotNull(), order)).alias("mode"),
    )
    return per_task.where(F.col("start").isNotNull() & F.col("_final").isNotNull()).select(
        "task_id",
        "mode",
        F.col("_final.final_status").alias("final_status"),
        seconds_between(F.col("start"), F.col("_final.end")).alias("duration_seconds"),
    )


def daily_activity(events: DataFrame) -> DataFrame:
    """Per account and UTC day: events, distinct tasks, tasks that succeeded, PENDING credits."""
    return (
        events.where(F.col("user_id").isNotNull())
        .withColumn("day", utc_day(F.col("event_time")))
        .groupBy("user_id", "day")
        .agg(
            F.count(F.lit(1)).alias("n_events"),
            F.countDistinct("task_id").alias("n_tasks"),
            F.countDistinct(F.when(F.col("status") == "SUCCEEDED", F.col("task_id"))).alias("n_succeeded"),
            F.coalesce(
                F.sum(F.when(F.col("status") == "PENDING", F.col("credits").cast("bigint"))),
                F.lit(0).cast("bigint"),
            ).alias("credits"),
        )
    )


def late_events(events: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Events that landed more than ``threshold_seconds`` after they happened."""
    delay_micros = F.unix_micros("arrived_at") - F.unix_micros("event_time")
    return events.where(delay_micros > threshold_seconds * 1_000_000).select(
        "event_id",
        "task_id",
        "event_time",
        "arrived_at",
        F.floor(delay_micros / F.lit(1_000_000)).cast("bigint").alias("delay_seconds"),
    )


def schema_drift(records: DataFrame) -> DataFrame:
    """Top-level fields of JSON-object lines with their JSON types, line counts and first arrival."""
    objects = (
        distinct_lines(records)
        .withColumn("v", json_value(F.col("payload")))
        .where(is_object(F.col("v")))
        .select("arrived_at", "v")
    )
    fields = objects.lateralJoin(
        objects.sparkSession.tvf.variant_explode(F.col("v").outer())
    ).select(
        "arrived_at",
        F.col("key").alias("field"),
        F.schema_of_variant(F.col("value")).alias("_type"),
    )
    return (
        fields.withColumn("json_type", json_type(F.col("_type")))
        .groupBy("field", "json_type")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.min("arrived_at").alias("first_seen"))
    )


def file_inventory(records: DataFrame) -> DataFrame:
    """Per landed file version: lines, blank and unparsable lines, bytes and listing repeats."""
    per_line = records.groupBy(*LINE_KEY).agg(
        F.count(F.lit(1)).alias("copies"), F.first("payload").alias("payload")
    )
    text = F.col("payload")
    blank = is_blank(text)
    bad = ~blank & ~is_object(json_value(text))
    return per_line.groupBy("source_file", "arrived_at").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(blank.cast("bigint")).alias("n_blank"),
        F.sum(bad.cast("bigint")).alias("n_bad"),
        F.sum(F.octet_length(text) + 1).cast("bigint").alias("bytes"),
        F.max("copies").cast("bigint").alias("listed"),
    )


def rewritten_files(records: DataFrame) -> DataFrame:
    """Files with two or more versions: arrivals, line counts of first and last, changed lines."""
    lines = distinct_lines(records).select(*LINE_KEY, "payload")
    versions = lines.groupBy("source_file", "arrived_at").agg(F.count(F.lit(1)).alias("n_lines"))
    per_file = versions.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.min_by("n_lines", "arrived_at").alias("n_lines_first"),
        F.max_by("n_lines", "arrived_at").alias("n_lines_last"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
    ).where(F.col("n_versions") >= 2)
    first = lines.alias("a").join(
        per_file.select("source_file", F.col("first_arrival").alias("arrived_at")), ["source_file", "arrived_at"]
    )
    last = lines.join(
        per_file.select("source_file", F.col("last_arrival").alias("arrived_at")), ["source_file", "arrived_at"]
    )
    changed = (
        first.select("source_file", "line_no", F.col("payload").alias("p1"))
        .join(last.select("source_file", "line_no", F.col("payload").alias("p2")), ["source_file", "line_no"])
        .groupBy("source_file")
        .agg(F.sum((F.col("p1") != F.col("p2")).cast("bigint")).alias("changed_lines"))
    )
    return per_file.join(changed, "source_file", "left").select(
        "source_file",
        "n_versions",
        "first_arrival",
        "last_arrival",
        F.col("n_lines_first").cast("bigint").alias("n_lines_first"),
        F.col("n_lines_last").cast("bigint").alias("n_lines_last"),
        F.coalesce(F.col("changed_lines"), F.lit(0).cast("bigint")).alias("changed_lines"),
    )


def task_updates(events: DataFrame) -> DataFrame:
    """Per task, what a merge into the task table needs: latest state, first and last times,
    latest non-null model key and error, and the fields of its latest PENDING event."""
    order = _latest_order()
    pending = F.col("status") == "PENDING"
    return events.groupBy("task_id").agg(
        F.max_by(F.col("user_id"), F.when(F.col("user_id").isNotNull(), order)).alias("user_id"),
        F.max_by(F.col("mode"), F.when(F.col("mode").isNotNull(), order)).alias("mode"),
        F.max_by(F.col("status"), order).alias("status"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
        F.max_by(F.col("model_key"), F.when(F.col("model_key").isNotNull(), order)).alias("model_key"),
        F.max_by(F.col("error"), F.when(F.col("error").isNotNull(), order)).alias("error"),
        F.max_by(F.struct("prompt", "credits", "art_style"), F.when(pending, order)).alias("_pending"),
    )


def merge_task_states(tasks: DataFrame, updates: DataFrame) -> DataFrame:
    """Known tasks take status, finish time, model key and error from their events; unknown
    tasks are inserted from their events; tasks without events are unchanged. Merging the same
    events again changes nothing."""
    final = F.col("u.status").isin(*FINAL_STATUSES)
    finished = F.when(final, F.col("u.last_event_time"))
    joined = tasks.alias("t").join(updates.alias("u"), F.col("t.task_id") == F.col("u.task_id"), "full")
    known = F.col("t.task_id").isNotNull()
    has_events = F.col("u.task_id").isNotNull()

    def pick(name: str, known_value, new_value):
        return F.when(known & has_events, known_value).when(known, F.col(f"t.{name}")).otherwise(new_value).alias(name)

    return joined.select(
        F.coalesce(F.col("t.task_id"), F.col("u.task_id")).alias("task_id"),
        pick("user_id", F.col("t.user_id"), F.col("u.user_id")),
        pick("mode", F.col("t.mode"), F.col("u.mode")),
        pick("status", F.col("u.status"), F.col("u.status")),
        pick("art_style", F.col("t.art_style"), F.col("u._pending.art_style")),
        pick("prompt", F.col("t.prompt"), F.col("u._pending.prompt")),
        pick("polycount", F.col("t.polycount"), F.lit(None).cast("int")),
        pick("credits", F.col("t.credits"), F.col("u._pending.credits")),
        pick("created_at", F.col("t.created_at"), F.col("u.first_event_time")),
        pick("finished_at", F.coalesce(finished, F.col("t.finished_at")), finished),
        pick("model_key", F.coalesce(F.col("u.model_key"), F.col("t.model_key")), F.col("u.model_key")),
        pick("error", F.coalesce(F.col("u.error"), F.col("t.error")), F.col("u.error")),
    )


def hourly_backlog(events: DataFrame) -> DataFrame:
    """Tasks waiting and running at the end of each UTC hour that has events.

    A task changes the counts only in hours where its last event brings another status, so the
    totals are running sums over hours, not over tasks.
    """
    hour = F.timestamp_micros(F.floor(F.unix_micros("event_time") / F.lit(3_600_000_000)) * F.lit(3_600_000_000))
    last = events.groupBy("task_id", hour.alias("hour")).agg(F.max_by("status", _latest_order()).alias("status"))
    before = F.lag("status").over(Window.partitionBy("task_id").orderBy("hour"))
    moved = last.withColumn("before", before)
    change = lambda status: F.sum((F.col("status") == status).cast("int") - F.coalesce(F.col("before") == status, F.lit(False)).cast("int"))
    hours = moved.groupBy("hour").agg(change("PENDING").alias("waiting"), change("IN_PROGRESS").alias("running"))
    so_far = Window.partitionBy(F.lit(0)).orderBy("hour")
    return hours.select("hour", F.sum("waiting").over(so_far).alias("n_waiting"), F.sum("running").over(so_far).alias("n_running"))
