"""Reports over load-run events and ingestion requests. Each takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.operators import runs
from lakeshore.operators.transfer_checks import copy_conflicts as find_copy_conflicts
from lakeshore.operators.transfer_checks import validate_transfers
from lakeshore.sources.tables import load_dataset


def ingest_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.run_status(load_dataset(spark, data_dir, "run_events"))


def run_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.duration_stats(runs.run_status(load_dataset(spark, data_dir, "run_events")))


def latest_run_per_target(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.latest_run_per_target(runs.run_status(load_dataset(spark, data_dir, "run_events")))


def ingest_target_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.resolve_requests(load_dataset(spark, data_dir, "ingest_requests")).select(
        "request_id", "target_table", "qualified", "trigger", "file_format", "valid", "collides"
    )


def transfer_manifest_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_transfers(
        load_dataset(spark, data_dir, "transfer_tasks"),
        load_dataset(spark, data_dir, "local_files").select("path"),
        load_dataset(spark, data_dir, "store_objects").select("key"),
    )


def copy_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    copies = load_dataset(spark, data_dir, "transfer_tasks").where(F.col("direction") == "copy")
    return find_copy_conflicts(copies, load_dataset(spark, data_dir, "store_objects").select("key"))


# DuckDB reference SQL over the source tables, for tests.
COPY_CONFLICTS_DUCKDB = """
SELECT t.transfer_id, t.dest,
       t.dest IS NOT NULL AND EXISTS (SELECT 1 FROM store_objects s WHERE s.key = t.dest) AS conflict,
       t.dest IS NOT NULL AND (NOT EXISTS (SELECT 1 FROM store_objects s WHERE s.key = t.dest)
                               OR coalesce(t.overwrite, false)) AS allowed
FROM transfer_tasks t WHERE t.direction = 'copy'
"""
