"""The assets in an object store: a catalog of their folders, and releases of their models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.events import integer_field, json_value
from lakeshore.functions.keys import is_marker
from lakeshore.operators.transfer import raise_failed_copies
from lakeshore.sources import objects
from lakeshore.sources.files import read_parquet, write_parquet

MODEL, PREVIEW, META = "model.glb", "preview.png", "meta.json"


def asset_catalog(store: DataFrame, tasks: DataFrame) -> DataFrame:
    """One row per folder under ``assets/``: its files, the integers of its metadata and the task that made it.

    Bodies are reduced to sizes and two integers before folders are grouped.
    """
    name = F.substring_index("key", "/", -1)
    text = F.when((name == META) & F.is_valid_utf8(F.col("content")), F.decode("content", "UTF-8"))
    files = store.where(F.col("key").startswith("assets/") & ~is_marker(F.col("key"))).select(
        F.expr("left(key, length(key) - length(substring_index(key, '/', -1)))").alias("asset_folder"),
        name.alias("name"),
        F.octet_length("content").cast("bigint").alias("size"),
        json_value(text).alias("v"),
    )
    folders = files.groupBy("asset_folder").agg(
        F.count(F.lit(1)).alias("n_objects"),
        F.sum("size").alias("total_bytes"),
        F.bool_or(F.col("name") == MODEL).alias("has_model"),
        F.bool_or(F.col("name") == PREVIEW).alias("has_preview"),
        F.max(integer_field(F.col("v"), "vertices")).alias("vertices"),
        F.max(integer_field(F.col("v"), "textures")).alias("textures"),
    )
    makers = tasks.where("model_key IS NOT NULL").groupBy(F.col("model_key").alias("_key")).agg(
        F.min_by(F.struct("task_id", "user_id", "mode", "prompt"), "task_id").alias("task")
    )
    made = folders.join(makers, F.concat("asset_folder", F.lit(MODEL)) == F.col("_key"), "left")
    return made.select(*folders.columns, "task.task_id", "task.user_id", "task.mode", "task.prompt")


def publish_models(spark: SparkSession, tasks: DataFrame, store_root: str, release_root: str) -> DataFrame:
    """Copy the stored model of each task to ``models/<task_id>.glb`` and write a manifest with checksums.

    Tasks without a stored model are left out. Publishing again writes the same files and rows.
    Returns the manifest as read back from ``manifest/``.
    """
    wanted = tasks.where("model_key IS NOT NULL")
    stored = objects.keys_exist(wanted.select(F.col("model_key").alias("key")).distinct(), store_root).where("exists")
    members = wanted.join(stored.select(F.col("key").alias("model_key")), "model_key")
    files = members.select(
        "task_id", "mode", "art_style", "prompt", F.col("model_key").alias("source"), F.concat(F.lit("models/"), F.col("task_id"), F.lit(".glb")).alias("dest")
    )
    receipts = objects.materialise(objects.copy(files, store_root, release_root))
    raise_failed_copies(receipts)
    copies = receipts.where("ok").select("task_id", "mode", "art_style", "prompt", F.col("dest").alias("file"))
    hashed = objects.hash_objects(copies, release_root, key_col="file")
    write_parquet(hashed.select(*copies.columns, "size", "digest"), release_root, "manifest")
    return read_parquet(spark, release_root, "manifest")
