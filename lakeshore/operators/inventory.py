"""Store inventories from object tables ``(key, modified_at, content)``: sizes, digests, folders.

Bodies are reduced to size and SHA-256 where they are read, before any shuffle, so joins and
groupings move only keys, numbers and 64-character digests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.functions.keys import (
    ancestor_folders,
    extension_of,
    fold_key,
    folder_of,
    is_marker,
    key_flags,
    size_of,
    top_level,
)


def objects_only(objects: DataFrame) -> DataFrame:
    """Drop folder markers (keys ending in '/')."""
    return objects.where(~is_marker(F.col("key")))


def digests(objects: DataFrame) -> DataFrame:
    """key, size and lower-case hex SHA-256 of every object."""
    return objects_only(objects).select(
        "key", size_of(F.col("content")).alias("size"), F.sha2("content", 256).alias("digest")
    )


def folder_rollup(objects: DataFrame) -> DataFrame:
    """Objects, bytes and latest change under every folder, at every depth."""
    sized = objects_only(objects).select(
        F.explode(ancestor_folders(F.col("key"))).alias("folder"),
        size_of(F.col("content")).alias("size"),
        "modified_at",
    )
    return sized.groupBy("folder").agg(
        F.count(F.lit(1)).alias("n_objects"),
        F.sum("size").alias("total_bytes"),
        F.max("modified_at").alias("last_modified"),
    )


def largest_per_folder(objects: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` largest objects directly inside each folder (ties by key, byte order).

    Filtering a row_number window lets Spark cut each folder to ``top`` rows before the shuffle,
    so one huge folder never sends all its rows to one task.
    """
    sized = objects_only(objects).select(
        folder_of(F.col("key")).alias("folder"), "key", size_of(F.col("content")).alias("size")
    )
    rank = F.row_number().over(Window.partitionBy("folder").orderBy(F.col("size").desc(), "key"))
    return sized.withColumn("rank", rank).where(F.col("rank") <= top).select(
        "folder", "rank", "key", "size"
    )


def duplicate_groups(objects: DataFrame) -> DataFrame:
    """Groups of two or more objects with identical bytes, keys sorted in byte order."""
    return (
        digests(objects)
        .groupBy("digest")
        .agg(
            F.first("size").alias("size"),
            F.count(F.lit(1)).alias("n_objects"),
            F.array_sort(F.collect_list("key")).alias("keys"),
        )
        .where(F.col("n_objects") >= 2)
    )


def extension_summary(objects: DataFrame) -> DataFrame:
    sized = objects_only(objects).select(
        extension_of(F.col("key")).alias("ext"), size_of(F.col("content")).alias("size")
    )
    return sized.groupBy("ext").agg(
        F.count(F.lit(1)).alias("n_objects"),
        F.sum("size").alias("total_bytes"),
        F.avg("size").alias("avg_bytes"),
    )


def special_keys(objects: DataFrame) -> DataFrame:
    """Keys (markers included) with at least one flag a tool commonly mishandles."""
    flagged = objects.select("key", *key_flags(F.col("key"), F.col("content")))
    flags = [c for c in flagged.columns if c != "key"]
    any_flag = F.greatest(*[F.col(c) for c in flags])
    return flagged.where(any_flag)


def key_clashes(objects: DataFrame) -> DataFrame:
    """Distinct keys that collide once Unicode form and case are ignored."""
    keys = objects_only(objects).select("key").distinct().withColumn("folded", fold_key(F.col("key")))
    counts = keys.groupBy("folded").agg(F.count(F.lit(1)).alias("n_keys")).where(F.col("n_keys") >= 2)
    return keys.join(counts, "folded").select("key", "folded", "n_keys")


def _side(objects: DataFrame, time_col: str, prefix: str) -> DataFrame:
    return objects_only(objects).select(
        "key",
        size_of(F.col("content")).alias(f"{prefix}_size"),
        F.sha2("content", 256).alias(f"{prefix}_digest"),
        F.col(time_col).alias(f"{prefix}_time"),
    )


def listing_diff(origin: DataFrame, mirror: DataFrame) -> DataFrame:
    """Per key in either store: only_origin, only_mirror, same or changed, with sizes and times."""
    joined = _side(origin, "modified_at", "o").join(_side(mirror, "cached_at", "m"), "key", "full")
    state = (
        F.when(F.col("m_digest").isNull(), "only_origin")
        .when(F.col("o_digest").isNull(), "only_mirror")
        .when((F.col("o_size") == F.col("m_size")) & (F.col("o_digest") == F.col("m_digest")), "same")
        .otherwise("changed")
    )
    return joined.select(
        "key",
        state.alias("state"),
        F.col("o_size").alias("origin_size"),
        F.col("m_size").alias("mirror_size"),
        F.col("o_time").alias("origin_modified"),
        F.col("m_time").alias("cached_at"),
    )


def stale_mirror(origin: DataFrame, mirror: DataFrame) -> DataFrame:
    """Keys held by both stores whose bytes differ."""
    joined = _side(origin, "modified_at", "o").join(_side(mirror, "cached_at", "m"), "key")
    return joined.where(
        (F.col("o_size") != F.col("m_size")) | (F.col("o_digest") != F.col("m_digest"))
    ).select(
        "key",
        F.col("o_time").alias("origin_modified"),
        F.col("m_time").alias("cached_at"),
        F.col("o_size").alias("origin_size"),
        F.col("m_size").alias("mirror_size"),
        (F.col("m_time") < F.col("o_time")).alias("cached_before_change"),
    )


def size_quantiles(objects: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate p50, p90, p99 of object sizes per top-level folder."""
    sized = objects_only(objects).select(
        top_level(F.col("key")).alias("top"), size_of(F.col("content")).alias("size")
    )
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy)
    return sized.groupBy("top").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "top",
        "n",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def dangling_model_keys(tasks: DataFrame, store_keys: DataFrame) -> DataFrame:
    """Tasks whose model key names no stored object, and whether the preview next to it exists."""
    keys = store_keys.select("key").distinct()
    dangling = tasks.where(F.col("model_key").isNotNull()).join(
        keys, tasks["model_key"] == keys["key"], "left_anti"
    )
    preview_key = F.regexp_replace(F.col("model_key"), "model\\.glb$", "preview.png")
    previews = keys.select(F.col("key").alias("_preview"), F.lit(True).alias("_has"))
    return (
        dangling.withColumn("_preview", preview_key)
        .join(previews, "_preview", "left")
        .select(
            "task_id",
            "user_id",
            "model_key",
            (F.col("model_key").endswith("model.glb") & F.coalesce(F.col("_has"), F.lit(False))).alias(
                "has_preview"
            ),
        )
    )
