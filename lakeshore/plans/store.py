"""Inventories of the object store and its mirror, from their object tables. (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeshore.operators import inventory as inv
from lakeshore.operators.assets import asset_catalog
from lakeshore.session import fresh_dir
from lakeshore.sources.tables import drop_table, load_dataset, read_table, write_table


def _store(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_dataset(spark, data_dir, "store_objects")


def _mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_dataset(spark, data_dir, "mirror_objects")


def asset_catalog_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the catalog of asset folders as default.assets and return it as read back."""
    assets = asset_catalog(_store(spark, data_dir), load_dataset(spark, data_dir, "gen_tasks"))
    drop_table(spark, "default.assets")
    write_table(spark, assets, "default.assets", path=fresh_dir(spark, "table-assets"))
    return read_table(spark, "default.assets")


def folder_usage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return inv.folder_rollup(_store(spark, data_dir))


def largest_objects_per_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    return inv.largest_per_folder(_store(spark, data_dir))


def object_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    return inv.digests(_store(spark, data_dir))


def duplicate_content_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return inv.duplicate_groups(_store(spark, data_dir))


def object_extension_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return inv.extension_summary(_store(spark, data_dir))


def special_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return inv.special_keys(_store(spark, data_dir))


def case_and_unicode_key_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    return inv.key_clashes(_store(spark, data_dir))


def listing_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    return inv.listing_diff(_store(spark, data_dir), _mirror(spark, data_dir))


def stale_mirror_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return inv.stale_mirror(_store(spark, data_dir), _mirror(spark, data_dir))


def approx_object_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return inv.size_quantiles(_store(spark, data_dir))


def dangling_model_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    tasks = load_dataset(spark, data_dir, "gen_tasks").select("task_id", "user_id", "model_key")
    return inv.dangling_model_keys(tasks, _store(spark, data_dir).select("key"))


# DuckDB reference SQL over the source tables, for tests.
OBJECT_DIGESTS_DUCKDB = """
SELECT key, octet_length(content)::BIGINT AS size, sha256(content) AS digest
FROM store_objects WHERE NOT ends_with(key, '/')
"""
LISTING_DIFF_DUCKDB = """
WITH o AS (SELECT key, content, modified_at FROM store_objects WHERE NOT ends_with(key, '/')),
     m AS (SELECT key, content, cached_at FROM mirror_objects WHERE NOT ends_with(key, '/'))
SELECT coalesce(o.key, m.key) AS key,
       CASE WHEN m.key IS NULL THEN 'only_origin' WHEN o.key IS NULL THEN 'only_mirror'
            WHEN o.content = m.content THEN 'same' ELSE 'changed' END AS state,
       octet_length(o.content)::BIGINT AS origin_size, octet_length(m.content)::BIGINT AS mirror_size,
       o.modified_at AS origin_modified, m.cached_at
FROM o FULL JOIN m ON o.key = m.key
"""
STALE_MIRROR_DUCKDB = """
SELECT o.key, o.modified_at AS origin_modified, m.cached_at,
       octet_length(o.content)::BIGINT AS origin_size, octet_length(m.content)::BIGINT AS mirror_size,
       m.cached_at < o.modified_at AS cached_before_change
FROM store_objects o JOIN mirror_objects m ON o.key = m.key
WHERE NOT ends_with(o.key, '/') AND o.content <> m.content
"""
DANGLING_MODEL_KEYS_DUCKDB = """
SELECT t.task_id, t.user_id, t.model_key,
       ends_with(t.model_key, 'model.glb') AND EXISTS (
         SELECT 1 FROM store_objects p
         WHERE p.key = regexp_replace(t.model_key, 'model\\.glb$', 'preview.png')) AS has_preview
FROM gen_tasks t
WHERE t.model_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM store_objects s WHERE s.key = t.model_key)
"""
LARGEST_OBJECTS_PER_FOLDER_DUCKDB = """
SELECT folder, rank::INT AS rank, key, size FROM (
  SELECT regexp_extract(key, '^(.*/)', 1) AS folder, key, octet_length(content)::BIGINT AS size,
         row_number() OVER (PARTITION BY regexp_extract(key, '^(.*/)', 1)
                            ORDER BY octet_length(content) DESC, encode(key) ASC) AS rank
  FROM store_objects WHERE NOT ends_with(key, '/'))
WHERE rank <= 3
"""
