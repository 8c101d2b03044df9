"""File formats at keys under a root: Parquet, JSON (lines and documents) and CSV.

Readers take a root and one key, or a list of keys; the key may name one file or a folder of
part files. Text formats are written with microsecond timestamps and NULLs kept, so a round trip
returns the values it was given. Every reader can add ``source_file``, the key each row came from.
"""

from __future__ import annotations

import re
import uuid

from pyarrow import fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.sources.fs import join_key, spark_uri, split_root

PANDAS_INDEX = "__index_level_0__"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
TIMESTAMP_NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_GLOB = re.compile(r"([\\{}\[\]*?])")


#: File streams skip files older than their default of a week; this age never comes.
ANY_AGE = "36500d"


def _escape_glob(path: str) -> str:
    """Spark expands glob characters in paths; escape them so a key is read literally."""
    return _GLOB.sub(r"\\\1", path)


def _paths(root: str, keys: str | list[str]) -> list[str]:
    keys = [keys] if isinstance(keys, str) else list(keys)
    return [_escape_glob(spark_uri(root, k.rstrip("/"))) for k in keys]


def source_key(root: str) -> Column:
    """The key a row was read from: the file path with the root's URI removed."""
    prefix = re.sub(r"^file:/+", "/", spark_uri(root)).rstrip("/") + "/"
    plain = F.regexp_replace(F.col("_metadata.file_path"), r"^file:/+", "/")
    return decoded_key(F.substring(plain, len(prefix) + 1, 1 << 30))


def decoded_key(path: Column) -> Column:
    """The key that a file path of Spark spells with percent signs; a plus stands for itself there."""
    return F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def read_parquet(spark: SparkSession, root: str, key: str | list[str], schema=None) -> DataFrame:
    """Parquet at a key (one file or a folder of parts); a stored pandas index is dropped."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(*_paths(root, key))
    return df.drop(PANDAS_INDEX) if PANDAS_INDEX in df.columns else df


def write_parquet(df: DataFrame, root: str, key: str, mode: str = "overwrite") -> None:
    """Store a frame as a folder of Parquet part files at ``key``, replacing it by default."""
    df.write.mode(mode).parquet(spark_uri(root, key.rstrip("/")))


def write_parquet_file(df: DataFrame, root: str, key: str) -> None:
    """Store a frame as exactly one Parquet file at ``key``.

    One file means one writer: the frame is coalesced to one task, written beside the key and
    renamed into place. Use :func:`write_parquet` for anything large.
    """
    filesystem, base = split_root(root)
    target = join_key(base, key)
    staging_key = f"{key}.staging-{uuid.uuid4().hex[:8]}"
    df.coalesce(1).write.mode("overwrite").parquet(spark_uri(root, staging_key))
    staging = join_key(base, staging_key)
    parts = [
        i.path
        for i in filesystem.get_file_info(pafs.FileSelector(staging))
        if i.base_name.endswith(".parquet")
    ]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file, found {len(parts)}")
    if filesystem.get_file_info(target).type == pafs.FileType.Directory:
        raise IsADirectoryError(target)
    filesystem.move(parts[0], target)
    filesystem.delete_dir(staging)


def write_json_lines(df: DataFrame, root: str, key: str, mode: str = "overwrite") -> None:
    """JSON Lines at ``key``: one object per row, NULLs as JSON null, microsecond timestamps."""
    (
        df.write.mode(mode)
        .option("ignoreNullFields", "false")
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("timestampNTZFormat", TIMESTAMP_NTZ_FORMAT)
        .option("compression", "none")
        .json(spark_uri(root, key.rstrip("/")))
    )


def read_json(
    spark: SparkSession,
    root: str,
    key: str | list[str],
    schema=None,
    multi_line: bool = False,
    with_source: bool = False,
) -> DataFrame:
    """JSON Lines, or with ``multi_line`` whole JSON documents, at one or more keys."""
    reader = (
        spark.read.option("multiLine", multi_line)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("timestampNTZFormat", TIMESTAMP_NTZ_FORMAT)
        .option("mode", "PERMISSIVE")
    )
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.json(_paths(root, key))
    return df.withColumn("source_file", source_key(root)) if with_source else df


def write_csv(df: DataFrame, root: str, key: str, mode: str = "overwrite") -> None:
    """CSV with a header at ``key``; doubled quotes escape quotes and timestamps keep microseconds."""
    (
        df.write.mode(mode)
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("timestampNTZFormat", TIMESTAMP_NTZ_FORMAT)
        .csv(spark_uri(root, key.rstrip("/")))
    )


def read_csv(
    spark: SparkSession,
    root: str,
    key: str | list[str],
    schema=None,
    infer: bool = True,
    time_zone: str = "UTC",
    with_source: bool = False,
) -> DataFrame:
    """CSV with a header row; quoted fields may hold doubled quotes and line breaks.

    Types are inferred over all files unless ``schema`` is given. ``NA`` stays text, empty
    fields are NULL, and timestamps without a zone are read in ``time_zone``. Records may span
    lines, so each file is read whole by one task.
    """
    reader = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("timeZone", time_zone)
    )
    if schema is not None:
        reader = (
            reader.schema(schema)
            .option("timestampFormat", TIMESTAMP_FORMAT)
            .option("timestampNTZFormat", TIMESTAMP_NTZ_FORMAT)
        )
    else:
        reader = reader.option("inferSchema", infer)
    df = reader.csv(_paths(root, key))
    return df.withColumn("source_file", source_key(root)) if with_source else df
