"""Column expressions over object keys: folders, names, extensions and hard-to-handle keys.

Keys are '/'-separated and compared byte for byte; a key ending in '/' is a folder marker, not
an object.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeshore.functions.events import WHITE


def is_marker(key: Column) -> Column:
    return key.endswith("/")


def size_of(content: Column) -> Column:
    """Byte length of a binary body."""
    return F.octet_length(content).cast("bigint")


def folder_of(key: Column) -> Column:
    """Key up to and including its last '/', or '' for a top-level key."""
    return F.regexp_extract(key, r"(?s)^(.*/)", 1)


def ancestor_folders(key: Column) -> Column:
    """'' and every prefix of the key that ends just after a '/'."""
    parts = F.split(key, "/", -1)
    depth = F.size(parts) - 1
    prefixes = F.transform(
        F.sequence(F.lit(1), F.greatest(depth, F.lit(1))),
        lambda i: F.concat(F.array_join(F.slice(parts, 1, i), "/"), F.lit("/")),
    )
    return F.concat(F.array(F.lit("")), F.when(depth >= 1, prefixes).otherwise(F.array().cast("array<string>")))


def top_level(key: Column) -> Column:
    """The key's first '/'-separated part."""
    return F.split(key, "/", -1)[0]


def name_of(key: Column) -> Column:
    return F.substring_index(key, "/", -1)


def extension_of(key: Column) -> Column:
    """Lower-cased text after the name's last '.', or '' when that '.' starts the name or is absent."""
    name = name_of(key)
    dot = F.length(name) - F.locate(".", F.reverse(name)) + 1
    has_ext = (F.locate(".", F.reverse(name)) > 0) & (dot > 1)
    return F.when(has_ext, F.lower(F.substring(name, dot + 1, 1 << 30))).otherwise(F.lit(""))


def key_flags(key: Column, content: Column) -> list[Column]:
    """Flags of keys and sizes that tools commonly mishandle."""
    parts = F.split(key, "/", -1)
    return [
        is_marker(key).alias("marker"),
        (F.octet_length(content) == 0).alias("empty"),
        F.exists(parts, lambda p: p.startswith(".") | p.startswith("_")).alias("hidden"),
        key.rlike(WHITE).alias("blank"),
        F.exists(parts, lambda p: p.rlike(f"^{WHITE}|{WHITE}$")).alias("edge_blank"),
        key.rlike(r"[*?\[\]{}]").alias("glob"),
        key.contains("%").alias("percent"),
        key.rlike(r"[^\x00-\x7F]").alias("non_ascii"),
    ]


def _ship() -> None:
    from pyspark.sql import SparkSession

    from lakeshore.session import ship_package

    active = SparkSession.getActiveSession()
    if active is not None:
        ship_package(active)


def _fold(keys: pd.Series) -> pd.Series:
    return keys.map(lambda k: None if k is None else unicodedata.normalize("NFC", k).lower())


def _normalise(texts: pd.Series) -> pd.Series:
    return texts.map(
        lambda t: None if t is None else " ".join(unicodedata.normalize("NFC", t).lower().split())
    )


def fold_key(key: Column) -> Column:
    """Unicode NFC, then Unicode lower case: keys that differ only in case or form fold alike.

    Spark has no Unicode normalisation built in, so this one step is an Arrow-batched pandas UDF.
    """
    _ship()
    return F.pandas_udf(_fold, "string")(key)


def normalise_text(text: Column) -> Column:
    """NFC, Unicode lower case, outer white space removed and inner runs made one blank."""
    _ship()
    return F.pandas_udf(_normalise, "string")(text)
