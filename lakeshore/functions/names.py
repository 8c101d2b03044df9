"""Table-name rules, as Python helpers for one name and as Column expressions for many.

A name has one, two or three ``.``-separated parts: ``table``, ``schema.table`` or
``catalog.schema.table``. Missing parts come from the default namespace; explicit schema and
catalog overrides beat the parts of the name. Four or more parts are invalid. Parts are taken
exactly as written (no trimming); catalog matching ignores ASCII case.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_CATALOG = "spark_catalog"
DEFAULT_SCHEMA = "default"


@dataclass(frozen=True)
class Namespace:
    """The default (catalog, schema) pair that short table names resolve against."""

    catalog: str = DEFAULT_CATALOG
    schema: str = DEFAULT_SCHEMA


def split_table_name(
    name: str,
    ns: Namespace = Namespace(),
    schema: str | None = None,
    catalog: str | None = None,
) -> tuple[str, str, str]:
    """Resolve one name to (catalog, schema, table); raises ValueError for four or more parts."""
    given = name.split(".")
    missing = 3 - len(given)
    if missing < 0:
        raise ValueError(f"table name has more than three parts: {name!r}")
    full = [*(ns.catalog, ns.schema)[:missing], *given]
    for place, override in enumerate((catalog, schema)):
        if override is not None:
            full[place] = override
    return tuple(full)


def quote_ident(part: str) -> str:
    """Back-quote one identifier part so that dots, blanks and quotes stay literal."""
    return "`" + part.replace("`", "``") + "`"


def qualified(parts: tuple[str, str, str]) -> str:
    return ".".join(quote_ident(p) for p in parts)


def resolve_name_col(
    name: Column,
    schema_override: Column | None = None,
    catalog_override: Column | None = None,
    ns: Namespace = Namespace(),
) -> Column:
    """Struct(catalog, schema, table, valid) for a column of names; invalid rows have NULL parts."""
    parts = F.split(name, r"\.", -1)
    n = F.size(parts)
    valid = n <= 3
    catalog = F.when(n == 3, parts[0]).otherwise(F.lit(ns.catalog))
    schema = F.when(n == 3, parts[1]).when(n == 2, parts[0]).otherwise(F.lit(ns.schema))
    table = F.element_at(parts, -1)
    if catalog_override is not None:
        catalog = F.coalesce(catalog_override, catalog)
    if schema_override is not None:
        schema = F.coalesce(schema_override, schema)
    return F.struct(
        F.when(valid, catalog).alias("catalog"),
        F.when(valid, schema).alias("schema"),
        F.when(valid, table).alias("table"),
        valid.alias("valid"),
    )


def ascii_lower(col: Column) -> Column:
    """Lower-case only A-Z, leaving every other character as it is."""
    return F.translate(col, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def normalise_target(col: Column) -> Column:
    """Ingest target rule: each code point outside ASCII letters and digits becomes '_'."""
    return F.regexp_replace(col, "[^A-Za-z0-9]", "_")


def normalise_target_name(name: str) -> str:
    return "".join(ch if ch.isascii() and ch.isalnum() else "_" for ch in name)
