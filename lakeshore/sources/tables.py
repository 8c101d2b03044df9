"""Catalog tables: read by name, write in four modes, check existence, list.

Names follow :mod:`lakeshore.functions.names`. Writes default to ``overwrite`` and accept a
Spark DataFrame, a pandas DataFrame or a pyarrow Table; local frames enter through Arrow.
"""

from __future__ import annotations

import uuid
from functools import reduce

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.names import (
    Namespace,
    ascii_lower,
    qualified,
    resolve_name_col,
    split_table_name,
)
from lakeshore.session import ensure_checkpoint_dir

WRITE_MODES = ("overwrite", "append", "ignore", "error", "errorifexists")


def load_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet dataset ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_table(
    spark: SparkSession,
    name: str,
    ns: Namespace = Namespace(),
    schema: str | None = None,
    catalog: str | None = None,
) -> DataFrame:
    """The whole table named by a one-, two- or three-part name."""
    return spark.table(qualified(split_table_name(name, ns, schema, catalog)))


def _as_dataframe(spark: SparkSession, data) -> DataFrame:
    if isinstance(data, DataFrame):
        return data
    if isinstance(data, pa.Table):
        return spark.createDataFrame(data)
    import pandas as pd

    if isinstance(data, pd.DataFrame):
        # Through Arrow so that NaN in float columns becomes NULL and the index is dropped.
        return spark.createDataFrame(pa.Table.from_pandas(data, preserve_index=False))
    raise TypeError(f"cannot write {type(data).__name__} as a table")


def write_table(
    spark: SparkSession,
    data,
    name: str,
    ns: Namespace = Namespace(),
    mode: str = "overwrite",
    schema: str | None = None,
    catalog: str | None = None,
    path: str | None = None,
) -> None:
    """Create, replace or append to a table. ``overwrite`` replaces rows and schema.

    ``append`` matches columns by name and fails on extra columns, leaving the table unchanged.
    ``ignore`` leaves an existing table alone; ``error`` raises on it. ``path`` makes a new
    table external at that location; an external table keeps its location when it is replaced. A frame that reads the table it overwrites is first
    checkpointed, so the overwrite never reads its own output.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"unknown write mode {mode!r}")
    target = qualified(split_table_name(name, ns, schema, catalog))
    df = _as_dataframe(spark, data)
    if spark.catalog.tableExists(target):
        path = external_location(spark, target)
    place = (lambda writer: writer.option("path", path)) if path is not None else (lambda writer: writer)
    writer = place(df.write.mode(mode))
    try:
        writer.saveAsTable(target)
    except AnalysisException as err:
        if mode != "overwrite" or "UNSUPPORTED_OVERWRITE" not in (err.getCondition() or ""):
            raise
        ensure_checkpoint_dir(spark)
        place(df.checkpoint(eager=True).write.mode(mode)).saveAsTable(target)


def replace_part(rows: DataFrame, table: str, **part: int | str) -> None:
    """Replace one partition of a table by some rows; without rows it is left empty. Columns match by name.

    The rows must not be read from the partition itself.
    """
    session = rows.sparkSession
    columns = ", ".join(qualified_part(c) for c in session.table(table).columns if c not in part)
    text = lambda value: str(value) if isinstance(value, int) else "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    values = ", ".join(f"{qualified_part(k)} = {text(v)}" for k, v in part.items())
    view = f"rows_{uuid.uuid4().hex}"
    rows.createOrReplaceTempView(view)
    try:
        session.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({values}) SELECT {columns} FROM {view}")
    finally:
        session.catalog.dropTempView(view)


def external_location(spark: SparkSession, target: str) -> str | None:
    """Where an external table lies; None for a managed one."""
    about = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {target}").collect()}
    return about.get("Location") if about.get("Type") == "EXTERNAL" else None


def drop_table(spark: SparkSession, name: str, ns: Namespace = Namespace()) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {qualified(split_table_name(name, ns))}")


def catalog_tables(spark: SparkSession, catalogs: list[str] | None = None) -> DataFrame:
    """All tables (never temporary views) in every namespace of the given or all catalogs.

    Walking namespaces is catalog metadata, done on the driver; each namespace contributes its
    ``SHOW TABLES`` result as a DataFrame, so no table is read.
    """
    if catalogs is None:
        catalogs = [r[0] for r in spark.sql("SHOW CATALOGS").collect()]
    frames = []
    for cat in catalogs:
        try:
            namespaces = [r[0] for r in spark.sql(f"SHOW NAMESPACES IN {qualified_part(cat)}").collect()]
        except AnalysisException:
            continue
        for nsp in namespaces:
            shown = spark.sql(f"SHOW TABLES IN {qualified_part(cat)}.{qualified_part(nsp)}")
            frames.append(
                shown.where(~F.col("isTemporary")).select(
                    F.lit(cat).alias("table_catalog"),
                    F.col("namespace").alias("table_schema"),
                    F.col("tableName").alias("table_name"),
                )
            )
    if not frames:
        return spark.createDataFrame(
            [], "table_catalog STRING, table_schema STRING, table_name STRING"
        )
    return reduce(DataFrame.unionByName, frames)


def qualified_part(part: str) -> str:
    return "`" + part.replace("`", "``") + "`"


def tables_exist(
    names: DataFrame,
    listing: DataFrame,
    name_col: str = "name",
    schema_col: str | None = None,
    catalog_col: str | None = None,
    ns: Namespace = Namespace(),
) -> DataFrame:
    """Add ``resolved`` (lower-cased catalog.schema.table, NULL when invalid) and ``found``.

    ``found`` is NULL for invalid names, else whether the listing holds the table, ignoring ASCII
    case. The listing is deduplicated first, so repeated entries never multiply rows.
    """
    res = resolve_name_col(
        F.col(name_col),
        F.col(schema_col) if schema_col else None,
        F.col(catalog_col) if catalog_col else None,
        ns,
    )
    def dotted(cat, sch, tbl):
        return F.concat_ws(".", cat, sch, tbl)

    keyed = (
        names.withColumn("_res", res)
        .withColumn(
            "resolved",
            F.when(
                F.col("_res.valid"),
                F.lower(dotted(F.col("_res.catalog"), F.col("_res.schema"), F.col("_res.table"))),
            ),
        )
        .withColumn(
            "_match",
            ascii_lower(dotted(F.col("_res.catalog"), F.col("_res.schema"), F.col("_res.table"))),
        )
    )
    known = (
        listing.select(
            ascii_lower(
                dotted(F.col("table_catalog"), F.col("table_schema"), F.col("table_name"))
            ).alias("_match")
        )
        .distinct()
        .withColumn("_hit", F.lit(True))
    )
    out = keyed.join(known, "_match", "left")
    return out.withColumn(
        "found", F.when(F.col("_res.valid"), F.coalesce(F.col("_hit"), F.lit(False)))
    ).drop("_res", "_hit", "_match")
