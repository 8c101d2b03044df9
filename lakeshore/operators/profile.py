"""What unknown tables hold: rows, missing and distinct values of every column, and which columns are keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.functions.names import quote_ident

PROFILE_SCHEMA = "table_name STRING, column_name STRING, n_rows BIGINT, n_nulls BIGINT, n_distinct BIGINT, is_key BOOLEAN"
#: Values of so many bytes are known by their SHA-256, which is as long; shorter ones stand for themselves.
DIGEST_BYTES = 32


def _value_bytes(value: Column, kind: T.DataType) -> Column:
    """Bytes that two values share only if they are equal; text and binary are compared byte for byte."""
    if isinstance(kind, (T.ArrayType, T.StructType, T.MapType, T.VariantType)):
        as_json = F.to_json(F.struct(value.alias("v")), {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})
        value = F.when(value.isNotNull(), as_json)
    elif isinstance(kind, (T.FloatType, T.DoubleType)):
        value = F.when(value == 0, F.lit(0).cast(kind)).otherwise(value)  # 0.0 equals -0.0
    raw = value if isinstance(kind, T.BinaryType) else value.cast("string").cast("binary")
    return F.when(F.octet_length(raw) < DIGEST_BYTES, raw).otherwise(F.unhex(F.sha2(raw, 256)))


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """table_name, column_name, n_rows, n_nulls, n_distinct and is_key for every column of the tables.

    ``n_distinct`` is exact and leaves NULL out. ``is_key`` is true for a column of a table with rows that is never
    NULL and holds no value twice. Columns of a table without rows have zeros.

    Each table is read once. Equal values are counted before they are shuffled, and long ones travel as digests, so
    neither a common value nor large objects burden a task.
    """
    if not tables:
        raise ValueError("no tables to profile")
    values, named = [], []
    for name, table in tables.items():
        fields = table.schema.fields
        named += [(name, field.name) for field in fields]
        cells = [F.struct(F.lit(field.name).alias("column_name"), _value_bytes(F.col(quote_ident(field.name)), field.dataType).alias("value")) for field in fields]
        values.append(table.select(F.lit(name).alias("table_name"), F.explode(F.array(*cells)).alias("cell")).select("table_name", "cell.*"))
    counted = reduce(DataFrame.unionByName, values).groupBy("table_name", "column_name", "value").agg(F.count("*").alias("n"))
    columns = counted.groupBy("table_name", "column_name").agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("n_nulls"),
        F.count("value").alias("n_distinct"),
    )
    listed = next(iter(tables.values())).sparkSession.createDataFrame(named, "table_name STRING, column_name STRING")
    known = listed.join(columns, ["table_name", "column_name"], "left").na.fill(0)
    return known.withColumn("is_key", (F.col("n_rows") > 0) & (F.col("n_distinct") == F.col("n_rows")))


def profile_schema(spark: SparkSession, schema: str) -> DataFrame:
    """The profile of every table that the catalog lists in a schema; no rows if it lists none."""
    shown = spark.sql(f"SHOW TABLES IN {quote_ident(schema)}").where("not isTemporary").collect()
    tables = {row.tableName: spark.table(f"{quote_ident(schema)}.{quote_ident(row.tableName)}") for row in shown}
    return profile_tables(tables) if tables else spark.createDataFrame([], PROFILE_SCHEMA)
