"""What differs between two versions of a table, value by value, and how to carry it over to a copy.

A row of changes names a key, an action (insert, update or delete), a column, and its old and new
values as text. Copies elsewhere can follow a large table from these few rows, without a reload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.functions.events import utc_day

EXACT_AS_TEXT = (T.StringType, T.IntegralType, T.DecimalType, T.FloatType, T.DoubleType, T.BooleanType, T.DateType)
MICROS_A_DAY = 86_400_000_000


def utc_text(ts: Column) -> Column:
    """A timestamp as ``YYYY-MM-DDTHH:MM:SS.ffffffZ``, whatever the session time zone."""
    micros = F.pmod(F.unix_micros(ts), F.lit(MICROS_A_DAY))
    part = lambda unit, size: F.floor(micros / F.lit(unit)) % F.lit(size)
    clock = F.format_string("%02d:%02d:%02d.%06d", part(3_600_000_000, 24), part(60_000_000, 60), part(1_000_000, 60), micros % F.lit(1_000_000))
    return F.when(ts.isNotNull(), F.concat(utc_day(ts).cast("string"), F.lit("T"), clock, F.lit("Z")))


def _as_text(value: Column, kind: T.DataType) -> Column:
    if isinstance(kind, T.TimestampType):
        return utc_text(value)
    if isinstance(kind, T.BinaryType):
        return F.hex(value)
    if isinstance(kind, EXACT_AS_TEXT):
        return value.cast("string")
    raise TypeError(f"values of type {kind.simpleString()} can't be listed as changes")


def _from_text(value: Column, kind: T.DataType) -> Column:
    return F.unhex(value) if isinstance(kind, T.BinaryType) else value.cast(kind)


def table_changes(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """key, action, column_name, old_value and new_value of each value that differs between two versions of a table.

    NULL equals NULL and differs from every value. An inserted row has a change for each value that isn't NULL, and
    so has a deleted one. ``key`` is unique and never NULL in either version. Both have the same columns.
    """
    fields = [field for field in new.schema.fields if field.name != key]
    then, now = old.select(key, F.struct(*[f.name for f in fields]).alias("then")), new.select(key, F.struct(*[f.name for f in fields]).alias("now"))
    values = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            _as_text(F.col("then")[field.name], field.dataType).alias("old_value"),
            _as_text(F.col("now")[field.name], field.dataType).alias("new_value"),
        )
        for field in fields
    ]
    action = F.when(F.col("then").isNull(), "insert").when(F.col("now").isNull(), "delete").otherwise("update")
    differing = F.filter(F.array(*values), lambda x: ~x["old_value"].eqNullSafe(x["new_value"]))
    return then.join(now, key, "full").select(key, action.alias("action"), F.explode(differing).alias("change")).select(key, "action", "change.*")


def apply_changes(old: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """The newer version of a table, from the older one and the changes between them.

    Inserted rows without any value beside their key have no changes and so can't be restored.
    """
    fields = [field for field in old.schema.fields if field.name != key]
    new = F.struct(F.col("new_value").alias("value"))
    by_key = changes.groupBy(F.col(key).alias("changed_key")).agg(
        F.max(F.col("action") == "delete").alias("deleted"),
        *[F.max(F.when(F.col("column_name") == field.name, new)).alias(f"new_{k}") for k, field in enumerate(fields)],
    )
    restored = {
        field.name: F.when(F.col(f"new_{k}").isNotNull(), _from_text(F.col(f"new_{k}.value"), field.dataType)).otherwise(F.col(f"old.{field.name}"))
        for k, field in enumerate(fields)
    }
    restored[key] = F.coalesce(F.col(f"old.{key}"), F.col("changed_key"))
    merged = old.alias("old").join(by_key, F.col(f"old.{key}") == F.col("changed_key"), "full")
    return merged.where(~F.coalesce("deleted", F.lit(False))).select(*[restored[name].alias(name) for name in old.columns])
