"""SQL statements, bound parameters, batch-wise user code and set filters.

* :func:`run_sql` runs one statement with short names resolved under a default namespace and
  restores the session's namespace afterwards. Values are bound, never pasted into the text.
* :func:`map_batches` hands a result to user code in pandas batches of at most ``batch_size``
  rows. The code runs on executors, in parallel over partitions.
* :func:`filter_in` keeps rows whose column lies in a set of values; a set that is itself
  a DataFrame becomes a semi join.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.names import Namespace, quote_ident
from lakeshore.session import ship_package

_namespace_lock = threading.Lock()


def run_sql(
    spark: SparkSession,
    sql: str,
    params: dict | list | tuple | None = None,
    ns: Namespace = Namespace(),
) -> DataFrame:
    """Analyse ``sql`` under ``ns`` with ``params`` bound by name (dict) or position (list).

    Names are resolved when the statement is analysed, so the session's own namespace can be
    restored right after the call; the returned DataFrame stays lazy.
    """
    with _namespace_lock:
        before_catalog = spark.catalog.currentCatalog()
        before_db = spark.catalog.currentDatabase()
        try:
            spark.catalog.setCurrentCatalog(ns.catalog)
            spark.catalog.setCurrentDatabase(ns.schema)
            if params is None:
                return spark.sql(sql)
            return spark.sql(sql, args=params if isinstance(params, dict) else list(params))
        finally:
            spark.catalog.setCurrentCatalog(before_catalog)
            spark.sql(f"USE {quote_ident(before_catalog)}.{quote_ident(before_db)}")


def rechunk(frames: Iterable[pd.DataFrame], batch_size: int) -> Iterator[pd.DataFrame]:
    """Regroup a stream of pandas frames into non-empty frames of at most ``batch_size`` rows."""
    if batch_size < 1:
        raise ValueError("batch_size must be at least 1")
    pending: list[pd.DataFrame] = []
    held = 0
    for frame in frames:
        start = 0
        while start < len(frame):
            take = min(batch_size - held, len(frame) - start)
            pending.append(frame.iloc[start : start + take])
            held += take
            start += take
            if held == batch_size:
                yield pd.concat(pending, ignore_index=True)
                pending, held = [], 0
    if held:
        yield pd.concat(pending, ignore_index=True)


def map_batches(
    df: DataFrame,
    fn: Callable[[pd.DataFrame], pd.DataFrame],
    schema,
    batch_size: int,
) -> DataFrame:
    """Apply ``fn`` to every batch of at most ``batch_size`` rows; union what it returns.

    Batches never span partitions, so each partition may end on a short batch, and batches
    carry no global order. An empty input calls ``fn`` never.
    """

    ship_package(df.sparkSession)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in rechunk(frames, batch_size):
            yield fn(chunk)

    return df.mapInPandas(run, schema)


def filter_in(df: DataFrame, column: str | Column, values) -> DataFrame:
    """Rows whose ``column`` is in ``values``: a collection, generator or one-column DataFrame.

    NULL never matches, an empty set matches nothing and repeated values never repeat rows.
    """
    col = F.col(column) if isinstance(column, str) else column
    if isinstance(values, DataFrame):
        right = values.select(F.col(values.columns[0]).alias("_v")).where(F.col("_v").isNotNull())
        return df.join(right.distinct(), col == F.col("_v"), "left_semi")
    wanted = list(dict.fromkeys(v for v in values if v is not None))
    if not wanted:
        return df.where(F.lit(False))
    return df.where(col.isin(wanted))
