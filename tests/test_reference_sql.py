"""Jobs compared with their DuckDB reference SQL over the same source tables."""

from __future__ import annotations

import os

import duckdb
import pandas as pd
import pytest

from lakeshore.plans import runs, store
from lakeshore.plans import tables as plans

CASES = {
    "order_priority_revenue": (plans.order_priority_revenue, plans.ORDER_PRIORITY_REVENUE_DUCKDB),
    "table_write_overwrite": (plans.table_write_overwrite, plans.SUCCEEDED_TASK_CREDITS_DUCKDB),
    "table_write_append": (plans.table_write_append, plans.SUCCEEDED_OR_FAILED_TASKS_DUCKDB),
    "table_write_if_absent": (plans.table_write_if_absent, plans.SUCCEEDED_TASK_STATUS_DUCKDB),
    "sql_statement": (plans.sql_statement, plans.TASK_MODEL_OBJECTS_DUCKDB),
    "sql_bound_params": (plans.sql_bound_params, plans.TASKS_SINCE_BOTH_BINDINGS_DUCKDB),
    "filter_in_set": (plans.filter_in_set, plans.STATUS_SET_MATCHES_DUCKDB),
    "object_digests": (store.object_digests, store.OBJECT_DIGESTS_DUCKDB),
    "listing_diff": (store.listing_diff, store.LISTING_DIFF_DUCKDB),
    "stale_mirror_report": (store.stale_mirror_report, store.STALE_MIRROR_DUCKDB),
    "dangling_model_keys": (store.dangling_model_keys, store.DANGLING_MODEL_KEYS_DUCKDB),
    "largest_objects_per_folder": (store.largest_objects_per_folder, store.LARGEST_OBJECTS_PER_FOLDER_DUCKDB),
    "copy_conflicts": (runs.copy_conflicts, runs.COPY_CONFLICTS_DUCKDB),
}


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA or (isinstance(v, float) and v != v):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
        return str(v)
    if isinstance(v, float):
        return repr(round(v, 6)) if v != int(v) else repr(int(v))
    if hasattr(v, "item"):
        return _norm(v.item())
    return repr(v)


def _rows(frame: pd.DataFrame, cols: list[str]) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in row) for row in frame[cols].astype(object).itertuples(index=False))


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, name):
    job, sql = CASES[name]
    sf = os.path.join(data_root, "sf0.01")
    got = job(spark, sf).toPandas()
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(sf):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{os.path.join(sf, f)}'")
    want = con.execute(sql).df()
    assert _rows(got, list(got.columns)) == _rows(want, list(got.columns))
