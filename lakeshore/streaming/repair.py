"""Repair of loaded tables whose landing files were rewritten, tables for single runs, and their merge into a lasting one.

Repair and merge replace whole partitions, so one that was stopped halfway can run again.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.names import qualified, quote_ident, split_table_name
from lakeshore.session import fresh_dir
from lakeshore.sources.objects import list_objects, materialise
from lakeshore.sources.tables import replace_part
from lakeshore.streaming.ingest import TASK_EVENT_FIELDS, IngestTables, load_json, rewritten_files

#: Names a run table for the merge, for as long as the table exists.
MERGE_PROPERTY = "lakeshore.merge"
#: Tables that one job of a merge copies at most.
TABLES_TOGETHER = 100


def repair_rewritten(
    spark: SparkSession,
    run_id: str,
    root: str,
    folder: str,
    table: str,
    fields: dict[str, str] | None = TASK_EVENT_FIELDS,
    tables: IngestTables = IngestTables(),
) -> DataFrame:
    """Replace the rows of files that were rewritten since they were loaded; returns those files.

    Only the micro-batches that hold such files are rewritten, one after the other; in them the rows, quarantined
    lines and ledger entries of all other files stay as they are. A file that is gone keeps its rows. Running the
    repair again changes nothing.
    """
    target = qualified(split_table_name(table))
    ours = F.col("target") == target
    listing = list_objects(spark, root, folder.strip("/") + "/" if folder.strip("/") else "")
    changed = materialise(rewritten_files(spark, target, listing, tables))
    for row in changed.select("load_batch").distinct().orderBy("load_batch").collect():
        here = F.col("load_batch") == row.load_batch
        files = changed.where(here).select("source_file", "file_size", "file_modified")
        held = [spark.table(target).where(here), spark.table(tables.quarantine).where(ours & here), spark.table(tables.ledger).where(ours & here)]
        kept = tuple(materialise(frame.join(files.select("source_file"), "source_file", "left_anti")) for frame in held)
        load_json(files, root, target, row.load_batch, run_id, fields, tables, kept)
        for name in (target, tables.quarantine, tables.ledger):
            spark.catalog.refreshTable(name)
    return changed.select("source_file", "load_batch")


def deal_out(spark: SparkSession, table: str, into: dict[str, str]) -> None:
    """Move the rows of a table that several runs loaded together into a table for each run, and drop it.

    ``into`` names the new table of each run id; runs that name the same one share it. All tables are written by
    one job. The loaded table goes last, so if this stops halfway, its rows are still there.
    """
    source = qualified(split_table_name(table))
    names = sorted(set(into.values()))
    runs = spark.createDataFrame([(run_id, names.index(name)) for run_id, name in into.items()], "run_id STRING, _table INT")
    rows = spark.table(source)
    place = fresh_dir(spark, "run-tables") + "/all"
    rows.join(F.broadcast(runs), "run_id").select(*rows.columns, "_table").hint("rebalance", "_table").write.partitionBy("_table").parquet(place)
    columns = ", ".join(f"{quote_ident(field.name)} {field.dataType.simpleString()}" for field in rows.schema)
    for k, name in enumerate(names):
        spark.sql(f"CREATE TABLE {qualified(split_table_name(name))} ({columns}) USING parquet LOCATION '{place}/_table={k}'")
    spark.sql(f"DROP TABLE {source}")


def merge_tables(spark: SparkSession, names: list[str], into: str, location: str | None = None) -> None:
    """Append each table's rows to ``into``, matching columns by name, and drop it once they are there.

    ``into`` gets the table's name as source_table and has a partition for each merged table. A table carries a
    merge id from before its rows are copied until it is dropped. So if a merge stops halfway and runs again, the
    rows are replaced and not doubled, and a later table of the same name is told apart. Columns that ``into``
    lacks are added to it. Tables with the same columns are copied together.
    """
    target = qualified(split_table_name(into))
    for at in range(0, len(names), TABLES_TOGETHER):
        alike: dict[tuple, list[tuple[str, str, str]]] = {}
        for name in names[at : at + TABLES_TOGETHER]:
            source = qualified(split_table_name(name))
            properties = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {source}").collect()}
            begun = properties.get(MERGE_PROPERTY)
            merge_id = begun or uuid.uuid4().hex
            if not begun:
                spark.sql(f"ALTER TABLE {source} SET TBLPROPERTIES ('{MERGE_PROPERTY}' = '{merge_id}')")
            columns = tuple((field.name.lower(), field.dataType.simpleString()) for field in spark.table(source).schema)
            # A stopped merge may have copied rows of a table that it had begun with; such a table replaces its own partition.
            alike.setdefault((begun, *sorted(columns)), []).append((source, split_table_name(name)[-1], merge_id))
        for (begun, *_), group in alike.items():
            _copy_together(spark, group, target, location, bool(begun))
            for source, _, _ in group:
                spark.sql(f"DROP TABLE {source}")
    spark.catalog.refreshTable(target)


def _copy_together(spark: SparkSession, group: list[tuple[str, str, str]], target: str, location: str | None, begun: bool) -> None:
    """Copy tables with the same columns, given as (table, source_table, merge_id), into their partitions of the target."""
    rows = spark.table(group[0][0])
    if not spark.catalog.tableExists(target):
        writer = rows.limit(0).withColumns({"source_table": F.lit(""), "merge_id": F.lit("")}).write.partitionBy("source_table", "merge_id")
        (writer.option("path", location) if location else writer).saveAsTable(target)
    columns = {field.name.lower(): field for field in spark.table(target).schema}
    new = [f"{quote_ident(field.name)} {field.dataType.simpleString()}" for field in rows.schema if field.name.lower() not in columns]
    if new:
        spark.sql(f"ALTER TABLE {target} ADD COLUMNS ({', '.join(new)})")
        spark.catalog.refreshTable(target)
    own = {field.name.lower() for field in rows.schema}
    missing = {field.name: F.lit(None).cast(field.dataType) for key, field in columns.items() if key not in own}
    if begun or len(group) == 1:
        for source, name, merge_id in group:
            replace_part(spark.table(source).withColumns(missing), target, source_table=name, merge_id=merge_id)
    else:
        # Their merge ids are new, so there is nothing to replace.
        parts = [spark.table(source).withColumns(missing | {"source_table": F.lit(name), "merge_id": F.lit(merge_id)}) for source, name, merge_id in group]
        reduce(DataFrame.unionByName, parts).select(*map(quote_ident, spark.table(target).columns)).write.insertInto(target)
