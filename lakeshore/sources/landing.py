"""Files that land in a folder, as a stream, and their lines.

:func:`landing_stream` is a streaming source that names each new file once, whatever its name: Spark's own
file streams leave out names that begin with ``_`` or ``.``. It yields names and sizes only; the files are
read by the tasks of each micro-batch, in ranges, so a file never has to fit in a row or in memory.

The stream keeps a register of the files it has named, in the checkpoint's folder. Each register file belongs to
the offsets it was written for, so a batch that runs again gets the same files.
"""

from __future__ import annotations

import datetime as dt
import itertools
import json
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from lakeshore.session import ship_package
from lakeshore.sources.fs import join_key, split_root

FILES_SCHEMA = "source_file STRING, file_size BIGINT, file_modified TIMESTAMP"
#: Bytes of a file that one task reads, and of lines that it hands over at a time.
RANGE_BYTES, BATCH_BYTES = 64 << 20, 4 << 20
#: Bytes and files that a task reads one after the other, and tasks per core that read a stream's files.
TASK_BYTES, TASK_FILES, STREAM_TASKS = 16 << 20, 512, 2
#: Files in one partition of the stream.
FILES_TOGETHER = 10_000
#: Endings of names that this library gives to files until they are whole.
UNFINISHED = (".part", ".tmp")


class LandingReader(DataSourceStreamReader):
    """Registers new files and hands them out; offsets count the files named so far."""

    def __init__(self, root: str, folders: list[str], register: str):
        self.root, self.folders, self.register = root, folders, register
        self.known: set[str] | None = None

    def _registered(self, start: int, end: int | None = None) -> Iterator[list]:
        store, path = split_root(self.register)
        for info in sorted(store.get_file_info(pafs.FileSelector(path, allow_not_found=True)), key=lambda x: x.base_name):
            if info.base_name.endswith(".json"):
                first, last = map(int, info.base_name.removesuffix(".json").split("-"))
                if last > start and (end is None or first < end):
                    with store.open_input_stream(info.path) as source:
                        yield from json.loads(source.read())[max(0, start - first) : None if end is None else end - first]

    def initialOffset(self) -> dict:
        return {"files": 0}

    def latestOffset(self) -> dict:
        if self.known is None:
            self.known = {file[0] for file in self._registered(0)}
        filesystem, base = split_root(self.root)
        below = lambda folder: pafs.FileSelector(join_key(base, folder) if folder else base, recursive=True, allow_not_found=True)
        found = itertools.chain.from_iterable(filesystem.get_file_info(below(folder)) for folder in self.folders)
        strip = len(join_key(base, ""))
        files = [(x.path[strip:], x.size, x.mtime_ns // 1_000) for x in found if x.type == pafs.FileType.File and not x.base_name.endswith(UNFINISHED)]
        new = sorted(file for file in files if file[0] not in self.known)
        if new:
            store, path = split_root(self.register)
            store.create_dir(path, recursive=True)
            name = f"{path}/{len(self.known):012d}-{len(self.known) + len(new):012d}.json"
            with store.open_output_stream(f"{name}.part") as out:
                out.write(json.dumps(new).encode("utf-8", "surrogateescape"))
            store.move(f"{name}.part", name)
            self.known.update(file[0] for file in new)
        return {"files": len(self.known)}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [InputPartition((k, min(k + FILES_TOGETHER, end["files"]))) for k in range(start["files"], end["files"], FILES_TOGETHER)]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        for name, size, modified in self._registered(*partition.value):
            yield name, size, dt.datetime.fromtimestamp(modified // 1_000_000, dt.timezone.utc) + dt.timedelta(microseconds=modified % 1_000_000)


class LandingFiles(DataSource):
    """The streaming source ``landing_files`` with the options root, folders (a JSON list) and register."""

    @classmethod
    def name(cls) -> str:
        return "landing_files"

    def schema(self) -> str:
        return FILES_SCHEMA

    def streamReader(self, schema) -> LandingReader:
        return LandingReader(self.options["root"], json.loads(self.options["folders"]), self.options["register"])


def landing_stream(spark: SparkSession, root: str, folder: str | list[str], checkpoint: str) -> DataFrame:
    """Stream of the files under ``root/folder``, or under several folders, at any depth, each path once: source_file (its key below root), file_size and file_modified."""
    ship_package(spark)
    spark.dataSource.register(LandingFiles)
    folders = {x.strip("/") for x in ([folder] if isinstance(folder, str) else folder)}
    inside = lambda x: "" in folders and x != "" or any(x[:k] in folders for k in range(len(x)) if x[k] == "/")
    outermost = sorted(x for x in folders if not inside(x))
    options = {"root": root, "folders": json.dumps(outermost), "register": f"{checkpoint.rstrip('/')}/landing-files"}
    return spark.readStream.format("landing_files").options(**options).load()


def _line_breaks(root: str):
    """Number of line breaks in each range of a file."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = split_root(root)
        for batch in batches:
            breaks = []
            for name, start, end in zip(*(batch.column(x).to_pylist() for x in ("source_file", "start", "end")), strict=True):
                with filesystem.open_input_file(join_key(base, name)) as source:
                    source.seek(start)
                    breaks.append(sum(source.read(min(BATCH_BYTES, end - at)).count(b"\n") for at in range(start, end, BATCH_BYTES)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(breaks, pa.int64())], [*batch.schema.names, "breaks"])

    return count


def _lines(root: str, also: Sequence[str], with_files: bool = False):
    """The lines that begin in each range of a file, numbered from ``before``, with the file's columns ``also``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = split_root(root)
        for batch in batches:
            for k, (name, start, end, before) in enumerate(zip(*(batch.column(x).to_pylist() for x in ("source_file", "start", "end", "before")), strict=True)):
                file = [batch.column(x)[k] for x in also]
                whole = lambda lines: pa.RecordBatch.from_arrays([*lines.columns, *(pa.repeat(x, lines.num_rows) for x in file)], [*lines.schema.names, *also])
                if with_files and start == 0:
                    yield whole(pa.RecordBatch.from_pydict({"source_file": [name], "line_no": pa.array([0], pa.int32()), "line": pa.array([None], pa.string())}))
                with filesystem.open_input_file(join_key(base, name)) as source:
                    yield from map(whole, lines_of_range(source, name, start, end, before))

    return read


def lines_of_range(source: pa.NativeFile, name: str, start: int, end: int, before: int) -> Iterator[pa.RecordBatch]:
    """Batches of (source_file, line_no, line) for the lines that begin from ``start`` on and before ``end``; ``before`` line breaks precede ``start``.

    A line may end beyond the range, and only that line is read further. Bytes that aren't UTF-8 become U+FFFD.
    """
    at, held, number = max(start - 1, 0), b"", before + 1
    source.seek(at)
    inside = start > 0  # of a line that begins before the range
    while at < end:
        data = source.read(BATCH_BYTES)
        *lines, rest = (held + data).split(b"\n")
        if not data and rest:
            lines.append(rest)
        kept = []
        for line in lines:
            if inside:
                inside = False
                number += at + len(line) >= start  # its line break isn't among those before
            elif at < end:
                kept.append(line.decode("utf-8", "replace"))
            at += len(line) + 1
        held = rest
        if kept:
            numbers = range(number, number + len(kept))
            yield pa.RecordBatch.from_pydict({"source_file": [name] * len(kept), "line_no": pa.array(numbers, pa.int32()), "line": kept})
            number += len(kept)
        if not data:
            return


def _ranges(files: DataFrame, range_bytes: int) -> DataFrame:
    """The files' rows, one for each range of so many bytes, with its start and end."""
    start = F.explode(F.sequence(F.lit(0).cast("bigint"), F.greatest(F.col("file_size") - 1, F.lit(0)), F.lit(range_bytes).cast("bigint")))
    return files.select("*", start.alias("start")).withColumn("end", F.least(F.col("start") + range_bytes, "file_size"))


def _line_schema(files: DataFrame, also: Sequence[str]) -> StructType:
    return StructType([*StructType.fromDDL("source_file STRING, line_no INT, line STRING"), *(files.schema[x] for x in also)])


def read_lines(files: DataFrame, root: str, range_bytes: int = RANGE_BYTES, also: Sequence[str] = ()) -> DataFrame:
    """source_file, line_no and line of the files (source_file, file_size), which lie below ``root``, and their columns ``also``.

    Files longer than ``range_bytes`` are read by several tasks, once their line breaks are counted. ``files`` is
    read more than once.
    """
    spark = files.sparkSession
    ship_package(spark)
    ranges = _ranges(files.select("source_file", "file_size", *also), range_bytes)
    n_ranges, size, n_long = ranges.agg(F.count("*"), F.sum(F.col("end") - F.col("start")), F.count_if(F.col("file_size") > range_bytes)).first()
    tasks = max(spark.sparkContext.defaultParallelism, n_ranges // TASK_FILES, (size or 0) // TASK_BYTES)
    placed = ranges.withColumn("before", F.lit(0).cast("bigint"))
    if n_long:
        parts = ranges.where(F.col("file_size") > range_bytes).select("source_file", "start", "end").repartition(tasks)
        parts = parts.mapInArrow(_line_breaks(root), "source_file STRING, start BIGINT, end BIGINT, breaks BIGINT")
        earlier = Window.partitionBy("source_file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
        parts = parts.select("source_file", "start", F.sum("breaks").over(earlier).alias("before"))
        placed = ranges.join(parts, ["source_file", "start"], "left").withColumn("before", F.coalesce("before", F.lit(0)))
    placed = placed.select("source_file", "start", "end", "before", *also)
    return placed.repartition(tasks).mapInArrow(_lines(root, also), _line_schema(files, also))


def stream_lines(files: DataFrame, root: str, with_files: bool = False) -> DataFrame:
    """source_file, file_modified and line of a stream of landing files, read in ranges like those of :func:`read_lines`.

    ``with_files`` adds a row without a line for each file. Lines have no numbers, since those of a long file are
    only known once all of it is read.
    """
    spark = files.sparkSession
    ship_package(spark)
    ranges = _ranges(files, RANGE_BYTES).select("source_file", "start", "end", F.lit(0).cast("bigint").alias("before"), "file_modified")
    lines = ranges.repartition(STREAM_TASKS * spark.sparkContext.defaultParallelism)
    return lines.mapInArrow(_lines(root, ["file_modified"], with_files), _line_schema(files, ["file_modified"])).drop("line_no")
