"""Object-store jobs over manifests: list, stat, fetch, put, copy and hash objects under a root.

A manifest is a DataFrame with a key column (and any caller columns, carried through). Every job
is a ``mapInArrow`` over the manifest, so storage calls run on executors, one filesystem handle
per task, and nothing passes through the driver. Roots are URIs or local paths; the handle
comes from ``pyarrow.fs``. Streams are opened with ``compression=None`` so bytes never change
with a key's extension, and writes go to a temporary name that is renamed into place, so a
retried task rewrites the same bytes instead of leaving half-written objects.
"""

from __future__ import annotations

import hashlib
import os
import posixpath
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.session import ensure_checkpoint_dir, ship_package
from lakeshore.sources.fs import join_key, split_root

#: Error of a copy whose source does not exist.
MISSING_SOURCE = "missing_source"

TEMP_MARK = ".lakeshore-part-"
COPY_CHUNK = 8 << 20
# Output Arrow batches holding object bodies are cut at about this many bytes.
BATCH_BYTES = 64 << 20

RECEIPT_FIELDS = [
    T.StructField("ok", T.BooleanType()),
    T.StructField("size", T.LongType()),
    T.StructField("error", T.StringType()),
]


def key_problem(key: str | None) -> str | None:
    """Why a key cannot name an object below a root, or None when it can."""
    if key is None:
        return "null key"
    if key == "":
        return "empty key"
    if key.startswith("/"):
        return "absolute key"
    if ".." in key.split("/"):
        return "parent segment"
    if key.endswith("/"):
        return "folder marker"
    return None


def _is_temp(name: str) -> bool:
    return TEMP_MARK in name


def _write_bytes(filesystem: pafs.FileSystem, path: str, data: bytes, mtime_ns: int | None = None) -> None:
    folder = posixpath.dirname(path)
    filesystem.create_dir(folder, recursive=True)
    temp = f"{folder}/.{posixpath.basename(path)[:40]}{TEMP_MARK}{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp, compression=None) as out:
        out.write(data)
    filesystem.move(temp, path)
    if mtime_ns is not None and isinstance(filesystem, pafs.LocalFileSystem):
        os.utime(path, ns=(mtime_ns, mtime_ns))


def _copy_stream(
    src_fs: pafs.FileSystem, src: str, dst_fs: pafs.FileSystem, dst: str
) -> int:
    folder = posixpath.dirname(dst)
    dst_fs.create_dir(folder, recursive=True)
    temp = f"{folder}/.{posixpath.basename(dst)[:40]}{TEMP_MARK}{uuid.uuid4().hex}"
    written = 0
    with src_fs.open_input_stream(src, compression=None) as inp, dst_fs.open_output_stream(
        temp, compression=None
    ) as out:
        while True:
            chunk = inp.read(COPY_CHUNK)
            if not chunk:
                break
            out.write(chunk)
            written += len(chunk)
    dst_fs.move(temp, dst)
    return written


def _is_file(filesystem: pafs.FileSystem, path: str) -> bool:
    return filesystem.get_file_info(path).type == pafs.FileType.File


def _append(batch: pa.RecordBatch, arrays: list, fields: list[pa.Field]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        list(batch.columns) + arrays, schema=pa.schema(list(batch.schema) + fields)
    )


def _spark_fields(df: DataFrame, extra: list[T.StructField]) -> T.StructType:
    return T.StructType(list(df.schema.fields) + extra)


def _partitioned(df: DataFrame, key_col: str, partitions: int | None) -> DataFrame:
    if partitions is None:
        return df
    return df.repartition(partitions, F.col(key_col))


# --------------------------------------------------------------------------- listing


def _list_level(root: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = split_root(root)
        for batch in batches:
            prefixes, keys, is_dir, sizes, mtimes = [], [], [], [], []
            for prefix, folder in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                path = join_key(base, folder.rstrip("/")) if folder else base
                infos = filesystem.get_file_info(pafs.FileSelector(path, recursive=False, allow_not_found=True))
                for info in infos:
                    name = info.base_name
                    if _is_temp(name):
                        continue
                    key = folder + name
                    if info.type == pafs.FileType.Directory:
                        child = key + "/"
                        if child.startswith(prefix) or prefix.startswith(child):
                            prefixes.append(prefix)
                            keys.append(child)
                            is_dir.append(True)
                            sizes.append(None)
                            mtimes.append(None)
                    elif info.type == pafs.FileType.File and key.startswith(prefix):
                        prefixes.append(prefix)
                        keys.append(key)
                        is_dir.append(False)
                        sizes.append(info.size)
                        mtimes.append(info.mtime_ns // 1000 if info.mtime_ns is not None else None)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(prefixes, pa.string()),
                    pa.array(keys, pa.string()),
                    pa.array(is_dir, pa.bool_()),
                    pa.array(sizes, pa.int64()),
                    pa.array(mtimes, pa.timestamp("us", tz="UTC")),
                ],
                names=["prefix", "key", "is_dir", "size", "modified_at"],
            )

    return run


def list_prefixes(prefixes: DataFrame, root: str, col: str = "prefix", partitions: int | None = None) -> DataFrame:
    """Every object whose key starts with each prefix (a raw string, no delimiter), any depth.

    Returns ``(prefix, key, size, modified_at)``, each key once per matching prefix. Folders are
    listed level by level, one (prefix, folder) per row, so a wide tree spreads over tasks and
    the number of jobs is the tree depth, not the number of prefixes. A walk starts at its
    prefix's parent folder and only descends into folders that can hold matching keys. Each
    level is checkpointed, which keeps the lineage short and the listing from being repeated.
    """
    spark = prefixes.sparkSession
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    start_folder = F.regexp_extract(F.col("prefix"), r"(?s)^(.*/)", 1)
    level = (
        prefixes.select(F.col(col).alias("prefix"))
        .where(F.col("prefix").isNotNull())
        .distinct()
        .select("prefix", start_folder.alias("folder"))
    )
    found: list[DataFrame] = []
    while True:
        listed = (
            level.repartition(parts, "folder")
            .mapInArrow(
                _list_level(root),
                "prefix STRING, key STRING, is_dir BOOLEAN, size BIGINT, modified_at TIMESTAMP",
            )
            .checkpoint(eager=True)
        )
        found.append(listed.where(~F.col("is_dir")).select("prefix", "key", "size", "modified_at"))
        level = listed.where(F.col("is_dir")).select("prefix", F.col("key").alias("folder"))
        if level.isEmpty():
            break
    out = found[0]
    for frame in found[1:]:
        out = out.unionByName(frame)
    return out


def list_objects(spark: SparkSession, root: str, prefix: str = "", partitions: int | None = None) -> DataFrame:
    """``(key, size, modified_at)`` of every object whose key starts with ``prefix``."""
    wanted = spark.createDataFrame([(prefix,)], "prefix STRING")
    return list_prefixes(wanted, root, partitions=partitions).drop("prefix")


# --------------------------------------------------------------------------- stat and probe


def _stat(root: str, key_col: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = split_root(root)
        for batch in batches:
            keys = batch.column(batch.schema.get_field_index(key_col)).to_pylist()
            usable = [k for k in keys if key_problem(k) is None]
            infos = filesystem.get_file_info([join_key(base, k) for k in usable]) if usable else []
            kinds = dict(zip(usable, (i.type for i in infos)))
            exists = [kinds.get(k) == pafs.FileType.File for k in keys]
            yield _append(batch, [pa.array(exists, pa.bool_())], [pa.field("exists", pa.bool_())])

    return run


def keys_exist(manifest: DataFrame, root: str, key_col: str = "key", partitions: int | None = None) -> DataFrame:
    """Add ``exists``: whether an object (not a folder) is stored at exactly that key.

    Only metadata is read. A missing key is false; any other storage error fails the job.
    """
    ship_package(manifest.sparkSession)
    schema = _spark_fields(manifest, [T.StructField("exists", T.BooleanType())])
    return _partitioned(manifest, key_col, partitions).mapInArrow(_stat(root, key_col), schema)


def _holds_file(filesystem: pafs.FileSystem, folder: str) -> bool:
    pending = [folder]
    while pending:
        current = pending.pop()
        infos = filesystem.get_file_info(pafs.FileSelector(current, recursive=False, allow_not_found=True))
        for info in infos:
            if info.type == pafs.FileType.File and not _is_temp(info.base_name):
                return True
            if info.type == pafs.FileType.Directory:
                pending.append(info.path)
    return False


def _probe(root: str, col: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = split_root(root)
        for batch in batches:
            out = []
            for prefix in batch.column(batch.schema.get_field_index(col)).to_pylist():
                if prefix is None:
                    out.append(None)
                    continue
                folder = prefix if prefix.endswith("/") else prefix + "/"
                if folder.startswith("/") or ".." in folder.split("/"):
                    out.append(False)
                    continue
                out.append(_holds_file(filesystem, join_key(base, folder.rstrip("/")) if folder != "/" else base))
            yield _append(batch, [pa.array(out, pa.bool_())], [pa.field("exists", pa.bool_())])

    return run


def prefixes_exist(prefixes: DataFrame, root: str, col: str = "prefix", partitions: int | None = None) -> DataFrame:
    """Add ``exists``: whether any object key starts with the prefix plus a trailing '/'.

    Each probe stops at the first object it finds, so a large folder costs one listing call.
    Empty folders do not exist.
    """
    ship_package(prefixes.sparkSession)
    schema = _spark_fields(prefixes, [T.StructField("exists", T.BooleanType())])
    return _partitioned(prefixes, col, partitions).mapInArrow(_probe(root, col), schema)


# --------------------------------------------------------------------------- fetch and hash


def _fetch(root: str, key_col: str, missing_ok: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = split_root(root)
        fields = [pa.field("found", pa.bool_()), pa.field("content", pa.binary()), pa.field("size", pa.int64())]
        for batch in batches:
            keys = batch.column(batch.schema.get_field_index(key_col)).to_pylist()
            start, held = 0, 0
            found, bodies, sizes = [], [], []
            for i, key in enumerate(keys):
                body = None
                if key_problem(key) is None:
                    path = join_key(base, key)
                    try:
                        with filesystem.open_input_stream(path, compression=None) as stream:
                            body = stream.read()
                    except FileNotFoundError:
                        body = None
                    except IsADirectoryError:
                        body = None
                    except OSError:
                        if filesystem.get_file_info(path).type != pafs.FileType.NotFound:
                            raise
                if body is None and not missing_ok:
                    raise FileNotFoundError(f"no object at key {key!r}")
                found.append(body is not None)
                bodies.append(body)
                sizes.append(None if body is None else len(body))
                held += 0 if body is None else len(body)
                if held >= BATCH_BYTES:
                    piece = batch.slice(start, i + 1 - start)
                    yield _append(piece, [pa.array(found, pa.bool_()), pa.array(bodies, pa.binary()), pa.array(sizes, pa.int64())], fields)
                    start, held = i + 1, 0
                    found, bodies, sizes = [], [], []
            if start < len(keys) or len(keys) == 0:
                piece = batch.slice(start)
                yield _append(piece, [pa.array(found, pa.bool_()), pa.array(bodies, pa.binary()), pa.array(sizes, pa.int64())], fields)

    return run


def fetch(
    manifest: DataFrame,
    root: str,
    key_col: str = "key",
    on_missing: str = "keep",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``found``, ``content`` and ``size``: the whole body of each key.

    ``on_missing='keep'`` keeps a row with ``found`` false and NULL body; ``'raise'`` fails the
    job on the first missing key. Filter and project the manifest before calling: the read is
    opaque to the optimizer.
    """
    if on_missing not in ("keep", "raise"):
        raise ValueError("on_missing must be 'keep' or 'raise'")
    ship_package(manifest.sparkSession)
    schema = _spark_fields(
        manifest,
        [
            T.StructField("found", T.BooleanType()),
            T.StructField("content", T.BinaryType()),
            T.StructField("size", T.LongType()),
        ],
    )
    return _partitioned(manifest, key_col, partitions).mapInArrow(_fetch(root, key_col, on_missing == "keep"), schema)


def _hash(root: str, key_col: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = split_root(root)
        for batch in batches:
            sizes, digests = [], []
            for key in batch.column(batch.schema.get_field_index(key_col)).to_pylist():
                size = digest = None
                if key_problem(key) is None:
                    try:
                        h = hashlib.sha256()
                        size = 0
                        with filesystem.open_input_stream(join_key(base, key), compression=None) as stream:
                            while True:
                                chunk = stream.read(COPY_CHUNK)
                                if not chunk:
                                    break
                                h.update(chunk)
                                size += len(chunk)
                        digest = h.hexdigest()
                    except (FileNotFoundError, IsADirectoryError):
                        size = digest = None
                sizes.append(size)
                digests.append(digest)
            yield _append(
                batch,
                [pa.array(sizes, pa.int64()), pa.array(digests, pa.string())],
                [pa.field("size", pa.int64()), pa.field("digest", pa.string())],
            )

    return run


def hash_objects(manifest: DataFrame, root: str, key_col: str = "key", partitions: int | None = None) -> DataFrame:
    """Add ``size`` and ``digest`` (lower-case hex SHA-256), streaming each body; NULL if missing."""
    ship_package(manifest.sparkSession)
    schema = _spark_fields(
        manifest, [T.StructField("size", T.LongType()), T.StructField("digest", T.StringType())]
    )
    return _partitioned(manifest, key_col, partitions).mapInArrow(_hash(root, key_col), schema)


# --------------------------------------------------------------------------- put and copy


def _put(root: str, key_col: str, content_col: str, mtime_col: str | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = split_root(root)
        for batch in batches:
            keys = batch.column(batch.schema.get_field_index(key_col)).to_pylist()
            bodies = batch.column(batch.schema.get_field_index(content_col))
            mtimes = (
                batch.column(batch.schema.get_field_index(mtime_col)).cast(pa.int64()).to_pylist()
                if mtime_col
                else [None] * len(keys)
            )
            ok, sizes, errors = [], [], []
            for i, key in enumerate(keys):
                problem = key_problem(key)
                body = bodies[i].as_py()
                if problem is None and body is None:
                    problem = "null content"
                if problem is None:
                    try:
                        mtime = mtimes[i] * 1000 if mtimes[i] is not None else None
                        _write_bytes(filesystem, join_key(base, key), body, mtime)
                    except OSError as err:
                        problem = f"{type(err).__name__}: {err}"
                ok.append(problem is None)
                sizes.append(len(body) if problem is None else None)
                errors.append(problem)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.string()), pa.array(ok, pa.bool_()), pa.array(sizes, pa.int64()), pa.array(errors, pa.string())],
                names=["key", "ok", "size", "error"],
            )

    return run


def put(
    df: DataFrame,
    root: str,
    key_col: str = "key",
    content_col: str = "content",
    mtime_col: str | None = None,
) -> DataFrame:
    """Write each row's bytes at its key, overwriting; one receipt ``(key, ok, size, error)`` each.

    The job is lazy like any DataFrame: materialise the receipts once (see :func:`materialise`)
    so the writes are not repeated by later actions. ``mtime_col`` sets the modification time
    on filesystems that allow it.
    """
    ship_package(df.sparkSession)
    cols = [key_col, content_col] + ([mtime_col] if mtime_col else [])
    return df.select(*cols).mapInArrow(
        _put(root, key_col, content_col, mtime_col), "key STRING, ok BOOLEAN, size BIGINT, error STRING"
    )


def _copy(src_root: str, dst_root: str, src_col: str, dst_col: str, overwrite: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        src_fs, src_base = split_root(src_root)
        dst_fs, dst_base = split_root(dst_root)
        for batch in batches:
            sources = batch.column(batch.schema.get_field_index(src_col)).to_pylist()
            dests = batch.column(batch.schema.get_field_index(dst_col)).to_pylist()
            ok, sizes, errors = [], [], []
            for src, dst in zip(sources, dests):
                problem = key_problem(dst)
                if problem is None and key_problem(src) is not None:
                    problem = MISSING_SOURCE
                size = None
                if problem is None:
                    src_path, dst_path = join_key(src_base, src), join_key(dst_base, dst)
                    if not overwrite and _is_file(dst_fs, dst_path):
                        problem = "destination exists"
                    else:
                        try:
                            size = _copy_stream(src_fs, src_path, dst_fs, dst_path)
                        except (FileNotFoundError, IsADirectoryError):
                            problem = MISSING_SOURCE
                        except OSError as err:
                            if src_fs.get_file_info(src_path).type != pafs.FileType.File:
                                problem = MISSING_SOURCE
                            else:
                                problem = f"{type(err).__name__}: {err}"
                ok.append(problem is None)
                sizes.append(size if problem is None else None)
                errors.append(problem)
            yield _append(
                batch,
                [pa.array(ok, pa.bool_()), pa.array(sizes, pa.int64()), pa.array(errors, pa.string())],
                [pa.field("ok", pa.bool_()), pa.field("size", pa.int64()), pa.field("error", pa.string())],
            )

    return run


def copy(
    pairs: DataFrame,
    src_root: str,
    dst_root: str,
    src_col: str = "source",
    dst_col: str = "dest",
    overwrite: bool = True,
    partitions: int | None = None,
) -> DataFrame:
    """Stream each source object to its destination key; adds ``ok``, ``size`` and ``error``.

    Bodies never enter rows, so objects of any size copy in bounded memory. One failure is one
    receipt and never stops the rest. Destinations must be distinct: validate them first.
    """
    ship_package(pairs.sparkSession)
    schema = _spark_fields(pairs, RECEIPT_FIELDS)
    return _partitioned(pairs, dst_col, partitions).mapInArrow(
        _copy(src_root, dst_root, src_col, dst_col, overwrite), schema
    )


def materialise(df: DataFrame) -> DataFrame:
    """Run a job once and keep its result in the shared checkpoint folder.

    Receipts of writing jobs go through here: later actions read the saved rows instead of
    writing again, and the saved rows survive the loss of the executors that made them.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
