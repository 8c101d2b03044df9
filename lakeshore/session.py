"""Session-level helpers: the shared scratch folder and fresh work folders inside it.

Intermediate results (receipts, staged inputs, table locations of throw-away tables) must live on
storage that every executor and the driver share. The cluster names that folder in
``spark.checkpoint.dir``; we read it from the session. Only a local-mode session without the
setting gets a private temporary folder, which is what tests use.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

from lakeshore.sources.fs import is_local, local_path

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session, setting one only in local mode."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; a cluster session must name a shared folder"
        )
    root = tempfile.mkdtemp(prefix="lakeshore-")
    spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure DataFrame.checkpoint() has a reliable folder; returns the shared root."""
    root = shared_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, empty folder under the shared root, unique to this call."""
    root = ensure_checkpoint_dir(spark)
    path = f"{root}/{label}-{uuid.uuid4().hex[:12]}"
    if is_local(path):
        os.makedirs(local_path(path), exist_ok=True)
    return path


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per application.

    Executors do not share the driver's import path, so functions that run Python on executors
    (object I/O, batch-wise user code) call this first; the package is zipped into the shared
    root and added with ``addPyFile``.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _shipped:
        return
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    root = ensure_checkpoint_dir(spark)
    target_dir = local_path(root) if is_local(root) else tempfile.mkdtemp(prefix="lakeshore-ship-")
    archive = os.path.join(target_dir, f"lakeshore-{uuid.uuid4().hex[:8]}.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _shipped.add(app)
