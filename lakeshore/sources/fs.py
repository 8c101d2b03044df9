"""One place that turns a root URI into a filesystem handle and into a Spark path.

Roots are URIs (``file:///data/lake``, ``s3://bucket/prefix``) or plain absolute local paths.
Keys below a root are ``/``-separated, relative and never URL-encoded. Hadoop (Spark readers)
and pyarrow spell some schemes differently, so both spellings are derived here.
"""

from __future__ import annotations

import os
import posixpath

from pyarrow import fs as pafs

_HADOOP_TO_ARROW = {"s3a": "s3", "s3n": "s3"}


def split_root(root: str) -> tuple[pafs.FileSystem, str]:
    """Return (filesystem, base path) for a root URI or local path."""
    if "://" not in root:
        return pafs.LocalFileSystem(), os.path.abspath(root).rstrip("/") or "/"
    scheme, rest = root.split("://", 1)
    if scheme == "file":
        return pafs.LocalFileSystem(), ("/" + rest.lstrip("/")).rstrip("/") or "/"
    scheme = _HADOOP_TO_ARROW.get(scheme, scheme)
    filesystem, base = pafs.FileSystem.from_uri(f"{scheme}://{rest}")
    return filesystem, base.rstrip("/")


def is_local(root: str) -> bool:
    return "://" not in root or root.startswith("file:")


def local_path(root: str) -> str:
    """Local filesystem path of a local root."""
    if not is_local(root):
        raise ValueError(f"not a local root: {root}")
    return split_root(root)[1]


def spark_uri(root: str, key: str = "") -> str:
    """A Hadoop path for Spark readers and writers: local paths become file: URIs."""
    if "://" not in root:
        base = "file://" + os.path.abspath(root).rstrip("/")
    else:
        base = root.rstrip("/")
    return f"{base}/{key}" if key else base


def join_key(base: str, key: str) -> str:
    return f"{base}/{key}" if base != "/" else f"/{key}"


def parent_key(key: str) -> str:
    """Folder of a key, with its trailing slash, or '' for a top-level key."""
    head = posixpath.dirname(key)
    return f"{head}/" if head else ""
