"""Object jobs on a local root, with keys that tools commonly mishandle."""

from __future__ import annotations

import hashlib
import os

import pytest
from lakeshore.session import fresh_dir
from lakeshore.sources import objects
from lakeshore.sources.fs import local_path

ODD = {
    "data/empty": b"",
    "data/_SUCCESS": b"",
    "data/.hid": b"h",
    "data/sub/b c.txt": b"space",
    "data/g[1].txt": b"glob",
    "data2/c": b"sibling",
    "a.gz": b"not gzip at all",
    "data/mode\u0300le.glb": b"decomposed",
    "data/mod\u00e8le.glb": b"composed",
    "data/trailing ": b"blank",
}


@pytest.fixture()
def tree(spark):
    root = fresh_dir(spark, "odd-tree")
    rows = spark.createDataFrame(list(ODD.items()), "key STRING, content BINARY")
    receipts = objects.materialise(objects.put(rows, root))
    assert receipts.where("ok").count() == len(ODD)
    return root


def test_put_fetch_round_trip(spark, tree):
    manifest = spark.createDataFrame([(k,) for k in ODD] + [("missing/x",), ("data/",)], "key STRING")
    got = {r.key: r for r in objects.fetch(manifest, tree).collect()}
    for key, body in ODD.items():
        assert got[key].found and bytes(got[key].content) == body and got[key].size == len(body)
    assert not got["missing/x"].found and got["missing/x"].content is None
    assert not got["data/"].found
    with open(os.path.join(local_path(tree), "a.gz"), "rb") as f:
        assert f.read() == ODD["a.gz"]


def test_listing_is_a_starts_with_filter(spark, tree):
    for prefix in ["", "data", "data/", "data/g", "nothing"]:
        listed = {r.key: r.size for r in objects.list_objects(spark, tree, prefix).collect()}
        assert listed == {k: len(v) for k, v in ODD.items() if k.startswith(prefix)}


def test_exists_and_prefixes(spark, tree):
    keys = spark.createDataFrame([("data/empty",), ("data",), ("data/sub",), ("nope",), (None,)], "key STRING")
    flags = {r.key: r.exists for r in objects.keys_exist(keys, tree).collect()}
    assert flags == {"data/empty": True, "data": False, "data/sub": False, "nope": False, None: False}
    prefixes = spark.createDataFrame([("data",), ("data/",), ("dat",), ("data/sub",), ("x/y",)], "prefix STRING")
    found = {r.prefix: r.exists for r in objects.prefixes_exist(prefixes, tree).collect()}
    assert found == {"data": True, "data/": True, "dat": False, "data/sub": True, "x/y": False}
