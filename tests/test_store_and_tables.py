"""The versioned table store and the table housekeeping operations."""

from __future__ import annotations

import csv
import io
import os

from staylens.operators.snapshots import STORE_SCHEMA
from staylens.sources.store import VersionedTable, work_folder


def test_replace_append_tokens(spark):
    t = VersionedTable(spark, work_folder(spark, "store_test"))
    assert not t.exists()
    assert t.replace(spark.createDataFrame([(1,), (2,)], "x long")) == 2
    assert t.append(spark.createDataFrame([(3,)], "x long"), token="a") == 1
    assert t.append(spark.createDataFrame([(3,)], "x long"), token="a") == 0
    assert sorted(r["x"] for r in t.read().collect()) == [1, 2, 3]
    t.replace(spark.createDataFrame([(9,)], "x long"))
    assert [r["x"] for r in t.read().collect()] == [9]
    # Part files of a writer that stopped before committing are never read.
    spark.createDataFrame([(42,)], "x long").write.parquet(f"{t.root}/data-stopped")
    assert [r["x"] for r in t.read().collect()] == [9]
