"""The one-pass replay equals merging the exports one after the other."""

from __future__ import annotations

from pyspark.sql import functions as F

from staylens.plans import refresh
from staylens.sources import tables
from staylens.sources.store import VersionedTable, work_folder


def _store(spark, tables_dir: str, name: str) -> VersionedTable:
    store = VersionedTable(spark, work_folder(spark, name))
    path = tables.table_path(tables_dir, tables.SNAPSHOTS)
    store.adopt(path, spark.read.parquet(path).schema)
    return store


def test_replay_matches_sequential_merges(spark, odd):
    listings = tables.listings(spark, odd)
    fast_store = _store(spark, odd, "replay_fast")
    report = [tuple(r) for r in refresh.calendar_history_replay(listings, fast_store).collect()]

    slow_store = _store(spark, odd, "replay_slow")
    dated = listings.withColumn("_d", refresh.export_date())
    dates = sorted(r[0] for r in dated.select("_d").where(F.col("_d").isNotNull()).distinct().collect())
    expected = []
    for d in dates:
        stats = refresh.calendar_snapshot_refresh(dated.where(F.col("_d") == d).drop("_d"), slow_store).first()
        expected.append((d, stats["inserted"], stats["replaced"], stats["unchanged"], slow_store.read().count()))
    assert report == expected
    cols = slow_store.read().columns
    assert sorted(map(tuple, fast_store.read().select(cols).collect()), key=str) == sorted(
        map(tuple, slow_store.read().collect()), key=str
    )
