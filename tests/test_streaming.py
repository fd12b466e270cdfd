"""Streams over listing files landing one by one equal the batch results."""

from __future__ import annotations

import os
import time

import pyarrow as pa
import pyarrow.parquet as pq

from pyspark.sql import functions as F

from staylens.operators import listing_reports as lr
from staylens.operators import market_reports as mr
from staylens.plans import refresh
from staylens.sources import tables
from staylens.sources.store import VersionedTable, work_folder
from staylens.streaming import listing_streams


def _land_by_file(spark, listings, folder: str, files: list[str], start: int = 0) -> None:
    """Drop the records of each export file into the folder as one Parquet file, oldest first."""
    local = folder[len("file:"):] if folder.startswith("file:") else folder
    os.makedirs(local, exist_ok=True)
    for i, f in enumerate(files, start=start):
        target = os.path.join(local, f"part-{i:03d}.parquet")
        pq.write_table(pa.Table.from_pandas(listings.where(F.col("source_file") == f).toPandas(), preserve_index=False), target)
        stamp = 1_700_000_000 + i * 60
        os.utime(target, (stamp, stamp))


def _copy_store(spark, tables_dir: str, root: str) -> VersionedTable:
    store = VersionedTable(spark, root)
    path = tables.table_path(tables_dir, tables.SNAPSHOTS)
    store.adopt(path, spark.read.parquet(path).schema)
    return store


def test_stream_upsert_and_reports_equal_batch_across_a_restart(spark, sf001):
    listings = tables.listings(spark, sf001)
    files = sorted(r[0] for r in listings.select("source_file").distinct().collect())
    work = work_folder(spark, "stream_test")
    landing = f"{work}/landing"
    _land_by_file(spark, listings, landing, files[:3])

    def records():
        return listing_streams.listing_record_stream(
            spark, landing, listings.schema, glob="*.parquet", files_per_batch=1
        ).where(F.lit(True))

    store = _copy_store(spark, sf001, f"{work}/store")
    counters = VersionedTable(spark, f"{work}/counters")
    report = VersionedTable(spark, f"{work}/report")
    hosts = VersionedTable(spark, f"{work}/hosts")

    def run():
        listing_streams.upsert_snapshot_stream(records(), store, counters, f"{work}/ck_upsert").awaitTermination()
        listing_streams.unavailability_by_room_type_stream(records(), report, f"{work}/ck_report").awaitTermination()
        listing_streams.large_hosts_stream(records(), hosts, f"{work}/ck_hosts").awaitTermination()

    run()
    # More files land after a stop; the queries resume from their checkpoints.
    time.sleep(1)
    _land_by_file(spark, listings, landing, files[3:], start=3)
    run()

    expected_store = _copy_store(spark, sf001, f"{work}/batch_store")
    refresh.calendar_snapshot_refresh(listings, expected_store)
    cols = expected_store.read().columns
    assert sorted(map(tuple, store.read().select(cols).collect()), key=str) == sorted(
        map(tuple, expected_store.read().collect()), key=str
    )
    assert counters.read().count() == len(files)
    assert sorted(map(tuple, report.read().collect()), key=str) == sorted(
        map(tuple, mr.unavailability_by_room_type(listings).collect()), key=str
    )
    assert sorted(map(tuple, hosts.read().collect())) == sorted(map(tuple, lr.large_hosts(listings).collect()))


def test_replayed_batches_apply_nothing_twice(spark, odd):
    listings = tables.listings(spark, odd)
    files = sorted(r[0] for r in listings.select("source_file").distinct().collect())[:3]
    work = work_folder(spark, "stream_replay")
    landing = f"{work}/landing"
    _land_by_file(spark, listings, landing, files)

    def records():
        return listing_streams.listing_record_stream(
            spark, landing, listings.schema, glob="*.parquet", files_per_batch=1
        )

    store = _copy_store(spark, odd, f"{work}/store")
    counters = VersionedTable(spark, f"{work}/counters")
    listing_streams.upsert_snapshot_stream(records(), store, counters, f"{work}/ck_first").awaitTermination()
    stored = sorted(map(tuple, store.read().collect()), key=str)
    counted = sorted(map(tuple, counters.read().collect()), key=str)
    versions = len(store.log())

    # A lost checkpoint replays batches 0, 1, 2 against the same store and counters.
    listing_streams.upsert_snapshot_stream(records(), store, counters, f"{work}/ck_lost").awaitTermination()
    assert len(store.log()) == versions
    assert sorted(map(tuple, store.read().collect()), key=str) == stored
    assert sorted(map(tuple, counters.read().collect()), key=str) == counted
    assert counters.read().count() == len(files)


def test_two_folders_load_into_one_table(spark, tmp_path):
    # Made-up export files in two landing folders.
    table = VersionedTable(spark, work_folder(spark, "two_folders"))
    work = work_folder(spark, "two_folders_checkpoints")

    def load(folder, checkpoint):
        listing_streams.load_export_stream(spark, str(tmp_path / folder), table, f"{work}/{checkpoint}").awaitTermination()
        return sorted((r["source_file"].rsplit("/", 1)[-1], r["record_no"], r["id"]) for r in table.read().collect())

    for folder, row in (("one", "1,a"), ("two", "2,b")):
        (tmp_path / folder).mkdir()
        (tmp_path / folder / f"{folder}.csv").write_text(f"id,name\n{row}\n", encoding="utf-8")
    assert load("one", "first") == [("one.csv", 1, "1")]
    both = [("one.csv", 1, "1"), ("two.csv", 1, "2")]
    assert load("two", "second") == both
    assert load("one", "lost") == both  # a new checkpoint reads the folder again
    assert table.read().select("_row_id").distinct().count() == 2


def test_two_streams_into_one_store(spark, odd):
    listings = tables.listings(spark, odd)
    files = sorted(r[0] for r in listings.select("source_file").distinct().collect())[:2]
    work = work_folder(spark, "two_streams")
    store = _copy_store(spark, odd, f"{work}/store")
    counters = VersionedTable(spark, f"{work}/counters")
    for i, f in enumerate(files):
        _land_by_file(spark, listings, f"{work}/landing{i}", [f])
        records = listing_streams.listing_record_stream(spark, f"{work}/landing{i}", listings.schema)
        listing_streams.upsert_snapshot_stream(records, store, counters, f"{work}/ck{i}").awaitTermination()
    assert counters.read().count() == 2
