"""Taking in a drop equals loading everything anew, however often it is stopped."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from staylens.operators.market_reports import unavailability_by_room_type
from staylens.operators.snapshots import SNAPSHOT_KEY, STORE_COLUMNS, calendar_upsert, latest_source_rows
from staylens.plans.drops import MarketTables
from staylens.plans.late_files import merge_in_order, start_ordered_store
from staylens.sources import tables
from staylens.sources.store import VersionedTable, work_folder
from tests.conftest import normalise


class Stopped(Exception):
    """The process is gone, as far as the test is concerned."""


def contents(market):
    return [normalise(df.collect()) for df in (market.listings.read(), market.store.read(), market.report(), market.drops())]


def test_an_export_goes_again(spark, odd, monkeypatch):
    paths = [tables.table_path(odd, name) for name in (tables.LISTINGS, tables.SNAPSHOTS)]
    listings, store = (spark.read.parquet(p) for p in paths)
    faulty = F.col("source_file").contains("listings_2024-06")
    export = listings.where(faulty).select(F.regexp_extract("source_file", "listings_([-0-9]+)_", 1)).first()[0]
    others = listings.where(~F.col("source_file").contains(f"listings_{export}_"))
    latest = {r[:2]: r for r in map(tuple, latest_source_rows(others).select(*STORE_COLUMNS).collect())}
    gone = set(map(tuple, listings.exceptAll(others).select("id", "calendar_last_scraped").collect()))
    rows = [tuple(r) for r in store.select(*STORE_COLUMNS).collect()]
    expected = [latest.get(r[:2]) if r[:2] in gone else r for r in rows]

    root = work_folder(spark, "withdrawal")
    MarketTables(spark, root).start(*paths)
    MarketTables(spark, root).withdraw("1999-01-01")
    assert len(MarketTables(spark, root).listings.log()) == 1
    commit, left = VersionedTable._commit, 3

    def lost(table, *args):
        nonlocal left
        left -= 1
        if left < 0:
            raise Stopped(table.root)
        return commit(table, *args)

    monkeypatch.setattr(VersionedTable, "_commit", lost)
    with pytest.raises(Stopped):
        MarketTables(spark, root).withdraw(export)
    monkeypatch.undo()
    for _ in range(2):
        market = MarketTables(spark, root)
        market.withdraw(export)
        assert normalise(market.listings.read().collect()) == normalise(others.collect())
        assert normalise(market.store.read().select(*STORE_COLUMNS).collect()) == normalise([r for r in expected if r])
        assert normalise(market.report().collect()) == normalise(unavailability_by_room_type(others).collect())
        assert market.files.read().where(F.col("path").contains(f"listings_{export}_")).isEmpty()
        restored = sum(r[:2] in gone and r[:2] in latest for r in rows)
        assert [tuple(r)[2:] for r in market.withdrawals.read().collect()] == [(restored, expected.count(None))]


def test_files_in_any_order_give_the_same_store(spark, odd):
    listings, snapshots = tables.listings(spark, odd), tables.snapshots(spark, odd)
    files = sorted(r[0] for r in listings.select("source_file").distinct().collect())
    found = []
    for arrival in (files[::-1], [*files[2:], *files[:2], files[0]]):
        store = VersionedTable(spark, work_folder(spark, "late"))
        start_ordered_store(store, snapshots)
        for name in arrival:
            merge_in_order(listings.where(F.col("source_file") == name), store)
        found.append(store.read().drop("before_files"))
    assert normalise(found[0].collect()) == normalise(found[1].collect())
    assert normalise(found[0].select(*STORE_COLUMNS).collect()) == normalise(calendar_upsert(listings, snapshots).collect())
    latest = latest_source_rows(listings, keep_order=True).select(*SNAPSHOT_KEY, *tables.INPUT_ORDER)
    assert normalise(found[0].where("source_file is not null").select(*latest.columns).collect()) == normalise(latest.collect())
    versions = len(store.log())
    merge_in_order(listings, store)
    assert len(store.log()) == versions


def test_only_new_files_count(spark, odd):
    paths = [tables.table_path(odd, name) for name in (tables.LISTINGS, tables.SNAPSHOTS)]
    market = MarketTables(spark, work_folder(spark, "small_drops"))
    market.start(*paths)
    before = market.listings.read().count()
    loaded = market.files.read().first()["path"]
    header, row = "id,calendar_last_scraped,room_type,availability_30", "7,2031-05-06,Loft,3"
    drop = lambda *paths: spark.createDataFrame([(p, i, x) for p in paths for i, x in enumerate((header, row), 1)], "path string, line_no long, line string")
    market.take_in(drop(loaded, "/in/a.csv", "/in/a.CSV", "/in/notes.txt"))
    market.take_in(drop("/in/a.csv", "/in/b.csv").where(~(F.col("path").endswith("b.csv") & (F.col("line_no") == 2))))
    market.take_in(drop("/in/a.csv", "/in/b.csv"))
    assert market.listings.read().count() == before + 1
    assert [tuple(r)[1:4] for r in market.report().where("mois_scraping = '2031-05-01'").collect()] == [("Loft", 1, 90.0)]
    assert sorted(map(tuple, market.drops().collect())) == [("drop-1", 1, 1), ("drop-2", 1, 0)]


def test_digests_are_computed_only_for_the_rows_that_are_kept(sf001, spark):
    plan = latest_source_rows(tables.listings(spark, sf001))._jdf.queryExecution().optimizedPlan().toString()
    assert "sha2" in plan.split("Aggregate")[0] and "sha2" not in plan.split("Aggregate", 1)[1]
