"""Entry points of the queries: each takes (spark, tables_dir) and returns a DataFrame.

tables_dir is a folder holding the tables as Parquet files named
<table>.parquet (see staylens.sources.tables). Queries that write tables
(loads, the snapshot merge, exports, streams) work under a fresh folder
inside the session's checkpoint directory (spark.checkpoint.dir), which on a
cluster is shared storage every executor can reach.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators import approximate, history, listing_reports, market_reports, prices, quality, snapshots
from staylens.plans import loads, refresh, storage
from staylens.plans.drops import MarketTables
from staylens.sources import csv_records, landing, tables
from staylens.sources.store import VersionedTable, work_folder
from staylens.streaming import listing_streams


def _listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.listings(spark, tables_dir)


def _store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.snapshots(spark, tables_dir)


# --- listing reports --------------------------------------------------------------------


def first_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listing_reports.first_listing(_listings(spark, tables_dir))


def listing_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listing_reports.listing_count(_listings(spark, tables_dir))


def available_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listing_reports.available_listings(_listings(spark, tables_dir))


def listings_by_property_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listing_reports.listings_by_property_type(_listings(spark, tables_dir))


def top_reviewed_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listing_reports.top_reviewed_listings(_listings(spark, tables_dir))


def distinct_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listing_reports.distinct_hosts(_listings(spark, tables_dir))


def instant_bookable_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listing_reports.instant_bookable_share(_listings(spark, tables_dir))


def large_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listing_reports.large_hosts(_listings(spark, tables_dir))


def large_host_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listing_reports.large_host_share(_listings(spark, tables_dir))


def superhost_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listing_reports.superhost_count(_listings(spark, tables_dir))


def superhost_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listing_reports.superhost_share(_listings(spark, tables_dir))


def host_listing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listing_reports.host_listing_count_report(_listings(spark, tables_dir))


def host_portfolio_by_neighbourhood(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listing_reports.host_portfolio_by_neighbourhood(_listings(spark, tables_dir))


def superhost_flag_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listing_reports.superhost_flag_conflicts(_listings(spark, tables_dir))


# --- market reports ---------------------------------------------------------------------


def unavailability_by_room_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market_reports.unavailability_by_room_type(_listings(spark, tables_dir))


def unavailability_by_property_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market_reports.unavailability_by_property_type(_listings(spark, tables_dir))


def median_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market_reports.median_reviews(_listings(spark, tables_dir))


def median_reviews_by_host_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market_reports.median_reviews_by_host_category(_listings(spark, tables_dir))


def median_reviews_by_neighbourhood(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market_reports.median_reviews_by_neighbourhood(_listings(spark, tables_dir))


def neighbourhood_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market_reports.neighbourhood_share(_listings(spark, tables_dir))


def top_neighbourhoods_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market_reports.top_neighbourhoods_by_month(_listings(spark, tables_dir), _store(spark, tables_dir))


def neighbourhood_month_unavailability(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market_reports.neighbourhood_month_unavailability(
        _listings(spark, tables_dir), _store(spark, tables_dir)
    )


def neighbourhood_month_host_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market_reports.neighbourhood_month_host_concentration(_listings(spark, tables_dir))


def host_concentration_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market_reports.host_concentration_trend(_listings(spark, tables_dir))


def delisted_listing_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market_reports.delisted_listing_snapshots(_listings(spark, tables_dir), _store(spark, tables_dir))


def top_reviewed_per_neighbourhood(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market_reports.top_reviewed_per_neighbourhood(_listings(spark, tables_dir))


def neighbourhood_month_price_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prices.neighbourhood_month_price_summary(_listings(spark, tables_dir))


def host_income_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prices.host_income_ranking(_listings(spark, tables_dir))


# --- listings from export to export ---------------------------------------------------------


def listing_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.listing_history(_listings(spark, tables_dir))


def neighbourhood_listing_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.neighbourhood_listing_turnover(_listings(spark, tables_dir))


def listing_gap_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The filled listings, written to their own table; how many values were filled is kept beside it."""
    work = work_folder(spark, "filled_listings")
    table = VersionedTable(spark, f"{work}/listings")
    table.replace(history.listing_gap_fill(_listings(spark, tables_dir)))
    VersionedTable(spark, f"{work}/filled_values").replace(history.filled_values(table.read()))
    return table.read()


# --- approximate --------------------------------------------------------------------------


def approx_distinct_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approximate.approx_distinct_hosts(_listings(spark, tables_dir))


def approx_distinct_hosts_by_neighbourhood(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approximate.approx_distinct_hosts_by_neighbourhood(_listings(spark, tables_dir))


def approx_median_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approximate.approx_median_reviews(_listings(spark, tables_dir))


def approx_median_reviews_by_host_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approximate.approx_median_reviews_by_host_category(_listings(spark, tables_dir))


# --- quality --------------------------------------------------------------------------------


def listing_typed_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.listing_typed_view(_listings(spark, tables_dir))


def latest_listing_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.latest_listing_snapshot(_listings(spark, tables_dir))


def listing_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.listing_validation_report(_listings(spark, tables_dir))


def duplicate_listing_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_listing_records(_listings(spark, tables_dir))


def listing_id_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.listing_id_repeats(_listings(spark, tables_dir))


# --- snapshots --------------------------------------------------------------------------------


def calendar_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshots.calendar_snapshots(_listings(spark, tables_dir))


def calendar_payload_hash(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshots.calendar_payload_hash(_listings(spark, tables_dir))


def calendar_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshots.calendar_changes(_listings(spark, tables_dir), _store(spark, tables_dir))


def calendar_merge_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshots.calendar_merge_stats(_listings(spark, tables_dir), _store(spark, tables_dir))


def calendar_hash_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshots.calendar_hash_audit(_store(spark, tables_dir))


def calendar_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store after upserting the changed keys, written as a new copy."""
    store = _adopted_store(spark, tables_dir)
    current = store.read()
    store.replace(snapshots.calendar_upsert(_listings(spark, tables_dir), current))
    return store.read()


# --- raw exports and the landing folder -------------------------------------------------------


def _export_folder(spark: SparkSession, tables_dir: str) -> str:
    """The landing folder the loaded exports came from."""
    return landing.main_folder(_listings(spark, tables_dir), "source_file")


def _drop_folder(spark: SparkSession, tables_dir: str) -> str:
    """The landing folder of the newest raw drop, whose lines are given."""
    return landing.main_folder(tables.export_lines(spark, tables_dir), "path")


def csv_file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = tables.export_files(spark, tables_dir)
    return landing.csv_file_inventory(files, _export_folder(spark, tables_dir))


def unloaded_export_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = tables.export_files(spark, tables_dir)
    return landing.unloaded_export_files(files, _listings(spark, tables_dir), _export_folder(spark, tables_dir))


def csv_line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv_records.line_counts(tables.export_lines(spark, tables_dir))


def csv_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the first raw export file (by path) of the drop."""
    lines = tables.export_lines(spark, tables_dir)
    first = lines.agg(F.min("path").alias("p")).first()["p"]
    return csv_records.parse_records(lines.where(F.col("path") == first)).drop("path")


def landing_file_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv_records.file_validation(tables.export_lines(spark, tables_dir))


def listing_export_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    table = VersionedTable(spark, work_folder(spark, "listings"))
    files = tables.export_files(spark, tables_dir)
    lines = tables.export_lines(spark, tables_dir)
    loaded, _ = loads.listing_export_load(spark, table, files, lines, _drop_folder(spark, tables_dir))
    return loaded


def load_replace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the drop's CSV files in name order into a listings table."""
    table = VersionedTable(spark, work_folder(spark, "listings"))
    files = tables.export_files(spark, tables_dir)
    lines = tables.export_lines(spark, tables_dir)
    paths = loads.inventory_paths(files, _drop_folder(spark, tables_dir))
    loaded, _ = loads.load_replace(spark, table, files, lines, paths)
    return loaded


# --- tables -----------------------------------------------------------------------------------


def _adopted_store(spark: SparkSession, tables_dir: str) -> VersionedTable:
    """A versioned snapshot store whose first version is the given calendar_store table."""
    store = VersionedTable(spark, work_folder(spark, "calendar_store"))
    path = tables.table_path(tables_dir, tables.SNAPSHOTS)
    store.adopt(path, spark.read.parquet(path).schema)
    return store


def ensure_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return storage.ensure_table(_adopted_store(spark, tables_dir), snapshots.STORE_SCHEMA)


def truncate_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return storage.truncate_table(_adopted_store(spark, tables_dir))


def scan_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return storage.scan_table(_listings(spark, tables_dir))


def export_report_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    report = market_reports.neighbourhood_share(_listings(spark, tables_dir))
    target = work_folder(spark, "neighbourhood_share_csv")
    return storage.export_report_csv(report, target, order=[F.desc("nombre_logements"), "quartier"])


def unavailability_report_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    # The report is small; materialise it so the file and the returned rows agree
    # and the listings are not aggregated twice.
    report = market_reports.unavailability_by_room_type(_listings(spark, tables_dir)).checkpoint()
    target = work_folder(spark, "unavailability_by_room_type_csv")
    written = storage.export_report_csv(
        report, target, order=[F.asc_nulls_first("mois_scraping"), F.asc_nulls_first("room_type")]
    )
    VersionedTable(spark, f"{target}_exports").append(written)  # location and size, for whoever picks up the file
    return report


def bucketed_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return storage.bucketed_layout(spark, _listings(spark, tables_dir), work_folder(spark, "listings_bucketed"))


def listing_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined records, written to their own table and read back; the clean ones have a table inside its folder."""
    quarantined, clean = quality.split_quarantine(_listings(spark, tables_dir))
    table = VersionedTable(spark, work_folder(spark, "listing_quarantine"))
    VersionedTable(spark, f"{table.root}/clean").replace(clean)
    table.replace(quarantined)
    return table.read()


# --- the snapshot merge -------------------------------------------------------------------------


def calendar_snapshot_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store after the merge; its five counters are kept in a table beside it."""
    store = _adopted_store(spark, tables_dir)
    counters = VersionedTable(spark, f"{store.root}/counters")
    refresh.calendar_snapshot_refresh(_listings(spark, tables_dir), store, counters)
    return store.read()


def calendar_store_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The repaired store, written as a new version; rows that can't be restored get their own table too."""
    work = work_folder(spark, "store_repair")
    repaired = VersionedTable(spark, f"{work}/store")
    repaired.replace(snapshots.repaired_store(_listings(spark, tables_dir), _store(spark, tables_dir)))
    VersionedTable(spark, f"{work}/unrecoverable").replace(repaired.read().where("etat = 'unrecoverable'").drop("etat"))
    return repaired.read()


def _market(spark: SparkSession, tables_dir: str) -> MarketTables:
    market = MarketTables(spark, work_folder(spark, "market"))
    market.start(*(tables.table_path(tables_dir, name) for name in (tables.LISTINGS, tables.SNAPSHOTS)))
    return market


def export_withdrawal(spark: SparkSession, tables_dir: str, export: str = "2024-09-14") -> DataFrame:
    """Take one export back out of all tables; returns the snapshot store afterwards."""
    market = _market(spark, tables_dir)
    market.withdraw(export)
    return market.store.read()


def new_drop_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take in the files of the newest drop; returns the unavailability report afterwards."""
    market = _market(spark, tables_dir)
    market.take_in(tables.export_lines(spark, tables_dir))
    return market.report()


def calendar_history_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refresh.calendar_history_replay(_listings(spark, tables_dir), _adopted_store(spark, tables_dir))


# --- streams over the listing records -----------------------------------------------------------


def _record_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    schema = _listings(spark, tables_dir).schema
    # As a pattern the name stands for the table whether it is a file or a folder of part files.
    path = tables.table_path(tables_dir, tables.LISTINGS)
    return listing_streams.listing_record_stream(spark, f"{path[:-1]}[{path[-1]}]", schema)


def calendar_stream_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = _adopted_store(spark, tables_dir)
    work = work_folder(spark, "calendar_stream")
    counters = VersionedTable(spark, f"{work}/counters")
    query = listing_streams.upsert_snapshot_stream(
        _record_stream(spark, tables_dir), store, counters, f"{work}/checkpoint"
    )
    query.awaitTermination()
    return store.read()


def _report_stream(spark: SparkSession, tables_dir: str, name: str, start) -> VersionedTable:
    work = work_folder(spark, name)
    table = VersionedTable(spark, f"{work}/report")
    start(_record_stream(spark, tables_dir), table, f"{work}/checkpoint").awaitTermination()
    return table


def streaming_unavailability_by_room_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    table = _report_stream(
        spark, tables_dir, "unavailability_stream", listing_streams.unavailability_by_room_type_stream
    )
    return table.read().orderBy(F.asc_nulls_first("mois_scraping"), F.asc_nulls_first("room_type"))


def streaming_neighbourhood_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    table = _report_stream(spark, tables_dir, "neighbourhood_stream", listing_streams.neighbourhood_share_stream)
    return table.read().orderBy(F.desc("nombre_logements"), "quartier")


def streaming_large_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    table = _report_stream(spark, tables_dir, "large_hosts_stream", listing_streams.large_hosts_stream)
    return table.read().orderBy(F.desc("annonces_dans_collection"), "host_id")
