"""Report suites and the end-to-end refresh run.

A suite runs several reports over the same listings, keeps every result as
its own table under one run folder, and returns a text transcript: one line
per result row (its JSON form), numbered within each report in the report's
own order. Each report scans only the columns it needs, so the raw listings
are not cached; reports that share an aggregate compute it once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators import listing_reports as lr
from staylens.operators import market_reports as mr
from staylens.operators.positions import ordered_offsets
from staylens.plans import loads, refresh, storage
from staylens.sources import landing, tables
from staylens.sources.store import VersionedTable, work_folder


def listing_reports(listings: DataFrame) -> list[tuple[str, DataFrame]]:
    """The eleven listing reports, first record to superhost share, in order.

    The large-host list and share come from one shared host aggregate.
    """
    large, share = lr.host_facets(listings)
    return [
        ("first_listing", lr.first_listing(listings)),
        ("listing_count", lr.listing_count(listings)),
        ("available_listings", lr.available_listings(listings)),
        ("listings_by_property_type", lr.listings_by_property_type(listings)),
        ("top_reviewed_listings", lr.top_reviewed_listings(listings)),
        ("distinct_hosts", lr.distinct_hosts(listings)),
        ("instant_bookable_share", lr.instant_bookable_share(listings)),
        ("large_hosts", large),
        ("large_host_share", share),
        ("superhost_count", lr.superhost_count(listings)),
        ("superhost_share", lr.superhost_share(listings)),
    ]


def market_reports(listings: DataFrame, store: DataFrame) -> list[tuple[str, DataFrame]]:
    """The five market reports, run against the merged snapshot store."""
    return [
        ("unavailability_by_room_type", mr.unavailability_by_room_type(listings)),
        ("median_reviews", mr.median_reviews(listings)),
        ("median_reviews_by_host_category", mr.median_reviews_by_host_category(listings)),
        ("neighbourhood_share", mr.neighbourhood_share(listings)),
        ("top_neighbourhoods_by_month", mr.top_neighbourhoods_by_month(listings, store)),
    ]


def run_suite(spark: SparkSession, reports: list[tuple[str, DataFrame]], folder: str) -> DataFrame:
    """Write each report to folder/<name> and return the transcript of all of them."""
    parts = []
    for step, (name, df) in enumerate(reports, start=1):
        table = VersionedTable(spark, f"{folder}/{name}")
        # A sorted report keeps its order through the increasing id.
        table.replace(df.withColumn("_seq", F.monotonically_increasing_id()))
        written = table.read()
        numbers = ordered_offsets(written.select("_seq", F.lit(1).alias("_one")), "_seq", "_one", "_before")
        parts.append(
            written.join(numbers, "_seq").select(
                F.lit(step).alias("step"),
                F.lit(name).alias("report"),
                (F.col("_before") + 1).alias("row_no"),
                F.to_json(F.struct(*[c for c in written.columns if c != "_seq"])).alias("line"),
            )
        )
    transcript = parts[0]
    for p in parts[1:]:
        transcript = transcript.unionByName(p)
    return transcript.orderBy("step", "row_no")


def listing_report_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    listings = tables.listings(spark, tables_dir)
    return run_suite(spark, listing_reports(listings), work_folder(spark, "listing_report_suite"))


def _adopted_store(spark: SparkSession, tables_dir: str, folder: str) -> VersionedTable:
    store = VersionedTable(spark, folder)
    path = tables.table_path(tables_dir, tables.SNAPSHOTS)
    store.adopt(path, spark.read.parquet(path).schema)
    return store


def market_report_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the listings' snapshots into the store, then run the market reports."""
    work = work_folder(spark, "market_report_suite")
    listings = tables.listings(spark, tables_dir)
    store = _adopted_store(spark, tables_dir, f"{work}/calendar_store")
    refresh.calendar_snapshot_refresh(listings, store)
    return run_suite(spark, market_reports(listings, store.read()), f"{work}/reports")


def full_refresh_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the drop's exports, load them, report, merge, report again, publish the CSV.

    Returns the run log: one row per step with a row count and a detail.
    """
    work = work_folder(spark, "full_refresh_run")
    files = tables.export_files(spark, tables_dir)
    lines = tables.export_lines(spark, tables_dir)
    folder = landing.main_folder(lines, "path")
    log = [("list_exports", landing.csv_file_inventory(files, folder).count(), folder)]

    listings_table = VersionedTable(spark, f"{work}/listings")
    listings, loaded = loads.listing_export_load(spark, listings_table, files, lines, folder)
    log.append(("load_listings", loaded, listings_table.root))

    listing_transcript = run_suite(spark, listing_reports(listings), f"{work}/listing_reports")
    log.append(("listing_reports", listing_transcript.count(), f"{work}/listing_reports"))

    store = _adopted_store(spark, tables_dir, f"{work}/calendar_store")
    stats = refresh.calendar_snapshot_refresh(listings, store).first()
    log.append(("merge_snapshots", stats["inserted"] + stats["replaced"],
                ", ".join(f"{k}={stats[k]}" for k in refresh.STATS_COLUMNS)))

    market_transcript = run_suite(spark, market_reports(listings, store.read()), f"{work}/market_reports")
    log.append(("market_reports", market_transcript.count(), f"{work}/market_reports"))

    report = mr.unavailability_by_room_type(listings)
    target = f"{work}/unavailability_by_room_type_csv"
    published = storage.export_report_csv(
        report, target, order=[F.asc_nulls_first("mois_scraping"), F.asc_nulls_first("room_type")]
    ).first()
    log.append(("publish_csv", published["size_bytes"], published["location"]))
    return spark.createDataFrame(
        [(i, step, int(n), detail) for i, (step, n, detail) in enumerate(log, start=1)],
        "step_no int, step string, rows long, detail string",
    )
