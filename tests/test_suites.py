"""The transcripts of the report suites hold what each report's SQL returns."""

from __future__ import annotations

import datetime as dt
import json

from staylens.operators import listing_reports as lr
from staylens.operators import market_reports as mr
from staylens.operators import snapshots
from staylens.plans import suites
from tests.conftest import data_dir, duck

LISTING_REPORTS = {
    "first_listing": lr.FIRST_LISTING_SQL,
    "listing_count": lr.LISTING_COUNT_SQL,
    "available_listings": lr.AVAILABLE_LISTINGS_SQL,
    "listings_by_property_type": lr.LISTINGS_BY_PROPERTY_TYPE_SQL,
    "top_reviewed_listings": lr.TOP_REVIEWED_LISTINGS_SQL,
    "distinct_hosts": lr.DISTINCT_HOSTS_SQL,
    "instant_bookable_share": lr.INSTANT_BOOKABLE_SHARE_SQL,
    "large_hosts": lr.LARGE_HOSTS_SQL,
    "large_host_share": lr.LARGE_HOST_SHARE_SQL,
    "superhost_count": lr.SUPERHOST_COUNT_SQL,
    "superhost_share": lr.SUPERHOST_SHARE_SQL,
}
MARKET_REPORTS = {
    "unavailability_by_room_type": mr.UNAVAILABILITY_BY_ROOM_TYPE_SQL,
    "median_reviews": mr.MEDIAN_REVIEWS_SQL,
    "median_reviews_by_host_category": mr.MEDIAN_REVIEWS_BY_HOST_CATEGORY_SQL,
    "neighbourhood_share": mr.NEIGHBOURHOOD_SHARE_SQL,
    "top_neighbourhoods_by_month": mr.TOP_NEIGHBOURHOODS_BY_MONTH_SQL,
}


def plain(row: dict) -> str:
    """A row as text; nulls are left out, as in the transcript."""
    value = lambda v: round(float(v), 6) if isinstance(v, (int, float)) and not isinstance(v, bool) else v
    dated = lambda v: v.isoformat()[:10] if isinstance(v, dt.date) else v
    return json.dumps({k: value(dated(v)) for k, v in row.items() if v is not None}, sort_keys=True)


def compare(transcript, con, reports):
    rows = transcript.collect()
    assert {r["report"] for r in rows} == set(reports) and [r["step"] for r in rows] == sorted(r["step"] for r in rows)
    for step, (name, sql) in enumerate(reports.items(), start=1):
        own = [r for r in rows if r["report"] == name]
        assert {r["step"] for r in own} == {step} and [r["row_no"] for r in own] == list(range(1, len(own) + 1)), name
        found = con.sql(sql)
        expected = [plain(dict(zip(found.columns, r))) for r in found.fetchall()]
        assert sorted(plain(json.loads(r["line"])) for r in own) == sorted(expected), name


def test_listing_reports(spark):
    folder = data_dir("sf0.01")  # large enough for hosts above the threshold
    compare(suites.listing_report_suite(spark, folder), duck(folder), LISTING_REPORTS)


def test_market_reports_see_the_merged_snapshots(spark):
    folder = data_dir("sf0.001")
    con = duck(folder)
    con.sql(f"CREATE TABLE merged AS {snapshots.CALENDAR_UPSERT_SQL}")
    con.sql("CREATE OR REPLACE VIEW calendar_store AS SELECT * FROM merged")
    compare(suites.market_report_suite(spark, folder), con, MARKET_REPORTS)
