"""Input positions, approximate reports, laws between reports and physical plans."""

from __future__ import annotations

from staylens.operators import listing_reports as lr, market_reports as mr
from staylens.plans import jobs
from staylens.sources import tables


def test_report_laws(spark, odd):
    listings = tables.listings(spark, odd)
    total = lr.listing_count(listings).first()[0]
    assert sum(r["count"] for r in lr.listings_by_property_type(listings).collect()) == total
    assert sum(r["nombre_annonces"] for r in mr.unavailability_by_room_type(listings).collect()) == total
    assert sum(r["nombre_logements"] for r in mr.neighbourhood_share(listings).collect()) == total
    hosts = lr.distinct_hosts(listings).first()[0]
    assert lr.large_host_share(listings).first()["total_hotes"] == hosts
    share = lr.superhost_share(listings).first()
    assert share["total_hotes"] == hosts and share["hotes_superhost"] == lr.superhost_count(listings).first()[0]
    assert lr.large_host_share(listings).first()["hotes_plus_100"] == lr.large_hosts(listings).count()
    large, share_of_large = lr.host_facets(listings)
    assert large.collect() == lr.large_hosts(listings).collect()
    assert share_of_large.collect() == lr.large_host_share(listings).collect()
    med = mr.median_reviews(listings).first()["nombre_logements"]
    assert sum(r["nombre_logements"] for r in mr.median_reviews_by_host_category(listings).collect()) == med


def test_results_do_not_depend_on_partitioning(spark, odd):
    listings = tables.listings(spark, odd)
    store = tables.snapshots(spark, odd)
    for fn in (mr.unavailability_by_room_type, mr.neighbourhood_share, lr.top_reviewed_listings, lr.large_hosts):
        assert fn(listings).collect() == fn(listings.repartition(13)).collect()
    a = mr.top_neighbourhoods_by_month(listings, store).collect()
    b = mr.top_neighbourhoods_by_month(listings.repartition(5), store.repartition(7)).collect()
    assert a == b


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm_and_prune_columns(spark, sf001):
    for name in ("unavailability_by_room_type", "calendar_payload_hash", "calendar_changes",
                 "top_neighbourhoods_by_month", "listing_validation_report", "csv_ingest"):
        plan = _plan(getattr(jobs, name)(spark, sf001))
        assert "PythonUDF" not in plan and "EvalPython" not in plan and "ArrowEvalPython" not in plan, name
    plan = _plan(jobs.unavailability_by_room_type(spark, sf001))
    assert "ReadSchema: struct<room_type:string,calendar_last_scraped:string,availability_30:string" in plan


def test_top_reviewed_per_neighbourhood_limits_before_the_shuffle(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = mr.most_reviewed_per_neighbourhood(tables.listings(spark, sf001))
        plan = _plan(df)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in plan
