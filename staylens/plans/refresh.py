"""The snapshot merge as a job: build, hash, classify, write a new copy, report.

The stored snapshot table is a VersionedTable. A refresh reads the current
version, writes the merged table to a new folder and publishes it only once
it is complete, so the previous store stays readable until then, a stop
never leaves a key missing or doubled, and re-running the same refresh on
the committed store gives the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.operators.snapshots import (
    SNAPSHOT_KEY,
    STORE_COLUMNS,
    calendar_snapshots,
    classify_changes,
    latest_source_rows,
    merge_stats,
    with_payload_hash,
)
from staylens.functions.parsing import export_date, scrape_month
from staylens.sources.store import VersionedTable
from staylens.sources.tables import INPUT_ORDER

STATS_COLUMNS = ("source_documents", "calendar_documents", "inserted", "replaced", "unchanged")

PART = "_scrape_month"


def store_partition(c: str = "calendar_last_scraped"):
    """Partition of a stored snapshot: its scrape month as 'YYYY-MM', or 'undated'."""
    return F.coalesce(F.date_format(scrape_month(c), "yyyy-MM"), F.lit("undated"))


def publish_upsert(
    store: VersionedTable, current: DataFrame, upserted: DataFrame, token: str | None = None, removed: DataFrame | None = None
) -> None:
    """Publish the store with `upserted` rows replacing or adding their keys, and without the keys in `removed`.

    The store is laid out by scrape month. Only the months of these keys
    are rewritten: their current rows minus the keys, plus the
    upserted rows. Every other month keeps its folder. The first change of a
    store that is not laid out yet rewrites it once. Without any key only the
    token is committed, so that a replay after newer changes applies nothing.
    """
    columns = current.columns
    upserted = upserted.select(*columns)
    keys = upserted.select(*SNAPSHOT_KEY)
    if removed is not None:
        keys = keys.union(removed.select(*SNAPSHOT_KEY))
    touched = sorted(r[0] for r in keys.select(store_partition().alias(PART)).distinct().collect())
    if not touched:
        if token is not None:
            store.mark(token)
        return
    mapping = store.parts()
    if mapping is None:
        old, keep = current, {}
        stored_parts = [r[0] for r in current.select(store_partition().alias(PART)).distinct().collect()]
        touched = sorted(set(touched) | set(stored_parts))
    else:
        old, keep = store.read_parts(touched), {v: f for v, f in mapping.items() if v not in touched}
    rows = upserted
    if old is not None:
        rows = old.select(*columns).join(keys, list(SNAPSHOT_KEY), "left_anti").unionByName(upserted)
    written = rows.withColumn(PART, store_partition())
    if removed is not None:  # a month may have lost its last row, and then has no folder
        written = written.checkpoint()
        left = {r[0] for r in written.select(PART).distinct().collect()}
        touched = [m for m in touched if m in left]
    store.replace_parts(written, PART, touched, keep, token=token)


def merge_into_store(
    listings: DataFrame, store: VersionedTable, token: str | None = None, before_publish=None
) -> DataFrame:
    """Merge the listings' snapshots into `store`; returns the five counters as one row.

    The source rows (latest per key) are checkpointed once to the session's
    checkpoint directory, since the classification, the counters and the
    upsert all read them. A key's month follows from its own scrape date, so
    only the store months the source touches are read and compared; the
    rest of the store is neither read nor rewritten. Keys whose digest is
    unchanged keep their stored row, and months without any other key keep
    their folder. before_publish, if given, receives the counters before
    the new store version is committed.
    """
    source = latest_source_rows(listings).checkpoint()
    if store.parts() is None:
        stored = store.read()
    else:
        touched = sorted(r[0] for r in source.select(store_partition().alias(PART)).distinct().collect())
        stored = store.read_parts(touched)
        if stored is None:
            stored = listings.sparkSession.createDataFrame([], store.read().schema)
    changes = classify_changes(source, stored).checkpoint()
    stats = merge_stats(listings, changes).checkpoint()
    if before_publish is not None:
        before_publish(stats)
    publish_upsert(store, stored, changes.where(F.col("action") != "unchanged"), token=token)
    return stats


def calendar_snapshot_refresh(listings: DataFrame, store: VersionedTable, counters: VersionedTable | None = None) -> DataFrame:
    """Merge the listings' snapshots into `store`; returns the five counters as one row.

    counters: a table that keeps the counters of every merge, if given. An empty listings table leaves the store untouched.
    """
    spark = listings.sparkSession
    if listings.isEmpty():
        return spark.createDataFrame([(0, 0, 0, 0, 0)], ", ".join(f"{c} long" for c in STATS_COLUMNS))
    return merge_into_store(listings, store, before_publish=counters.append if counters else None)


def calendar_history_replay(listings: DataFrame, store: VersionedTable) -> DataFrame:
    """Replay the merge export by export in date order; one row of counters per export.

    The replay needs no loop over exports: for every key, its occurrences are
    ordered by export date and each is compared with the previous one (or,
    for the first, with the stored digest). That gives what each export
    inserted, replaced or left unchanged, exactly as merging the exports one
    after the other would. The store after the last export is then written once as a
    new version: a key that any export changed has the row of its latest one.
    Exports without a single key count too, with zeros.
    """
    spark = listings.sparkSession
    current = store.read()
    dated = listings.withColumn("_export", export_date()).where(F.col("_export").isNotNull())
    hashed = with_payload_hash(calendar_snapshots(dated, keep_order=True, carry=("_export",)))
    payload = [c for c in STORE_COLUMNS if c not in SNAPSHOT_KEY]
    per_export = (
        hashed.groupBy("_export", *SNAPSHOT_KEY)
        .agg(F.max(F.struct(*INPUT_ORDER, *payload)).alias("_r"))
        .select("_export", *SNAPSHOT_KEY, *[F.col(f"_r.{c}").alias(c) for c in payload])
    )
    stored = current.select(*SNAPSHOT_KEY, F.col("payload_hash").alias("_stored"))
    by_key = Window.partitionBy(*SNAPSHOT_KEY).orderBy("_export")
    steps = (
        per_export.join(stored, list(SNAPSHOT_KEY), "left")
        .withColumn("_prev", F.lag("payload_hash").over(by_key))
        .withColumn("_first", F.row_number().over(by_key) == 1)
        .withColumn("_before", F.when(F.col("_first"), F.col("_stored")).otherwise(F.col("_prev")))
        .withColumn(
            "action",
            F.when(F.col("_before").isNull(), F.lit("inserted"))
            .when(F.col("_before") != F.col("payload_hash"), F.lit("replaced"))
            .otherwise(F.lit("unchanged")),
        )
        .withColumn("_changed", F.max(F.col("action") != "unchanged").over(Window.partitionBy(*SNAPSHOT_KEY)))
        .withColumn("_last", F.row_number().over(by_key.orderBy(F.desc("_export"))) == 1)
        .checkpoint()
    )
    base_rows = current.count()
    counts = steps.groupBy(F.col("_export").alias("export_date")).agg(
        *[F.count_if(F.col("action") == a).alias(a) for a in ("inserted", "replaced", "unchanged")]
    )
    every = dated.select(F.col("_export").alias("export_date")).distinct()
    counts = every.join(counts, "export_date", "left").na.fill(0)
    # One row per export: a window over that small table is fine.
    running = F.sum("inserted").over(Window.orderBy("export_date").rowsBetween(Window.unboundedPreceding, 0))
    report = counts.withColumn("stored_rows", (F.lit(base_rows) + running).cast("long")).orderBy("export_date")
    # An export may change a key's digest and a later one change it back: the stored row went all the same.
    latest = steps.where(F.col("_last") & F.col("_changed"))
    publish_upsert(store, current, latest)
    return spark.createDataFrame(report.collect(), report.schema)
