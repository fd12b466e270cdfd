"""Dated availability snapshots and the change-detecting merge.

A snapshot row is keyed by (listing_id, calendar_last_scraped) and carries
room and property type, the four parsed availability counters and their
unavailability rates. The merge hashes each row's payload, compares it with
the digest stored for the same key and replaces or inserts only rows whose
digest differs. Keys are exact text: 'n/a' or an unpadded date is a key like
any other.

Everything here is a DataFrame transformation; writing the merged store as a
new copy and publishing it is the job of staylens.plans.refresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.digest import payload_hash
from staylens.functions.parsing import AVAILABILITY_HORIZONS, to_int, unavailability_rate
from staylens.sources.tables import INPUT_ORDER

SNAPSHOT_KEY = ("listing_id", "calendar_last_scraped")

SNAPSHOT_COLUMNS = (
    "listing_id",
    "calendar_last_scraped",
    "room_type",
    "property_type",
    *[f"availability_{n}" for n in AVAILABILITY_HORIZONS],
    *[f"unavailability_rate_{n}_pct" for n in AVAILABILITY_HORIZONS],
)

STORE_COLUMNS = (*SNAPSHOT_COLUMNS, "payload_hash")

STORE_SCHEMA = (
    "listing_id string, calendar_last_scraped string, room_type string, property_type string, "
    + ", ".join(f"availability_{n} bigint" for n in AVAILABILITY_HORIZONS)
    + ", "
    + ", ".join(f"unavailability_rate_{n}_pct double" for n in AVAILABILITY_HORIZONS)
    + ", payload_hash string"
)


def calendar_snapshots(listings: DataFrame, keep_order: bool = False, carry: tuple = ()) -> DataFrame:
    """One snapshot row per listing record with an id and a scrape date text.

    Repeated records and repeated keys are kept. With keep_order the input
    order columns (source_file, record_no) are carried along for the merge,
    and so are the columns named in carry.
    """
    avail = [to_int(f"availability_{n}").alias(f"availability_{n}") for n in AVAILABILITY_HORIZONS]
    rates = [
        unavailability_rate(F.col(f"availability_{n}"), n).alias(f"unavailability_rate_{n}_pct")
        for n in AVAILABILITY_HORIZONS
    ]
    extra = (list(INPUT_ORDER) if keep_order else []) + list(carry)
    return (
        listings.where(F.col("id").isNotNull() & F.col("calendar_last_scraped").isNotNull())
        .select(
            *extra,
            F.col("id").alias("listing_id"),
            "calendar_last_scraped",
            "room_type",
            "property_type",
            *avail,
        )
        .select(*extra, "listing_id", "calendar_last_scraped", "room_type", "property_type",
                *[f"availability_{n}" for n in AVAILABILITY_HORIZONS], *rates)
    )


def with_payload_hash(snapshots: DataFrame) -> DataFrame:
    """Adds payload_hash, the SHA-256 of the row's canonical payload text."""
    return snapshots.withColumn("payload_hash", payload_hash())


def calendar_payload_hash(listings: DataFrame) -> DataFrame:
    """calendar_snapshots with its payload digest."""
    return with_payload_hash(calendar_snapshots(listings))


def latest_source_rows(listings: DataFrame, keep_order: bool = False) -> DataFrame:
    """Hashed snapshot rows, one per key: the one latest in input order, with its place if keep_order is set.

    A grouped max over (source_file, record_no, row) keeps this a partial
    aggregation: a key repeated many times is reduced on each partition
    before the shuffle. Digests are computed after it, by many tasks and only for the rows that are kept.
    """
    rows = calendar_snapshots(listings, keep_order=True)
    payload = [c for c in SNAPSHOT_COLUMNS if c not in SNAPSHOT_KEY]
    latest = F.max(F.struct(*INPUT_ORDER, *payload)).alias("_latest")
    kept = rows.groupBy(*SNAPSHOT_KEY).agg(latest).select(
        *SNAPSHOT_KEY, *[F.col(f"_latest.{c}").alias(c) for c in (*payload, *INPUT_ORDER)]
    )
    return with_payload_hash(kept).select(*STORE_COLUMNS, *(INPUT_ORDER if keep_order else ()))


def classify_changes(source: DataFrame, store: DataFrame) -> DataFrame:
    """Source rows (one per key) with stored_payload_hash and action.

    action is 'inserted' when the key is not stored, 'replaced' when the
    digests differ and 'unchanged' when they are equal.
    """
    stored = store.select(*SNAPSHOT_KEY, F.col("payload_hash").alias("stored_payload_hash"))
    return source.join(stored, list(SNAPSHOT_KEY), "left").withColumn(
        "action",
        F.when(F.col("stored_payload_hash").isNull(), F.lit("inserted"))
        .when(F.col("stored_payload_hash") != F.col("payload_hash"), F.lit("replaced"))
        .otherwise(F.lit("unchanged")),
    )


def calendar_changes(listings: DataFrame, store: DataFrame) -> DataFrame:
    """Per source key: its digest, the stored digest and the action the merge takes."""
    return classify_changes(latest_source_rows(listings), store).select(
        *SNAPSHOT_KEY, "payload_hash", "stored_payload_hash", "action"
    )


def apply_changes(store: DataFrame, changes: DataFrame) -> DataFrame:
    """The store after upserting the inserted and replaced rows of `changes`: never deletes, one row per key.

    Every other stored row passes as it is, also one whose digest is unchanged
    although its values no longer match it.
    """
    upserted = changes.where(F.col("action") != "unchanged").select(*STORE_COLUMNS)
    kept = store.select(*STORE_COLUMNS).join(
        upserted.select(*SNAPSHOT_KEY), list(SNAPSHOT_KEY), "left_anti"
    )
    return kept.unionByName(upserted)


def calendar_upsert(listings: DataFrame, store: DataFrame) -> DataFrame:
    """The stored table after replacing or inserting the changed snapshot rows."""
    return apply_changes(store, classify_changes(latest_source_rows(listings), store))


def merge_stats(listings: DataFrame, changes: DataFrame) -> DataFrame:
    """The five merge counters as one row.

    source_documents and calendar_documents come from one pass over the
    listings and the action counts from one pass over the changes; the two
    one-row results are stacked and summed, so no join is needed.
    """
    has_key = F.col("id").isNotNull() & F.col("calendar_last_scraped").isNotNull()
    zero = F.lit(0).cast("long")
    inputs = listings.agg(
        F.count(F.lit(1)).alias("source_documents"),
        F.count_if(has_key).alias("calendar_documents"),
    ).select("source_documents", "calendar_documents",
             zero.alias("inserted"), zero.alias("replaced"), zero.alias("unchanged"))
    actions = changes.agg(
        *[F.count_if(F.col("action") == a).alias(a) for a in ("inserted", "replaced", "unchanged")]
    ).select(zero.alias("source_documents"), zero.alias("calendar_documents"),
             "inserted", "replaced", "unchanged")
    cols = ["source_documents", "calendar_documents", "inserted", "replaced", "unchanged"]
    return inputs.unionByName(actions).agg(*[F.sum(c).cast("long").alias(c) for c in cols])


def calendar_merge_stats(listings: DataFrame, store: DataFrame) -> DataFrame:
    return merge_stats(listings, calendar_changes(listings, store))


def calendar_hash_audit(store: DataFrame) -> DataFrame:
    """Stored rows whose saved digest differs from the digest of their own payload."""
    return (
        store.withColumn("expected_hash", payload_hash())
        .where(F.col("payload_hash") != F.col("expected_hash"))
        .select(*SNAPSHOT_KEY, "payload_hash", "expected_hash")
    )


def repaired_store(listings: DataFrame, store: DataFrame) -> DataFrame:
    """The store with damaged rows restored from the listings, and etat: 'intact', 'restored' or 'unrecoverable'.

    A row is damaged if its digest isn't that of its own values. What it held is known by
    the digest, so every snapshot that its key ever had is tried, not only the latest.
    """
    damaged = calendar_hash_audit(store).select(*SNAPSHOT_KEY, "payload_hash").checkpoint()
    keys = damaged.select(F.col("listing_id").alias("id"), "calendar_last_scraped")
    past = with_payload_hash(calendar_snapshots(listings.join(keys, ["id", "calendar_last_scraped"], "left_semi")))
    lost = [*SNAPSHOT_KEY, "payload_hash"]
    values = [c for c in STORE_COLUMNS if c not in lost]
    found = past.join(damaged, lost, "left_semi").groupBy(*lost).agg(F.first(F.struct(*values)).alias("_found"))
    state = damaged.join(found, lost, "left").withColumn("_damaged", F.lit(True))
    restored = F.col("_found").isNotNull()
    etat = F.when(restored, "restored").when(F.col("_damaged"), "unrecoverable").otherwise("intact")
    columns = [F.when(restored, F.col("_found")[c]).otherwise(F.col(c)).alias(c) if c in values else F.col(c) for c in STORE_COLUMNS]
    return store.join(state, lost, "left").select(*columns, etat.alias("etat"))


def _sql_int(col: str) -> str:
    return f"(CASE WHEN regexp_full_match({col}, '[+-]?[0-9]+') THEN TRY_CAST({col} AS BIGINT) END)"


CALENDAR_SNAPSHOTS_SQL = (
    "SELECT id AS listing_id, calendar_last_scraped, room_type, property_type, "
    + ", ".join(f"{_sql_int(f'availability_{n}')} AS availability_{n}" for n in AVAILABILITY_HORIZONS)
    + ", "
    + ", ".join(
        f"round_even(({n} - {_sql_int(f'availability_{n}')}) * 100.0 / {n}, 2) AS unavailability_rate_{n}_pct"
        for n in AVAILABILITY_HORIZONS
    )
    + "\nFROM listing_exports WHERE id IS NOT NULL AND calendar_last_scraped IS NOT NULL\n"
)



def _sql_payload_text(alias: str = "") -> str:
    from staylens.functions.digest import SNAPSHOT_PAYLOAD_COLUMNS

    parts = [
        f"'\"{c}\": ' || coalesce(to_json({alias}{c})::VARCHAR, 'null')" for c in SNAPSHOT_PAYLOAD_COLUMNS
    ]
    return "'{' || " + " || ', ' || ".join(parts) + " || '}'"


CALENDAR_PAYLOAD_HASH_SQL = (
    f"SELECT *, sha256({_sql_payload_text()}) AS payload_hash FROM ({CALENDAR_SNAPSHOTS_SQL})\n"
)

_AVAILABILITY_SQL = ", ".join(
    f"{_sql_int(f'availability_{n}')} AS availability_{n}" for n in AVAILABILITY_HORIZONS
)
_RATES_SQL = ", ".join(
    f"round_even(({n} - {_sql_int(f'availability_{n}')}) * 100.0 / {n}, 2) AS unavailability_rate_{n}_pct"
    for n in AVAILABILITY_HORIZONS
)

# Latest snapshot row (with its digest) per key, latest in input order.
LATEST_SOURCE_ROWS_SQL = f"""
SELECT {", ".join(STORE_COLUMNS)} FROM (
  SELECT *, sha256({_sql_payload_text()}) AS payload_hash FROM (
    SELECT source_file, record_no, id AS listing_id, calendar_last_scraped, room_type, property_type,
           {_AVAILABILITY_SQL}, {_RATES_SQL}
    FROM listing_exports WHERE id IS NOT NULL AND calendar_last_scraped IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY listing_id, calendar_last_scraped
                             ORDER BY source_file DESC, record_no DESC) = 1
)
"""

CALENDAR_CHANGES_SQL = f"""
SELECT l.listing_id, l.calendar_last_scraped, l.payload_hash, c.payload_hash AS stored_payload_hash,
       CASE WHEN c.payload_hash IS NULL THEN 'inserted'
            WHEN c.payload_hash <> l.payload_hash THEN 'replaced' ELSE 'unchanged' END AS action
FROM ({LATEST_SOURCE_ROWS_SQL}) l LEFT JOIN calendar_store c USING (listing_id, calendar_last_scraped)
"""

# The store after the upsert of changed keys only: an unchanged key keeps its
# stored row.
CALENDAR_UPSERT_SQL = f"""
WITH latest AS ({LATEST_SOURCE_ROWS_SQL}),
changed AS (
  SELECT l.* FROM latest l LEFT JOIN calendar_store c USING (listing_id, calendar_last_scraped)
  WHERE c.payload_hash IS NULL OR c.payload_hash <> l.payload_hash
)
SELECT {", ".join(STORE_COLUMNS)} FROM calendar_store c
WHERE NOT EXISTS (SELECT 1 FROM changed l WHERE l.listing_id = c.listing_id
                  AND l.calendar_last_scraped = c.calendar_last_scraped)
UNION ALL
SELECT * FROM changed
"""

ENSURE_TABLE_SQL = "SELECT * FROM calendar_store"

TRUNCATE_TABLE_SQL = "SELECT count(*)::BIGINT AS deleted_count FROM calendar_store"

CALENDAR_MERGE_STATS_SQL = f"""
WITH changes AS ({CALENDAR_CHANGES_SQL})
SELECT (SELECT count(*) FROM listing_exports)::BIGINT AS source_documents,
       (SELECT count(*) FROM listing_exports
        WHERE id IS NOT NULL AND calendar_last_scraped IS NOT NULL)::BIGINT AS calendar_documents,
       (SELECT count(*) FROM changes WHERE action = 'inserted')::BIGINT AS inserted,
       (SELECT count(*) FROM changes WHERE action = 'replaced')::BIGINT AS replaced,
       (SELECT count(*) FROM changes WHERE action = 'unchanged')::BIGINT AS unchanged
"""

CALENDAR_HASH_AUDIT_SQL = f"""
SELECT listing_id, calendar_last_scraped, payload_hash, expected_hash
FROM (SELECT *, sha256({_sql_payload_text()}) AS expected_hash FROM calendar_store)
WHERE payload_hash <> expected_hash
"""
