"""A snapshot store that stays right when files arrive late or out of order.

What is newer is decided by a record's place in input order (file, then number), not by
its arrival. So each key remembers the place of its row, and an older record changes
nothing. It also remembers the row that was stored before any file: that one counts
again when the newest record has the same digest. A merge then gives the same store in
whatever order files come, and a file that comes twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staylens.operators.snapshots import SNAPSHOT_KEY, STORE_COLUMNS, latest_source_rows
from staylens.plans.refresh import PART, publish_upsert, store_partition
from staylens.sources.store import VersionedTable
from staylens.sources.tables import INPUT_ORDER

PAYLOAD = [c for c in STORE_COLUMNS if c not in SNAPSHOT_KEY]


def start_ordered_store(store: VersionedTable, snapshots: DataFrame) -> None:
    """Publish existing snapshots as the first version, laid out by month, unless the store exists."""
    if not store.exists():
        places = [F.lit(None).cast(kind).alias(c) for c, kind in zip(INPUT_ORDER, ("string", "long"))]
        rows = snapshots.select(*STORE_COLUMNS, *places, F.struct(*PAYLOAD).alias("before_files"))
        months = sorted(r[0] for r in snapshots.select(store_partition()).distinct().collect())
        # A month's rows go to one task, or to several if they are many, however few tasks read the snapshots.
        store.replace_parts(rows.withColumn(PART, store_partition()).hint("rebalance", PART), PART, months, {})


def merge_in_order(listings: DataFrame, store: VersionedTable) -> None:
    """Merge the listings' snapshots into the store, whenever they arrive; only months with a newer record are rewritten."""
    source = latest_source_rows(listings, keep_order=True).checkpoint()
    months = [r[0] for r in source.select(store_partition()).distinct().collect()]
    stored = store.read_parts(months)
    if stored is None:
        stored = store.read().limit(0)
    known = stored.select(*SNAPSHOT_KEY, F.struct(*INPUT_ORDER).alias("stored_place"), "before_files")
    both = source.join(known, list(SNAPSHOT_KEY), "left")
    newer = F.col("stored_place.source_file").isNull() | (F.struct(*INPUT_ORDER) > F.col("stored_place"))
    same = F.col("before_files.payload_hash") == F.col("payload_hash")
    payload = [F.when(same, F.col("before_files")[c]).otherwise(F.col(c)).alias(c) for c in PAYLOAD]
    publish_upsert(store, stored, both.where(newer).select(*SNAPSHOT_KEY, *payload, *INPUT_ORDER, "before_files").checkpoint())


def merge_late_files(records: DataFrame, store: VersionedTable, checkpoint: str) -> StreamingQuery:
    """Keep the store up to date from a stream of listing records whose files come in any order.

    A batch that is repeated after a stop changes nothing, since its records are no newer than those stored.
    """
    writer = records.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    return writer.foreachBatch(lambda batch, _: merge_in_order(batch, store)).start()
