"""Keeping the tables up to date as new drops of export files land.

Four tables follow each other: the listings, the snapshot store, the sums behind the
monthly unavailability report, and the list of files taken in. A drop changes them one
after the other, and each change is committed under the drop's name. After a stop at
any point the next run goes on with the first change that is missing, so nothing is
loaded twice. Only the records of new files are read: the report is kept as sums and
counts, to which those of the new records are added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.parsing import export_date
from staylens.operators.market_reports import merged_sums, unavailability_of_sums, unavailability_sums
from staylens.operators.snapshots import SNAPSHOT_KEY, latest_source_rows
from staylens.plans.refresh import merge_into_store, publish_upsert
from staylens.sources.csv_records import parse_records
from staylens.sources.store import VersionedTable
from staylens.sources.tables import LISTING_COLUMNS


class MarketTables:
    """The tables of a market under one root folder.

    listings, store (the snapshots), sums (of the unavailability report), files (path, drop),
    records (those of each drop), counters (of each merge into the store) and
    withdrawals (what went with an export).
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        for name in ("listings", "store", "sums", "files", "records", "counters", "withdrawals"):
            setattr(self, name, VersionedTable(spark, f"{root.rstrip('/')}/{name}"))

    def start(self, listings_path: str, store_path: str) -> None:
        """Take over existing Parquet tables, which are read once for the report and the list of files.

        Running it again after a stop completes it.
        """
        for table, path in ((self.listings, listings_path), (self.store, store_path)):
            if not table.exists():
                table.adopt(path, self.spark.read.parquet(path).schema)
        if not self.sums.exists():
            self.sums.replace(unavailability_sums(self.listings.read()))
        if not self.files.exists():
            loaded = self.listings.read().select(F.col("source_file").alias("path"), F.lit(None).cast("string").alias("drop"))
            self.files.replace(loaded.distinct())

    def take_in(self, lines: DataFrame) -> None:
        """Load the CSV files among `lines` (path, line_no, line) that are not loaded yet.

        A drop that an earlier run left unfinished is finished first; its lines must still be there.
        """
        for entry in self.files.log():
            if entry["kind"] == "append" and entry["token"] not in self.sums.committed_tokens():
                self._finish(entry["token"], lines)
        landed = lines.select("path").where(F.col("path").endswith(".csv")).distinct()
        new = landed.join(self.files.read(), "path", "left_anti").checkpoint()
        if not new.isEmpty():
            drop = f"drop-{len(self.files.log())}"
            self.files.append(new.withColumn("drop", F.lit(drop)), token=drop)
            self._finish(drop, lines)

    def _finish(self, drop: str, lines: DataFrame) -> None:
        if drop not in self.records.committed_tokens():
            paths = self.files.read_token(drop).select("path")
            parsed = parse_records(lines.join(paths, "path", "left_semi"), fields=LISTING_COLUMNS[2:])
            self.records.append(parsed.withColumnRenamed("path", "source_file").select(*LISTING_COLUMNS), token=drop)
        self.listings.share(self.records, drop)
        records = self.records.read_token(drop)
        if drop not in self.store.committed_tokens():
            merge_into_store(records, self.store, token=drop, before_publish=lambda stats: self.counters.append(stats, token=drop))
        if drop not in self.sums.committed_tokens():
            self.sums.replace(merged_sums(self.sums.read(), unavailability_sums(records)), token=drop)

    def withdraw(self, export: str) -> None:
        """Take the export of a date (YYYY-MM-DD) out of all tables again.

        Its stored snapshots go back to the latest ones of the other exports, or go if there are none. Its files may be
        taken in anew. The listings change last: until then a run after a stop still finds the export's records.
        """
        listings = self.listings.read()
        faulty = F.coalesce(export_date() == F.lit(export).cast("date"), F.lit(False))
        removed = listings.where(faulty)
        if removed.isEmpty():
            return
        token = f"without-{export}-{self.listings.log()[-1]['version']}"
        if token not in self.store.committed_tokens():
            snapshots = removed.select(F.col("id").alias("listing_id"), "calendar_last_scraped").distinct()
            stored = self.store.read()
            keys = stored.join(snapshots, list(SNAPSHOT_KEY), "left_semi").select(*SNAPSHOT_KEY).checkpoint()
            others = listings.where(~faulty).join(keys.withColumnRenamed("listing_id", "id"), ["id", "calendar_last_scraped"], "left_semi")
            restored = latest_source_rows(others).checkpoint()
            counts = removed.agg(F.lit(export).alias("export"), F.count("*").alias("records_removed"), F.lit(restored.count()).alias("keys_restored"))
            self.withdrawals.append(counts.withColumn("keys_deleted", F.lit(keys.count()) - F.col("keys_restored")), token=token)
            publish_upsert(self.store, stored, restored, token=token, removed=keys)
        if token not in self.sums.committed_tokens():
            self.sums.replace(merged_sums(self.sums.read(), unavailability_sums(removed), sign=-1), token=token)
        self.files.replace(self.files.read().where(F.coalesce(export_date("path") != F.lit(export).cast("date"), F.lit(True))), token=token)
        self.listings.replace(listings.where(~faulty), token=token)

    def report(self) -> DataFrame:
        """Per month and room type: listings and mean unavailability; equal to the report over the whole listings table."""
        return unavailability_of_sums(self.sums.read())

    def drops(self) -> DataFrame:
        """(drop, files, records) for each drop taken in."""
        rows = self.spark.createDataFrame([(e["token"], e["rows"]) for e in self.records.log()], "drop string, records long")
        return self.files.read().groupBy("drop").agg(F.count("*").alias("files")).join(rows, "drop")
