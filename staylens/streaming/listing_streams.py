"""Structured Streaming versions of the load, the snapshot upsert and three reports.

All streams read files as they land in a folder (Spark's file source), so
each file is processed exactly once and a restarted query resumes from its
checkpoint. Results are written through VersionedTable from foreachBatch.
What was processed is known by its files or rows, not by batch numbers, which
start again with every new checkpoint: a batch replayed after a stop changes
nothing, and a second stream into the same table adds what is new.

Queries run with trigger(availableNow=True) by default: they process every
file present, in modification-time order, and stop. The same plans run
continuously with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staylens.functions.parsing import AVAILABILITY_HORIZONS, hundredths, mean_of_hundredths, neighbourhood, percent, scrape_month
from staylens.operators.market_reports import rate_columns
from staylens.operators.positions import record_positions
from staylens.plans.loads import LOADED_COLUMNS
from staylens.plans.refresh import merge_into_store
from staylens.sources.csv_records import parse_records
from staylens.sources.landing import numbered_lines, text_lines
from staylens.sources.store import VersionedTable
from staylens.sources.tables import INPUT_ORDER

# Rows of one micro-batch stay below this, so version * BATCH_SPAN + position is unique.
BATCH_SPAN = 1 << 32


def _start(df: DataFrame, handler, checkpoint: str, available_now: bool, trigger_seconds: int) -> StreamingQuery:
    writer = df.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handler)
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start()


# --- raw CSV files into the listings table ----------------------------------------------------


def export_file_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Lines of the CSV files landing directly in `folder`, oldest file first; a batch holds whole files."""
    reader = spark.readStream.option("pathGlobFilter", "*.csv").option("maxFilesPerTrigger", files_per_batch)
    return text_lines(reader, folder)


def load_export_stream(
    spark: SparkSession,
    folder: str,
    table: VersionedTable,
    checkpoint: str,
    files_per_batch: int = 1,
    available_now: bool = True,
    trigger_seconds: int = 60,
) -> StreamingQuery:
    """Append the records of every CSV file landing in `folder` to `table`.

    Each micro-batch parses its files exactly as the batch load does and
    appends them; _row_id is unique and follows record_no within a file. Files
    whose records the table holds already are skipped.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        versions = table.log()
        lines = numbered_lines(batch)
        if versions:
            loaded = table.read().select(F.col("source_file").alias("path")).distinct()
            lines = lines.join(loaded, "path", "left_anti")
        parsed = parse_records(lines).withColumnRenamed("path", "source_file").checkpoint()
        if versions and parsed.isEmpty():
            return
        offset = (versions[-1]["version"] if versions else 0) * BATCH_SPAN
        positions = record_positions(parsed).select(
            "source_file", "record_no", (F.col("first_row_id") + F.lit(offset)).alias("_row_id")
        )
        rows = parsed.join(positions, ["source_file", "record_no"]).select(*LOADED_COLUMNS)
        table.append(rows)

    return _start(export_file_stream(spark, folder, files_per_batch), handle, checkpoint, available_now, trigger_seconds)


# --- listing records into the snapshot store ------------------------------------------------------


def listing_record_stream(spark: SparkSession, source: str, schema, glob: str | None = None,
                          files_per_batch: int | None = None) -> DataFrame:
    """Listing records from the Parquet files landing in `source`."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _rows_token(batch: DataFrame) -> str:
    """Names a batch by its rows: their number and the sum of their hashes, in any order."""
    total = F.sum(F.xxhash64(*batch.columns).cast("decimal(20,0)"))
    n, hashes = batch.agg(F.count(F.lit(1)), total).first()
    return f"rows:{n}:{hashes}"


def upsert_snapshot_stream(
    records: DataFrame,
    store: VersionedTable,
    counters: VersionedTable,
    checkpoint: str,
    available_now: bool = True,
    trigger_seconds: int = 60,
) -> StreamingQuery:
    """Keep `store` up to date from a stream of listing records.

    Each micro-batch is one merge_into_store: its latest row per key is
    compared with the committed store months it touches and upserted there.
    The batch's counters are committed first, then the store version, both
    under a token made from the batch's rows: a batch replayed after a stop
    finds its tokens and applies nothing twice.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        token = _rows_token(batch)
        if token in store.committed_tokens():
            return
        merge_into_store(
            batch,
            store,
            token=token,
            before_publish=lambda stats: counters.append(
                stats.withColumn("batch_id", F.lit(batch_id).cast("long")), token=token
            ),
        )

    return _start(records, handle, checkpoint, available_now, trigger_seconds)


# --- reports maintained while records stream in ---------------------------------------------------


def _publish_complete(table: VersionedTable, finish):
    def handle(batch: DataFrame, batch_id: int) -> None:
        table.replace(finish(batch))

    return handle


def unavailability_by_room_type_stream(
    records: DataFrame, table: VersionedTable, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Running sums per (month, room type); each batch publishes the rounded report.

    The state keeps exact integer sums of hundredths and counts, so late rows
    for an old month update that month whenever they arrive and the final
    report equals the batch one.
    """
    rated = records.select(
        scrape_month("calendar_last_scraped").alias("mois_scraping"), "room_type", *rate_columns()
    )
    sums = []
    for n in AVAILABILITY_HORIZONS:
        h = hundredths(f"unavailability_rate_{n}_pct")
        sums += [F.sum(h).alias(f"s{n}"), F.count(h).alias(f"c{n}")]
    running = rated.groupBy("mois_scraping", "room_type").agg(F.count(F.lit(1)).alias("nombre_annonces"), *sums)

    def finish(batch: DataFrame) -> DataFrame:
        return batch.select(
            "mois_scraping",
            "room_type",
            "nombre_annonces",
            *[
                mean_of_hundredths(F.col(f"s{n}"), F.col(f"c{n}")).alias(
                    f"taux_moyen_indisponibilite_{n}_pct"
                )
                for n in AVAILABILITY_HORIZONS
            ],
        )

    writer = running.writeStream.outputMode("complete")
    return _start_writer(writer, _publish_complete(table, finish), checkpoint, available_now)


def neighbourhood_share_stream(
    records: DataFrame, table: VersionedTable, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Running counts per neighbourhood; each batch publishes counts and shares of the total."""
    running = records.groupBy(neighbourhood().alias("quartier")).agg(F.count(F.lit(1)).alias("nombre_logements"))

    writer = running.writeStream.outputMode("complete")
    return _start_writer(writer, _publish_complete(table, _share), checkpoint, available_now)


def _share(counts: DataFrame) -> DataFrame:
    # One row per neighbourhood: the grand total is a window over that small table.
    total = F.sum("nombre_logements").over(Window.partitionBy())
    return counts.withColumn("pourcentage_logements", percent(F.col("nombre_logements"), total))


def large_hosts_stream(
    records: DataFrame, table: VersionedTable, checkpoint: str, threshold: int = 100, available_now: bool = True
) -> StreamingQuery:
    """Running listing count and first record per host; each batch publishes the large hosts.

    The first record is the minimum of (source_file, record_no, name, url),
    which is order-independent, so it is right however the files are batched.
    """
    hosted = records.where(F.col("host_id").isNotNull() & (F.col("host_id") != ""))
    running = (
        hosted.groupBy("host_id")
        .agg(
            F.count(F.lit(1)).alias("annonces_dans_collection"),
            F.min(F.struct(*INPUT_ORDER, "host_name", "host_url")).alias("_first"),
        )
        .where(F.col("annonces_dans_collection") > threshold)
    )

    def finish(batch: DataFrame) -> DataFrame:
        return batch.select(
            "host_id",
            F.col("_first.host_name").alias("host_name"),
            F.col("_first.host_url").alias("host_url"),
            "annonces_dans_collection",
        )

    writer = running.writeStream.outputMode("complete")
    return _start_writer(writer, _publish_complete(table, finish), checkpoint, available_now)


def _start_writer(writer, handler, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint).foreachBatch(handler)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="60 seconds")
    return writer.start()
