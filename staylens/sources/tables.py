"""The tables a listings job works on, read from one folder of Parquet files.

    listing_exports  one row per CSV record of an export file, all text
    calendar_store   the dated availability snapshots kept by the merge
    export_lines     physical text lines of raw CSV export files
    export_files     the listing of the landing folders

Each is read with spark.read.parquet, so later filters and projections reach
the scan (PushedFilters, a pruned ReadSchema).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LISTINGS = "listing_exports"
SNAPSHOTS = "calendar_store"
EXPORT_LINES = "export_lines"
EXPORT_FILES = "export_files"

# Columns of a listing export record as the listings table stores them.
LISTING_COLUMNS = (
    "source_file", "record_no", "id", "listing_url", "name", "description", "host_id",
    "host_name", "host_url", "host_since", "host_is_superhost", "neighbourhood_cleansed",
    "latitude", "longitude", "property_type", "room_type", "accommodates", "price",
    "minimum_nights", "calendar_last_scraped", "has_availability", "instant_bookable",
    "number_of_reviews", "review_scores_rating", "last_review", "availability_30",
    "availability_60", "availability_90", "availability_365", "license",
)

# Input order of listing records: export file, then position in the file.
INPUT_ORDER = ("source_file", "record_no")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LISTINGS)


def snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SNAPSHOTS)


def export_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, EXPORT_LINES)


def export_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, EXPORT_FILES)
