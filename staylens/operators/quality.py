"""Typed views and data-quality checks over the raw listing records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.parsing import (
    AVAILABILITY_HORIZONS,
    INSTANT_BOOKABLE_TRUE,
    scrape_date,
    to_int,
    unavailability_rate,
)
from staylens.sources.tables import INPUT_ORDER, LISTING_COLUMNS

# Lower-cased spellings instant_bookable may take: the "yes" ones, then the "no" ones.
INSTANT_BOOKABLE_KNOWN = (*INSTANT_BOOKABLE_TRUE, "f", "false", "0", "no", "n")

_INTEGER_FIELDS = (
    "number_of_reviews",
    *[f"availability_{n}" for n in AVAILABILITY_HORIZONS],
    "accommodates",
    "minimum_nights",
)
_FLAG_FIELDS = ("host_is_superhost", "has_availability")


def listing_typed_view(listings: DataFrame) -> DataFrame:
    """Listing records with parsed dates, month, counts and rates; bad text is null."""
    avail = {n: to_int(f"availability_{n}") for n in AVAILABILITY_HORIZONS}
    date = scrape_date("calendar_last_scraped")
    return listings.select(
        "source_file",
        "record_no",
        "id",
        date.alias("scrape_date"),
        F.trunc(date, "month").alias("mois"),
        to_int("number_of_reviews").alias("number_of_reviews"),
        *[avail[n].alias(f"availability_{n}") for n in AVAILABILITY_HORIZONS],
        *[unavailability_rate(avail[n], n).alias(f"unavailability_rate_{n}_pct") for n in AVAILABILITY_HORIZONS],
    )


def latest_listing_snapshot(listings: DataFrame) -> DataFrame:
    """Per non-null id, the record with the latest valid scrape date.

    Undated records rank below dated ones and ties go to the record later in
    input order. One grouped max over (has date, date, position, row), so a
    listing exported many times is reduced before the shuffle.
    """
    cols = listings.columns
    date = scrape_date("calendar_last_scraped")
    key = F.struct(
        date.isNotNull().alias("_dated"),
        date.alias("_date"),
        *[F.col(c).alias(f"_{c}") for c in INPUT_ORDER],
        F.struct(*cols).alias("_row"),
    )
    return (
        listings.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.max(key).alias("_best"))
        .select(*[F.col(f"_best._row.{c}").alias(c) for c in cols])
    )


def listing_validation_report(listings: DataFrame) -> DataFrame:
    """Per column (except source_file, record_no): null values and values failing its rule.

    All counters come from one aggregation over the listings; the one-row
    result is then unpivoted to one row per column.
    """
    columns = [c for c in listings.columns if c not in INPUT_ORDER]

    def invalid(c: str):
        v = F.col(c)
        if c in _INTEGER_FIELDS:
            return v.isNotNull() & to_int(v).isNull()
        if c == "calendar_last_scraped":
            return v.isNotNull() & scrape_date(v).isNull()
        if c in _FLAG_FIELDS:
            return v.isNotNull() & ~v.isin("t", "f")
        if c == "instant_bookable":
            return v.isNotNull() & ~F.lower(v).isin(*INSTANT_BOOKABLE_KNOWN)
        return F.lit(False)

    counters = []
    for i, c in enumerate(columns):
        counters.append(F.count_if(F.col(c).isNull()).alias(f"n{i}"))
        counters.append(F.count_if(invalid(c)).alias(f"i{i}"))
    wide = listings.agg(*counters)
    entries = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_count"),
                     F.col(f"i{i}").alias("invalid_count"))
            for i, c in enumerate(columns)
        ]
    )
    return wide.select(F.inline(entries))


# Reasons for setting a record aside, in the order the rules are checked.
REASONS = ("missing_id", "missing_date", "bad_date", "bad_availability", "bad_reviews")


def quarantine_reason() -> F.Column:
    """The first rule a listing record fails, or null when it passes them all."""
    bad_availability = F.lit(False)
    for n in AVAILABILITY_HORIZONS:
        c = F.col(f"availability_{n}")
        bad_availability = bad_availability | (c.isNotNull() & to_int(c).isNull())
    reviews = F.col("number_of_reviews")
    return (
        F.when(F.col("id").isNull(), F.lit("missing_id"))
        .when(F.col("calendar_last_scraped").isNull(), F.lit("missing_date"))
        .when(scrape_date("calendar_last_scraped").isNull(), F.lit("bad_date"))
        .when(bad_availability, F.lit("bad_availability"))
        .when(reviews.isNotNull() & to_int(reviews).isNull(), F.lit("bad_reviews"))
    )


def split_quarantine(listings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(quarantined, clean): records failing a rule, with the reason, and the rest unchanged."""
    tagged = listings.withColumn("reason", quarantine_reason())
    quarantined = tagged.where(F.col("reason").isNotNull()).select(*INPUT_ORDER, "id", "reason")
    clean = tagged.where(F.col("reason").isNull()).drop("reason")
    return quarantined, clean


def listing_quarantine(listings: DataFrame) -> DataFrame:
    return split_quarantine(listings)[0]


def duplicate_listing_records(listings: DataFrame) -> DataFrame:
    """Records delivered more than once, with their number of copies.

    Copies share (source_file, record_no); a 64-bit hash of every column is
    grouped on as well, so two different rows that happen to share a
    position are never merged, while the shuffle carries only the key, the
    hash and a count instead of whole rows.
    """
    # A hash skips nulls, so where they are is hashed too.
    row_hash = F.xxhash64(*[x for c in listings.columns for x in (F.col(c), F.col(c).isNull())])
    return (
        listings.groupBy(*INPUT_ORDER, row_hash.alias("_h"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(*INPUT_ORDER, "occurrences")
    )


def listing_id_repeats(listings: DataFrame) -> DataFrame:
    """(source_file, id) pairs where the id sits in more than one record of the file."""
    return (
        listings.where(F.col("id").isNotNull())
        .groupBy("source_file", "id")
        .agg(F.count_distinct("record_no").alias("records"))
        .where(F.col("records") > 1)
    )


def _sql_int(col: str) -> str:
    return f"(CASE WHEN regexp_full_match({col}, '[+-]?[0-9]+') THEN TRY_CAST({col} AS BIGINT) END)"


def _sql_date(col: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
        f"THEN try_strptime({col}, '%Y-%m-%d')::DATE END)"
    )


LISTING_TYPED_VIEW_SQL = (
    f"SELECT source_file, record_no, id, {_sql_date('calendar_last_scraped')} AS scrape_date, "
    f"date_trunc('month', {_sql_date('calendar_last_scraped')})::DATE AS mois, "
    f"{_sql_int('number_of_reviews')} AS number_of_reviews, "
    + ", ".join(f"{_sql_int(f'availability_{n}')} AS availability_{n}" for n in AVAILABILITY_HORIZONS)
    + ", "
    + ", ".join(
        f"round_even(({n} - {_sql_int(f'availability_{n}')}) * 100.0 / {n}, 2) AS unavailability_rate_{n}_pct"
        for n in AVAILABILITY_HORIZONS
    )
    + " FROM listing_exports"
)

LATEST_LISTING_SNAPSHOT_SQL = f"""
SELECT * EXCLUDE (_d) FROM (
  SELECT *, {_sql_date('calendar_last_scraped')} AS _d FROM listing_exports WHERE id IS NOT NULL
) QUALIFY row_number() OVER (PARTITION BY id ORDER BY _d DESC NULLS LAST,
                                           source_file DESC, record_no DESC) = 1
"""

_BAD_AVAILABILITY_SQL = " OR ".join(
    f"(availability_{n} IS NOT NULL AND {_sql_int(f'availability_{n}')} IS NULL)" for n in AVAILABILITY_HORIZONS
)

LISTING_QUARANTINE_SQL = f"""
SELECT source_file, record_no, id, reason FROM (
  SELECT *, CASE
    WHEN id IS NULL THEN 'missing_id'
    WHEN calendar_last_scraped IS NULL THEN 'missing_date'
    WHEN {_sql_date('calendar_last_scraped')} IS NULL THEN 'bad_date'
    WHEN {_BAD_AVAILABILITY_SQL} THEN 'bad_availability'
    WHEN number_of_reviews IS NOT NULL AND {_sql_int('number_of_reviews')} IS NULL THEN 'bad_reviews'
  END AS reason FROM listing_exports
) WHERE reason IS NOT NULL
"""

DUPLICATE_LISTING_RECORDS_SQL = f"""
SELECT source_file, record_no, count(*)::BIGINT AS occurrences
FROM listing_exports GROUP BY {", ".join(LISTING_COLUMNS)} HAVING count(*) > 1
"""

LISTING_ID_REPEATS_SQL = """
SELECT source_file, id, count(DISTINCT record_no)::BIGINT AS records
FROM listing_exports WHERE id IS NOT NULL GROUP BY source_file, id
HAVING count(DISTINCT record_no) > 1
"""


def _validation_sql() -> str:
    parts = []
    for c in LISTING_COLUMNS:
        if c in INPUT_ORDER:
            continue
        if c in _INTEGER_FIELDS:
            rule = f"{c} IS NOT NULL AND {_sql_int(c)} IS NULL"
        elif c == "calendar_last_scraped":
            rule = f"{c} IS NOT NULL AND {_sql_date(c)} IS NULL"
        elif c in _FLAG_FIELDS:
            rule = f"{c} IS NOT NULL AND {c} NOT IN ('t', 'f')"
        elif c == "instant_bookable":
            known = ", ".join(f"'{v}'" for v in INSTANT_BOOKABLE_KNOWN)
            rule = f"{c} IS NOT NULL AND lower({c}) NOT IN ({known})"
        else:
            rule = "false"
        parts.append(
            f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS null_count, "
            f"count(*) FILTER (WHERE {rule})::BIGINT AS invalid_count FROM listing_exports"
        )
    return "\nUNION ALL\n".join(parts)


LISTING_VALIDATION_REPORT_SQL = _validation_sql()
