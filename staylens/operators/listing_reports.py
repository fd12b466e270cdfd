"""The listing reports: counts, flags, top reviews and host concentration.

Every function takes the listings DataFrame (one row per CSV record, all
fields text, repeated rows included) and returns a small result DataFrame.
Input order, where a report needs one, is (source_file, record_no).

Each report that has a fixed answer carries the same question written as
DuckDB SQL over a view named listing_exports (the *_SQL constants); the test
suite runs both and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.parsing import INSTANT_BOOKABLE_TRUE, neighbourhood, percent, to_int32
from staylens.operators.positions import attach_row_ids
from staylens.sources.tables import INPUT_ORDER

AVAILABLE_LABEL = "Logements avec dispo"


def _input_order() -> list:
    return [F.col(c).asc() for c in INPUT_ORDER]


def with_host(listings: DataFrame) -> DataFrame:
    """Listings that have a host: host_id present and not empty (exact text)."""
    return listings.where(F.col("host_id").isNotNull() & (F.col("host_id") != ""))


# --- first record and counts ---------------------------------------------------------


def first_listing(listings: DataFrame) -> DataFrame:
    """The first record in input order, every column unchanged; no row when empty."""
    return listings.orderBy(*_input_order()).limit(1)


def listing_count(listings: DataFrame) -> DataFrame:
    """One row: count = number of listing records (0 when empty)."""
    return listings.agg(F.count(F.lit(1)).alias("count"))


LISTING_COUNT_SQL = "SELECT count(*)::BIGINT AS count FROM listing_exports"


def available_listings(listings: DataFrame) -> DataFrame:
    """Listings whose has_availability is exactly 't'; no row when there are none."""
    return (
        listings.where(F.col("has_availability") == "t")
        .agg(F.count(F.lit(1)).alias("count"))
        .where(F.col("count") > 0)
        .select(F.lit(AVAILABLE_LABEL).alias("label"), "count")
    )


AVAILABLE_LISTINGS_SQL = f"""
SELECT '{AVAILABLE_LABEL}' AS label, count(*)::BIGINT AS count
FROM listing_exports WHERE has_availability = 't'
HAVING count(*) > 0
"""


def listings_by_property_type(listings: DataFrame) -> DataFrame:
    """Listings per exact property_type text, null a group of its own; largest first."""
    return (
        listings.groupBy("property_type")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), F.asc_nulls_first("property_type"))
    )


LISTINGS_BY_PROPERTY_TYPE_SQL = """
SELECT property_type, count(*)::BIGINT AS count
FROM listing_exports GROUP BY property_type
ORDER BY count DESC, property_type ASC NULLS FIRST
"""


# --- reviews ---------------------------------------------------------------------------


def review_count_or_zero(listings: DataFrame) -> DataFrame:
    """Adds number_of_reviews_int: the review count as a 32-bit int, 0 when unreadable."""
    return listings.withColumn(
        "number_of_reviews_int", F.coalesce(to_int32("number_of_reviews"), F.lit(0))
    )


def top_reviewed_listings(listings: DataFrame, k: int = 5) -> DataFrame:
    """The k listings with the most reviews; ties go to the earlier record.

    The top k are picked by one bounded sort (TakeOrderedAndProject) and
    kept as a k-row local relation; their input positions come from per-file
    and per-block counts plus the few blocks that hold them.
    """
    rank_order = [F.desc("number_of_reviews_int"), *_input_order()]
    top = (
        review_count_or_zero(listings)
        .select(*INPUT_ORDER, "id", "name", "listing_url", "number_of_reviews", "number_of_reviews_int")
        .orderBy(*rank_order)
        .limit(k)
    )
    return (
        attach_row_ids(top, listings, rank_order, max_rows=k)
        .select("_row_id", "id", "name", "listing_url", "number_of_reviews", "number_of_reviews_int")
        .orderBy(F.desc("number_of_reviews_int"), "_row_id")
    )


def _sql_int32(col: str) -> str:
    return (
        f"coalesce(CASE WHEN regexp_full_match({col}, '[+-]?[0-9]+') "
        f"THEN TRY_CAST({col} AS INTEGER) END, 0)"
    )


TOP_REVIEWED_LISTINGS_SQL = f"""
WITH numbered AS (
  SELECT *, row_number() OVER (ORDER BY source_file, record_no)::BIGINT AS _row_id
  FROM listing_exports
)
SELECT _row_id, id, name, listing_url, number_of_reviews,
       {_sql_int32('number_of_reviews')} AS number_of_reviews_int
FROM numbered
ORDER BY number_of_reviews_int DESC, _row_id
LIMIT 5
"""


# --- hosts -----------------------------------------------------------------------------


def distinct_hosts(listings: DataFrame) -> DataFrame:
    """One row: total_hotes = exact number of distinct non-empty host_id texts."""
    return with_host(listings).agg(F.count_distinct("host_id").alias("total_hotes"))


DISTINCT_HOSTS_SQL = """
SELECT count(DISTINCT host_id)::BIGINT AS total_hotes
FROM listing_exports WHERE host_id IS NOT NULL AND host_id <> ''
"""


def instant_bookable_share(listings: DataFrame) -> DataFrame:
    """Count and share of listings whose lower-cased instant_bookable means yes."""
    bookable = F.lower(F.col("instant_bookable")).isin(*INSTANT_BOOKABLE_TRUE)
    return (
        listings.agg(
            F.count(F.lit(1)).alias("total_annonces"),
            F.count_if(bookable).alias("instant_bookable_annonces"),
        )
        .where(F.col("total_annonces") > 0)
        .withColumn(
            "pourcentage_instant_bookable",
            percent("instant_bookable_annonces", "total_annonces"),
        )
    )


INSTANT_BOOKABLE_SHARE_SQL = """
SELECT count(*)::BIGINT AS total_annonces,
       count(*) FILTER (WHERE lower(instant_bookable) IN ('t','true','1','yes','y'))::BIGINT
         AS instant_bookable_annonces,
       round_even(100.0 * count(*) FILTER (WHERE lower(instant_bookable) IN ('t','true','1','yes','y'))
                  / count(*), 2) AS pourcentage_instant_bookable
FROM listing_exports
HAVING count(*) > 0
"""


def host_listing_counts(listings: DataFrame) -> DataFrame:
    """Per host: host_id, first-seen host_name and host_url, annonces_dans_collection.

    The first-seen values come from the host's earliest record in input order.
    Both numbers are one grouped aggregation, so partial aggregation on each
    partition absorbs hosts that own a large share of the listings.
    """
    first = F.min(F.struct(*INPUT_ORDER, "host_name", "host_url")).alias("_first")
    return (
        with_host(listings)
        .groupBy("host_id")
        .agg(F.count(F.lit(1)).alias("annonces_dans_collection"), first)
        .select(
            "host_id",
            F.col("_first.host_name").alias("host_name"),
            F.col("_first.host_url").alias("host_url"),
            "annonces_dans_collection",
        )
    )


def host_listing_count_report(listings: DataFrame) -> DataFrame:
    """host_listing_counts without the URL, largest hosts first."""
    return (
        host_listing_counts(listings)
        .select("host_id", "host_name", "annonces_dans_collection")
        .orderBy(F.desc("annonces_dans_collection"), "host_id")
    )


_HOST_FIRST_SQL = """
WITH hosted AS (
  SELECT * FROM listing_exports WHERE host_id IS NOT NULL AND host_id <> ''
), ranked AS (
  SELECT host_id, host_name, host_url,
         count(*) OVER (PARTITION BY host_id) AS n,
         row_number() OVER (PARTITION BY host_id ORDER BY source_file, record_no) AS rn
  FROM hosted
)
"""

HOST_LISTING_COUNTS_SQL = _HOST_FIRST_SQL + """
SELECT host_id, host_name, n::BIGINT AS annonces_dans_collection
FROM ranked WHERE rn = 1
ORDER BY annonces_dans_collection DESC, host_id
"""


def large_hosts(listings: DataFrame, threshold: int = 100) -> DataFrame:
    """Hosts with strictly more than `threshold` listings, largest first."""
    return (
        host_listing_counts(listings)
        .where(F.col("annonces_dans_collection") > threshold)
        .orderBy(F.desc("annonces_dans_collection"), "host_id")
    )


LARGE_HOSTS_SQL = _HOST_FIRST_SQL + """
SELECT host_id, host_name, host_url, n::BIGINT AS annonces_dans_collection
FROM ranked WHERE rn = 1 AND n > 100
ORDER BY annonces_dans_collection DESC, host_id
"""


def large_host_share(listings: DataFrame, threshold: int = 100) -> DataFrame:
    """Number and share of hosts with more than `threshold` listings; no row without hosts.

    Only counts per host are needed, so this stays a hash aggregation and does
    not compute the first-seen names.
    """
    per_host = with_host(listings).groupBy("host_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_host.agg(
            F.count(F.lit(1)).alias("total_hotes"),
            F.count_if(F.col("n") > threshold).alias("hotes_plus_100"),
        )
        .where(F.col("total_hotes") > 0)
        .withColumn("pourcentage_hotes_plus_100", percent("hotes_plus_100", "total_hotes"))
    )


LARGE_HOST_SHARE_SQL = """
WITH per_host AS (
  SELECT host_id, count(*) AS n FROM listing_exports
  WHERE host_id IS NOT NULL AND host_id <> '' GROUP BY host_id
)
SELECT count(*)::BIGINT AS total_hotes,
       count(*) FILTER (WHERE n > 100)::BIGINT AS hotes_plus_100,
       round_even(100.0 * count(*) FILTER (WHERE n > 100) / count(*), 2) AS pourcentage_hotes_plus_100
FROM per_host HAVING count(*) > 0
"""


def host_facets(listings: DataFrame, threshold: int = 100) -> tuple[DataFrame, DataFrame]:
    """(large_hosts, large_host_share) from one host aggregate, computed once.

    When both results are wanted, the per-host aggregate (one row per host)
    is persisted so the listings are scanned and shuffled once; the share is
    then a small aggregation over that aggregate.
    """
    per_host = host_listing_counts(listings).persist()
    large = per_host.where(F.col("annonces_dans_collection") > threshold).orderBy(
        F.desc("annonces_dans_collection"), "host_id"
    )
    share = (
        per_host.agg(
            F.count(F.lit(1)).alias("total_hotes"),
            F.count_if(F.col("annonces_dans_collection") > threshold).alias("hotes_plus_100"),
        )
        .where(F.col("total_hotes") > 0)
        .withColumn("pourcentage_hotes_plus_100", percent("hotes_plus_100", "total_hotes"))
    )
    return large, share


def host_portfolio_by_neighbourhood(listings: DataFrame, threshold: int = 100) -> DataFrame:
    """Where the large hosts' listings sit: per host above `threshold` and neighbourhood.

    Columns: host_id, quartier, nombre_logements (the host's listings there),
    annonces_hote (all the host's listings) and pourcentage_portefeuille (the
    neighbourhood's share of the host's listings). The per-host total is a
    window over at most one row per neighbourhood of each host.
    """
    per = (
        with_host(listings)
        .groupBy("host_id", neighbourhood().alias("quartier"))
        .agg(F.count(F.lit(1)).alias("nombre_logements"))
    )
    total = F.sum("nombre_logements").over(Window.partitionBy("host_id"))
    return (
        per.withColumn("annonces_hote", total.cast("long"))
        .where(F.col("annonces_hote") > threshold)
        .withColumn("pourcentage_portefeuille", percent("nombre_logements", "annonces_hote"))
        .orderBy(F.desc("annonces_hote"), "host_id", F.desc("nombre_logements"), "quartier")
    )


HOST_PORTFOLIO_BY_NEIGHBOURHOOD_SQL = """
WITH per AS (
  SELECT host_id, coalesce(neighbourhood_cleansed, 'inconnu') AS quartier, count(*) AS n
  FROM listing_exports WHERE host_id IS NOT NULL AND host_id <> '' GROUP BY 1, 2
), totals AS (
  SELECT *, sum(n) OVER (PARTITION BY host_id) AS t FROM per
)
SELECT host_id, quartier, n::BIGINT AS nombre_logements, t::BIGINT AS annonces_hote,
       round_even(100.0 * n / t, 2) AS pourcentage_portefeuille
FROM totals WHERE t > 100
ORDER BY annonces_hote DESC, host_id, nombre_logements DESC, quartier
"""


def superhost_count(listings: DataFrame) -> DataFrame:
    """Distinct hosts with a listing flagged exactly 't'; no row when there are none."""
    return (
        with_host(listings)
        .where(F.col("host_is_superhost") == "t")
        .agg(F.count_distinct("host_id").alias("nb_hotes_superhost"))
        .where(F.col("nb_hotes_superhost") > 0)
    )


SUPERHOST_COUNT_SQL = """
SELECT count(DISTINCT host_id)::BIGINT AS nb_hotes_superhost
FROM listing_exports
WHERE host_id IS NOT NULL AND host_id <> '' AND host_is_superhost = 't'
HAVING count(DISTINCT host_id) > 0
"""


def superhost_share(listings: DataFrame) -> DataFrame:
    """Superhosts (any listing flagged exactly 't') as a share of all hosts."""
    per_host = (
        with_host(listings)
        .groupBy("host_id")
        .agg(F.max(F.when(F.col("host_is_superhost") == "t", 1).otherwise(0)).alias("is_super"))
    )
    return (
        per_host.agg(
            F.count(F.lit(1)).alias("total_hotes"),
            F.sum("is_super").cast("long").alias("hotes_superhost"),
        )
        .where(F.col("total_hotes") > 0)
        .withColumn("pourcentage_superhost", percent("hotes_superhost", "total_hotes"))
    )


SUPERHOST_SHARE_SQL = """
WITH per_host AS (
  SELECT host_id, max(CASE WHEN host_is_superhost = 't' THEN 1 ELSE 0 END) AS is_super
  FROM listing_exports WHERE host_id IS NOT NULL AND host_id <> '' GROUP BY host_id
)
SELECT count(*)::BIGINT AS total_hotes, sum(is_super)::BIGINT AS hotes_superhost,
       round_even(100.0 * sum(is_super) / count(*), 2) AS pourcentage_superhost
FROM per_host HAVING count(*) > 0
"""


def superhost_flag_conflicts(listings: DataFrame) -> DataFrame:
    """Hosts whose listings say both 't' and 'f' for the superhost flag."""
    flag = F.col("host_is_superhost")
    return (
        with_host(listings)
        .groupBy("host_id")
        .agg(
            F.count_if(flag == "t").alias("nb_t"),
            F.count_if(flag == "f").alias("nb_f"),
            F.count(F.lit(1)).alias("_n"),
        )
        .where((F.col("nb_t") > 0) & (F.col("nb_f") > 0))
        .select("host_id", "nb_t", "nb_f", (F.col("_n") - F.col("nb_t") - F.col("nb_f")).alias("nb_autre"))
        .orderBy("host_id")
    )


SUPERHOST_FLAG_CONFLICTS_SQL = """
SELECT host_id,
       count(*) FILTER (WHERE host_is_superhost = 't')::BIGINT AS nb_t,
       count(*) FILTER (WHERE host_is_superhost = 'f')::BIGINT AS nb_f,
       count(*) FILTER (WHERE host_is_superhost IS NULL
                        OR host_is_superhost NOT IN ('t', 'f'))::BIGINT AS nb_autre
FROM listing_exports WHERE host_id IS NOT NULL AND host_id <> ''
GROUP BY host_id
HAVING count(*) FILTER (WHERE host_is_superhost = 't') > 0
   AND count(*) FILTER (WHERE host_is_superhost = 'f') > 0
ORDER BY host_id
"""

FIRST_LISTING_SQL = """
SELECT * FROM listing_exports ORDER BY source_file, record_no LIMIT 1
"""
