"""Market reports: unavailability by month, review medians, neighbourhood shares.

Rates are the estimated unavailability (N - free days) / N * 100 of each
listing record for N = 30, 60, 90 and 365, rounded half to even to 2 places;
group means average those rounded values exactly and round again (see
staylens.functions.parsing). Reports that need at least one listing raise
ValueError on an empty input, before any heavy work is planned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.parsing import (
    AVAILABILITY_HORIZONS,
    hundredths,
    mean_hundredths,
    mean_of_hundredths,
    neighbourhood,
    percent,
    scrape_month,
    to_int,
    unavailability_rate,
)
from staylens.operators.listing_reports import review_count_or_zero
from staylens.operators.positions import attach_row_ids
from staylens.sources.tables import INPUT_ORDER


def require_rows(df: DataFrame, what: str) -> None:
    """Raise ValueError when df has no row (a one-row probe, not a count)."""
    if df.isEmpty():
        raise ValueError(f"{what} is empty")


def rate_columns(prefix: str = "availability_") -> list:
    """unavailability_rate_N_pct of each horizon, from availability_N text."""
    return [
        unavailability_rate(to_int(f"{prefix}{n}"), n).alias(f"unavailability_rate_{n}_pct")
        for n in AVAILABILITY_HORIZONS
    ]


def _unavailability_by(listings: DataFrame, key: str) -> DataFrame:
    require_rows(listings, "listings")
    rated = listings.select(
        scrape_month("calendar_last_scraped").alias("mois_scraping"), key, *rate_columns()
    )
    return (
        rated.groupBy("mois_scraping", key)
        .agg(
            F.count(F.lit(1)).alias("nombre_annonces"),
            *[
                mean_hundredths(f"unavailability_rate_{n}_pct").alias(
                    f"taux_moyen_indisponibilite_{n}_pct"
                )
                for n in AVAILABILITY_HORIZONS
            ],
        )
        .orderBy(F.asc_nulls_first("mois_scraping"), F.asc_nulls_first(key))
    )


def unavailability_sums(listings: DataFrame, key: str = "room_type") -> DataFrame:
    """What the unavailability report is made of: per month and key, listings (n), and the sum and count of each rate.

    The sums of two sets of listings add up to those of both, see merged_sums.
    """
    rated = listings.select(scrape_month("calendar_last_scraped").alias("mois_scraping"), key, *rate_columns())
    sums = []
    for n in AVAILABILITY_HORIZONS:
        rate = hundredths(f"unavailability_rate_{n}_pct")
        sums += [F.sum(rate).alias(f"sum_{n}"), F.count(rate).alias(f"count_{n}")]
    return rated.groupBy("mois_scraping", key).agg(F.count(F.lit(1)).alias("n"), *sums)


def merged_sums(sums: DataFrame, more: DataFrame, sign: int = 1, key: str = "room_type") -> DataFrame:
    """The sums with those of more listings added, or taken away with sign = -1; groups without listings go."""
    numbers = [c for c in sums.columns if c not in ("mois_scraping", key)]
    signed = more.select("mois_scraping", key, *[(F.col(c) * sign).cast(more.schema[c].dataType).alias(c) for c in numbers])
    total = sums.unionByName(signed).groupBy("mois_scraping", key).agg(*[F.sum(c).cast(sums.schema[c].dataType).alias(c) for c in numbers])
    return total.where("n > 0")


def unavailability_of_sums(sums: DataFrame, key: str = "room_type") -> DataFrame:
    """The unavailability report from unavailability_sums."""
    means = [mean_of_hundredths(F.col(f"sum_{n}"), F.col(f"count_{n}")).alias(f"taux_moyen_indisponibilite_{n}_pct") for n in AVAILABILITY_HORIZONS]
    report = sums.select("mois_scraping", key, F.col("n").alias("nombre_annonces"), *means)
    return report.orderBy(F.asc_nulls_first("mois_scraping"), F.asc_nulls_first(key))


def unavailability_by_room_type(listings: DataFrame) -> DataFrame:
    """Per scrape month and room type: listings and mean unavailability per horizon."""
    return _unavailability_by(listings, "room_type")


def unavailability_by_property_type(listings: DataFrame) -> DataFrame:
    """Per scrape month and property type: listings and mean unavailability per horizon."""
    return _unavailability_by(listings, "property_type")


def _sql_int(col: str) -> str:
    return f"(CASE WHEN regexp_full_match({col}, '[+-]?[0-9]+') THEN TRY_CAST({col} AS BIGINT) END)"


def _sql_month(col: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
        f"THEN date_trunc('month', try_strptime({col}, '%Y-%m-%d'))::DATE END)"
    )


def _sql_rate(n: int) -> str:
    return f"round_even(({n} - {_sql_int(f'availability_{n}')}) * 100.0 / {n}, 2)"


def _sql_mean(expr: str) -> str:
    return f"round_even(sum(round(({expr}) * 100))::DOUBLE / count({expr}), 0) / 100"


def _unavailability_sql(key: str) -> str:
    rates = ",\n       ".join(
        f"{_sql_mean(f'r{n}')} AS taux_moyen_indisponibilite_{n}_pct" for n in AVAILABILITY_HORIZONS
    )
    rate_cols = ", ".join(f"{_sql_rate(n)} AS r{n}" for n in AVAILABILITY_HORIZONS)
    return f"""
WITH rated AS (
  SELECT {_sql_month('calendar_last_scraped')} AS mois_scraping, {key}, {rate_cols}
  FROM listing_exports
)
SELECT mois_scraping, {key}, count(*)::BIGINT AS nombre_annonces,
       {rates}
FROM rated GROUP BY mois_scraping, {key}
ORDER BY mois_scraping ASC NULLS FIRST, {key} ASC NULLS FIRST
"""


UNAVAILABILITY_BY_ROOM_TYPE_SQL = _unavailability_sql("room_type")
UNAVAILABILITY_BY_PROPERTY_TYPE_SQL = _unavailability_sql("property_type")


# --- review medians ----------------------------------------------------------------------


def host_category(flag: str = "host_is_superhost"):
    lowered = F.lower(F.col(flag))
    return (
        F.when(lowered == "t", F.lit("superhost"))
        .when(lowered == "f", F.lit("non_superhost"))
        .otherwise(F.lit("inconnu"))
    )


def _valid_reviews(listings: DataFrame, *keys) -> DataFrame:
    return listings.select(*keys, to_int("number_of_reviews").alias("n")).where(F.col("n").isNotNull())


def median_reviews(listings: DataFrame) -> DataFrame:
    """Exact median review count over records whose count parses.

    Spark's exact percentile keeps a value -> count map per group, so memory
    follows the number of distinct review counts, not the number of rows.
    """
    require_rows(listings, "listings")
    return _valid_reviews(listings).agg(
        F.count(F.lit(1)).alias("nombre_logements"),
        F.median("n").cast("double").alias("mediane_nombre_avis"),
    )


MEDIAN_REVIEWS_SQL = f"""
SELECT count(n)::BIGINT AS nombre_logements, median(n)::DOUBLE AS mediane_nombre_avis
FROM (SELECT {_sql_int('number_of_reviews')} AS n FROM listing_exports) WHERE n IS NOT NULL
"""


def _median_by(listings: DataFrame, key_col, key: str) -> DataFrame:
    require_rows(listings, "listings")
    return (
        _valid_reviews(listings, key_col.alias(key))
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("nombre_logements"),
            F.median("n").cast("double").alias("mediane_nombre_avis"),
        )
        .orderBy(F.desc("mediane_nombre_avis"), key)
    )


def median_reviews_by_host_category(listings: DataFrame) -> DataFrame:
    """Exact median review count per superhost / non_superhost / inconnu."""
    return _median_by(listings, host_category(), "categorie_hote")


def median_reviews_by_neighbourhood(listings: DataFrame) -> DataFrame:
    """Exact median review count per neighbourhood ('inconnu' for none)."""
    return _median_by(listings, neighbourhood(), "quartier")


_SQL_CATEGORY = (
    "CASE WHEN lower(host_is_superhost) = 't' THEN 'superhost' "
    "WHEN lower(host_is_superhost) = 'f' THEN 'non_superhost' ELSE 'inconnu' END"
)

MEDIAN_REVIEWS_BY_HOST_CATEGORY_SQL = f"""
SELECT categorie_hote, count(*)::BIGINT AS nombre_logements, median(n)::DOUBLE AS mediane_nombre_avis
FROM (SELECT {_SQL_CATEGORY} AS categorie_hote, {_sql_int('number_of_reviews')} AS n
      FROM listing_exports) WHERE n IS NOT NULL
GROUP BY categorie_hote ORDER BY mediane_nombre_avis DESC, categorie_hote
"""

MEDIAN_REVIEWS_BY_NEIGHBOURHOOD_SQL = f"""
SELECT quartier, count(*)::BIGINT AS nombre_logements, median(n)::DOUBLE AS mediane_nombre_avis
FROM (SELECT coalesce(neighbourhood_cleansed, 'inconnu') AS quartier,
             {_sql_int('number_of_reviews')} AS n FROM listing_exports) WHERE n IS NOT NULL
GROUP BY quartier ORDER BY mediane_nombre_avis DESC, quartier
"""


# --- neighbourhoods ------------------------------------------------------------------------


def neighbourhood_share(listings: DataFrame) -> DataFrame:
    """Listings and their share per neighbourhood, largest first.

    The grand total is summed over the aggregated rows (one per
    neighbourhood), never over the listings a second time.
    """
    require_rows(listings, "listings")
    counts = listings.groupBy(neighbourhood().alias("quartier")).agg(
        F.count(F.lit(1)).alias("nombre_logements")
    )
    total = F.sum("nombre_logements").over(Window.partitionBy())
    return counts.withColumn(
        "pourcentage_logements", percent(F.col("nombre_logements"), total)
    ).orderBy(F.desc("nombre_logements"), "quartier")


NEIGHBOURHOOD_SHARE_SQL = """
SELECT quartier, n::BIGINT AS nombre_logements,
       round_even(100.0 * n / sum(n) OVER (), 2) AS pourcentage_logements
FROM (SELECT coalesce(neighbourhood_cleansed, 'inconnu') AS quartier, count(*) AS n
      FROM listing_exports GROUP BY 1)
ORDER BY nombre_logements DESC, quartier
"""


def snapshot_neighbourhood_means(listings: DataFrame, store: DataFrame) -> DataFrame:
    """Per (month, neighbourhood): joined snapshot rows and their mean 30-day rate.

    Every stored snapshot joins every listing record with the same id, so a
    listing exported eight times counts its snapshots eight times. Instead of
    materialising those pairs, the listings side is first reduced to
    (id, neighbourhood, records) and the join carries the multiplicity as a
    weight: the counts and the exact mean come out the same, and the join
    input shrinks to one row per listing and neighbourhood.
    """
    require_rows(listings, "listings")
    require_rows(store, "snapshot store")
    weights = (
        listings.where(F.col("id").isNotNull())
        .groupBy(F.col("id").alias("listing_id"), neighbourhood().alias("quartier"))
        .agg(F.count(F.lit(1)).alias("w"))
    )
    rated = store.select(
        "listing_id",
        scrape_month("calendar_last_scraped").alias("mois"),
        hundredths("unavailability_rate_30_pct").alias("h"),
    ).where(F.col("mois").isNotNull() & F.col("h").isNotNull())
    return (
        rated.join(weights, "listing_id")
        .groupBy("mois", "quartier")
        .agg(
            F.sum("w").alias("nombre_logements"),
            F.sum(F.col("h") * F.col("w").cast("decimal(9,0)")).alias("_sum"),
        )
        .select(
            "mois",
            "quartier",
            "nombre_logements",
            mean_of_hundredths(F.col("_sum"), F.col("nombre_logements")).alias(
                "taux_moyen_reservation_estime_pct"
            ),
        )
    )


def _ranked_by_month(means: DataFrame) -> DataFrame:
    order = Window.partitionBy("mois").orderBy(F.desc("taux_moyen_reservation_estime_pct"), "quartier")
    return means.withColumn("rang_mois", F.row_number().over(order).cast("long"))


def top_neighbourhoods_by_month(listings: DataFrame, store: DataFrame, top_n: int = 10) -> DataFrame:
    """Per scrape month, the top_n neighbourhoods by mean 30-day unavailability."""
    ranked = _ranked_by_month(snapshot_neighbourhood_means(listings, store))
    return ranked.where(F.col("rang_mois") <= top_n).orderBy("mois", "rang_mois")


def neighbourhood_month_unavailability(listings: DataFrame, store: DataFrame) -> DataFrame:
    """Every (month, neighbourhood) with its mean 30-day unavailability and rank."""
    return _ranked_by_month(snapshot_neighbourhood_means(listings, store)).orderBy("mois", "rang_mois")


_NEIGHBOURHOOD_MONTH_SQL = f"""
WITH joined AS (
  SELECT {_sql_month('c.calendar_last_scraped')} AS mois,
         coalesce(l.neighbourhood_cleansed, 'inconnu') AS quartier,
         c.unavailability_rate_30_pct AS r
  FROM calendar_store c JOIN listing_exports l ON l.id = c.listing_id
), grouped AS (
  SELECT mois, quartier, count(*)::BIGINT AS nombre_logements,
         {_sql_mean('r')} AS taux_moyen_reservation_estime_pct
  FROM joined WHERE mois IS NOT NULL AND r IS NOT NULL GROUP BY mois, quartier
)
SELECT *, row_number() OVER (PARTITION BY mois
          ORDER BY taux_moyen_reservation_estime_pct DESC, quartier)::BIGINT AS rang_mois
FROM grouped
"""

NEIGHBOURHOOD_MONTH_UNAVAILABILITY_SQL = _NEIGHBOURHOOD_MONTH_SQL + "ORDER BY mois, rang_mois\n"

TOP_NEIGHBOURHOODS_BY_MONTH_SQL = (
    "SELECT * FROM (" + _NEIGHBOURHOOD_MONTH_SQL + ") WHERE rang_mois <= 10 ORDER BY mois, rang_mois\n"
)


def neighbourhood_month_host_concentration(listings: DataFrame, threshold: int = 100) -> DataFrame:
    """Per scrape month and neighbourhood, the share of listings held by large hosts.

    A host is large in a month when it has more than `threshold` listing
    records scraped that month, so concentration is followed over time with
    each host's size at that time. Columns: mois_scraping (null for records
    without a valid scrape date), quartier, nombre_annonces (all records,
    hostless ones included), nombre_grands_hotes, annonces_grands_hotes and
    pourcentage_grands_hotes.

    The records are first reduced to one row per (month, neighbourhood, host)
    with a partial aggregation before the shuffle, so a host holding a large
    part of all rows adds one row per neighbourhood, not its records. The
    host's monthly total is a window over those few rows per host and month.
    """
    host = F.when(F.col("host_id").isNotNull() & (F.col("host_id") != ""), F.col("host_id"))
    per = (
        listings.select(
            scrape_month("calendar_last_scraped").alias("mois_scraping"),
            neighbourhood().alias("quartier"),
            host.alias("hote"),
        )
        .groupBy("mois_scraping", "quartier", "hote")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    host_month = F.sum("n").over(Window.partitionBy("mois_scraping", "hote"))
    large = F.col("hote").isNotNull() & (host_month > threshold)
    flagged = per.withColumn("grand", large)
    return (
        flagged.groupBy("mois_scraping", "quartier")
        .agg(
            F.sum("n").cast("long").alias("nombre_annonces"),
            F.count_if("grand").alias("nombre_grands_hotes"),
            F.coalesce(F.sum(F.when(F.col("grand"), F.col("n"))), F.lit(0))
            .cast("long")
            .alias("annonces_grands_hotes"),
        )
        .withColumn("pourcentage_grands_hotes", percent("annonces_grands_hotes", "nombre_annonces"))
        .orderBy(F.asc_nulls_first("mois_scraping"), "quartier")
    )


def neighbourhood_month_host_concentration_sql(threshold: int = 100) -> str:
    """The large-host share per scrape month and neighbourhood, as DuckDB SQL."""
    return f"""
WITH per AS (
  SELECT {_sql_month('calendar_last_scraped')} AS mois_scraping,
         coalesce(neighbourhood_cleansed, 'inconnu') AS quartier,
         CASE WHEN host_id IS NOT NULL AND host_id <> '' THEN host_id END AS hote,
         count(*) AS n
  FROM listing_exports GROUP BY 1, 2, 3
), flagged AS (
  SELECT *, hote IS NOT NULL
            AND sum(n) OVER (PARTITION BY mois_scraping, hote) > {threshold} AS grand
  FROM per
)
SELECT mois_scraping, quartier, sum(n)::BIGINT AS nombre_annonces,
       count(*) FILTER (WHERE grand)::BIGINT AS nombre_grands_hotes,
       coalesce(sum(n) FILTER (WHERE grand), 0)::BIGINT AS annonces_grands_hotes,
       round_even(100.0 * coalesce(sum(n) FILTER (WHERE grand), 0) / sum(n), 2)
         AS pourcentage_grands_hotes
FROM flagged GROUP BY mois_scraping, quartier
ORDER BY mois_scraping ASC NULLS FIRST, quartier
"""


NEIGHBOURHOOD_MONTH_HOST_CONCENTRATION_SQL = neighbourhood_month_host_concentration_sql(100)


def _whole_hundredths(c: str):
    """A two-decimal percentage as a whole number of hundredths, for exact differences."""
    return F.round(F.col(c) * 100).cast("long")


def host_concentration_trend(listings: DataFrame, threshold: int = 100) -> DataFrame:
    """Per neighbourhood and scrape month, the change in the large-host share.

    Builds on neighbourhood_month_host_concentration: each dated row gets the
    neighbourhood's previous scrape month present in the data (mois_precedent),
    that month's share (pourcentage_precedent) and the change in percentage
    points (variation_points, exact to the hundredth; null for a
    neighbourhood's first month). Records without a valid scrape date are left
    out. The window runs over the aggregated rows, one per month of each
    neighbourhood.
    """
    shares = neighbourhood_month_host_concentration(listings, threshold).where(
        F.col("mois_scraping").isNotNull()
    )
    by_month = Window.partitionBy("quartier").orderBy("mois_scraping")
    return (
        shares.select(
            "quartier",
            "mois_scraping",
            "pourcentage_grands_hotes",
            F.lag("mois_scraping").over(by_month).alias("mois_precedent"),
            F.lag("pourcentage_grands_hotes").over(by_month).alias("pourcentage_precedent"),
        )
        .withColumn(
            "variation_points",
            (_whole_hundredths("pourcentage_grands_hotes") - _whole_hundredths("pourcentage_precedent"))
            / F.lit(100.0),
        )
        .orderBy("quartier", "mois_scraping")
    )


def host_concentration_trend_sql(threshold: int = 100) -> str:
    """The change in the large-host share between a neighbourhood's months, as DuckDB SQL."""
    return f"""
WITH shares AS ({neighbourhood_month_host_concentration_sql(threshold)}), dated AS (
  SELECT quartier, mois_scraping, pourcentage_grands_hotes,
         lag(mois_scraping) OVER w AS mois_precedent,
         lag(pourcentage_grands_hotes) OVER w AS pourcentage_precedent
  FROM shares WHERE mois_scraping IS NOT NULL
  WINDOW w AS (PARTITION BY quartier ORDER BY mois_scraping)
)
SELECT *, (round(pourcentage_grands_hotes * 100)::BIGINT
           - round(pourcentage_precedent * 100)::BIGINT) / 100.0 AS variation_points
FROM dated ORDER BY quartier, mois_scraping
"""


HOST_CONCENTRATION_TREND_SQL = host_concentration_trend_sql(100)


def delisted_listing_snapshots(listings: DataFrame, store: DataFrame) -> DataFrame:
    """Stored snapshots whose listing_id matches no listing record id.

    Each listing appears once per export, so the ids are de-duplicated first;
    the partial aggregation runs before the shuffle and shrinks it.
    """
    ids = listings.where(F.col("id").isNotNull()).select(F.col("id").alias("listing_id")).distinct()
    return store.join(ids, "listing_id", "left_anti")


DELISTED_LISTING_SNAPSHOTS_SQL = """
SELECT * FROM calendar_store c
WHERE NOT EXISTS (SELECT 1 FROM listing_exports l WHERE l.id = c.listing_id)
"""


def _rank_order() -> list:
    return [F.desc("number_of_reviews_int"), *[F.col(c).asc() for c in INPUT_ORDER]]


def most_reviewed_per_neighbourhood(listings: DataFrame, k: int = 3) -> DataFrame:
    """Per neighbourhood, the k most-reviewed records with their rank, ties to the earlier record.

    The rank filter right after row_number lets Spark cut each partition to
    its local top k per neighbourhood before the shuffle (WindowGroupLimit),
    so a neighbourhood holding most listings does not send them all to one
    task.
    """
    return (
        review_count_or_zero(listings)
        .select(*INPUT_ORDER, "id", "number_of_reviews_int", neighbourhood().alias("quartier"))
        .withColumn("rang", F.row_number().over(Window.partitionBy("quartier").orderBy(*_rank_order())))
        .where(F.col("rang") <= k)
    )


def top_reviewed_per_neighbourhood(listings: DataFrame, k: int = 3) -> DataFrame:
    """The k most-reviewed listings of each neighbourhood, with their input position."""
    ranked = most_reviewed_per_neighbourhood(listings, k)
    return (
        attach_row_ids(ranked, listings, ["rang"])
        .select("quartier", F.col("rang").cast("long").alias("rang"), "_row_id", "id", "number_of_reviews_int")
        .orderBy("quartier", "rang")
    )


TOP_REVIEWED_PER_NEIGHBOURHOOD_SQL = """
WITH numbered AS (
  SELECT *, row_number() OVER (ORDER BY source_file, record_no)::BIGINT AS _row_id,
         coalesce(neighbourhood_cleansed, 'inconnu') AS quartier,
         coalesce(CASE WHEN regexp_full_match(number_of_reviews, '[+-]?[0-9]+')
                       THEN TRY_CAST(number_of_reviews AS INTEGER) END, 0) AS number_of_reviews_int
  FROM listing_exports
), ranked AS (
  SELECT quartier, row_number() OVER (PARTITION BY quartier
                   ORDER BY number_of_reviews_int DESC, _row_id)::BIGINT AS rang,
         _row_id, id, number_of_reviews_int
  FROM numbered
)
SELECT * FROM ranked WHERE rang <= 3 ORDER BY quartier, rang
"""
