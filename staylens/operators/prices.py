"""Reports on nightly prices and what hosts may earn."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.parsing import neighbourhood, price, scrape_month, to_int
from staylens.operators.running import exact_medians, mean_of_two, with_running_totals
from staylens.sources.tables import INPUT_ORDER


def neighbourhood_month_price_summary(listings: DataFrame) -> DataFrame:
    """Per scrape month and neighbourhood: listings, those with a price, and the exact median price."""
    keys = ["mois", "quartier"]
    priced = listings.select(scrape_month("calendar_last_scraped").alias("mois"), neighbourhood().alias("quartier"), price().alias("prix"))
    counts = priced.groupBy(*keys, "prix").agg(F.count("*").alias("n")).checkpoint()
    has_price = F.col("prix").isNotNull()
    groups = counts.groupBy(*keys).agg(F.sum("n").alias("nombre_annonces"), F.sum(F.when(has_price, F.col("n")).otherwise(0)).alias("annonces_avec_prix"))
    medians = exact_medians(counts.where(has_price), keys, "prix", "n").withColumnsRenamed({"mois": "_mois", "quartier": "_quartier"})
    both = groups.join(medians, F.col("mois").eqNullSafe(F.col("_mois")) & (F.col("quartier") == F.col("_quartier")), "left")
    report = both.select(*keys, "nombre_annonces", "annonces_avec_prix", mean_of_two("low", "high").alias("prix_median"))
    return report.orderBy(F.asc_nulls_first("mois"), "quartier")


def host_income_ranking(listings: DataFrame) -> DataFrame:
    """Per scrape month, hosts by estimated income, with the share of the market that they and all larger ones take.

    A listing earns its price for each of 30 days on which it isn't available. Its latest record of
    a month counts, unless that lacks a host, a price or a number of days from 0 to 30.
    """
    columns = ["host_id", price().alias("price"), to_int("availability_30").alias("free")]
    rows = listings.select(scrape_month("calendar_last_scraped").alias("mois"), "id", *INPUT_ORDER, *columns)
    rows = rows.where(F.col("mois").isNotNull() & F.col("id").isNotNull())
    latest = rows.groupBy("mois", "id").agg(F.max(F.struct(*INPUT_ORDER, "host_id", "price", "free")).alias("r")).select("mois", "r.*")
    earning = latest.where("host_id != '' and price is not null and free between 0 and 30")
    income = (F.col("price") * (30 - F.col("free")).cast("decimal(2,0)")).cast("decimal(28,2)")
    hosts = earning.groupBy("mois", "host_id").agg(F.count("*").alias("nombre_annonces"), F.sum(income).alias("revenu")).checkpoint()
    # Hosts with the same income share a rank, so ranks are found once for each amount.
    amounts = hosts.groupBy("mois", "revenu").agg(F.count("*").alias("hosts"), F.sum("revenu").cast("decimal(38,2)").alias("sum"))
    placed = with_running_totals(amounts, ["mois"], "revenu", ["hosts", "sum"], descending=True)
    share = F.col("upto_sum").cast("double") * 100 / F.nullif(F.col("all_sum").cast("double"), F.lit(0.0))
    placed = placed.select("mois", "revenu", (F.col("upto_hosts") - F.col("hosts") + 1).alias("rang"), share.alias("part_cumulee_pct"))
    ranked = hosts.join(placed, ["mois", "revenu"])
    return ranked.select("mois", "host_id", "nombre_annonces", F.col("revenu").cast("double").alias("revenu_estime"), "rang", "part_cumulee_pct").orderBy("mois", "rang", "host_id")
