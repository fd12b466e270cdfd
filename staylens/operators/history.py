"""Listings followed from export to export.

An export is all files of one date. Exports follow each other by date, and a
listing's state in one is its record latest in input order. Every report here reduces
the records to one narrow row for each listing and export, so that a listing's
exports fit easily into one window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.parsing import export_date, neighbourhood
from staylens.sources.tables import INPUT_ORDER

HISTORY_FIELDS = ("host_id", "host_is_superhost", "neighbourhood_cleansed", "property_type", "room_type")
FILLED_FIELDS = ("host_id", "neighbourhood_cleansed", "property_type", "room_type")


def exports(listings: DataFrame) -> DataFrame:
    """(export, number, is_last): the dates of all exports, numbered from 1. One small row for each."""
    dates = listings.select(export_date().alias("export")).distinct().where("export is not null")
    every = Window.orderBy("export")
    return dates.select("export", F.row_number().over(every).alias("number"), F.lead("export").over(every).isNull().alias("is_last"))


def listing_states(listings: DataFrame, fields: tuple) -> DataFrame:
    """(id, export, fields): each listing's latest record in each export that holds it."""
    dated = listings.select("id", export_date().alias("export"), *INPUT_ORDER, *fields).where("id is not null and export is not null")
    latest = dated.groupBy("id", "export").agg(F.max(F.struct(*INPUT_ORDER, *fields)).alias("r"))
    return latest.select("id", "export", *[f"r.{f}" for f in fields])


def listing_history(listings: DataFrame) -> DataFrame:
    """The periods in which a listing was in every export with the same HISTORY_FIELDS.

    Columns: id, valid_from and last_seen (the period's first and last export), exports (how many), is_current (it
    reaches the newest export) and the fields.
    """
    states = listing_states(listings, HISTORY_FIELDS).join(exports(listings), "export")
    own = Window.partitionBy("id").orderBy("number")
    values = F.struct(*HISTORY_FIELDS)
    goes_on = (F.lag("number").over(own) == F.col("number") - 1) & values.eqNullSafe(F.lag(values).over(own))
    periods = states.withColumn("starts", F.when(goes_on, 0).otherwise(1)).withColumn("period", F.sum("starts").over(own))
    found = periods.groupBy("id", "period", *HISTORY_FIELDS).agg(
        F.min("export").alias("valid_from"), F.max("export").alias("last_seen"), F.count("*").alias("exports"), F.max("is_last").alias("is_current")
    )
    return found.select("id", "valid_from", "last_seen", "exports", "is_current", *HISTORY_FIELDS)


def neighbourhood_listing_turnover(listings: DataFrame) -> DataFrame:
    """Per export and neighbourhood: listings present, new ones, those back after a break, and those gone since the last export.

    A listing that is gone counts for the neighbourhood that it had before.
    """
    dates = exports(listings).checkpoint()
    states = listing_states(listings, ("neighbourhood_cleansed",)).join(dates, "export")
    own = Window.partitionBy("id").orderBy("number")
    states = states.select("number", "is_last", neighbourhood().alias("quartier"), F.lag("number").over(own).alias("before"), F.lead("number").over(own).alias("after"))
    at = F.col("number")
    event = lambda number, **counts: F.struct(number.alias("number"), *[F.coalesce(n.cast("int"), F.lit(0)).alias(c) for c, n in counts.items()])
    present = event(at, annonces_actives=F.lit(1), nouvelles=F.col("before").isNull(), revenues=F.col("before") < at - 1, disparues=F.lit(0))
    gone = event(at + 1, annonces_actives=F.lit(0), nouvelles=F.lit(0), revenues=F.lit(0), disparues=F.lit(1))
    leaves = ~F.col("is_last") & (F.col("after").isNull() | (F.col("after") > at + 1))
    events = states.select("quartier", F.inline(F.when(leaves, F.array(present, gone)).otherwise(F.array(present))))
    counts = ("annonces_actives", "nouvelles", "revenues", "disparues")
    summed = events.groupBy("number", "quartier").agg(*[F.sum(c).alias(c) for c in counts]).join(dates, "number")
    return summed.select(F.col("export").alias("date_export"), "quartier", *counts).orderBy("date_export", "quartier")


def listing_gap_fill(listings: DataFrame) -> DataFrame:
    """The listings with missing FILLED_FIELDS taken from the listing's nearest earlier record that has them, or else a later one.

    Adds filled_fields, the names of those filled. Only the narrow columns are sorted; the filled
    values then join the few records that lack one.
    """
    narrow = listings.where("id is not null").select("id", *INPUT_ORDER, *FILLED_FIELDS).distinct()
    own = Window.partitionBy("id").orderBy(*INPUT_ORDER)
    before, after = own.rowsBetween(Window.unboundedPreceding, -1), own.rowsBetween(1, Window.unboundedFollowing)
    found = {f: F.when(F.col(f).isNull(), F.coalesce(F.last(f, True).over(before), F.first(f, True).over(after))) for f in FILLED_FIELDS}
    fills = narrow.select("id", *INPUT_ORDER, *[c.alias(f"_{f}") for f, c in found.items()])
    fills = fills.where(F.coalesce(*[f"_{f}" for f in FILLED_FIELDS]).isNotNull())
    both = listings.join(fills, ["id", *INPUT_ORDER], "left")
    names = F.array_compact(F.array(*[F.when(F.col(f"_{f}").isNotNull(), F.lit(f)) for f in FILLED_FIELDS]))
    return both.select(*[F.coalesce(c, f"_{c}").alias(c) if c in FILLED_FIELDS else F.col(c) for c in listings.columns], names.alias("filled_fields"))


def filled_values(filled: DataFrame) -> DataFrame:
    """(field, values): how many values listing_gap_fill filled in each field, zeros included."""
    counts = [F.struct(F.lit(f).alias("field"), F.count_if(F.array_contains("filled_fields", f)).alias("values")) for f in FILLED_FIELDS]
    return filled.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))
