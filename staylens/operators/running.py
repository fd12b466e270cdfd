"""Running totals over sorted values, for groups of any size.

A window ordered over a group puts the group into one task. Here the rows of all
groups are sorted by ranges. Each range adds up its own part of a group, and only the
totals of the ranges follow each other in a window. So medians and ranks stay
exact when a group has more distinct values than a task could hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_running_totals(rows: DataFrame, keys: list[str], order: str, weights: list[str], descending: bool = False) -> DataFrame:
    """Adds upto_W, the sum of W up to the row, and all_W, that of its group, for each of the weights W.

    rows: one for each group (columns `keys`, which may be null) and value of `order`.
    """
    sort = F.desc(order) if descending else F.asc(order)
    ranged = rows.withColumn("_group", F.struct(*keys)).repartitionByRange("_group", sort)
    ranged = ranged.withColumn("_range", F.spark_partition_id()).checkpoint()
    sums = ranged.groupBy("_group", "_range").agg(*[F.sum(w).alias(w) for w in weights])
    group = Window.partitionBy("_group")
    before = [(F.sum(w).over(group.orderBy("_range")) - F.col(w)).alias(f"_before_{w}") for w in weights]
    sums = sums.select("_group", "_range", *before, *[F.sum(w).over(group).alias(f"all_{w}") for w in weights])
    part = Window.partitionBy("_group", "_range").orderBy(sort)
    own = ranged.withColumns({f"upto_{w}": F.sum(w).over(part) for w in weights})
    both = own.join(sums, ["_group", "_range"]).withColumns({f"upto_{w}": F.col(f"upto_{w}") + F.col(f"_before_{w}") for w in weights})
    return both.drop("_group", "_range", *[f"_before_{w}" for w in weights])


def exact_medians(counts: DataFrame, keys: list[str], value: str, n: str) -> DataFrame:
    """(keys, low, high): the two middle values of each group, equal if it has an odd number of them.

    counts: how often (n) each value occurs in a group.
    """
    running = with_running_totals(counts, keys, value, [n])
    upto, total = F.col(f"upto_{n}"), F.col(f"all_{n}")
    middle = lambda place: F.min(F.when(upto >= place, F.col(value)))
    return running.groupBy(*keys).agg(middle(F.ceil(total / 2)).alias("low"), middle(F.floor(total / 2) + 1).alias("high"))


def mean_of_two(low: str, high: str) -> Column:
    return ((F.col(low) + F.col(high)) / 2).cast("double")
