"""Values at the edges: very large counts, nulls in copies, escapes in digests, tables in part files."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from staylens.functions.digest import json_text
from staylens.functions.parsing import mean_hundredths, unavailability_rate
from staylens.operators import quality
from staylens.plans import jobs
from staylens.sources import tables


def test_means_count_very_large_rates(spark):
    days = spark.createDataFrame([(0,), (900_000_000_000_000_000,), (None,)], "a long")
    got = days.select(unavailability_rate("a", 30).alias("r")).agg(mean_hundredths("r")).first()[0]
    assert got == pytest.approx((100 + (30 - 9e17) / 30 * 100) / 2)


@pytest.mark.parametrize("rates,mean", [([0.01, 0.02], 0.02), ([0.02, 0.03], 0.02), ([-0.01, -0.02], -0.02), ([-0.02, -0.03], -0.02), ([100.0, 0.0, 0.0], 33.33), ([], None)])
def test_means_round_half_to_even(spark, rates, mean):
    assert spark.createDataFrame([(r,) for r in rates], "r double").agg(mean_hundredths("r")).first()[0] == mean


def test_text_is_escaped_as_in_json(spark):
    texts = ["plain", 'a"b', "back\\slash \\u000B", *(f"x{chr(i)}y" for i in range(32)), "\x7f é 😀"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select("t", json_text(F.col("t"))).collect()
    assert [r[1] for r in got] == [json.dumps(r[0], ensure_ascii=False) for r in got]


def test_nulls_tell_records_apart(spark):
    rows = [("f", 1, "x", None), ("f", 1, None, "x"), ("f", 2, "x", None), ("f", 2, "x", None)]
    found = quality.duplicate_listing_records(spark.createDataFrame(rows, "source_file string, record_no long, a string, b string"))
    assert [tuple(r) for r in found.collect()] == [("f", 2, 2)]


def test_streams_read_a_table_of_part_files(spark, sf001, tmp_path):
    tables.listings(spark, sf001).repartition(3).write.parquet(f"{tmp_path}/listing_exports.parquet")
    got = jobs.streaming_neighbourhood_share(spark, str(tmp_path)).collect()
    assert got == jobs.streaming_neighbourhood_share(spark, sf001).collect() == jobs.neighbourhood_share(spark, sf001).collect()
