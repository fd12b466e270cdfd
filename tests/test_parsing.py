"""Lenient parsing, exact rounding and the payload digest, on made-up values."""

from __future__ import annotations

import hashlib
import json
from decimal import ROUND_HALF_EVEN, Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from staylens.functions.digest import SNAPSHOT_PAYLOAD_COLUMNS, json_double, payload_hash, payload_text
from staylens.functions.parsing import (
    half_even_div,
    mean_hundredths,
    percent,
    scrape_date,
    scrape_month,
    to_int,
    to_int32,
    unavailability_rate,
)


def test_to_int_accepts_only_sign_and_digits(spark):
    texts = ["12", "+7", "-1", "007", " 12", "12 ", "12.7", "", "x", "3000000000", "99999999999999999999", None, "1\n"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", to_int("t").alias("i64"), to_int32("t").alias("i32")
    ).collect()
    got = {r["t"]: (r["i64"], r["i32"]) for r in rows}
    assert got["12"] == (12, 12)
    assert got["+7"] == (7, 7)
    assert got["-1"] == (-1, -1)
    assert got["007"] == (7, 7)
    for bad in (" 12", "12 ", "12.7", "", "x", None, "1\n"):
        assert got[bad] == (None, None), bad
    assert got["3000000000"] == (3000000000, None)
    assert got["99999999999999999999"] == (None, None)


def test_scrape_date_rules(spark):
    cases = {
        "2024-06-10": "2024-06-10",
        "2024-6-5": "2024-06-05",
        "2024-02-29": "2024-02-29",
        "2023-02-29": None,
        "2024-13-01": None,
        "2024-06-10 04:12:55": None,
        "n/a": None,
        " 2024-06-10": None,
        "02024-01-01": None,
    }
    rows = spark.createDataFrame([(k,) for k in cases], "t string").select(
        "t", scrape_date("t").cast("string").alias("d"), scrape_month("t").cast("string").alias("m")
    ).collect()
    for r in rows:
        assert r["d"] == cases[r["t"]], r["t"]
        assert r["m"] == (cases[r["t"]][:8] + "01" if cases[r["t"]] else None)


def test_half_even_division_matches_exact_rounding(spark):
    pairs = [(n, d) for n in range(-25, 26) for d in (1, 2, 3, 4, 6, 8, 10)] + [(5, 2), (7, 2), (-5, 2), (1, 8)]
    rows = spark.createDataFrame(pairs, "n long, d long").select(
        "n", "d", half_even_div(F.col("n"), F.col("d")).alias("q")
    ).collect()
    for r in rows:
        assert r["q"] == round(Fraction(r["n"], r["d"])), (r["n"], r["d"])


def test_percent_and_rates_round_half_even(spark):
    df = spark.createDataFrame([(1, 8), (1, 3), (2, 3), (5, 9), (0, 7)], "p long, t long")
    got = [r[0] for r in df.select(percent("p", "t")).collect()]
    exact = [
        float((Fraction(100 * p, t) * 100).__round__() / 100) for p, t in [(1, 8), (1, 3), (2, 3), (5, 9), (0, 7)]
    ]
    assert got == exact
    assert got[0] == 12.5 and got[1] == 33.33

    avail = spark.createDataFrame([(a,) for a in [0, 10, 30, 41, 365, 3000000000, None]], "a long")
    for n in (30, 60, 90, 365):
        rates = [r[0] for r in avail.select(unavailability_rate("a", n)).collect()]
        for a, rate in zip([0, 10, 30, 41, 365, 3000000000, None], rates):
            if a is None:
                assert rate is None
            else:
                exact = Fraction((n - a) * 100, n)
                expect = Decimal(exact.numerator) / Decimal(exact.denominator)
                assert rate == float(expect.quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN))


def test_mean_hundredths_is_exact(spark):
    # 83.33 and 83.34 average to 83.335, a tie that goes to the even 83.34.
    df = spark.createDataFrame([("a", 83.33), ("a", 83.34), ("b", 0.01), ("b", 0.02), ("c", None)], "k string, r double")
    got = {r["k"]: r["m"] for r in df.groupBy("k").agg(mean_hundredths("r").alias("m")).collect()}
    assert got == {"a": 83.34, "b": 0.02, "c": None}


def test_json_double_matches_python(spark):
    values = [66.67, 100.0, -40.0, 0.0, 0.5, 12.3, 10000000000.0, -123456789.01, 1e-2, 99.99, None,
              1e15, 1000000000000103.4, -1234567890123456.2, 1234567890123456.0, -9999999999999998.0, 1e16, 1e17, -3.0744573456182584e18, 2.5e20]
    rows = spark.createDataFrame([(v,) for v in values], "x double").select("x", json_double(F.col("x")).alias("j")).collect()
    for r in rows:
        assert r["j"] == json.dumps(r["x"]), r["x"]


def test_payload_hash_vector(spark):
    # A made-up snapshot row with an accent, quotes and nulls.
    row = {
        "availability_30": 10, "availability_365": None, "availability_60": 0, "availability_90": 90,
        "calendar_last_scraped": "2024-06-15", "listing_id": "1", "property_type": 'Château "x"',
        "room_type": "Entire home/apt", "unavailability_rate_30_pct": 66.67, "unavailability_rate_365_pct": None,
        "unavailability_rate_60_pct": 100.0, "unavailability_rate_90_pct": 0.0,
    }
    schema = (
        "listing_id string, calendar_last_scraped string, room_type string, property_type string, "
        "availability_30 bigint, availability_60 bigint, availability_90 bigint, availability_365 bigint, "
        "unavailability_rate_30_pct double, unavailability_rate_60_pct double, "
        "unavailability_rate_90_pct double, unavailability_rate_365_pct double"
    )
    names = [f.split()[0] for f in schema.split(", ")]
    df = spark.createDataFrame([tuple(row[n] for n in names)], schema)
    text, digest = df.select(payload_text(), payload_hash()).first()
    expected_text = json.dumps(row, sort_keys=True, ensure_ascii=False)
    assert text == expected_text
    assert digest == hashlib.sha256(expected_text.encode("utf-8")).hexdigest()
    assert digest == "ffc815738da92ea45612502cf71d54964d10617517739a0ca64b52770e34bfda"
    assert list(SNAPSHOT_PAYLOAD_COLUMNS) == sorted(row)


def test_payload_text_escapes_like_python(spark):
    # Made-up text values with control characters, backslashes and emoji.
    texts = ['a\nb\tc', 'back\\slash', 'quote"d', '\x01ctl', 'ünïcødé ✨', '']
    df = spark.createDataFrame([(t,) for t in texts], "room_type string")
    for name in SNAPSHOT_PAYLOAD_COLUMNS:
        if name != "room_type":
            df = df.withColumn(name, F.lit(None))
    got = [r[0] for r in df.select(payload_text()).collect()]
    for t, text in zip(texts, got):
        expect = {n: None for n in SNAPSHOT_PAYLOAD_COLUMNS}
        expect["room_type"] = t
        assert text == json.dumps(expect, sort_keys=True, ensure_ascii=False)
