"""Reports that follow listings, prices and the store's past, against plain Python over the odd tables."""

from __future__ import annotations

import re
from collections import defaultdict
from datetime import date
from decimal import Decimal
from statistics import median

import pytest
from pyspark.sql import functions as F

from staylens.functions.parsing import price
from staylens.operators import history, prices, snapshots
from staylens.operators.running import exact_medians
from staylens.sources import tables


@pytest.fixture(scope="module")
def listings(spark, odd):
    rows = tables.listings(spark, odd)
    return rows, sorted(map(lambda r: r.asDict(), rows.collect()), key=lambda r: (r["source_file"], r["record_no"]))


def states(rows):
    """{id: {number of the export: latest record}} and the dates of the exports."""
    day = lambda r: (m := re.search(r"listings_(\d{4}-\d\d-\d\d)_", r["source_file"])) and date.fromisoformat(m[1])
    dates = sorted({day(r) for r in rows} - {None})
    found = defaultdict(dict)
    for r in rows:
        if r["id"] is not None and day(r):
            found[r["id"]][dates.index(day(r))] = r
    return found, dates


def test_history(listings):
    rows, plain = listings
    found, dates = states(plain)
    expected = []
    for i, exports in found.items():
        runs = []
        for n in sorted(exports):
            values = tuple(exports[n][f] for f in history.HISTORY_FIELDS)
            if runs and runs[-1][1] == n - 1 and runs[-1][2] == values:
                runs[-1][1] = n
            else:
                runs.append([n, n, values])
        expected += [(i, dates[a], dates[b], b - a + 1, b == len(dates) - 1, *values) for a, b, values in runs]
    got = list(map(tuple, history.listing_history(rows).collect()))
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert sum(r[3] for r in got) == sum(map(len, found.values()))


def test_turnover(listings):
    rows, plain = listings
    found, dates = states(plain)
    counts = defaultdict(lambda: [0, 0, 0, 0])
    for exports in found.values():
        where = {n: r["neighbourhood_cleansed"] if r["neighbourhood_cleansed"] is not None else "inconnu" for n, r in exports.items()}
        for n in exports:
            here = counts[dates[n], where[n]]
            here[0] += 1
            here[1] += n == min(exports)
            here[2] += n > min(exports) and n - 1 not in exports
            if n + 1 < len(dates) and n + 1 not in exports:
                counts[dates[n + 1], where[n]][3] += 1
    got = list(map(tuple, history.neighbourhood_listing_turnover(rows).collect()))
    assert got == [(*k, *v) for k, v in sorted(counts.items())]
    by_date = {d: [sum(r[i] for r in got if r[0] == d) for i in range(2, 6)] for d in dates}
    for a, b in zip(dates, dates[1:]):
        assert by_date[b][0] == by_date[a][0] + by_date[b][1] + by_date[b][2] - by_date[b][3]


def test_gap_fill(listings):
    rows, plain = listings
    own = defaultdict(list)
    for r in plain:
        own[r["id"]].append(r)
    expected = []
    for i, records in own.items():
        for k, r in enumerate(records):
            new = dict(r)
            for f in history.FILLED_FIELDS:
                others = [x[f] for x in records[k::-1] + records[k:] if x[f] is not None]
                if r[f] is None and i is not None and others:
                    new[f] = others[0]
            expected.append((*new.values(), [f for f in history.FILLED_FIELDS if new[f] != r[f]]))
    filled = history.listing_gap_fill(rows)
    got = filled.collect()
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
    counts = {f: sum(f in r[-1] for r in expected) for f in history.FILLED_FIELDS}
    assert dict(map(tuple, history.filled_values(filled).collect())) == counts and sum(counts.values()) > 0


def plain_price(text):
    text = text or ""
    return Decimal(text.replace("$", "").replace(",", "")) if re.fullmatch(r"\$?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]{1,2})?", text) else None


def plain_month(text):
    m = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", text or "")
    try:
        return date(*map(int, m.groups())).replace(day=1) if m else None
    except ValueError:
        return None


def test_price_texts(spark):
    texts = ["$1,234.00", "12", "$7.5", "1,23", "1234,567", "$", " $5", "5.", ".5", "$1,000,000.25", "5€", "-3", "", None, "12.345", "٣", "5\n"]
    got = spark.createDataFrame([(t,) for t in texts], "price string").select(price()).collect()
    assert [r[0] for r in got] == [plain_price(t) for t in texts]


def test_price_summary(listings):
    rows, plain = listings
    groups = defaultdict(list)
    for r in plain:
        quarter = r["neighbourhood_cleansed"] if r["neighbourhood_cleansed"] is not None else "inconnu"
        groups[plain_month(r["calendar_last_scraped"]), quarter].append(plain_price(r["price"]))
    expected = []
    for key, found in sorted(groups.items(), key=lambda g: (g[0][0] is not None, g[0])):
        known = [p for p in found if p is not None]
        expected.append((*key, len(found), len(known), float(median(known)) if known else None))
    assert list(map(tuple, prices.neighbourhood_month_price_summary(rows).collect())) == expected


def test_medians_of_many_values(spark):
    """A million different values in one group, beside a small one without a name."""
    many = spark.range(1_000_000).select(F.lit("a").alias("k"), (F.col("id") * 3).alias("v"), F.lit(1).alias("n"))
    few = spark.createDataFrame([(None, 5, 2), (None, 9, 1), (None, 1, 1)], "k string, v long, n int")
    got = exact_medians(many.union(few), ["k"], "v", "n").collect()
    assert sorted(map(tuple, got), key=str) == [("a", 1499997, 1500000), (None, 5, 5)]


def test_host_income(listings):
    rows, plain = listings
    latest = {(m, r["id"]): r for r in plain if (m := plain_month(r["calendar_last_scraped"])) and r["id"] is not None}
    hosts = defaultdict(lambda: [0, Decimal(0)])
    for (month, _), r in latest.items():
        amount, free = plain_price(r["price"]), re.fullmatch("[+-]?[0-9]+", r["availability_30"] or "")
        if r["host_id"] and amount is not None and free and 0 <= int(free[0]) <= 30:
            host = hosts[month, r["host_id"]]
            host[0] += 1
            host[1] += amount * (30 - int(free[0]))
    expected = []
    for (month, host), (n, income) in hosts.items():
        own = [v for (m, _), (_, v) in hosts.items() if m == month]
        share = float(sum(v for v in own if v >= income)) * 100 / float(sum(own)) if sum(own) else None
        expected.append((month, host, n, float(income), 1 + sum(v > income for v in own), share))
    expected.sort(key=lambda r: (r[0], r[4], r[1]))
    got = list(map(tuple, prices.host_income_ranking(rows).collect()))
    assert [r[:5] for r in got] == [r[:5] for r in expected]
    assert [r[5] for r in got] == pytest.approx([r[5] for r in expected])


def test_repair(spark, odd, listings):
    rows, store = listings[0], tables.snapshots(spark, odd)
    # Damage made up for the test: rows that the listings still know, with another room type.
    known = snapshots.calendar_payload_hash(rows).select("listing_id", "calendar_last_scraped", "payload_hash").distinct()
    spoilt = store.join(known.withColumn("known", F.lit(True)), ["listing_id", "calendar_last_scraped", "payload_hash"], "left")
    hit = F.col("known") & (F.crc32("listing_id") % 5 == 0)
    damaged = spoilt.withColumn("room_type", F.when(hit, "spoilt").otherwise(F.col("room_type"))).select(store.columns).checkpoint()
    repaired = snapshots.repaired_store(rows, damaged).checkpoint()
    assert repaired.where("room_type = 'spoilt'").isEmpty() and repaired.count() == store.count()
    states = dict(map(tuple, repaired.groupBy("etat").count().collect()))
    bad = snapshots.calendar_hash_audit(repaired).count()
    assert states["restored"] > 0 and states.get("unrecoverable", 0) == bad
    before = {r[:2]: r for r in map(tuple, damaged.select(*snapshots.STORE_COLUMNS).collect())}
    assert all(before[tuple(r)[:2]] == tuple(r)[:-1] for r in repaired.collect() if r["etat"] != "restored")
    again = snapshots.repaired_store(rows, repaired.drop("etat"))
    assert again.where("etat = 'restored'").isEmpty()
