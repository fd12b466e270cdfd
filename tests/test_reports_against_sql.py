"""Every report with a fixed answer against the same question written in DuckDB SQL.

Runs on sf0.01 and on the odd tables (nulls, repeated rows and keys).
"""

from __future__ import annotations

import pytest
from staylens.operators import market_reports as mr
from staylens.sources import  tables
from tests.conftest import data_dir, duck, normalise


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("threshold", [0, 1, 3])
def test_host_concentration_with_low_thresholds(spark, folder, threshold):
    """Low thresholds make many hosts large, so the large-host path is exercised."""
    tables_dir = data_dir(folder)
    listings = tables.listings(spark, tables_dir)
    got = normalise(mr.neighbourhood_month_host_concentration(listings, threshold).collect())
    sql = mr.neighbourhood_month_host_concentration_sql(threshold)
    expected = normalise(duck(tables_dir).sql(sql).fetchall())
    assert got == expected
    assert any(r[3] > 0 for r in got)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_host_concentration_trend_with_low_threshold(spark, folder):
    """With a low threshold the shares move between months, so changes are non-zero."""
    tables_dir = data_dir(folder)
    listings = tables.listings(spark, tables_dir)
    got = normalise(mr.host_concentration_trend(listings, 1).collect())
    expected = normalise(duck(tables_dir).sql(mr.host_concentration_trend_sql(1)).fetchall())
    assert got == expected
    assert any(r[5] not in (None, 0.0) for r in got)
