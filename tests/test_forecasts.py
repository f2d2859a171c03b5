"""Sales forecasts and demand ranges: errors on held-out periods, and small cases made up for the test."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from comparisons import data_root
from ledgerlake.plans import  sales_forecast
from ledgerlake.sources.tables import read_table

DAILY = "item_id bigint, day date, units double"
START = dt.date(2020, 12, 1)


def test_sales_forecast_beats_repeating_the_last_period(spark):
    found = sales_forecast.run_item_sales_forecast_errors(spark, f"{data_root()}/sf0.1").first()
    assert found.n_items >= 500 and found.error_model < 0.95 * found.error_repeat


def test_sales_before_a_cut_off_by_hand(spark):
    days = [(1, 1, 5.0), (1, 28, 2.0), (1, 29, 4.0), (1, 0, 7.0), (1, -27, 1.0), (1, -28, 9.0), (2, 0, 3.0), (3, 400, 1.0)]  # item, days before the cut-off, units
    rows = spark.createDataFrame([(i, START - dt.timedelta(ago), u) for i, ago, u in days], DAILY)
    found = {r.item_id: r for r in sales_forecast.sales_before(rows, [START]).collect()}
    assert set(found) == {1, 3}
    assert (found[1].last, found[1].next, found[3].last, found[3].next) == (7, 8, 0, 0)
    assert [round(math.expm1(found[1][c])) for c in ("week", "period_0", "period_1", "period_2", "record")] == [5, 7, 4, 0, 11]


def test_later_sales_have_no_influence_and_few_sales_are_repeated(spark):
    draw = [(i, START - dt.timedelta(1 + (i * k) % 300), float(1 + i % 5)) for i in range(1, 40) for k in range(1, 30)]
    early = spark.createDataFrame(draw, DAILY)
    late = early.union(spark.createDataFrame([(i, START + dt.timedelta(i), 1e6) for i in range(60)], DAILY))
    a, b = [{r.item_id: r.units for r in sales_forecast.item_sales_forecast(rows, START).collect()} for rows in (early, late)]
    assert set(a) == set(b) == set(range(1, 40))
    assert all(math.isclose(a[i], b[i], abs_tol=1e-6) and a[i] >= 0 for i in a)
    new = spark.createDataFrame([(1, START - dt.timedelta(3), 4.0)], DAILY)
    assert [tuple(r) for r in sales_forecast.item_sales_forecast(new, START).collect()] == [(1, 4.0)]
    assert sales_forecast.item_sales_forecast(new.limit(0), START).count() == 0


@pytest.fixture(scope="module")
def hours(spark, sf_medium):
    return read_table(spark, sf_medium, "rental_hours")
