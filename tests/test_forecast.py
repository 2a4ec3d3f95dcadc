"""Demand forecasts: better than a flat one, and blind to what came later."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tillroll.operators.cleaning import prepare_lines
from tillroll.operators.forecast import known_lines, weekly_demand_forecast
from tillroll.operators.stats import product_rollup
from tillroll.schema import INVOICE_LINES
from tillroll.sources.tables import read_invoice_lines

START = date(2024, 9, 30)


def test_forecast_beats_a_flat_one(spark, sf001):
    raw = read_invoice_lines(spark, sf001)
    monday = F.date_sub("invoice_date", F.weekday("invoice_date")).alias("week_start")
    sold = product_rollup(prepare_lines(raw), {"sold": F.col("units")}, keys=[monday])
    recent = known_lines(raw, START).where(F.col("invoice_date") >= F.lit(START - timedelta(weeks=52)))
    flat = product_rollup(recent, {"flat": F.col("units") / 52})
    both = weekly_demand_forecast(raw, START).join(sold, ["product", "week_start"], "left").join(flat, "product", "left").fillna(0)
    error = lambda name: F.sum(F.pow(F.col(name) - F.col("sold"), 2))
    ours, plain = both.agg(error("units"), error("flat")).first()
    assert ours < 0.95 * plain


def _rows(weeks, units):
    """One made-up line a week before the start, landing on its day of sale."""
    days = [START - timedelta(weeks=week) for week in weeks]
    return [("i", "Polo", str(day), 1, 1, units(day), "f", number, datetime(day.year, day.month, day.day)) for number, day in enumerate(days)]


def test_season_and_level(spark):
    # Two years in which the first of the 13 weeks sells four times as much.
    rows = _rows(range(1, 105), lambda day: 40 if (START - day).days % 364 == 0 else 10)
    later = [("i", "Polo", "2024-09-01", 1, 1, 999, "g", 1, datetime(2024, 9, 30)), ("i", "Nuevo", "2024-10-01", 1, 1, 9, "g", 2, datetime(2024, 10, 1)), ("i", None, "2024-09-01", 1, 1, 9, "f", 999, datetime(2024, 9, 2))]
    got = {row.week_start: (row["product"], row.units) for row in weekly_demand_forecast(spark.createDataFrame(rows + later, INVOICE_LINES), START).collect()}
    assert sorted(got) == [START + timedelta(weeks=week) for week in range(13)]
    assert got[START] == ("polo", pytest.approx(40)) and got[START + timedelta(weeks=5)] == ("polo", pytest.approx(10))


def test_short_history_is_flat_and_old_products_sell_nothing(spark):
    short = weekly_demand_forecast(spark.createDataFrame(_rows(range(1, 14), lambda _: 8), INVOICE_LINES), START)
    assert {row.units for row in short.collect()} == {2.0}
    old = weekly_demand_forecast(spark.createDataFrame(_rows(range(60, 70), lambda _: 8), INVOICE_LINES), START)
    assert {row.units for row in old.collect()} == {0.0}
    assert weekly_demand_forecast(spark.createDataFrame([], INVOICE_LINES), START).count() == 0
