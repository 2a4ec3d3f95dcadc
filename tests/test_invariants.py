"""Laws that tie the results together over the whole table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tillroll.operators import periods, products
from tillroll.operators.cleaning import prepare_lines
from tillroll.sources.tables import read_invoice_lines


@pytest.fixture(scope="module", params=["sf001", "odd"])
def lines(spark, request):
    return prepare_lines(read_invoice_lines(spark, request.getfixturevalue(request.param)))


def _one(df, col):
    return df.agg(F.sum(col)).first()[0]


def test_revenue_agrees_across_results(lines):
    total = periods.sales_totals(lines).first()
    assert _one(products.net_sales_by_product(lines), "net_sales") == total["revenue"]
    undated = lines.where(F.col("invoice_date").isNull()).agg(F.coalesce(F.sum("line_total"), F.lit(0))).first()[0]
    assert _one(periods.weekly_sales_growth(lines), "revenue") + undated == total["revenue"]
    assert _one(periods.weekly_sales_growth_by_year(lines), "revenue") + undated == total["revenue"]
    avg = periods.average_sale_value(lines).first()[0]
    assert avg * total["lines"] == pytest.approx(total["revenue"], rel=1e-12)


def test_counts_agree(lines):
    total = periods.sales_totals(lines).first()
    assert _one(periods.sales_by_weekday(lines), "sales_count") == total["dated_lines"]
    assert _one(periods.daily_revenue(lines), "lines") == total["dated_lines"]
    assert _one(products.product_summary(lines), "lines") == total["lines"]
    assert _one(products.profit_by_product(lines), "profit") == total["profit"]
    assert _one(products.units_by_product(lines), "units") == total["units"]


def test_shares_add_up_to_100(lines):
    assert _one(products.revenue_share_by_product(lines), "share_pct") == pytest.approx(100.0, rel=1e-9)


def test_gross_minus_net_is_twice_the_negative_lines(lines):
    got = products.net_revenue_by_product(lines).agg(F.sum("gross_sales"), F.sum("net_sales")).first()
    negative = lines.where(F.col("raw_units") < 0).agg(F.coalesce(F.sum("line_total"), F.lit(0))).first()[0]
    assert got[0] - got[1] == 2 * negative


def test_cumulative_revenue_ends_at_the_total(lines):
    weekly = periods.weekly_cumulative_revenue(lines).orderBy(F.col("iso_year").desc(), F.col("iso_week").desc()).first()
    assert weekly["cumulative_revenue"] == _one(periods.weekly_profit(lines), "revenue")


def test_filled_weeks_have_no_gaps(lines):
    filled = periods.weekly_sales_growth_filled(lines)
    present = periods.weekly_sales_growth_by_year(lines)
    assert _one(filled, "revenue") == _one(present, "revenue")
    assert filled.count() >= present.count()
    assert filled.join(present.select("iso_year", "iso_week"), ["iso_year", "iso_week"], "left_anti").where(
        F.col("revenue") != 0
    ).count() == 0
