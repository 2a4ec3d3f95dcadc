"""Queries over the test tables against straightforward pandas versions."""

from __future__ import annotations

import pandas as pd
import pytest

import brute_force as bf
from helpers import assert_same_rows, to_pandas
from tillroll.plans import jobs

TABLES = ["sf001", "odd"]


@pytest.fixture(scope="module", params=TABLES)
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def raw_lines(tables):
    return bf.lines(pd.read_parquet(f"{tables}/invoice_lines.parquet"))


def test_units_by_product(spark, tables, raw_lines):
    assert_same_rows(to_pandas(jobs.units_by_product(spark, tables)), bf.units_by_product(raw_lines), ["product"])


def test_profit_by_product(spark, tables, raw_lines):
    assert_same_rows(to_pandas(jobs.profit_by_product(spark, tables)), bf.profit_by_product(raw_lines), ["product"])


def test_margin_by_product(spark, tables, raw_lines):
    assert_same_rows(to_pandas(jobs.margin_by_product(spark, tables)), bf.margin_by_product(raw_lines), ["product"])


def test_product_summary(spark, tables, raw_lines):
    got = to_pandas(jobs.product_summary(spark, tables))
    want = bf.product_stats(raw_lines)
    assert_same_rows(got, want, ["product"], ["lines", "units", "revenue", "cost_total", "profit", "avg_price", "avg_cost"])


def test_net_sales_and_catalog(spark, tables, raw_lines):
    stats = bf.product_stats(raw_lines)
    got = to_pandas(jobs.net_sales_by_product(spark, tables))
    assert_same_rows(got, stats.rename(columns={"revenue": "net_sales"}), ["product"], ["net_sales"])
    catalog = to_pandas(jobs.product_catalog(spark, tables))
    assert sorted(catalog["product"].fillna("\0")) == sorted(stats["product"].fillna("\0"))


def test_weekly_sales_growth(spark, tables, raw_lines):
    assert_same_rows(to_pandas(jobs.weekly_sales_growth(spark, tables)), bf.weekly_sales_growth(raw_lines), ["iso_week"])


def test_weekly_sales_growth_by_year(spark, tables, raw_lines):
    want = bf.weekly_by_year(raw_lines).rename(columns={"v": "revenue"})
    assert_same_rows(to_pandas(jobs.weekly_sales_growth_by_year(spark, tables)), want, ["iso_year", "iso_week"])


def test_weekly_net_sales_growth(spark, tables, raw_lines):
    net = raw_lines.assign(net=raw_lines["unit_price"] * raw_lines["raw_units"])
    want = bf.weekly_by_year(net, "net", signed=True).rename(columns={"v": "revenue"})
    assert_same_rows(to_pandas(jobs.weekly_net_sales_growth(spark, tables)), want, ["iso_year", "iso_week"])


def test_sales_by_weekday(spark, tables, raw_lines):
    assert_same_rows(to_pandas(jobs.sales_by_weekday(spark, tables)), bf.sales_by_weekday(raw_lines), ["weekday"])


def test_average_sale_value(spark, tables, raw_lines):
    got = to_pandas(jobs.average_sale_value(spark, tables))["avg_sale_value"][0]
    assert got == pytest.approx(bf._sum(raw_lines["line_total"]) / len(raw_lines), rel=1e-12)


@pytest.mark.parametrize("row_totals", [False, True])
def test_segment_comparison(spark, tables, raw_lines, row_totals):
    fn = jobs.segment_comparison_row_totals if row_totals else jobs.segment_comparison
    got = to_pandas(fn(spark, tables))
    assert list(got["segment"]) == ["upper", "lower"]
    assert_same_rows(got, bf.segment_comparison(raw_lines, row_totals), ["segment"], rel=1e-12)


def test_invoice_summary(spark, tables, raw_lines):
    assert_same_rows(to_pandas(jobs.invoice_summary(spark, tables)), bf.invoice_summary(raw_lines), ["invoice_id"])


def test_sales_totals_add_up(spark, tables, raw_lines):
    t = to_pandas(jobs.sales_totals(spark, tables)).iloc[0]
    assert t["lines"] == len(raw_lines)
    assert t["dated_lines"] == raw_lines["date"].notna().sum()
    assert t["revenue"] == bf._sum(raw_lines["line_total"])
    assert t["products"] == raw_lines["product"].dropna().nunique()
    net = to_pandas(jobs.net_sales_by_product(spark, tables))
    assert net["net_sales"].sum() == t["revenue"]


def test_csv_validation(spark, tables):
    raw = pd.read_parquet(f"{tables}/invoice_csv_lines.parquet")
    want = bf.csv_outcomes(raw)
    bad = to_pandas(jobs.invoice_csv_quarantine(spark, tables))
    assert_same_rows(bad, want[want.reason.notna()], ["source_file", "line_no"], ["reason", "line"])
    good = to_pandas(jobs.invoice_csv_ingest(spark, tables))
    assert_same_rows(
        good,
        want[want.reason.isna()],
        ["source_file", "line_no"],
        ["invoice_id", "product", "invoice_date", "unit_price", "unit_cost", "units"],
    )


def test_upload_file_report(spark, tables):
    raw = pd.read_parquet(f"{tables}/invoice_csv_lines.parquet")
    got = to_pandas(jobs.upload_file_report(spark, tables))
    assert_same_rows(got, bf.upload_report(raw), ["source_file"])
