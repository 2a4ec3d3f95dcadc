"""Each query against its DuckDB reference SQL over the same tables."""

from __future__ import annotations

import math

import duckdb
import pytest

from tillroll.operators import cleaning, deliveries, invoices, names, periods, prices, products, segments
from tillroll.plans import daily_sales, jobs, report

CASES = {
    "clean_invoice_lines": (jobs.clean_invoice_lines, cleaning.CLEAN_INVOICE_LINES_SQL),
    "clean_invoice_lines_drop": (jobs.clean_invoice_lines_drop, cleaning.CLEAN_INVOICE_LINES_DROP_SQL),
    "clean_invoice_lines_net": (jobs.clean_invoice_lines_net, cleaning.CLEAN_INVOICE_LINES_NET_SQL),
    "dedupe_invoice_lines": (jobs.dedupe_invoice_lines, deliveries.DEDUPE_INVOICE_LINES_SQL),
    "duplicate_deliveries": (jobs.duplicate_deliveries, deliveries.DUPLICATE_DELIVERIES_SQL),
    "product_catalog": (jobs.product_catalog, products.PRODUCT_CATALOG_SQL),
    "units_by_product": (jobs.units_by_product, products.UNITS_BY_PRODUCT_SQL),
    "profit_by_product": (jobs.profit_by_product, products.PROFIT_BY_PRODUCT_SQL),
    "net_sales_by_product": (jobs.net_sales_by_product, products.NET_SALES_BY_PRODUCT_SQL),
    "margin_by_product": (jobs.margin_by_product, products.MARGIN_BY_PRODUCT_SQL),
    "margin_on_cost_by_product": (jobs.margin_on_cost_by_product, products.MARGIN_ON_COST_BY_PRODUCT_SQL),
    "weighted_margin_by_product": (jobs.weighted_margin_by_product, products.WEIGHTED_MARGIN_BY_PRODUCT_SQL),
    "product_summary": (jobs.product_summary, products.PRODUCT_SUMMARY_SQL),
    "revenue_share_by_product": (jobs.revenue_share_by_product, products.REVENUE_SHARE_BY_PRODUCT_SQL),
    "abc_classification": (jobs.abc_classification, products.ABC_CLASSIFICATION_SQL),
    "best_worst_sellers": (jobs.best_worst_sellers, products.BEST_WORST_SELLERS_SQL),
    "loss_making_lines": (jobs.loss_making_lines, products.LOSS_MAKING_LINES_SQL),
    "returns_by_product": (jobs.returns_by_product, products.RETURNS_BY_PRODUCT_SQL),
    "net_revenue_by_product": (jobs.net_revenue_by_product, products.NET_REVENUE_BY_PRODUCT_SQL),
    "monthly_margin_by_product": (jobs.monthly_margin_by_product, products.MONTHLY_MARGIN_BY_PRODUCT_SQL),
    "product_lifecycle": (jobs.product_lifecycle, products.PRODUCT_LIFECYCLE_SQL),
    "product_weekday_counts": (jobs.product_weekday_counts, products.PRODUCT_WEEKDAY_COUNTS_SQL),
    "weekly_revenue_by_product": (jobs.weekly_revenue_by_product, products.WEEKLY_REVENUE_BY_PRODUCT_SQL),
    "weekly_growth_by_product": (jobs.weekly_growth_by_product, products.WEEKLY_GROWTH_BY_PRODUCT_SQL),
    "weekly_top_products": (jobs.weekly_top_products, products.WEEKLY_TOP_PRODUCTS_SQL),
    "product_name_fold": (jobs.product_name_fold, products.PRODUCT_NAME_FOLD_SQL),
    "product_spelling_variants": (jobs.product_spelling_variants, products.PRODUCT_SPELLING_VARIANTS_SQL),
    "weekly_sales_growth": (jobs.weekly_sales_growth, periods.WEEKLY_SALES_GROWTH_SQL),
    "weekly_sales_growth_by_year": (jobs.weekly_sales_growth_by_year, periods.WEEKLY_SALES_GROWTH_BY_YEAR_SQL),
    "weekly_units_growth": (jobs.weekly_units_growth, periods.WEEKLY_UNITS_GROWTH_SQL),
    "weekly_net_sales_growth": (jobs.weekly_net_sales_growth, periods.WEEKLY_NET_SALES_GROWTH_SQL),
    "weekly_sales_growth_filled": (jobs.weekly_sales_growth_filled, periods.WEEKLY_SALES_GROWTH_FILLED_SQL),
    "monthly_sales_growth": (jobs.monthly_sales_growth, periods.MONTHLY_SALES_GROWTH_SQL),
    "weekly_profit": (jobs.weekly_profit, periods.WEEKLY_PROFIT_SQL),
    "weekly_cumulative_revenue": (jobs.weekly_cumulative_revenue, periods.WEEKLY_CUMULATIVE_REVENUE_SQL),
    "daily_revenue": (jobs.daily_revenue, periods.DAILY_REVENUE_SQL),
    "weekday_summary": (jobs.weekday_summary, periods.WEEKDAY_SUMMARY_SQL),
    "sales_by_weekday": (jobs.sales_by_weekday, periods.SALES_BY_WEEKDAY_SQL),
    "average_sale_value": (jobs.average_sale_value, periods.AVERAGE_SALE_VALUE_SQL),
    "sales_totals": (jobs.sales_totals, periods.SALES_TOTALS_SQL),
    "late_arrivals": (jobs.late_arrivals, periods.LATE_ARRIVALS_SQL),
    "segment_comparison": (jobs.segment_comparison, segments.SEGMENT_COMPARISON_SQL),
    "segment_comparison_row_totals": (jobs.segment_comparison_row_totals, segments.SEGMENT_COMPARISON_ROW_TOTALS_SQL),
    "segment_comparison_by_rules": (jobs.segment_comparison_by_rules, segments.SEGMENT_COMPARISON_BY_RULES_SQL),
    "segment_weekly_revenue": (jobs.segment_weekly_revenue, segments.SEGMENT_WEEKLY_REVENUE_SQL),
    "invoice_summary": (jobs.invoice_summary, invoices.INVOICE_SUMMARY_SQL),
    "average_invoice_value": (jobs.average_invoice_value, invoices.AVERAGE_INVOICE_VALUE_SQL),
    "reversal_pairs": (jobs.reversal_pairs, invoices.REVERSAL_PAIRS_SQL),
    "invoice_reversal_net_report": (jobs.invoice_reversal_net_report, invoices.INVOICE_REVERSAL_NET_REPORT_SQL),
    "products_bought_together": (jobs.products_bought_together, invoices.PRODUCTS_BOUGHT_TOGETHER_SQL),
    "product_name_corrections": (jobs.product_name_corrections, names.PRODUCT_NAME_CORRECTIONS_SQL),
    "price_intervals_by_product": (jobs.price_intervals_by_product, prices.PRICE_INTERVALS_BY_PRODUCT_SQL),
    "sales_between_dates": (jobs.sales_between_dates, daily_sales.SALES_BETWEEN_DATES_SQL),
    "sales_report": (jobs.sales_report, report.SALES_REPORT_SQL),
    "basket_size_distribution": (jobs.basket_size_distribution, invoices.BASKET_SIZE_DISTRIBUTION_SQL),
    "price_history_by_product": (jobs.price_history_by_product, products.PRICE_HISTORY_BY_PRODUCT_SQL),
}


@pytest.fixture(scope="module")
def duck(odd):
    con = duckdb.connect()
    for t in ("invoice_lines", "invoice_csv_lines", "store_lines", "segment_rules"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{odd}/{t}.parquet'")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else (v if math.isinf(v) else round(v, 6))
    if isinstance(v, dict):
        v = tuple(v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, odd, duck, name):
    job, sql = CASES[name]
    want = sorted((tuple(_norm(x) for x in r) for r in duck.sql(sql).fetchall()), key=repr)
    got = sorted((tuple(_norm(x) for x in r) for r in job(spark, odd).collect()), key=repr)
    assert got == want
