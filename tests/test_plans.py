"""Plan shape: pruning and pushdown reach the scan, no needless joins or scans."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillroll.operators import products, segments
from tillroll.operators.cleaning import prepare_lines
from tillroll.sources.tables import read_invoice_lines


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(products.net_sales_by_product(prepare_lines(read_invoice_lines(spark, sf001))))
    read_schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "units" in read_schema and "product" in read_schema and "unit_price" in read_schema
    assert "unit_cost" not in read_schema and "invoice_id" not in read_schema


def test_filter_on_raw_column_reaches_scan(spark, sf001):
    raw = read_invoice_lines(spark, sf001).where(F.col("units") > 100)
    plan = _plan(products.net_sales_by_product(prepare_lines(raw)))
    assert "PushedFilters: [IsNotNull(units), GreaterThan(units,100)]" in plan


def test_margin_has_no_join_and_segments_scan_once(spark, sf001):
    lines = prepare_lines(read_invoice_lines(spark, sf001))
    assert "Join" not in _plan(products.margin_by_product(lines))
    assert _plan(segments.segment_comparison(lines)).count("FileScan parquet") == 1


def test_fold_runs_on_aggregated_rows(spark, sf001):
    plan = _plan(products.net_sales_by_product(prepare_lines(read_invoice_lines(spark, sf001))))
    # the Python fold sits above the first aggregation, not on the scan side
    assert plan.index("ArrowEvalPython") < plan.rindex("HashAggregate")


def test_fold_runs_once_per_plan_above_the_first_aggregate(spark, sf001):
    from tillroll.operators import periods

    lines = prepare_lines(read_invoice_lines(spark, sf001))
    plans = {
        "net_sales": products.net_sales_by_product(lines),
        "weekly_top": products.weekly_top_products(lines),
        "best_worst": products.best_worst_sellers(lines),
        "weekday_counts": products.product_weekday_counts(lines),
        "lifecycle": products.product_lifecycle(lines),
        "monthly_margin": products.monthly_margin_by_product(lines),
        "loss": products.loss_making_lines(lines),
        "returns": products.returns_by_product(lines),
        "approx": products.approx_invoices_by_product(lines),
        "spellings": products.product_spelling_variants(lines),
        "segments": segments.segment_comparison(lines),
        "segment_weeks": segments.segment_weekly_revenue(lines),
        "totals": periods.sales_totals(lines),
    }
    for name, df in plans.items():
        plan = _plan(df)
        # best_worst plans the statistics twice (best and worst lists)
        expected = 2 if name == "best_worst" else 1
        assert plan.count("ArrowEvalPython") == expected, name
        assert _fold_above_aggregate(plan), name
    # A filter on the folded name is pushed below the aggregate: caught.
    pushed = products.product_stats(lines, names=["units"]).where(F.col("product").isNotNull())
    assert not _fold_above_aggregate(_plan(pushed))


def _fold_above_aggregate(plan: str) -> bool:
    below_fold = plan[plan.rindex("ArrowEvalPython"):]
    return "HashAggregate" in below_fold.split("Exchange hashpartitioning(source_file")[0]


def test_copies_are_removed_without_a_sort(spark, sf001):
    from tillroll.operators.cleaning import prepare_lines
    from tillroll.operators.periods import weekly_sales_growth
    from tillroll.sources.tables import read_invoice_lines

    plan = weekly_sales_growth(prepare_lines(read_invoice_lines(spark, sf001)))._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "Sort" in line and "source_file" in line]
