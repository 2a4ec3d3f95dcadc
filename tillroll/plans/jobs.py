"""Runnable jobs: each takes a session and a folder of Parquet tables.

The folder holds ``invoice_lines``, ``invoice_csv_lines``, ``store_lines`` and
``segment_rules``.  Every job reads whole tables and returns a DataFrame;
jobs that publish datasets write them under the session's shared folder
(``tillroll.session.work_path``) and return what they wrote.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import deliveries, forecast, invoices, names, periods, prices, products, segments
from tillroll.operators.cleaning import clean_lines, distinct_lines, prepare_lines, prepare_store_lines, write_clean_lines
from tillroll.operators.stats import materialize, product_stats
from tillroll.plans import daily_sales, drilldown, merge, report, side_by_side
from tillroll.plans.publish import publish, read_published
from tillroll.session import fresh_work_path
from tillroll.sources import csv_upload
from tillroll.sources.tables import read_invoice_lines, read_segment_rules, read_store_lines, read_table


def _lines(spark: SparkSession, tables_dir: str, reread: bool = False) -> DataFrame:
    return prepare_lines(read_invoice_lines(spark, tables_dir), reread=reread)


# ------------------------------------------------------------ cleaning


def _write_clean(spark: SparkSession, tables_dir: str, negatives: str, name: str) -> DataFrame:
    out = fresh_work_path(spark, name)
    write_clean_lines(clean_lines(read_invoice_lines(spark, tables_dir), negatives=negatives), out)
    return spark.read.parquet(out)


def clean_invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the cleaned table (absolute amounts) and return it."""
    return _write_clean(spark, tables_dir, "abs", "clean_invoice_lines")


def clean_invoice_lines_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the cleaned table without lines that have a negative price or units."""
    return _write_clean(spark, tables_dir, "drop", "clean_invoice_lines_drop")


def clean_invoice_lines_net(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the cleaned table with units keeping their sign, so reversals subtract."""
    return _write_clean(spark, tables_dir, "net", "clean_invoice_lines_net")


def dedupe_invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every delivered file line once, raw, and return it."""
    out = fresh_work_path(spark, "dedupe_invoice_lines")
    deliveries.dedupe_invoice_lines(read_invoice_lines(spark, tables_dir)).write.parquet(out)
    return spark.read.parquet(out)


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deliveries.duplicate_deliveries(read_invoice_lines(spark, tables_dir))


def incremental_line_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the lines batch by batch into a new target, then re-apply all batches.

    The second pass must (and does) insert nothing.
    """
    target = fresh_work_path(spark, "incremental_line_merge")
    raw = read_invoice_lines(spark, tables_dir)
    merge.merge_arrivals(spark, raw, target)
    return merge.merge_arrivals(spark, raw, target, steps=1, reapply=True)


# ------------------------------------------------------------ per product


def product_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.product_catalog(_lines(spark, tables_dir))


def units_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.units_by_product(_lines(spark, tables_dir))


def margin_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.margin_by_product(_lines(spark, tables_dir))


def margin_on_cost_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.margin_on_cost_by_product(_lines(spark, tables_dir))


def weighted_margin_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.weighted_margin_by_product(_lines(spark, tables_dir))


def profit_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.profit_by_product(_lines(spark, tables_dir))


def net_sales_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.net_sales_by_product(_lines(spark, tables_dir))


def net_revenue_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.net_revenue_by_product(_lines(spark, tables_dir))


def product_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.product_summary(_lines(spark, tables_dir))


def revenue_share_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.revenue_share_by_product(_lines(spark, tables_dir))


def abc_classification(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.abc_classification(_lines(spark, tables_dir))


def best_worst_sellers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.best_worst_sellers(_lines(spark, tables_dir))


def loss_making_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.loss_making_lines(_lines(spark, tables_dir))


def returns_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.returns_by_product(_lines(spark, tables_dir))


def monthly_margin_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.monthly_margin_by_product(_lines(spark, tables_dir))


def product_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.product_lifecycle(_lines(spark, tables_dir))


def product_weekday_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.product_weekday_counts(_lines(spark, tables_dir))


def weekly_revenue_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.weekly_revenue_by_product(_lines(spark, tables_dir))


def weekly_growth_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.weekly_growth_by_product(_lines(spark, tables_dir))


def weekly_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.weekly_top_products(_lines(spark, tables_dir))


def product_name_fold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.product_name_fold(_lines(spark, tables_dir))


def product_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.product_spelling_variants(_lines(spark, tables_dir))


def approx_invoices_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.approx_invoices_by_product(_lines(spark, tables_dir))


# ------------------------------------------------------------ periods


def weekly_sales_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return periods.weekly_sales_growth(_lines(spark, tables_dir, reread=True))


def weekly_sales_growth_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return periods.weekly_sales_growth_by_year(_lines(spark, tables_dir, reread=True))


def weekly_sales_growth_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return periods.weekly_sales_growth_filled(_lines(spark, tables_dir, reread=True))


def weekly_units_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return periods.weekly_units_growth(_lines(spark, tables_dir, reread=True))


def weekly_net_sales_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return periods.weekly_net_sales_growth(_lines(spark, tables_dir, reread=True))


def monthly_sales_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return periods.monthly_sales_growth(_lines(spark, tables_dir, reread=True))


def weekly_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return periods.weekly_profit(_lines(spark, tables_dir, reread=True))


def weekly_cumulative_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return periods.weekly_cumulative_revenue(_lines(spark, tables_dir, reread=True))


def daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return periods.daily_revenue(_lines(spark, tables_dir, reread=True))


def weekday_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return periods.weekday_summary(_lines(spark, tables_dir, reread=True))


def sales_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    return periods.sales_by_weekday(_lines(spark, tables_dir, reread=True))


def average_sale_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return periods.average_sale_value(_lines(spark, tables_dir, reread=True))


def sales_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return periods.sales_totals(_lines(spark, tables_dir, reread=True))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return periods.late_arrivals(_lines(spark, tables_dir, reread=True))


# ------------------------------------------------------------ segments and invoices


def segment_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.segment_comparison(_lines(spark, tables_dir))


def segment_comparison_row_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.segment_comparison(_lines(spark, tables_dir), row_totals=True)


def segment_comparison_by_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.segment_comparison_by_rules(_lines(spark, tables_dir), read_segment_rules(spark, tables_dir))


def segment_weekly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.segment_weekly_revenue(_lines(spark, tables_dir))


def invoice_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return invoices.invoice_summary(_lines(spark, tables_dir))


def average_invoice_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return invoices.average_invoice_value(_lines(spark, tables_dir))


def reversal_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return invoices.reversal_pairs(_lines(spark, tables_dir))


# ------------------------------------------------------------ report and dashboard


def sales_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the nine results and the long table into a new folder; return the long table."""
    out = fresh_work_path(spark, "sales_report")
    return report.publish_report(spark, read_invoice_lines(spark, tables_dir), out)


def sales_report_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish part of the report, then run the whole report again into the same folder.

    The second run resumes: complete datasets are kept, the rest written,
    and the long table equals that of an uninterrupted run.
    """
    out = fresh_work_path(spark, "sales_report_restart")
    raw = read_invoice_lines(spark, tables_dir)
    report.publish_report(spark, raw, out, sections=report.SECTIONS[:4])
    return report.publish_report(spark, raw, out)


def dashboard_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the nine dashboard widgets, each widget written as a JSON-lines dataset."""
    out = fresh_work_path(spark, "dashboard_records")
    lines = _lines(spark, tables_dir)
    results = report.report_results(materialize(product_stats(lines)), materialize(report.calendar_stats(lines)))
    records = report.dashboard_records(results)
    publish(records, f"{out}/all_records")
    stored = read_published(spark, f"{out}/all_records")
    report.publish_dashboard_records(stored, out)
    return stored


# ------------------------------------------------------------ CSV uploads


def _parsed_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv_upload.parse_upload_lines(read_table(spark, tables_dir, "invoice_csv_lines"))


def invoice_csv_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate uploaded CSV lines; write valid ones typed and invalid ones to a quarantine."""
    out = fresh_work_path(spark, "invoice_csv_ingest")
    parsed = _parsed_uploads(spark, tables_dir)
    # One pass over the uploads writes both outputs from a stored parse.
    publish(parsed, f"{out}/parsed")
    stored = read_published(spark, f"{out}/parsed")
    publish(csv_upload.valid_invoice_lines(stored), f"{out}/invoice_lines")
    publish(csv_upload.quarantined_lines(stored), f"{out}/quarantine")
    return read_published(spark, f"{out}/invoice_lines")


def csv_sales_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole sales report from uploaded CSV lines, with fractional prices; invalid lines go to a quarantine."""
    return report.publish_csv_report(
        spark, read_table(spark, tables_dir, "invoice_csv_lines"), fresh_work_path(spark, "csv_sales_report")
    )


def invoice_csv_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv_upload.quarantined_lines(_parsed_uploads(spark, tables_dir))


def upload_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv_upload.upload_file_report(read_table(spark, tables_dir, "invoice_csv_lines"))


def sale_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return periods.sale_value_quantiles(_lines(spark, tables_dir))


def basket_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return invoices.basket_size_distribution(_lines(spark, tables_dir))


def price_history_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.price_history_by_product(_lines(spark, tables_dir))


def price_intervals_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prices.price_intervals_by_product(_lines(spark, tables_dir))


def price_quantiles_over_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the monthly price summaries as a table, then answer every period from them."""
    out = fresh_work_path(spark, "monthly_prices")
    publish(prices.monthly_price_sketches(_lines(spark, tables_dir)), out)
    return prices.price_quantiles_over_time(read_published(spark, out))


def sales_between_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land all files in a new daily summary and ask it for the shop's seasons."""
    out = fresh_work_path(spark, "daily_sales")
    daily_sales.land_files(spark, read_invoice_lines(spark, tables_dir), out, steps=4)
    return daily_sales.sales_between(spark, out, daily_sales.SEASONS)


# ------------------------------------------------------------ names, over tills and stores


def _spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    texts = read_invoice_lines(spark, tables_dir).select("source_file", "line_no", "product")
    return names.spelling_counts(distinct_lines(texts), read_store_lines(spark, tables_dir))


def product_name_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return names.name_corrections(_spellings(spark, tables_dir))


def fold_rules_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return names.fold_collisions(_spellings(spark, tables_dir))


def sales_by_corrected_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales of tills and stores per product, typing slips merged into what they mean."""

    def sold(lines: DataFrame) -> DataFrame:
        named = lines.where(F.col("product").isNotNull()).groupBy("product")
        return named.agg(F.count(F.lit(1)).alias("lines"), F.sum("units").alias("units"), F.sum("line_total").cast("decimal(38,2)").alias("revenue"))

    stores = prepare_store_lines(read_store_lines(spark, tables_dir))
    return names.merge_corrected(sold(_lines(spark, tables_dir)).unionByName(sold(stores)))


# ------------------------------------------------------------ invoices in depth


def invoice_reversal_net_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return invoices.reversal_net_report(_lines(spark, tables_dir))


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    # An invoice's set of products is the same with and without repeated deliveries.
    return invoices.products_bought_together(prepare_lines(read_invoice_lines(spark, tables_dir), dedupe=False))


# ------------------------------------------------------------ several reports at once


def store_sales_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every store's sales report into its own folder; return all of them."""
    return side_by_side.publish_store_reports(spark, read_store_lines(spark, tables_dir), fresh_work_path(spark, "store_reports"))


def sales_report_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Figures of the 2024 year-end report that later files changed."""
    return side_by_side.report_changes(read_invoice_lines(spark, tables_dir), datetime(2025, 1, 1, tzinfo=timezone.utc))


def sales_drilldown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the totals of all channels, one folder for each level; return all levels."""
    lines = drilldown.channel_lines(
        read_invoice_lines(spark, tables_dir), read_table(spark, tables_dir, "invoice_csv_lines"), read_store_lines(spark, tables_dir)
    )
    return drilldown.publish_drilldown(spark, lines, fresh_work_path(spark, "drilldown"))


def weekly_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly units per product for the last quarter of 2024, as seen before it."""
    return forecast.weekly_demand_forecast(read_invoice_lines(spark, tables_dir), date(2024, 9, 30))
