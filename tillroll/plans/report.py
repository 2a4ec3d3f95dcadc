"""The shop's sales report: nine results, published as datasets.

The job reads the invoice lines once, writes the cleaned table (cutting the
lineage, so a lost executor never re-runs the cleaning), and reduces it to
two small statistics tables that are cached:

* per cleaned product: lines, units, revenue, profit and price/cost sums;
* per (ISO week number, weekday): lines and revenue.

All nine results derive from those two tables, each is published as its own
dataset, and a long table (section, label, metric, value) joins them up for
dashboards.  Publishing is restart-safe (see ``tillroll.plans.publish``):
a job started again after a stop skips the datasets already complete and
replaces partly written ones.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import iso_week, weekday_name
from tillroll.functions.numeric import ratio, round2, sum0
from tillroll.operators.cleaning import clean_lines
from tillroll.operators.periods import with_growth
from tillroll.operators.products import margin_from_stats, rank_profit, rank_units
from tillroll.operators.ranking import rank_rows
from tillroll.operators.segments import clothing_segments, segment_measures
from tillroll.operators.stats import product_stats
from tillroll.plans.publish import completed_attempt, publish, publish_all, read_published
from tillroll.sources.csv_upload import parse_upload_lines, quarantined_lines, valid_invoice_lines

SECTIONS = (
    "product_catalog",
    "units_by_product",
    "margin_by_product",
    "weekly_sales_growth",
    "average_sale_value",
    "sales_by_weekday",
    "profit_by_product",
    "net_sales_by_product",
    "segment_comparison",
)

# Section -> (label column or None, metric columns) in the long table.
LONG_LAYOUT = {
    "product_catalog": ("product", []),
    "units_by_product": ("product", ["units"]),
    "margin_by_product": ("product", ["margin_pct"]),
    "weekly_sales_growth": ("iso_week", ["revenue", "growth_pct"]),
    "average_sale_value": (None, ["avg_sale_value"]),
    "sales_by_weekday": ("weekday", ["sales_count"]),
    "profit_by_product": ("product", ["profit"]),
    "net_sales_by_product": ("product", ["net_sales"]),
    "segment_comparison": ("segment", ["total_cost", "net_sales", "profit", "avg_cost", "avg_price"]),
}


def calendar_stats(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Lines and revenue per (ISO week number, weekday) of dated lines; at most 371 rows for each value of ``by``."""
    dated = lines.where(F.col("invoice_date").isNotNull())
    return dated.groupBy(*by, iso_week("invoice_date").alias("iso_week"), weekday_name("invoice_date").alias("weekday")).agg(
        F.count(F.lit(1)).alias("lines"), sum0("line_total").alias("revenue")
    )


def rank_weekdays(counts: DataFrame) -> DataFrame:
    """Rank weekdays by line count, busiest first, ties by name (seven rows at most)."""
    w = Window.orderBy(F.col("sales_count").desc(), F.col("weekday").asc())
    return counts.withColumn("rank", F.row_number().over(w).cast("long"))


def report_results(products: DataFrame, calendar: DataFrame) -> dict[str, DataFrame]:
    """The nine results from stored per-product and per-(week, weekday) statistics."""
    weekly = calendar.groupBy("iso_week").agg(F.sum("revenue").alias("revenue"))
    weekdays = calendar.groupBy("weekday").agg(F.sum("lines").cast("long").alias("sales_count"))
    return {
        "product_catalog": products.select("product"),
        "units_by_product": rank_units(products, stored=True),
        "margin_by_product": margin_from_stats(products),
        "weekly_sales_growth": with_growth(weekly, ["iso_week"], "revenue"),
        "average_sale_value": products.agg(ratio(F.sum("revenue"), F.sum("lines")).alias("avg_sale_value")),
        "sales_by_weekday": rank_weekdays(weekdays),
        "profit_by_product": rank_profit(products, stored=True),
        "net_sales_by_product": products.select("product", F.col("revenue").alias("net_sales")),
        "segment_comparison": segment_measures(products, clothing_segments()),
    }


def long_table(results: dict[str, DataFrame], by: Sequence[str] = ()) -> DataFrame:
    """Stack the results given (all nine, or those available) into (section, label, metric, value), after the columns ``by``."""
    parts = []
    for section in [s for s in SECTIONS if s in results]:
        label_col, metrics = LONG_LAYOUT[section]
        df = results[section]
        label = F.col(label_col).cast("string") if label_col else F.lit(None).cast("string")
        if not metrics:
            part = df.select(*by, label.alias("label"), F.lit("product").alias("metric"), F.lit(None).cast("double").alias("value"))
        else:
            wide = df.select(*by, label.alias("label"), *[F.col(m).cast("double").alias(m) for m in metrics])
            part = wide.unpivot([*by, "label"], metrics, "metric", "value")
        parts.append(part.select(*by, F.lit(section).alias("section"), "label", "metric", "value"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def publish_report(
    spark: SparkSession,
    raw_lines: DataFrame,
    out_dir: str,
    sections: Iterable[str] | None = None,
    negatives: str = "abs",
) -> DataFrame:
    """Clean once, publish the chosen sections (all by default) and, once all
    nine are complete, the long table.  Returns the long table when it is
    published, else the long table of the sections published so far.
    ``negatives`` is the sign policy of the cleaning (see ``prepare_lines``).
    """
    out_dir = out_dir.rstrip("/")
    chosen = list(sections) if sections is not None else list(SECTIONS)
    publish(clean_lines(raw_lines, negatives=negatives), f"{out_dir}/clean_lines")
    clean = read_published(spark, f"{out_dir}/clean_lines")

    products = product_stats(clean).persist(StorageLevel.MEMORY_AND_DISK)
    calendar = calendar_stats(clean).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        results = report_results(products, calendar)
        publish_all({f"{out_dir}/{name}": results[name] for name in chosen})
    finally:
        products.unpersist()
        calendar.unpersist()

    done = {n: read_published(spark, f"{out_dir}/{n}") for n in SECTIONS if completed_attempt(spark, f"{out_dir}/{n}")}
    if len(done) < len(SECTIONS):
        return long_table(done)
    publish(long_table(done), f"{out_dir}/long_table")
    return read_published(spark, f"{out_dir}/long_table")


def publish_csv_report(spark: SparkSession, csv_lines: DataFrame, out_dir: str) -> DataFrame:
    """The report from the physical lines of CSV exports (see ``read_upload_lines``).

    Prices and costs may have decimals, which all sums keep.  Lines that fail
    validation are published as ``quarantine``, with their reason.
    """
    out_dir = out_dir.rstrip("/")
    publish(parse_upload_lines(csv_lines, fractions=True), f"{out_dir}/parsed")
    parsed = read_published(spark, f"{out_dir}/parsed")
    publish(quarantined_lines(parsed), f"{out_dir}/quarantine")
    return publish_report(spark, valid_invoice_lines(parsed), out_dir)


# ---------------------------------------------------------------- dashboard

SEGMENT_NAMES = {"upper": "ropa superior", "lower": "ropa inferior"}


def _json(*fields: F.Column) -> F.Column:
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def dashboard_records(results: dict[str, DataFrame]) -> DataFrame:
    """The records each dashboard widget receives: (widget, position, record JSON).

    Field names are the ones the shop's dashboard expects.
    """
    products = results["product_catalog"]
    # The product-list widget takes the whole catalogue as one list: one
    # group whose size is the number of products, not of lines.
    by_name = F.array_sort(F.collect_list(F.struct(F.col("product").isNull().alias("missing"), F.col("product").alias("p"))))
    w1 = products.agg(F.transform(by_name, lambda s: s["p"]).alias("names")).select(
        F.lit(1).alias("widget"), F.lit(1).cast("long").alias("position"), _json(F.col("names").alias("Lista productos")).alias("record")
    )
    w2 = results["units_by_product"].select(
        F.lit(2).alias("widget"), F.col("rank").alias("position"),
        _json(F.col("product").alias("name"), F.col("units").alias("value")).alias("record"),
    )
    margin = rank_rows(results["margin_by_product"], [F.col("product").asc_nulls_last()], "position")
    w3 = margin.select(
        F.lit(3).alias("widget"), "position",
        _json(F.col("product").alias("name"), F.col("margin_pct").alias("Porcentaje de ganancias")).alias("record"),
    )
    weekly = results["weekly_sales_growth"].withColumn(
        "position", F.row_number().over(Window.orderBy("iso_week")).cast("long")
    )
    w4 = weekly.select(
        F.lit(4).alias("widget"), "position",
        _json(F.col("iso_week").alias("semana"), F.col("revenue").alias("precio_total"), F.col("growth_pct").alias("tasa_crecimiento")).alias("record"),
    )
    w5 = results["average_sale_value"].select(
        F.lit(5).alias("widget"), F.lit(1).cast("long").alias("position"),
        _json(
            F.lit("success").alias("color"),
            F.lit("outlined").alias("variant"),
            F.lit("promedio del precio de facturas").alias("description"),
            F.lit("Promedio por venta").alias("title"),
            F.lit("right").alias("align"),
            round2("avg_sale_value").alias("value"),
        ).alias("record"),
    )
    w6 = results["sales_by_weekday"].select(
        F.lit(6).alias("widget"), F.col("rank").alias("position"),
        _json(F.col("weekday").alias("productos"), F.col("sales_count").alias("ventas")).alias("record"),
    )
    w7 = results["profit_by_product"].select(
        F.lit(7).alias("widget"), F.col("rank").alias("position"),
        _json(F.col("product").alias("name"), F.col("profit").alias("value")).alias("record"),
    )
    net = rank_rows(results["net_sales_by_product"], [F.col("product").asc_nulls_last()], "position")
    w8 = net.select(
        F.lit(8).alias("widget"), "position",
        _json(F.col("product").alias("producto"), F.col("net_sales").alias("venta")).alias("record"),
    )
    seg_name = F.create_map(*[F.lit(x) for kv in SEGMENT_NAMES.items() for x in kv])
    seg_pos = F.when(F.col("segment") == "upper", 1).otherwise(2).cast("long")
    w9 = results["segment_comparison"].select(
        F.lit(9).alias("widget"), seg_pos.alias("position"),
        _json(
            seg_name[F.col("segment")].alias("name"),
            F.col("total_cost").alias("coste total"),
            F.col("net_sales").alias("ventas netas"),
            F.col("profit").alias("ganancias"),
            F.col("avg_cost").alias("coste promedio"),
            F.col("avg_price").alias("precio venta promedio"),
        ).alias("record"),
    )
    out = w1
    for part in (w2, w3, w4, w5, w6, w7, w8, w9):
        out = out.unionByName(part)
    return out.select(F.col("widget").cast("int").alias("widget"), "position", "record")


WIDGET_NAMES = {
    1: "product_list",
    2: "units_rose",
    3: "margin_bars",
    4: "weekly_growth_line",
    5: "average_sale_indicator",
    6: "weekday_bars",
    7: "profit_rose",
    8: "net_sales_table",
    9: "segment_radar",
}


def publish_dashboard_records(records: DataFrame, out_dir: str) -> None:
    """Write each widget's records, in position order, as its own JSON-lines dataset."""
    for widget, name in WIDGET_NAMES.items():
        part = records.where(F.col("widget") == widget).orderBy("position").select("record")
        publish(part, f"{out_dir.rstrip('/')}/{widget}_{name}", fmt="text")


# ---------------------------------------------------------------- reference SQL
# DuckDB statement over ``invoice_lines`` for the long table, built from the
# reference statements of the nine sections.


def _section(section: str, label: str, metric: str, value: str, sql: str) -> str:
    return f"SELECT '{section}' AS section, {label} AS label, '{metric}' AS metric, {value} AS value FROM ({sql})"


def _long_table_sql() -> str:
    from tillroll.operators import periods, products, segments

    parts = [
        _section("product_catalog", "product", "product", "CAST(NULL AS DOUBLE)", products.PRODUCT_CATALOG_SQL),
        _section("units_by_product", "product", "units", "CAST(units AS DOUBLE)", products.UNITS_BY_PRODUCT_SQL),
        _section("margin_by_product", "product", "margin_pct", "CAST(margin_pct AS DOUBLE)", products.MARGIN_BY_PRODUCT_SQL),
        _section("weekly_sales_growth", "CAST(iso_week AS VARCHAR)", "revenue", "CAST(revenue AS DOUBLE)", periods.WEEKLY_SALES_GROWTH_SQL),
        _section("weekly_sales_growth", "CAST(iso_week AS VARCHAR)", "growth_pct", "growth_pct", periods.WEEKLY_SALES_GROWTH_SQL),
        _section("average_sale_value", "CAST(NULL AS VARCHAR)", "avg_sale_value", "avg_sale_value", periods.AVERAGE_SALE_VALUE_SQL),
        _section("sales_by_weekday", "weekday", "sales_count", "CAST(sales_count AS DOUBLE)", periods.SALES_BY_WEEKDAY_SQL),
        _section("profit_by_product", "product", "profit", "CAST(profit AS DOUBLE)", products.PROFIT_BY_PRODUCT_SQL),
        _section("net_sales_by_product", "product", "net_sales", "CAST(net_sales AS DOUBLE)", products.NET_SALES_BY_PRODUCT_SQL),
    ]
    for metric in ("total_cost", "net_sales", "profit", "avg_cost", "avg_price"):
        parts.append(_section("segment_comparison", "segment", metric, metric, segments.SEGMENT_COMPARISON_SQL))
    return "\nUNION ALL\n".join(parts)


SALES_REPORT_SQL = _long_table_sql()
