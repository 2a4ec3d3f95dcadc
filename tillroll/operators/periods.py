"""Results over time: days, weekdays, ISO weeks and calendar months.

Lines without a sale date are left out of every period result.  Growth
series use a window ordered by period over the aggregated series; its size
is bounded by the calendar (at most 53 rows per year), not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import iso_week, iso_week_start, iso_year, weekday_name
from tillroll.functions.numeric import growth_pct, ratio, sum0
from tillroll.operators.cleaning import lines_sql
from tillroll.operators.stats import materialize, product_stats


def _dated(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("invoice_date").isNotNull())


def _year_week() -> list[Column]:
    return [iso_year("invoice_date").alias("iso_year"), iso_week("invoice_date").alias("iso_week")]


def with_growth(series: DataFrame, order: list[str], value: str, signed_infinity: bool = False, by: Sequence[str] = ()) -> DataFrame:
    """Add ``growth_pct`` of ``value`` over the previous row present in ``order``, for each value of ``by`` apart."""
    w = Window.partitionBy(*by).orderBy(*order)
    return series.withColumn("growth_pct", growth_pct(value, F.lag(value).over(w), signed_infinity))


def weekly_sales_growth(lines: DataFrame, by_year: bool = False) -> DataFrame:
    """Revenue per ISO week number with the years merged, and growth over the previous week present.

    ``by_year=True`` keys by ISO year and week instead (see
    ``weekly_sales_growth_by_year``).
    """
    if by_year:
        return weekly_sales_growth_by_year(lines)
    weekly = _dated(lines).groupBy(iso_week("invoice_date").alias("iso_week")).agg(sum0("line_total").alias("revenue"))
    return with_growth(weekly, ["iso_week"], "revenue")


def weekly_sales_growth_by_year(lines: DataFrame) -> DataFrame:
    """Revenue per ISO year and week, with growth over the previous week present in time order."""
    weekly = _dated(lines).groupBy(*_year_week()).agg(sum0("line_total").alias("revenue"))
    return with_growth(weekly, ["iso_year", "iso_week"], "revenue")


def weekly_sales_growth_filled(lines: DataFrame) -> DataFrame:
    """Revenue over a continuous calendar of ISO weeks; weeks without sales are 0."""
    weekly = materialize(_dated(lines).groupBy(*_year_week()).agg(sum0("line_total").alias("revenue")))
    # The calendar spans the first to the last week present; it is generated
    # from the (small) weekly series, one row per week.
    monday = iso_week_start(F.col("iso_year"), F.col("iso_week"))
    bounds = weekly.agg(F.min(monday).alias("lo"), F.max(monday).alias("hi"))
    calendar = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence(F.col("lo"), F.col("hi"), F.expr("INTERVAL 7 DAYS"))).alias("monday")
    )
    calendar = calendar.select(iso_year("monday").alias("iso_year"), iso_week("monday").alias("iso_week"))
    filled = calendar.join(weekly, ["iso_year", "iso_week"], "left").select(
        "iso_year", "iso_week", F.coalesce("revenue", F.lit(0).cast("long")).alias("revenue")
    )
    return with_growth(filled, ["iso_year", "iso_week"], "revenue")


def weekly_units_growth(lines: DataFrame) -> DataFrame:
    """Units per ISO year and week with growth over the previous week present."""
    weekly = _dated(lines).groupBy(*_year_week()).agg(sum0("units").alias("units"))
    return with_growth(weekly, ["iso_year", "iso_week"], "units")


def weekly_net_sales_growth(lines: DataFrame) -> DataFrame:
    """Weekly revenue with reversals subtracted (units keep their raw sign), and growth."""
    net_total = F.col("unit_price") * F.col("raw_units")
    weekly = _dated(lines).groupBy(*_year_week()).agg(sum0(net_total).alias("revenue"))
    return with_growth(weekly, ["iso_year", "iso_week"], "revenue", signed_infinity=True)


def monthly_sales_growth(lines: DataFrame) -> DataFrame:
    """Revenue per calendar month and growth over the previous month present."""
    monthly = _dated(lines).groupBy(
        F.year("invoice_date").alias("year"), F.month("invoice_date").alias("month")
    ).agg(sum0("line_total").alias("revenue"))
    return with_growth(monthly, ["year", "month"], "revenue")


def weekly_profit(lines: DataFrame) -> DataFrame:
    """Lines, revenue and profit per ISO year and week."""
    return _dated(lines).groupBy(*_year_week()).agg(
        F.count(F.lit(1)).alias("lines"), sum0("line_total").alias("revenue"), sum0("line_profit").alias("profit")
    )


def weekly_cumulative_revenue(lines: DataFrame) -> DataFrame:
    """Weekly revenue and its running total since the first week."""
    weekly = _dated(lines).groupBy(*_year_week()).agg(sum0("line_total").alias("revenue"))
    w = Window.orderBy("iso_year", "iso_week").rowsBetween(Window.unboundedPreceding, 0)
    return weekly.withColumn("cumulative_revenue", F.sum("revenue").over(w))


def daily_revenue(lines: DataFrame) -> DataFrame:
    """Lines, units and revenue per sale date (days without lines are absent)."""
    return _dated(lines).groupBy(F.col("invoice_date").alias("date")).agg(
        F.count(F.lit(1)).alias("lines"), sum0("units").alias("units"), sum0("line_total").alias("revenue")
    )


def weekday_summary(lines: DataFrame) -> DataFrame:
    """Lines, units, revenue and profit per weekday."""
    return _dated(lines).groupBy(weekday_name("invoice_date").alias("weekday")).agg(
        F.count(F.lit(1)).alias("lines"),
        sum0("units").alias("units"),
        sum0("line_total").alias("revenue"),
        sum0("line_profit").alias("profit"),
    )


def sales_by_weekday(lines: DataFrame) -> DataFrame:
    """Number of lines per weekday, busiest first (a sale is one line)."""
    counts = _dated(lines).groupBy(weekday_name("invoice_date").alias("weekday")).agg(
        F.count(F.lit(1)).alias("sales_count")
    )
    # At most seven rows.
    w = Window.orderBy(F.col("sales_count").desc(), F.col("weekday").asc())
    return counts.withColumn("rank", F.row_number().over(w).cast("long"))


def average_sale_value(lines: DataFrame) -> DataFrame:
    """Revenue over the number of lines; every line counts in the divisor."""
    return lines.agg(ratio(sum0("line_total"), F.count(F.lit(1))).alias("avg_sale_value"))


def sales_totals(lines: DataFrame) -> DataFrame:
    """Whole-table totals every per-product and per-week result adds up to.

    One pass: the per-product statistics already hold every total, and the
    number of products is their count.
    """
    stats = product_stats(lines, names=["lines", "dated_lines", "revenue", "units", "profit"])
    return stats.agg(
        F.coalesce(F.sum("lines"), F.lit(0)).cast("long").alias("lines"),
        F.coalesce(F.sum("dated_lines"), F.lit(0)).cast("long").alias("dated_lines"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("long").alias("revenue"),
        F.coalesce(F.sum("units"), F.lit(0)).cast("long").alias("units"),
        F.coalesce(F.sum("profit"), F.lit(0)).cast("long").alias("profit"),
        F.count("product").alias("products"),
    )


def late_arrivals(lines: DataFrame) -> DataFrame:
    """Per ISO sale week: lines, lines landing more than 7 days after the sale, their revenue, and the largest delay."""
    tz = lines.sparkSession.conf.get("spark.sql.session.timeZone")
    landed = F.to_date(F.to_utc_timestamp(F.col("file_ts"), tz))
    delay = F.datediff(landed, F.col("invoice_date"))
    late = F.coalesce(delay > 7, F.lit(False))
    return _dated(lines).groupBy(*_year_week()).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(late, F.lit(1))).alias("late_lines"),
        sum0(F.when(late, F.col("line_total"))).alias("late_revenue"),
        F.max(delay).alias("max_delay_days"),
    )


# Quantiles of a sale line's value reported by ``sale_value_quantiles``.
SALE_VALUE_QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)


def sale_value_quantiles(lines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and upper percentiles of ``line_total``.

    ``percentile_approx`` merges fixed-size summaries computed per partition,
    so no task holds more than ``accuracy``-bounded state; the rank error is
    at most ``n / accuracy``.
    """
    qs = list(SALE_VALUE_QUANTILES)
    summary = lines.where(F.col("line_total").isNotNull()).agg(
        F.percentile_approx("line_total", qs, accuracy).alias("values")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("values").alias("value"))
    return summary.where(F.col("values").isNotNull()).select(F.inline(pairs)).select(
        F.col("q").cast("double").alias("q"), F.col("value").cast("long").alias("value")
    )


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over ``invoice_lines`` stating what the functions above return.

_L = lines_sql()
_SUM = "CAST(coalesce(sum({0}), 0) AS BIGINT)"
_YW = "CAST(isoyear(invoice_date) AS INTEGER) AS iso_year, CAST(weekofyear(invoice_date) AS INTEGER) AS iso_week"


def _growth_sql(value: str, order: str, signed: bool = False) -> str:
    zero = (
        f"CASE WHEN {value} > 0 THEN 'inf'::DOUBLE WHEN {value} < 0 THEN '-inf'::DOUBLE ELSE 0.0 END"
        if signed
        else f"CASE WHEN {value} = 0 THEN 0.0 ELSE 'inf'::DOUBLE END"
    )
    return f"""CASE WHEN lag({value}) OVER (ORDER BY {order}) IS NULL THEN 0.0
  WHEN lag({value}) OVER (ORDER BY {order}) = 0 THEN {zero}
  ELSE round_even(100.0 * ({value} - lag({value}) OVER (ORDER BY {order})) / lag({value}) OVER (ORDER BY {order}) * 100, 0) / 100 END"""


WEEKLY_SALES_GROWTH_SQL = _L + f"""SELECT iso_week, revenue, {_growth_sql('revenue', 'iso_week')} AS growth_pct FROM (
  SELECT CAST(weekofyear(invoice_date) AS INTEGER) AS iso_week, {_SUM.format('line_total')} AS revenue
  FROM lines WHERE invoice_date IS NOT NULL GROUP BY ALL)"""
WEEKLY_SALES_GROWTH_BY_YEAR_SQL = _L + f"""SELECT iso_year, iso_week, revenue, {_growth_sql('revenue', 'iso_year, iso_week')} AS growth_pct FROM (
  SELECT {_YW}, {_SUM.format('line_total')} AS revenue FROM lines WHERE invoice_date IS NOT NULL GROUP BY ALL)"""
WEEKLY_UNITS_GROWTH_SQL = _L + f"""SELECT iso_year, iso_week, units, {_growth_sql('units', 'iso_year, iso_week')} AS growth_pct FROM (
  SELECT {_YW}, {_SUM.format('units')} AS units FROM lines WHERE invoice_date IS NOT NULL GROUP BY ALL)"""
WEEKLY_NET_SALES_GROWTH_SQL = _L + f"""SELECT iso_year, iso_week, revenue, {_growth_sql('revenue', 'iso_year, iso_week', True)} AS growth_pct FROM (
  SELECT {_YW}, {_SUM.format('unit_price * raw_units')} AS revenue FROM lines WHERE invoice_date IS NOT NULL GROUP BY ALL)"""
WEEKLY_SALES_GROWTH_FILLED_SQL = _L + f""", weekly AS (
  SELECT {_YW}, {_SUM.format('line_total')} AS revenue FROM lines WHERE invoice_date IS NOT NULL GROUP BY ALL),
calendar AS (
  SELECT CAST(isoyear(m) AS INTEGER) AS iso_year, CAST(weekofyear(m) AS INTEGER) AS iso_week
  FROM (SELECT unnest(generate_series(date_trunc('week', min(invoice_date)), date_trunc('week', max(invoice_date)), INTERVAL 7 DAY)) AS m
        FROM lines WHERE invoice_date IS NOT NULL)),
filled AS (SELECT c.iso_year, c.iso_week, coalesce(w.revenue, 0) AS revenue FROM calendar c LEFT JOIN weekly w USING (iso_year, iso_week))
SELECT iso_year, iso_week, revenue, {_growth_sql('revenue', 'iso_year, iso_week')} AS growth_pct FROM filled"""
MONTHLY_SALES_GROWTH_SQL = _L + f"""SELECT year, month, revenue, {_growth_sql('revenue', 'year, month')} AS growth_pct FROM (
  SELECT CAST(year(invoice_date) AS INTEGER) AS year, CAST(month(invoice_date) AS INTEGER) AS month, {_SUM.format('line_total')} AS revenue
  FROM lines WHERE invoice_date IS NOT NULL GROUP BY ALL)"""
WEEKLY_PROFIT_SQL = _L + f"""SELECT {_YW}, count(*) AS lines, {_SUM.format('line_total')} AS revenue, {_SUM.format('line_profit')} AS profit
FROM lines WHERE invoice_date IS NOT NULL GROUP BY ALL"""
WEEKLY_CUMULATIVE_REVENUE_SQL = _L + f"""SELECT iso_year, iso_week, revenue,
  CAST(sum(revenue) OVER (ORDER BY iso_year, iso_week ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_revenue
FROM (SELECT {_YW}, {_SUM.format('line_total')} AS revenue FROM lines WHERE invoice_date IS NOT NULL GROUP BY ALL)"""
DAILY_REVENUE_SQL = _L + f"""SELECT invoice_date AS date, count(*) AS lines, {_SUM.format('units')} AS units, {_SUM.format('line_total')} AS revenue
FROM lines WHERE invoice_date IS NOT NULL GROUP BY ALL"""
WEEKDAY_SUMMARY_SQL = _L + f"""SELECT dayname(invoice_date) AS weekday, count(*) AS lines, {_SUM.format('units')} AS units,
  {_SUM.format('line_total')} AS revenue, {_SUM.format('line_profit')} AS profit
FROM lines WHERE invoice_date IS NOT NULL GROUP BY ALL"""
SALES_BY_WEEKDAY_SQL = _L + """SELECT weekday, sales_count, row_number() OVER (ORDER BY sales_count DESC, weekday) AS rank FROM (
  SELECT dayname(invoice_date) AS weekday, count(*) AS sales_count FROM lines WHERE invoice_date IS NOT NULL GROUP BY ALL)"""
AVERAGE_SALE_VALUE_SQL = _L + """SELECT CASE WHEN count(*) = 0 THEN NULL ELSE CAST(coalesce(sum(line_total), 0) AS DOUBLE) / count(*) END AS avg_sale_value FROM lines"""
SALES_TOTALS_SQL = _L + f"""SELECT count(*) AS lines, count(invoice_date) AS dated_lines, {_SUM.format('line_total')} AS revenue,
  {_SUM.format('units')} AS units, {_SUM.format('line_profit')} AS profit, count(DISTINCT product) AS products FROM lines"""
LATE_ARRIVALS_SQL = _L + f"""SELECT iso_year, iso_week, count(*) AS lines, count(*) FILTER (WHERE delay > 7) AS late_lines,
  CAST(coalesce(sum(line_total) FILTER (WHERE delay > 7), 0) AS BIGINT) AS late_revenue, CAST(max(delay) AS INTEGER) AS max_delay_days
FROM (SELECT *, {_YW}, datediff('day', invoice_date, CAST(timezone('UTC', file_ts) AS DATE)) AS delay
      FROM lines WHERE invoice_date IS NOT NULL) GROUP BY iso_year, iso_week"""
WEEKLY_REVENUE_SQL = _L + f"""SELECT {_YW}, count(*) AS lines, {_SUM.format('line_total')} AS revenue
FROM lines WHERE invoice_date IS NOT NULL GROUP BY ALL"""
