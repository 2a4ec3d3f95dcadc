"""How selling prices move: periods of one usual price, and typical prices over time.

Functions take lines as produced by ``prepare_lines``.  Lines are first
reduced to one row per spelling, day and price, or to a small sketch, so a
product that holds a third of all lines costs a few rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.cleaning import lines_sql
from tillroll.operators.stats import fold_keys, product_rollup


def price_intervals_by_product(lines: DataFrame) -> DataFrame:
    """When each product's usual price changed, and what it sold while each price held.

    The usual price of a day is the one most of the product's lines have
    (ties: the lowest).  An interval is a run of days with sales at one usual
    price; days without sales do not end it.  Lines without a date or price
    are left out; a null product is a product of its own.
    """
    priced = lines.where(F.col("invoice_date").isNotNull() & F.col("unit_price").isNotNull())
    one = F.lit(1).cast("long")
    measures = {"lines": one, "units": F.col("units"), "revenue": F.col("line_total")}
    per_price = product_rollup(priced, measures, keys=["invoice_date", "unit_price"])
    per_day = per_price.groupBy("product", "invoice_date").agg(
        F.max(F.struct("lines", (-F.col("unit_price")).alias("low"))).alias("usual"), *[F.sum(name).alias(name) for name in measures]
    )
    # One row per product and day of sale: the calendar bounds these windows.
    in_order = Window.partitionBy("product").orderBy("invoice_date")
    before = F.lag("usual.low").over(in_order)
    changed = per_day.withColumn("starts", (before.isNull() | (before != F.col("usual.low"))).cast("int"))
    numbered = changed.withColumn("interval", F.sum("starts").over(in_order))
    sums = lambda name: F.coalesce(F.sum(name), F.lit(0).cast("long"))
    return (
        numbered.groupBy("product", "interval", (-F.col("usual.low")).alias("price"))
        .agg(
            F.min("invoice_date").alias("first_date"),
            F.max("invoice_date").alias("last_date"),
            F.count(F.lit(1)).alias("days"),
            F.sum("lines").alias("lines"),
            (F.sum("lines") - F.sum("usual.lines")).alias("other_price_lines"),
            sums("units").alias("units"),
            sums("revenue").alias("revenue"),
        )
        .select("product", "first_date", "last_date", "price", "days", "lines", "other_price_lines", "units", "revenue")
    )


# Size of a price sketch: ranks are off by about half a percent of the lines, and
# summaries of up to this many lines are exact.
SKETCH_SIZE = 800

PRICE_QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)


def monthly_price_sketches(lines: DataFrame) -> DataFrame:
    """One small summary of the selling prices per product and month, worth keeping as a table.

    Returns product, year, month, lines (exact) and ``prices``, a quantile
    sketch that later merges with those of other months.  Lines without a
    product, date or price are left out.
    """
    priced = lines.where(F.col("product").isNotNull() & F.col("invoice_date").isNotNull() & F.col("unit_price").isNotNull())
    month = [F.year("invoice_date").alias("year"), F.month("invoice_date").alias("month")]
    per_spelling = priced.groupBy("product", *month).agg(
        F.count(F.lit(1)).alias("lines"), F.kll_sketch_agg_bigint("unit_price", SKETCH_SIZE).alias("prices")
    )
    return _merged(fold_keys(per_spelling), ["product", "year", "month"])


def _merged(sketches: DataFrame, keys: list[str]) -> DataFrame:
    return sketches.groupBy(*keys).agg(F.sum("lines").alias("lines"), F.kll_merge_agg_bigint("prices", SKETCH_SIZE).alias("prices"))


def price_quantiles_over_time(monthly: DataFrame, quantiles: Sequence[float] = PRICE_QUANTILES) -> DataFrame:
    """Typical prices per product in every month, quarter and year and over the whole time.

    ``monthly`` holds the summaries of ``monthly_price_sketches``; no line is
    read again.  Each price returned occurs among the lines of the period.
    """
    year, month = F.col("year").cast("string"), F.lpad(F.col("month").cast("string"), 2, "0")
    quarter = F.ceil(F.col("month") / 3).cast("string")
    periods = F.array(F.concat(year, F.lit("-"), month), F.concat(year, F.lit("-Q"), quarter), year, F.lit("all"))
    merged = _merged(monthly.select("product", F.explode(periods).alias("period"), "lines", "prices"), ["product", "period"])
    asked = F.array(*[F.lit(float(q)) for q in quantiles])
    found = F.arrays_zip(asked.alias("q"), F.kll_sketch_get_quantile_bigint("prices", asked).alias("price"))
    return merged.select("product", "period", "lines", F.inline(found)).select("product", "period", "q", "lines", "price")


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over ``invoice_lines``; quantiles are exact there.

_L = lines_sql()

PRICE_INTERVALS_BY_PRODUCT_SQL = _L + """, counted AS (
  SELECT product, invoice_date, unit_price, count(*) AS n FROM lines
  WHERE invoice_date IS NOT NULL AND unit_price IS NOT NULL GROUP BY ALL),
usual AS (
  SELECT product, invoice_date, unit_price AS price FROM counted
  QUALIFY row_number() OVER (PARTITION BY product, invoice_date ORDER BY n DESC, unit_price) = 1),
runs AS (
  SELECT *, row_number() OVER (PARTITION BY product ORDER BY invoice_date)
    - row_number() OVER (PARTITION BY product, price ORDER BY invoice_date) AS run FROM usual)
SELECT r.product, min(r.invoice_date) AS first_date, max(r.invoice_date) AS last_date, r.price,
  count(DISTINCT r.invoice_date) AS days, count(*) AS lines, count(*) FILTER (WHERE l.unit_price != r.price) AS other_price_lines,
  CAST(coalesce(sum(l.units), 0) AS BIGINT) AS units, CAST(coalesce(sum(l.line_total), 0) AS BIGINT) AS revenue
FROM runs r JOIN lines l ON l.product IS NOT DISTINCT FROM r.product AND l.invoice_date = r.invoice_date AND l.unit_price IS NOT NULL
GROUP BY r.product, r.price, r.run"""
PRICE_RANKS_SQL = _L + """SELECT product, period, unit_price AS price, count(*) AS lines FROM (
  SELECT *, unnest([strftime(invoice_date, '%Y-%m'), year(invoice_date) || '-Q' || quarter(invoice_date),
    CAST(year(invoice_date) AS VARCHAR), 'all']) AS period
  FROM lines WHERE product IS NOT NULL AND invoice_date IS NOT NULL AND unit_price IS NOT NULL) GROUP BY ALL"""
