"""Comparisons between product segments.

Segment membership depends only on the cleaned product, so every segment
measure is computed from the per-product statistics (one small row per
product) rather than from the lines: one scan of the lines serves all
segments, and overlapping segments cost nothing extra.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import iso_week, iso_year
from tillroll.functions.numeric import ratio, round2
from tillroll.operators.cleaning import lines_sql
from tillroll.operators.stats import materialize, product_stats

# The shop's two clothing segments.  They overlap on purpose: a dress
# ("vestido") is lower-body clothing and is not excluded from upper-body
# clothing, and any product that is neither trousers nor skirt (a NULL
# product included) counts as upper-body.
LOWER_BODY = ("pantalon", "falda", "vestido")
NOT_UPPER_BODY = ("pantalon", "falda")


def clothing_segments() -> dict[str, Column]:
    """Label -> membership predicate over the cleaned ``product`` column."""
    product = F.col("product")
    return {
        "upper": ~F.coalesce(product.isin(*NOT_UPPER_BODY), F.lit(False)),
        "lower": F.coalesce(product.isin(*LOWER_BODY), F.lit(False)),
    }


_SUMS = ("lines", "units", "revenue", "profit", "cost_total", "price_sum", "price_n", "cost_sum", "cost_n")


def _measures(row_totals: bool) -> list[Column]:
    def c(name: str) -> Column:
        return F.col(name)

    avg_cost = ratio(c("cost_sum"), c("cost_n"))
    avg_price = ratio(c("price_sum"), c("price_n"))
    if row_totals:
        total_cost = c("cost_total").cast("double")
        net_sales = c("revenue").cast("double")
    else:
        # The shop's established figures: products of aggregates, in doubles.
        total_cost = avg_cost * c("units").cast("double")
        net_sales = c("price_sum").cast("double") * c("units").cast("double")
    return [
        round2(total_cost).alias("total_cost"),
        round2(net_sales).alias("net_sales"),
        round2(c("profit")).alias("profit"),
        round2(avg_cost).alias("avg_cost"),
        round2(avg_price).alias("avg_price"),
    ]


def segment_measures(stats: DataFrame, segments: dict[str, Column], row_totals: bool = False, by: Sequence[str] = ()) -> DataFrame:
    """Five segment measures from per-product statistics, one row per segment, in the given order.

    Every segment yields a row, also an empty one (means are NULL there).  With
    ``by``, each value of those columns gets its own rows.
    """
    labels = list(segments)
    sums = stats.groupBy(*by).agg(
        *[
            F.coalesce(F.sum(F.when(pred, F.col(s))), F.lit(0).cast("long")).alias(f"s{i}_{s}")
            for i, pred in enumerate(segments.values())
            for s in _SUMS
        ]
    )
    rows = [
        F.struct(F.lit(label).alias("segment"), F.lit(i).alias("pos"), *[F.col(f"s{i}_{s}").alias(s) for s in _SUMS])
        for i, label in enumerate(labels)
    ]
    long = sums.select(*by, F.inline(F.array(*rows)))
    return long.orderBy(*by, "pos").select(*by, "segment", *_measures(row_totals))


def segment_comparison(
    lines: DataFrame, row_totals: bool = False, segments: dict[str, Column] | None = None
) -> DataFrame:
    """Upper- against lower-body clothing on five measures.

    By default ``total_cost`` is ``mean(cost) * sum(units)`` and ``net_sales``
    is ``sum(price) * sum(units)``, as the shop's established report defines
    them; ``row_totals=True`` sums ``cost * units`` and ``price * units``
    line by line instead.  ``segments`` (label -> predicate over the cleaned
    ``product``) compares other segments; they may overlap.
    """
    return segment_measures(product_stats(lines), segments or clothing_segments(), row_totals=row_totals)


def segment_comparison_by_rules(lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Compare every segment defined in a rules table (segment, rule, product).

    A line is in a segment if its cleaned product is among the segment's
    ``include`` names (or the segment has none) and not among its
    ``exclude`` names; a NULL product matches no name.  Membership is
    resolved with equi-joins on the product name: a segment without
    include names is "all products" minus its excluded ones, so no product
    is ever paired with every segment.
    """
    stats = materialize(product_stats(lines).select("product", *_SUMS))
    rules = rules.select("segment", "rule", "product").distinct()
    includes = rules.where(F.col("rule") == "include").select("segment", "product")
    excludes = rules.where(F.col("rule") == "exclude").select("segment", "product")
    segments = rules.groupBy("segment").agg(F.max((F.col("rule") == "include").cast("int")).alias("has_includes"))

    summed = [F.sum(s).alias(s) for s in _SUMS]
    # Segments with include names: included products that are not excluded.
    included = (
        includes.join(excludes, ["segment", "product"], "left_anti")
        .join(stats, "product")
        .groupBy("segment")
        .agg(*summed)
    )
    # Segments without include names: everything minus the excluded products.
    excluded = excludes.join(stats, "product").groupBy("segment").agg(*summed)
    everything = stats.select(F.struct(*[F.sum(s).alias(s) for s in _SUMS]).alias("t")).scalar()

    joined = segments.join(included.select("segment", *[F.col(s).alias(f"i_{s}") for s in _SUMS]), "segment", "left")
    joined = joined.join(excluded.select("segment", *[F.col(s).alias(f"e_{s}") for s in _SUMS]), "segment", "left")
    zero = F.lit(0).cast("long")
    resolved = joined.select(
        "segment",
        *[
            F.when(F.col("has_includes") == 1, F.coalesce(F.col(f"i_{s}"), zero))
            .otherwise(F.coalesce(everything[s], zero) - F.coalesce(F.col(f"e_{s}"), zero))
            .alias(s)
            for s in _SUMS
        ],
    )
    return resolved.select("segment", "lines", *_measures(row_totals=False))


def segment_weekly_revenue(lines: DataFrame) -> DataFrame:
    """Lines, units and revenue of the clothing segments per ISO year and week."""
    dated = lines.where(F.col("invoice_date").isNotNull())
    weekly = product_stats(
        dated,
        keys=[iso_year("invoice_date").alias("iso_year"), iso_week("invoice_date").alias("iso_week")],
        names=["lines", "units", "revenue"],
    )
    # Each (product, week) row goes to each segment it belongs to: at most one copy per segment.
    segs = clothing_segments()
    labels = F.filter(
        F.array(*[F.when(pred, F.lit(label)) for label, pred in segs.items()]), lambda x: x.isNotNull()
    )
    tagged = weekly.select(F.explode(labels).alias("segment"), "iso_year", "iso_week", "lines", "units", "revenue")
    return tagged.groupBy("segment", "iso_year", "iso_week").agg(
        F.sum("lines").cast("long").alias("lines"),
        F.sum("units").cast("long").alias("units"),
        F.sum("revenue").cast("long").alias("revenue"),
    )


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over ``invoice_lines`` (and ``segment_rules``) stating
# what the functions above return.

_L = lines_sql()
_R2 = "round_even(({0}) * 100, 0) / 100"


def _segment_sql(row_totals: bool) -> str:
    if row_totals:
        tc = "CAST(coalesce(sum(unit_cost * units), 0) AS DOUBLE)"
        ns = "CAST(coalesce(sum(line_total), 0) AS DOUBLE)"
    else:
        tc = "avg(unit_cost) * CAST(coalesce(sum(units), 0) AS DOUBLE)"
        ns = "CAST(coalesce(sum(unit_price), 0) AS DOUBLE) * CAST(coalesce(sum(units), 0) AS DOUBLE)"
    measures = f"""{_R2.format(tc)} AS total_cost, {_R2.format(ns)} AS net_sales,
    {_R2.format('CAST(coalesce(sum(line_profit), 0) AS DOUBLE)')} AS profit,
    {_R2.format('avg(unit_cost)')} AS avg_cost, {_R2.format('avg(unit_price)')} AS avg_price"""
    return _L + f"""SELECT 'upper' AS segment, {measures} FROM lines WHERE NOT coalesce(product IN ('pantalon', 'falda'), false)
UNION ALL
SELECT 'lower' AS segment, {measures} FROM lines WHERE coalesce(product IN ('pantalon', 'falda', 'vestido'), false)"""


SEGMENT_COMPARISON_SQL = _segment_sql(False)
SEGMENT_COMPARISON_ROW_TOTALS_SQL = _segment_sql(True)
SEGMENT_COMPARISON_BY_RULES_SQL = _L + f""", segs AS (
  SELECT segment, bool_or(rule = 'include') AS has_includes FROM segment_rules GROUP BY segment),
member AS (
  SELECT s.segment, l.* FROM segs s JOIN lines l
    ON (NOT s.has_includes OR l.product IN (SELECT product FROM segment_rules r WHERE r.segment = s.segment AND r.rule = 'include'))
   AND NOT coalesce(l.product IN (SELECT product FROM segment_rules r WHERE r.segment = s.segment AND r.rule = 'exclude'), false)
   AND (l.product IS NOT NULL OR NOT s.has_includes))
SELECT s.segment, count(m.line_no) AS lines,
  {_R2.format('avg(m.unit_cost) * CAST(coalesce(sum(m.units), 0) AS DOUBLE)')} AS total_cost,
  {_R2.format('CAST(coalesce(sum(m.unit_price), 0) AS DOUBLE) * CAST(coalesce(sum(m.units), 0) AS DOUBLE)')} AS net_sales,
  {_R2.format('CAST(coalesce(sum(m.line_profit), 0) AS DOUBLE)')} AS profit,
  {_R2.format('avg(m.unit_cost)')} AS avg_cost, {_R2.format('avg(m.unit_price)')} AS avg_price
FROM segs s LEFT JOIN member m ON m.segment = s.segment GROUP BY s.segment"""
SEGMENT_WEEKLY_REVENUE_SQL = _L + """SELECT segment, CAST(isoyear(invoice_date) AS INTEGER) AS iso_year, CAST(weekofyear(invoice_date) AS INTEGER) AS iso_week,
  count(*) AS lines, CAST(coalesce(sum(units), 0) AS BIGINT) AS units, CAST(coalesce(sum(line_total), 0) AS BIGINT) AS revenue
FROM (SELECT 'upper' AS segment, * FROM lines WHERE NOT coalesce(product IN ('pantalon', 'falda'), false)
      UNION ALL SELECT 'lower' AS segment, * FROM lines WHERE coalesce(product IN ('pantalon', 'falda', 'vestido'), false))
WHERE invoice_date IS NOT NULL GROUP BY ALL"""
