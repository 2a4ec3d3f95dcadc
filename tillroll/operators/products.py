"""Per-product results.

Every function takes lines as produced by ``prepare_lines`` or
``clean_lines`` (raw or cleaned product names both work) and returns a
DataFrame with one row per cleaned product, unless stated otherwise.
A NULL product forms its own group; the empty string is a product.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import iso_week, iso_year, weekday_name
from tillroll.functions.numeric import growth_pct, ratio, round2, truncate_to_long
from tillroll.operators.ranking import rank_rows, top_n
from tillroll.functions.text import fold_product
from tillroll.operators.cleaning import lines_sql
from tillroll.operators.stats import fold_keys, materialize, product_keys, product_rollup, product_stats


def _margin(avg_top: str, avg_base: str, divide_by: str) -> F.Column:
    """``((avg_top - avg_base) / avg_<divide_by>) * 100`` in doubles, truncated toward zero."""
    base = F.col(divide_by)
    raw = ((F.col(avg_top) - F.col(avg_base)) / base) * F.lit(100.0)
    return F.when(base.isNotNull() & (base != 0), truncate_to_long(raw))


def product_catalog(lines: DataFrame) -> DataFrame:
    """Distinct cleaned products on sale; adding spellings of a listed product adds no row."""
    return product_keys(lines)


def rank_units(stats: DataFrame, stored: bool = False) -> DataFrame:
    """Rank per-product statistics by units, best first (ties by name, NULL product last)."""
    return rank_rows(stats, [F.col("units").desc(), F.col("product").asc_nulls_last()], stored=stored).select(
        "product", "units", "rank"
    )


def rank_profit(stats: DataFrame, stored: bool = False) -> DataFrame:
    """Rank per-product statistics by profit, highest first (ties by name, NULL product last)."""
    return rank_rows(stats, [F.col("profit").desc(), F.col("product").asc_nulls_last()], stored=stored).select(
        "product", "profit", "rank"
    )


def units_by_product(lines: DataFrame) -> DataFrame:
    """Units sold per product, ranked best to worst (ties by name, NULL product last)."""
    return rank_units(product_stats(lines, names=["units"]))


def profit_by_product(lines: DataFrame) -> DataFrame:
    """Absolute profit per product, ``sum((price - cost) * units)``, highest first."""
    return rank_profit(product_stats(lines, names=["profit"]))


def net_sales_by_product(lines: DataFrame) -> DataFrame:
    """``sum(price * units)`` per product; with absolute amounts nothing is netted off."""
    return product_stats(lines, names=["revenue"]).select("product", F.col("revenue").alias("net_sales"))


def _with_averages(stats: DataFrame) -> DataFrame:
    # Averages divide by every line of the product, lines with a NULL amount included.
    return stats.withColumns(
        {
            "avg_price": F.col("price_sum").cast("double") / F.col("lines").cast("double"),
            "avg_cost": F.col("cost_sum").cast("double") / F.col("lines").cast("double"),
        }
    )


def margin_from_stats(stats: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unweighted price margin from statistics per ``by`` and product (lines, price_sum, cost_sum)."""
    return _with_averages(stats).select(*by, "product", _margin("avg_price", "avg_cost", "avg_price").alias("margin_pct"))


def margin_by_product(lines: DataFrame) -> DataFrame:
    """Unweighted price margin: ``trunc(((avg_price - avg_cost) / avg_price) * 100)``.

    Each average is a sum over the product's row count, so units do not
    weigh in.  NULL when the average price is 0.
    """
    return margin_from_stats(product_stats(lines, names=["lines", "price_sum", "cost_sum"]))


def margin_on_cost_by_product(lines: DataFrame) -> DataFrame:
    """Markup on the average cost: ``trunc(((avg_price - avg_cost) / avg_cost) * 100)``."""
    stats = _with_averages(product_stats(lines, names=["lines", "price_sum", "cost_sum"]))
    return stats.select("product", _margin("avg_price", "avg_cost", "avg_cost").alias("markup_pct"))


def weighted_margin_by_product(lines: DataFrame) -> DataFrame:
    """Profit as a percentage of revenue per product, rounded to 2 places."""
    stats = product_stats(lines, names=["revenue", "profit"])
    return stats.select(
        "product",
        "revenue",
        "profit",
        round2(ratio(F.col("profit") * F.lit(100.0), "revenue")).alias("margin_pct"),
    )


def product_summary(lines: DataFrame) -> DataFrame:
    """All per-product measures in one table."""
    stats = _with_averages(product_stats(lines))
    return stats.select(
        "product",
        "lines",
        "units",
        "revenue",
        "cost_total",
        "profit",
        "avg_price",
        "avg_cost",
        _margin("avg_price", "avg_cost", "avg_price").alias("margin_pct"),
    )


def revenue_share_by_product(lines: DataFrame) -> DataFrame:
    """Each product's share of total revenue in percent (unrounded)."""
    stats = materialize(product_stats(lines, names=["revenue"]))
    total = stats.select(F.sum("revenue")).scalar()
    return stats.select("product", "revenue", ratio(F.col("revenue") * F.lit(100.0), total).alias("share_pct"))


def abc_classification(lines: DataFrame) -> DataFrame:
    """ABC classes by cumulative revenue share.

    Products are ranked by revenue (ties by name); ``cum_share`` is the
    revenue of this and all better-ranked products over the total.  Class A
    up to 80 % (and always the top product), B up to 95 %, C beyond.
    Lines without a product are left out.
    """
    # Filter on the raw name: a filter on the folded name would be pushed
    # below the aggregation and fold every line.  Folding keeps non-NULLs.
    stats = materialize(product_stats(lines.where(F.col("product").isNotNull()), names=["revenue"]))
    ranked = rank_rows(stats, [F.col("revenue").desc(), F.col("product").asc()], running=["revenue"], stored=True)
    total = stats.select(F.sum("revenue")).scalar()
    cum_share = ratio("running_revenue", total)
    klass = (
        F.when(cum_share.isNull(), F.lit("C"))
        .when((cum_share <= 0.8) | (F.col("rank") == 1), F.lit("A"))
        .when(cum_share <= 0.95, F.lit("B"))
        .otherwise(F.lit("C"))
    )
    return ranked.select("product", "revenue", "rank", cum_share.alias("cum_share"), klass.alias("class"))


def best_worst_sellers(lines: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` best and ``n`` worst sellers by units (lines without a product left out)."""
    stats = product_stats(lines.where(F.col("product").isNotNull()), names=["units"])
    best = top_n(stats, [F.col("units").desc(), F.col("product").asc()], n).withColumn("list", F.lit("best"))
    worst = top_n(stats, [F.col("units").asc(), F.col("product").asc()], n).withColumn("list", F.lit("worst"))
    return best.unionByName(worst).select("list", "rank", "product", "units")


def loss_making_lines(lines: DataFrame) -> DataFrame:
    """Per product, lines sold at a cost above the price and the money lost on them."""
    loss_line = (
        F.col("unit_cost").isNotNull()
        & F.col("unit_price").isNotNull()
        & F.col("units").isNotNull()
        & (F.col("unit_cost") > F.col("unit_price"))
    )
    rolled = product_rollup(
        lines,
        {
            "loss_lines": loss_line.cast("long"),
            "loss": F.when(loss_line, (F.col("unit_cost") - F.col("unit_price")) * F.col("units")),
            "lines": F.lit(1).cast("long"),
        },
    )
    return rolled.where(F.col("loss_lines") > 0).select(
        "product", "loss_lines", F.coalesce("loss", F.lit(0).cast("long")).alias("loss"), "lines"
    )


def returns_by_product(lines: DataFrame) -> DataFrame:
    """Reversal lines (raw price and raw units both negative) per product.

    These are the lines the default cleaning counts as extra sales.
    """
    reversal = F.coalesce((F.col("raw_unit_price") < 0) & (F.col("raw_units") < 0), F.lit(False))
    rolled = product_rollup(
        lines.where(reversal),
        {"reversal_lines": F.lit(1).cast("long"), "units": F.abs("raw_units"), "value": F.abs("raw_unit_price") * F.abs("raw_units")},
    )
    return rolled.select(
        "product",
        "reversal_lines",
        F.coalesce("units", F.lit(0).cast("long")).alias("units"),
        F.coalesce("value", F.lit(0).cast("long")).alias("value"),
    )


def net_revenue_by_product(lines: DataFrame) -> DataFrame:
    """Gross sales (absolute amounts) beside net sales (units keep their sign)."""
    rolled = product_rollup(
        lines,
        {"gross_sales": F.col("line_total"), "net_sales": F.col("unit_price") * F.col("raw_units")},
    )
    return rolled.select(
        "product",
        F.coalesce("gross_sales", F.lit(0).cast("long")).alias("gross_sales"),
        F.coalesce("net_sales", F.lit(0).cast("long")).alias("net_sales"),
    )


def monthly_margin_by_product(lines: DataFrame) -> DataFrame:
    """The unweighted price margin per product and calendar month of sale."""
    dated = lines.where(F.col("invoice_date").isNotNull())
    stats = _with_averages(
        product_stats(
            dated,
            keys=[F.year("invoice_date").alias("year"), F.month("invoice_date").alias("month")],
            names=["lines", "price_sum", "cost_sum"],
        )
    )
    return stats.select(
        "product", "year", "month", "lines", _margin("avg_price", "avg_cost", "avg_price").alias("margin_pct")
    )


def product_lifecycle(lines: DataFrame) -> DataFrame:
    """First and last sale date, active days and ISO weeks, and line count per product."""
    # Aggregate down to (spelling, day) first: all later steps are small.
    per_day = lines.groupBy("product", "invoice_date").agg(F.count(F.lit(1)).alias("lines"))
    per_day = fold_keys(per_day).groupBy("product", "invoice_date").agg(F.sum("lines").alias("lines"))
    per_week = per_day.groupBy(
        "product", iso_year("invoice_date").alias("y"), iso_week("invoice_date").alias("w")
    ).agg(
        F.sum("lines").alias("lines"),
        F.count("invoice_date").alias("days"),
        F.min("invoice_date").alias("first_date"),
        F.max("invoice_date").alias("last_date"),
    )
    return per_week.groupBy("product").agg(
        F.sum("lines").cast("long").alias("lines"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum("days").cast("long").alias("active_days"),
        F.count("w").alias("active_weeks"),
    )


def product_weekday_counts(lines: DataFrame) -> DataFrame:
    """Lines and units per product and weekday of sale."""
    dated = lines.where(F.col("invoice_date").isNotNull())
    stats = product_stats(dated, keys=[weekday_name("invoice_date").alias("weekday")], names=["lines", "units"])
    return stats.select("product", "weekday", "lines", "units")


def weekly_revenue_by_product(lines: DataFrame) -> DataFrame:
    """Lines, units and revenue per product and ISO year-week."""
    dated = lines.where(F.col("invoice_date").isNotNull())
    stats = product_stats(
        dated,
        keys=[iso_year("invoice_date").alias("iso_year"), iso_week("invoice_date").alias("iso_week")],
        names=["lines", "units", "revenue"],
    )
    return stats.select("product", "iso_year", "iso_week", "lines", "units", "revenue")


def weekly_growth_by_product(lines: DataFrame) -> DataFrame:
    """Week-over-week revenue growth of every product, over the weeks it sold in."""
    weekly = weekly_revenue_by_product(lines).select("product", "iso_year", "iso_week", "revenue")
    # One window partition per product: its size is the number of weeks it sold in.
    w = Window.partitionBy("product").orderBy("iso_year", "iso_week")
    return weekly.withColumn("growth_pct", growth_pct("revenue", F.lag("revenue").over(w)))


def weekly_top_products(lines: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` products with most revenue in each ISO year-week (ties by name)."""
    dated = lines.where(F.col("invoice_date").isNotNull() & F.col("product").isNotNull())
    weekly = product_stats(
        dated,
        keys=[iso_year("invoice_date").alias("iso_year"), iso_week("invoice_date").alias("iso_week")],
        names=["revenue"],
    )
    w = Window.partitionBy("iso_year", "iso_week").orderBy(F.col("revenue").desc(), F.col("product").asc())
    ranked = weekly.withColumn("rank", F.row_number().over(w).cast("long")).where(F.col("rank") <= n)
    return ranked.select("iso_year", "iso_week", "rank", "product", "revenue")


def product_name_fold(lines: DataFrame) -> DataFrame:
    """Each distinct raw spelling, the name it folds to and its line count."""
    per_spelling = (
        lines.where(F.col("product").isNotNull())
        .groupBy(F.col("product").alias("raw_product"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    return per_spelling.select("raw_product", fold_product("raw_product").alias("product"), "lines")


def product_spelling_variants(lines: DataFrame) -> DataFrame:
    """How many raw spellings fold into each product, and the most common one."""
    per_spelling = (
        lines.where(F.col("product").isNotNull())
        .groupBy(F.col("product").alias("raw_product"))
        .agg(F.count(F.lit(1)).alias("lines"))
        .withColumn("product", fold_product("raw_product"))
    )
    # Most lines first, then the smallest text in binary order.
    top = F.min_by("raw_product", F.struct((-F.col("lines")).alias("neg"), F.col("raw_product").alias("raw")))
    out = per_spelling.groupBy("product").agg(
        F.count(F.lit(1)).alias("spellings"),
        F.sum("lines").cast("long").alias("lines"),
        top.alias("top_spelling"),
        F.max("lines").alias("top_lines"),
    )
    return out.select(
        "product",
        "spellings",
        "lines",
        "top_spelling",
        (F.col("top_lines").cast("double") / F.col("lines").cast("double")).alias("top_share"),
    )


def approx_invoices_by_product(lines: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Approximate distinct invoices per product, and exact line counts.

    Each raw spelling gets a HyperLogLog sketch of its invoice numbers; the
    sketches of the spellings of one product are unioned.  Sketches are
    small and mergeable, so a hot product never gathers its invoice numbers
    in one place.  ``lg_config_k=12`` gives about 1.6 % standard error.
    """
    with_invoice = lines.where(F.col("invoice_id").isNotNull())
    per_spelling = with_invoice.groupBy("product").agg(
        F.hll_sketch_agg("invoice_id", lg_config_k).alias("sketch"), F.count(F.lit(1)).alias("lines")
    )
    per_product = fold_keys(per_spelling).groupBy("product").agg(
        F.hll_union_agg("sketch", True).alias("sketch"), F.sum("lines").cast("long").alias("lines")
    )
    return per_product.select("product", F.hll_sketch_estimate("sketch").alias("invoices"), "lines")


def price_history_by_product(lines: DataFrame) -> DataFrame:
    """Lowest, highest and average selling price per product and calendar month.

    Spots price changes and discounts.  Lines without a sale date or price
    are left out; min and max merge across spellings like the sums do.
    """
    priced = lines.where(F.col("invoice_date").isNotNull() & F.col("unit_price").isNotNull())
    month = [F.year("invoice_date").alias("year"), F.month("invoice_date").alias("month")]
    per_spelling = priced.groupBy("product", *month).agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("unit_price").alias("min_price"),
        F.max("unit_price").alias("max_price"),
        F.sum("unit_price").alias("price_sum"),
    )
    per_product = fold_keys(per_spelling).groupBy("product", "year", "month").agg(
        F.sum("lines").cast("long").alias("lines"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
        F.sum("price_sum").alias("price_sum"),
    )
    return per_product.select(
        "product", "year", "month", "lines", "min_price", "max_price",
        (F.col("price_sum").cast("double") / F.col("lines")).alias("avg_price"),
    )


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the ``invoice_lines`` table stating what the
# functions above return; tests compare the two.

_L = lines_sql()
_SUM = "CAST(coalesce(sum({0}), 0) AS BIGINT)"
_MARGIN = """CASE WHEN coalesce(avg_price, 0) = 0 THEN NULL
  ELSE CAST(trunc(((avg_price - avg_cost) / avg_price) * 100) AS BIGINT) END"""
_AVGS = """CAST(coalesce(sum(unit_price), 0) AS DOUBLE) / count(*) AS avg_price,
  CAST(coalesce(sum(unit_cost), 0) AS DOUBLE) / count(*) AS avg_cost"""

PRODUCT_CATALOG_SQL = _L + "SELECT DISTINCT product FROM lines"
UNITS_BY_PRODUCT_SQL = _L + f"""SELECT product, units, row_number() OVER (ORDER BY units DESC, product ASC NULLS LAST) AS rank
FROM (SELECT product, {_SUM.format('units')} AS units FROM lines GROUP BY product)"""
PROFIT_BY_PRODUCT_SQL = _L + f"""SELECT product, profit, row_number() OVER (ORDER BY profit DESC, product ASC NULLS LAST) AS rank
FROM (SELECT product, {_SUM.format('line_profit')} AS profit FROM lines GROUP BY product)"""
NET_SALES_BY_PRODUCT_SQL = _L + f"SELECT product, {_SUM.format('line_total')} AS net_sales FROM lines GROUP BY product"
MARGIN_BY_PRODUCT_SQL = _L + f"""SELECT product, {_MARGIN} AS margin_pct
FROM (SELECT product, {_AVGS} FROM lines GROUP BY product)"""
MARGIN_ON_COST_BY_PRODUCT_SQL = _L + f"""SELECT product,
  CASE WHEN coalesce(avg_cost, 0) = 0 THEN NULL
  ELSE CAST(trunc(((avg_price - avg_cost) / avg_cost) * 100) AS BIGINT) END AS markup_pct
FROM (SELECT product, {_AVGS} FROM lines GROUP BY product)"""
WEIGHTED_MARGIN_BY_PRODUCT_SQL = _L + f"""SELECT product, revenue, profit,
  CASE WHEN revenue = 0 THEN NULL ELSE round_even(100.0 * profit / revenue * 100, 0) / 100 END AS margin_pct
FROM (SELECT product, {_SUM.format('line_total')} AS revenue, {_SUM.format('line_profit')} AS profit FROM lines GROUP BY product)"""
PRODUCT_SUMMARY_SQL = _L + f"""SELECT product, lines, units, revenue, cost_total, profit, avg_price, avg_cost, {_MARGIN} AS margin_pct
FROM (SELECT product, count(*) AS lines, {_SUM.format('units')} AS units, {_SUM.format('line_total')} AS revenue,
        {_SUM.format('unit_cost * units')} AS cost_total, {_SUM.format('line_profit')} AS profit, {_AVGS}
      FROM lines GROUP BY product)"""
REVENUE_SHARE_BY_PRODUCT_SQL = _L + f"""SELECT product, revenue,
  CASE WHEN sum(revenue) OVER () = 0 THEN NULL ELSE 100.0 * revenue / sum(revenue) OVER () END AS share_pct
FROM (SELECT product, {_SUM.format('line_total')} AS revenue FROM lines GROUP BY product)"""
ABC_CLASSIFICATION_SQL = _L + f"""SELECT product, revenue, rank, cum_share,
  CASE WHEN cum_share IS NULL THEN 'C' WHEN cum_share <= 0.8 OR rank = 1 THEN 'A' WHEN cum_share <= 0.95 THEN 'B' ELSE 'C' END AS class
FROM (SELECT product, revenue, row_number() OVER w AS rank,
        CASE WHEN sum(revenue) OVER () = 0 THEN NULL
             ELSE CAST(sum(revenue) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) / sum(revenue) OVER () END AS cum_share
      FROM (SELECT product, {_SUM.format('line_total')} AS revenue FROM lines WHERE product IS NOT NULL GROUP BY product)
      WINDOW w AS (ORDER BY revenue DESC, product ASC))"""
BEST_WORST_SELLERS_SQL = _L + f""", s AS (
  SELECT product, {_SUM.format('units')} AS units FROM lines WHERE product IS NOT NULL GROUP BY product)
SELECT * FROM (
  SELECT 'best' AS list, row_number() OVER (ORDER BY units DESC, product) AS rank, product, units FROM s
  UNION ALL
  SELECT 'worst' AS list, row_number() OVER (ORDER BY units ASC, product) AS rank, product, units FROM s)
WHERE rank <= 5"""
LOSS_MAKING_LINES_SQL = _L + """SELECT product, loss_lines, loss, lines FROM (
  SELECT product,
    count(*) FILTER (WHERE unit_cost IS NOT NULL AND unit_price IS NOT NULL AND units IS NOT NULL AND unit_cost > unit_price) AS loss_lines,
    CAST(coalesce(sum((unit_cost - unit_price) * units) FILTER (WHERE unit_cost IS NOT NULL AND unit_price IS NOT NULL AND units IS NOT NULL AND unit_cost > unit_price), 0) AS BIGINT) AS loss,
    count(*) AS lines
  FROM lines GROUP BY product) WHERE loss_lines > 0"""
RETURNS_BY_PRODUCT_SQL = _L + f"""SELECT product, count(*) AS reversal_lines, {_SUM.format('units')} AS units, {_SUM.format('line_total')} AS value
FROM lines WHERE raw_unit_price < 0 AND raw_units < 0 GROUP BY product"""
NET_REVENUE_BY_PRODUCT_SQL = _L + f"""SELECT product, {_SUM.format('line_total')} AS gross_sales, {_SUM.format('unit_price * raw_units')} AS net_sales
FROM lines GROUP BY product"""
MONTHLY_MARGIN_BY_PRODUCT_SQL = _L + f"""SELECT product, year, month, lines, {_MARGIN} AS margin_pct FROM (
  SELECT product, CAST(year(invoice_date) AS INTEGER) AS year, CAST(month(invoice_date) AS INTEGER) AS month, count(*) AS lines, {_AVGS}
  FROM lines WHERE invoice_date IS NOT NULL GROUP BY ALL)"""
PRODUCT_LIFECYCLE_SQL = _L + """SELECT product, count(*) AS lines, min(invoice_date) AS first_date, max(invoice_date) AS last_date,
  count(DISTINCT invoice_date) AS active_days,
  count(DISTINCT CASE WHEN invoice_date IS NOT NULL THEN isoyear(invoice_date) * 100 + weekofyear(invoice_date) END) AS active_weeks
FROM lines GROUP BY product"""
PRODUCT_WEEKDAY_COUNTS_SQL = _L + f"""SELECT product, dayname(invoice_date) AS weekday, count(*) AS lines, {_SUM.format('units')} AS units
FROM lines WHERE invoice_date IS NOT NULL GROUP BY ALL"""
WEEKLY_REVENUE_BY_PRODUCT_SQL = _L + f"""SELECT product, CAST(isoyear(invoice_date) AS INTEGER) AS iso_year, CAST(weekofyear(invoice_date) AS INTEGER) AS iso_week,
  count(*) AS lines, {_SUM.format('units')} AS units, {_SUM.format('line_total')} AS revenue
FROM lines WHERE invoice_date IS NOT NULL GROUP BY ALL"""
WEEKLY_GROWTH_BY_PRODUCT_SQL = _L + f"""SELECT product, iso_year, iso_week, revenue,
  CASE WHEN prev IS NULL THEN 0.0 WHEN prev = 0 THEN (CASE WHEN revenue = 0 THEN 0.0 ELSE 'inf'::DOUBLE END)
       ELSE round_even(100.0 * (revenue - prev) / prev * 100, 0) / 100 END AS growth_pct
FROM (SELECT *, lag(revenue) OVER (PARTITION BY product ORDER BY iso_year, iso_week) AS prev FROM (
  SELECT product, CAST(isoyear(invoice_date) AS INTEGER) AS iso_year, CAST(weekofyear(invoice_date) AS INTEGER) AS iso_week,
    {_SUM.format('line_total')} AS revenue
  FROM lines WHERE invoice_date IS NOT NULL GROUP BY ALL))"""
WEEKLY_TOP_PRODUCTS_SQL = _L + f"""SELECT iso_year, iso_week, rank, product, revenue FROM (
  SELECT *, row_number() OVER (PARTITION BY iso_year, iso_week ORDER BY revenue DESC, product) AS rank FROM (
    SELECT CAST(isoyear(invoice_date) AS INTEGER) AS iso_year, CAST(weekofyear(invoice_date) AS INTEGER) AS iso_week, product,
      {_SUM.format('line_total')} AS revenue
    FROM lines WHERE invoice_date IS NOT NULL AND product IS NOT NULL GROUP BY ALL))
WHERE rank <= 3"""
PRODUCT_NAME_FOLD_SQL = _L + """SELECT raw_product, any_value(product) AS product, count(*) AS lines
FROM lines WHERE raw_product IS NOT NULL GROUP BY raw_product"""
PRODUCT_SPELLING_VARIANTS_SQL = _L + """SELECT product, count(*) AS spellings, CAST(sum(n) AS BIGINT) AS lines,
  arg_min(raw_product, (-n, raw_product)) AS top_spelling, CAST(max(n) AS DOUBLE) / sum(n) AS top_share
FROM (SELECT product, raw_product, count(*) AS n FROM lines WHERE raw_product IS NOT NULL GROUP BY ALL)
GROUP BY product"""
UNITS_LINES_REVENUE_BY_PRODUCT_SQL = _L + f"""SELECT product, count(*) AS lines, {_SUM.format('units')} AS units, {_SUM.format('line_total')} AS revenue
FROM lines GROUP BY product"""
PRICE_HISTORY_BY_PRODUCT_SQL = _L + """SELECT product, CAST(year(invoice_date) AS INTEGER) AS year, CAST(month(invoice_date) AS INTEGER) AS month,
  count(*) AS lines, min(unit_price) AS min_price, max(unit_price) AS max_price, CAST(sum(unit_price) AS DOUBLE) / count(*) AS avg_price
FROM lines WHERE invoice_date IS NOT NULL AND unit_price IS NOT NULL GROUP BY ALL"""
