"""Invoice-level results and reversal matching.

An invoice has several lines and reversals repeat its number, so
``invoice_id`` is a grouping key, never a row key.  Lines without an
invoice number are left out here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numeric import ratio, sum0
from tillroll.functions.text import fold_product
from tillroll.operators.cleaning import lines_sql
from tillroll.operators.ranking import rank_rows
from tillroll.operators.stats import materialize


def _reversal() -> F.Column:
    return F.coalesce((F.col("raw_unit_price") < 0) & (F.col("raw_units") < 0), F.lit(False))


def _original() -> F.Column:
    return F.coalesce((F.col("raw_unit_price") > 0) & (F.col("raw_units") > 0), F.lit(False))


def invoice_summary(lines: DataFrame) -> DataFrame:
    """Per invoice: lines, distinct cleaned products, units, revenue and reversal lines.

    Keys here are nearly unique per line, so grouping by raw spelling first
    would not shrink the data; the name is folded per line instead (the
    Arrow UDF folds each batch's distinct names once).  ``countDistinct``
    plans as a two-level aggregate ((invoice, product), then invoice), each
    level combining map-side, so a huge invoice is safe.
    """
    with_id = lines.where(F.col("invoice_id").isNotNull()).withColumn("product", fold_product("product"))
    return with_id.groupBy("invoice_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("product").alias("products"),
        sum0("units").alias("units"),
        sum0("line_total").alias("revenue"),
        F.count(F.when(_reversal(), F.lit(1))).alias("reversal_lines"),
    )


def average_invoice_value(lines: DataFrame) -> DataFrame:
    """Revenue per distinct invoice rather than per line."""
    with_id = lines.where(F.col("invoice_id").isNotNull())
    per_invoice = with_id.groupBy("invoice_id").agg(F.sum("line_total").alias("revenue"))
    totals = per_invoice.agg(F.count(F.lit(1)).alias("invoices"), sum0("revenue").alias("revenue"))
    return totals.select("invoices", "revenue", ratio("revenue", "invoices").alias("avg_invoice_value"))


def reversal_pairs(lines: DataFrame) -> DataFrame:
    """Reversals matched to the sales they undo.

    Key: invoice number (exact), cleaned product, sale date, absolute price
    and units.  One row per key with at least one reversal, counting the
    originals (price and units both positive) and the reversals (both
    negative) under that key.
    """
    complete = lines.where(
        F.col("invoice_id").isNotNull()
        & F.col("product").isNotNull()
        & F.col("invoice_date").isNotNull()
        & F.col("raw_unit_price").isNotNull()
        & F.col("raw_units").isNotNull()
    )
    key = ["invoice_id", "product", F.col("invoice_date").alias("date"), F.col("unit_price").alias("price"), "units"]
    # Keys are nearly unique per line: fold per line, then one aggregate.
    per_key = complete.withColumn("product", fold_product("product")).groupBy(*key).agg(
        F.count(F.when(_original(), F.lit(1))).alias("originals"),
        F.count(F.when(_reversal(), F.lit(1))).alias("reversals"),
    )
    return per_key.where(F.col("reversals") > 0)


def basket_size_distribution(lines: DataFrame) -> DataFrame:
    """Invoices by number of lines, with their average amount.

    Shows how large baskets are.  Lines without an invoice number are left
    out; amounts are the cleaned line totals.
    """
    per_invoice = lines.where(F.col("invoice_id").isNotNull()).groupBy("invoice_id").agg(
        F.count(F.lit(1)).alias("lines"), sum0("line_total").alias("revenue")
    )
    return per_invoice.groupBy("lines").agg(
        F.count(F.lit(1)).alias("invoices"),
        (F.sum("revenue").cast("double") / F.count(F.lit(1))).alias("avg_revenue"),
    )


def reversal_net_report(lines: DataFrame) -> DataFrame:
    """Gross and net amount per invoice, with the reversals that undo nothing.

    A reversal (raw price and units both negative) undoes one original (both
    positive) of the same invoice, product, date, price and units.  Equal
    lines are matched by their counts, so as many as possible are.  Other
    lines, also those with one negative sign, are sales.  A null product or
    date matches nothing.  ``unmatched`` lists each reversal left over, in
    order of product, date, price and units with nulls first.
    """
    key = ["invoice_id", "product", "invoice_date", "unit_price", "units"]
    with_id = lines.where(F.col("invoice_id").isNotNull()).withColumn("product", fold_product("product"))
    # Equal lines are counted first: an invoice with very many lines is one row per distinct line after that.
    per_line = with_id.groupBy(*key).agg(
        F.count(F.when(_original(), F.lit(1))).alias("originals"),
        F.count(F.when(_reversal(), F.lit(1))).alias("reversals"),
        sum0(F.when(~_reversal(), F.col("line_total"))).alias("sold"),
        sum0(F.when(_reversal(), F.col("line_total"))).alias("returned"),
    )
    undone = F.when(F.col("product").isNotNull() & F.col("invoice_date").isNotNull(), F.col("originals")).otherwise(0)
    left = F.greatest(F.col("reversals") - undone, F.lit(0)).cast("int")
    entry = F.struct("product", F.col("invoice_date").alias("date"), F.col("unit_price").alias("price"), "units")
    per_invoice = per_line.groupBy("invoice_id").agg(
        F.sum("sold").alias("gross_amount"),
        F.sum("returned").alias("returned"),
        F.sum("reversals").alias("reversals"),
        F.collect_list(F.when(left > 0, F.struct(entry.alias("entry"), left.alias("times")))).alias("left"),
    )
    repeated = F.flatten(F.transform(F.array_sort("left"), lambda x: F.array_repeat(x["entry"], x["times"])))
    return per_invoice.select(
        "invoice_id", "gross_amount", (F.col("gross_amount") - F.col("returned")).alias("net_amount"), "reversals", repeated.alias("unmatched")
    )


# Invoices with more products than this are cut into parts of as many, which different tasks pair up.
_PART = 200


def products_bought_together(lines: DataFrame) -> DataFrame:
    """Pairs of products on the same invoice, and how much more often than chance they meet.

    An invoice holds each cleaned product once.  ``share_a`` and ``share_b``
    are the pair's part of the invoices holding either product; ``lift``
    divides the pair's invoices by those expected if products were
    independent.  Since only the products of an invoice matter, lines may be
    given with their repeated deliveries.

    Products are numbered in name order and pairs are counted by number.  An
    invoice's list is no longer than the catalogue; a long one is cut into
    parts, so its pairs are made by several tasks.
    """
    bought = materialize(lines.where(F.col("invoice_id").isNotNull() & F.col("product").isNotNull()).select("invoice_id", "product").distinct())
    spellings = materialize(bought.select(F.col("product").alias("text")).distinct().withColumn("product", fold_product("text")))
    numbers = rank_rows(spellings.select("product").distinct(), [F.col("product").asc()], "number")
    numbered = spellings.join(numbers, "product").select(F.col("text").alias("product"), "number")
    baskets = materialize(bought.join(numbered, "product").groupBy("invoice_id").agg(F.array_sort(F.collect_set("number")).alias("items")))

    size = F.size("items")
    starts = F.explode(F.sequence(F.lit(1), size, F.lit(_PART))).alias("start")
    parts = baskets.where(size > _PART).select("invoice_id", "items", starts).select(
        "invoice_id", F.slice("items", F.col("start"), F.lit(_PART)).alias("firsts"), F.slice("items", F.col("start"), size).alias("items"), "start"
    )
    whole = baskets.where(size.between(2, _PART)).select(F.col("items").alias("firsts"), "items")
    spread = whole.unionByName(parts.repartition("invoice_id", "start").select("firsts", "items"))
    pairs = (
        spread.select(F.posexplode("firsts").alias("at", "a"), "items")
        .select("a", F.explode(F.slice("items", F.col("at") + 2, F.size("items"))).alias("b"))
        .groupBy("a", "b")
        .agg(F.count(F.lit(1)).alias("invoices"))
    )
    total = baskets.select(F.count(F.lit(1))).scalar()
    held = baskets.select(F.explode("items").alias("number")).groupBy("number").agg(F.count(F.lit(1)).alias("held"))
    known = materialize(numbers.join(held, "number"))
    side = lambda name: known.select(F.col("number").alias(name), F.col("product").alias(f"product_{name}"), F.col("held").alias(f"held_{name}"))
    chance = F.col("held_a").cast("double") * F.col("held_b")
    return pairs.join(side("a"), "a").join(side("b"), "b").select(
        "product_a",
        "product_b",
        "invoices",
        ratio("invoices", "held_a").alias("share_a"),
        ratio("invoices", "held_b").alias("share_b"),
        (F.col("invoices").cast("double") * total / chance).alias("lift"),
    )


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over ``invoice_lines`` stating what the functions above return.

_L = lines_sql()

INVOICE_REVERSAL_NET_REPORT_SQL = _L + """, marked AS (
  SELECT *, coalesce(raw_unit_price < 0 AND raw_units < 0, false) AS is_reversal,
    coalesce(raw_unit_price > 0 AND raw_units > 0, false) AS is_original
  FROM lines WHERE invoice_id IS NOT NULL),
counted AS (
  SELECT *, row_number() OVER (PARTITION BY invoice_id, product, invoice_date, unit_price, units, is_reversal) AS nth,
    count(*) FILTER (WHERE is_original) OVER (PARTITION BY invoice_id, product, invoice_date, unit_price, units) AS originals
  FROM marked)
SELECT invoice_id, CAST(coalesce(sum(line_total) FILTER (WHERE NOT is_reversal), 0) AS BIGINT) AS gross_amount,
  CAST(coalesce(sum(line_total) FILTER (WHERE NOT is_reversal), 0) - coalesce(sum(line_total) FILTER (WHERE is_reversal), 0) AS BIGINT) AS net_amount,
  count(*) FILTER (WHERE is_reversal) AS reversals,
  coalesce(list({'product': product, 'date': invoice_date, 'price': unit_price, 'units': units}
      ORDER BY product NULLS FIRST, invoice_date NULLS FIRST, unit_price, units)
    FILTER (WHERE is_reversal AND (nth > originals OR product IS NULL OR invoice_date IS NULL)), []) AS unmatched
FROM counted GROUP BY invoice_id"""
PRODUCTS_BOUGHT_TOGETHER_SQL = _L + """, items AS (SELECT DISTINCT invoice_id, product FROM lines WHERE invoice_id IS NOT NULL AND product IS NOT NULL),
held AS (SELECT product, count(*) AS n FROM items GROUP BY product),
pairs AS (SELECT a.product AS product_a, b.product AS product_b, count(*) AS invoices
  FROM items a JOIN items b ON a.invoice_id = b.invoice_id AND a.product < b.product GROUP BY ALL)
SELECT product_a, product_b, invoices, invoices / a.n AS share_a, invoices / b.n AS share_b,
  CAST(invoices AS DOUBLE) * (SELECT count(DISTINCT invoice_id) FROM items) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs JOIN held a ON a.product = product_a JOIN held b ON b.product = product_b"""

INVOICE_SUMMARY_SQL = _L + """SELECT invoice_id, count(*) AS lines, count(DISTINCT product) AS products,
  CAST(coalesce(sum(units), 0) AS BIGINT) AS units, CAST(coalesce(sum(line_total), 0) AS BIGINT) AS revenue,
  count(*) FILTER (WHERE raw_unit_price < 0 AND raw_units < 0) AS reversal_lines
FROM lines WHERE invoice_id IS NOT NULL GROUP BY invoice_id"""
AVERAGE_INVOICE_VALUE_SQL = _L + """SELECT count(DISTINCT invoice_id) AS invoices, CAST(coalesce(sum(line_total), 0) AS BIGINT) AS revenue,
  CASE WHEN count(DISTINCT invoice_id) = 0 THEN NULL ELSE CAST(coalesce(sum(line_total), 0) AS DOUBLE) / count(DISTINCT invoice_id) END AS avg_invoice_value
FROM lines WHERE invoice_id IS NOT NULL"""
REVERSAL_PAIRS_SQL = _L + """SELECT * FROM (
  SELECT invoice_id, product, invoice_date AS date, unit_price AS price, units,
    count(*) FILTER (WHERE raw_unit_price > 0 AND raw_units > 0) AS originals,
    count(*) FILTER (WHERE raw_unit_price < 0 AND raw_units < 0) AS reversals
  FROM lines
  WHERE invoice_id IS NOT NULL AND product IS NOT NULL AND invoice_date IS NOT NULL AND raw_unit_price IS NOT NULL AND raw_units IS NOT NULL
  GROUP BY ALL) WHERE reversals > 0"""
BASKET_SIZE_DISTRIBUTION_SQL = _L + """SELECT lines, count(*) AS invoices, CAST(sum(revenue) AS DOUBLE) / count(*) AS avg_revenue
FROM (SELECT invoice_id, count(*) AS lines, CAST(coalesce(sum(line_total), 0) AS BIGINT) AS revenue
      FROM lines WHERE invoice_id IS NOT NULL GROUP BY invoice_id)
GROUP BY lines"""
