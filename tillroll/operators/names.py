"""Quality of product names: typing slips and names that cleaning runs together.

Everything here works on the names themselves, one row per distinct text with
its number of lines, so the work grows with the catalogue and not with the
sales.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.text import OUTER_WHITESPACE, fold_product
from tillroll.operators.cleaning import FOLD_PRODUCT_SQL
from tillroll.operators.stats import fold_keys, materialize


def spelling_counts(*tables: DataFrame) -> DataFrame:
    """Number of lines of every product text over all ``tables`` (one row per line; null products left out)."""
    counts = [
        lines.where(F.col("product").isNotNull()).groupBy("product").agg(F.count(F.lit(1)).alias("lines")) for lines in tables
    ]
    out = counts[0]
    for more in counts[1:]:
        out = out.unionByName(more)
    return out.groupBy("product").agg(F.sum("lines").alias("lines"))


def _most_lines(lines: str, product: str) -> Column:
    """Sorts names by their lines, most first, then by name."""
    return F.struct((-F.col(lines)).alias("fewer"), F.col(product).alias("product"))


def name_corrections(spellings: DataFrame) -> DataFrame:
    """For every product that one typed character separates from a better-known one, that product.

    ``spellings`` has a product text and its lines per row; texts are cleaned
    here.  Of all names that differ by one inserted, deleted or replaced
    character, the one with most lines is suggested, if it has more than the
    name itself; ties go to the smallest name.

    Names are found through a deletion index instead of being compared with
    each other: two names of equal length are one replacement apart if they
    are equal without the character at the same place, and a name is one
    deletion from another if leaving out one character gives it.  Cleaned
    names are ASCII, so at most 128 names meet under one entry.
    """
    names = materialize(fold_keys(spellings).groupBy("product").agg(F.sum("lines").alias("lines")))
    digest = lambda text: F.unhex(F.md5(text))
    left_out = (
        names.where(F.length("product") > 0)
        .select("product", "lines", F.explode(F.sequence(F.lit(1), F.length("product"))).alias("at"))
        .withColumn("rest", digest(F.expr("concat(left(product, at - 1), substring(product, at + 1))")))
    )
    same_place = Window.partitionBy("at", "rest")
    replaced = left_out.select("product", "lines", F.min(_most_lines("lines", "product")).over(same_place).alias("best"))
    shorter = names.select(F.col("product").alias("short"), F.col("lines").alias("short_lines"), digest("product").alias("rest"))
    pairs = left_out.join(shorter, "rest")
    # A suggestion always leads from the name with fewer lines to the one with more.
    inserted = pairs.where("short_lines > lines").select("product", "lines", _most_lines("short_lines", "short").alias("best"))
    deleted = pairs.where("lines > short_lines").select(
        F.col("short").alias("product"), F.col("short_lines").alias("lines"), _most_lines("lines", "product").alias("best")
    )
    found = replaced.where(-F.col("best.fewer") > F.col("lines")).unionByName(inserted).unionByName(deleted)
    best = found.groupBy("product", "lines").agg(F.min("best").alias("best"))
    return best.select("product", "lines", F.col("best.product").alias("suggestion"), (-F.col("best.fewer")).alias("suggestion_lines"))


def intended_products(corrections: DataFrame) -> DataFrame:
    """Follow suggestions to their end: (product, intended) for every product that has one.

    Each round doubles the steps that a row looks ahead, so a chain of n
    suggestions takes about log2(n) rounds.  Suggestions lead to names with
    more lines, so chains end.
    """
    ahead = materialize(corrections.select("product", F.col("suggestion").alias("intended")))
    while True:
        onward = ahead.select(F.col("product").alias("intended"), F.col("intended").alias("further"))
        further = materialize(ahead.join(onward, "intended", "left").select("product", "intended", "further"))
        if further.where("further is not null").isEmpty():
            return ahead
        ahead = further.select("product", F.coalesce("further", "intended").alias("intended"))


def merge_corrected(sales: DataFrame) -> DataFrame:
    """Add the sales of names with a typing slip to the product they most likely mean.

    ``sales`` has product, lines, units and revenue, one or more rows for each
    name.  Suggestions are followed to their end.  Returns a row for each
    intended product: product, merged (the names added to it, in order),
    merged_lines, lines, units and revenue; every line counts once.
    """
    sums = ["lines", "units", "revenue"]
    names = materialize(fold_keys(sales).groupBy("product").agg(*[F.sum(name).alias(name) for name in sums]))
    intended = intended_products(name_corrections(names.select("product", "lines")))
    led = F.col("intended").isNotNull()
    total = lambda name: F.coalesce(F.sum(name), F.lit(0))
    return (
        names.join(intended, "product", "left")
        .groupBy(F.coalesce("intended", "product").alias("meant"))
        .agg(
            F.array_sort(F.collect_list(F.when(led, F.col("product")))).alias("merged"),
            F.coalesce(F.sum(F.when(led, F.col("lines"))), F.lit(0).cast("long")).alias("merged_lines"),
            F.sum("lines").alias("lines"),
            total("units").cast("long").alias("units"),
            total("revenue").cast("double").alias("revenue"),
        )
        .withColumnRenamed("meant", "product")
    )


def _without_marks(names: pd.Series) -> pd.Series:
    def full(text: str) -> str:
        letters = (c for c in unicodedata.normalize("NFKD", text) if not unicodedata.category(c).startswith("M"))
        return "".join(letters).lower().strip(OUTER_WHITESPACE)

    return names.map(full, na_action="ignore")


def fold_collisions(spellings: DataFrame) -> DataFrame:
    """Texts that clean to one product although they differ by more than accents, case and outer spaces.

    ``full_name`` is the text's name with every letter kept: compatibility
    forms replaced, accents removed, lower-cased and stripped, while
    characters that cleaning deletes (``ß``, ``ø``, emoji, CJK) stay.  Products
    whose texts have more than one full name are returned with all their
    texts, so that someone can judge whether they are one product.
    """
    full_name = F.pandas_udf(_without_marks, "string")
    named = materialize(
        spellings.select(
            F.col("product").alias("raw_product"), fold_product("product").alias("product"), full_name("product").alias("full_name"), "lines"
        )
    )
    spread = named.groupBy("product").agg(F.min("full_name").alias("least"), F.max("full_name").alias("most"))
    colliding = spread.where("least != most").select("product")
    return named.join(colliding, "product").select("raw_product", "product", "full_name", "lines")


# ---------------------------------------------------------------- reference SQL
# DuckDB statement over ``invoice_lines`` and ``store_lines`` that compares all names.

PRODUCT_NAME_CORRECTIONS_SQL = f"""WITH texts AS (
  SELECT product FROM (SELECT DISTINCT ON (source_file, line_no) * FROM invoice_lines)
  UNION ALL SELECT product FROM store_lines),
names AS (SELECT {FOLD_PRODUCT_SQL.format(col="product")} AS product, count(*) AS lines
  FROM texts WHERE product IS NOT NULL GROUP BY 1)
SELECT a.product, a.lines, b.product AS suggestion, b.lines AS suggestion_lines
FROM names a JOIN names b ON b.lines > a.lines AND abs(length(a.product) - length(b.product)) <= 1
  AND levenshtein(a.product, b.product) = 1
QUALIFY row_number() OVER (PARTITION BY a.product ORDER BY b.lines DESC, b.product) = 1"""
