"""What each product sold between any two dates, from a stored daily summary.

The summary lies beside the merged lines (see ``tillroll.plans.merge``): every
step keeps, next to the lines that it inserted, their sums per product and
day.  A late line thus adds a small row for its day in the step that it landed
in, a line delivered again is not inserted and adds nothing, and stored rows
are never rewritten.  Sums over a range of dates add up the steps' rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.cleaning import lines_sql
from tillroll.operators.stats import product_stats
from tillroll.plans.merge import merge_arrivals, read_steps, step_names
from tillroll.plans.publish import completed_attempt, publish, read_published

MEASURES = ["lines", "units", "revenue", "profit"]


def land_files(spark: SparkSession, raw: DataFrame, out_dir: str, steps: int = 8) -> None:
    """Add the files of ``raw`` that have not landed yet to the merged lines and to the summary.

    Landing a file again changes nothing.  A run that was stopped is completed
    by the next one.
    """
    merge_arrivals(spark, raw, out_dir, steps)
    for name in step_names(spark, out_dir):
        step = f"{out_dir.rstrip('/')}/{name}"
        if completed_attempt(spark, f"{step}/lines"):
            if completed_attempt(spark, f"{step}/daily"):
                continue
            dated = read_published(spark, f"{step}/lines").where(F.col("invoice_date").isNotNull())
            daily = product_stats(dated, keys=["invoice_date"], names=MEASURES)
            # In date order, so that a query skips the files and row groups outside its range.
            publish(daily.repartitionByRange("invoice_date").sortWithinPartitions("invoice_date"), f"{step}/daily")


def sales_between(spark: SparkSession, out_dir: str, ranges: Sequence[tuple[date, date]]) -> DataFrame:
    """Lines, units, revenue and profit per product in each range of dates (both ends included).

    Ranges may overlap.  Only the summary is read, and of it only the files and
    row groups that hold days asked for.
    """
    daily = read_steps(spark, out_dir, "daily")
    if daily is None:
        raise FileNotFoundError(f"no daily summary under {out_dir}")
    day = F.col("invoice_date")
    asked = [day.between(F.lit(start), F.lit(end)) for start, end in ranges]
    all_ranges = F.array(*[F.struct(F.lit(start).alias("from_date"), F.lit(end).alias("to_date")) for start, end in ranges])
    holding = F.filter(all_ranges, lambda r: day.between(r["from_date"], r["to_date"]))
    return (
        daily.where(reduce(or_, asked))
        .select("product", *MEASURES, F.inline(holding))
        .groupBy("from_date", "to_date", "product")
        .agg(*[F.sum(name).alias(name) for name in MEASURES])
    )


# ---------------------------------------------------------------- reference SQL
# DuckDB statement over ``invoice_lines``; the ranges are those of the function below.

#: Two seasons and a year, as the shop compares them.
SEASONS = [
    (date(2023, 7, 1), date(2023, 8, 31)),
    (date(2023, 11, 24), date(2024, 1, 6)),
    (date(2024, 1, 1), date(2024, 12, 31)),
]

SALES_BETWEEN_DATES_SQL = lines_sql() + f""", ranges AS (SELECT * FROM (VALUES
  {", ".join(f"(DATE '{start}', DATE '{end}')" for start, end in SEASONS)}) r(from_date, to_date))
SELECT from_date, to_date, product, count(*) AS lines, CAST(coalesce(sum(units), 0) AS BIGINT) AS units,
  CAST(coalesce(sum(line_total), 0) AS BIGINT) AS revenue, CAST(coalesce(sum(line_profit), 0) AS BIGINT) AS profit
FROM ranges JOIN lines ON invoice_date BETWEEN from_date AND to_date GROUP BY ALL"""
