"""Forecast of weekly demand per product from its sales so far."""

from __future__ import annotations

from datetime import date, datetime, time, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numeric import ratio
from tillroll.operators.cleaning import prepare_lines
from tillroll.operators.stats import materialize, product_rollup

YEAR = 52  # weeks, so that a week is compared with those of earlier years that start on the same weekday


def known_lines(raw: DataFrame, start: date) -> DataFrame:
    """Lines sold before ``start`` that had also landed by then; lines without a product or date are left out."""
    midnight = datetime.combine(start, time(), timezone.utc).timestamp()
    landed = prepare_lines(raw.where(F.col("file_ts") < F.timestamp_seconds(F.lit(midnight))))
    return landed.where((F.col("invoice_date") < F.lit(start)) & F.col("product").isNotNull())


def weekly_demand_forecast(raw: DataFrame, start: date, weeks: int = 13) -> DataFrame:
    """Units that each product will sell in each of ``weeks`` weeks from ``start``, a Monday.

    A product's level is its weekly average over the last 52 weeks.  The
    season is that of the whole shop, whose totals are steady where a single
    product's are not: how far each week lay above or below its year's
    average, over all complete years before ``start``.  Without a complete
    year the season is flat.
    """
    ago = F.ceil(F.datediff(F.lit(start), "invoice_date") / 7).alias("ago")
    sold = materialize(product_rollup(known_lines(raw, start), {"units": F.col("units")}, keys=[ago]))

    year = F.floor((F.col("ago") - 1) / YEAR)
    by_week = sold.groupBy(year.alias("year"), (YEAR * (year + 1) - F.col("ago")).alias("week")).agg(F.sum("units").alias("units"))
    complete = sold.agg(F.floor(F.max("ago") / YEAR).alias("years"))
    means = by_week.groupBy("year").agg((F.sum("units") / YEAR).alias("mean"))
    seasons = by_week.join(means, "year").where(F.col("year") < complete.select("years").scalar())
    # A week in which the shop sold nothing has no row, but counts in the average over the years.
    season = seasons.groupBy("week").agg((F.sum(ratio("units", "mean")) / complete.select("years").scalar()).alias("season"))

    recent = F.coalesce(F.sum(F.when(F.col("ago") <= YEAR, F.col("units"))), F.lit(0)) / YEAR
    levels = sold.groupBy("product").agg(recent.alias("level"))
    ahead = levels.select("product", "level", F.explode(F.sequence(F.lit(0), F.lit(weeks - 1))).alias("ahead"))
    units = F.col("level") * F.when(complete.select("years").scalar() > 0, F.coalesce("season", F.lit(0.0))).otherwise(1.0)
    joined = ahead.join(season, F.col("ahead") % YEAR == F.col("week"), "left")
    return joined.select("product", F.date_add(F.lit(start), F.col("ahead") * 7).alias("week_start"), units.cast("double").alias("units"))
