"""Several sales reports at once: one for each store, or one for each state of the data.

The lines are reduced once to statistics per report, product and calendar
week; all sections of all reports come from those small tables.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.numeric import ratio
from tillroll.operators.cleaning import prepare_lines, prepare_store_lines
from tillroll.operators.matching import split_repeated
from tillroll.operators.periods import with_growth
from tillroll.operators.products import margin_from_stats
from tillroll.operators.segments import clothing_segments, segment_measures
from tillroll.operators.stats import materialize, product_stats
from tillroll.plans.publish import publish, read_published
from tillroll.plans.report import calendar_stats, long_table

_KEY = ["section", "label", "metric"]


def reports_by(products: DataFrame, calendar: DataFrame, by: str) -> DataFrame:
    """The long table of all nine sections for each value of the column ``by`` (null is a value too).

    ``products`` has the statistics per ``by`` and product, ``calendar`` those
    per ``by``, ISO week and weekday.  Rows without lines only make sure that
    a report exists: its averages and segments appear, its product lists are
    empty.
    """
    sold = products.where(F.col("lines") > 0)
    weekly = calendar.groupBy(by, "iso_week").agg(F.sum("revenue").alias("revenue"))
    results = {
        "product_catalog": sold.select(by, "product"),
        "units_by_product": sold.select(by, "product", "units"),
        "margin_by_product": margin_from_stats(sold, by=[by]),
        "weekly_sales_growth": with_growth(weekly, ["iso_week"], "revenue", by=[by]),
        "average_sale_value": products.groupBy(by).agg(ratio(F.sum("revenue"), F.sum("lines")).alias("avg_sale_value")),
        "sales_by_weekday": calendar.groupBy(by, "weekday").agg(F.sum("lines").alias("sales_count")),
        "profit_by_product": sold.select(by, "product", "profit"),
        "net_sales_by_product": sold.select(by, "product", F.col("revenue").alias("net_sales")),
        "segment_comparison": segment_measures(products, clothing_segments(), by=[by]),
    }
    return long_table(results, by=[by])


# ---------------------------------------------------------------- stores


def _store_folder(store: F.Column) -> F.Column:
    # The prefix keeps codes such as "07" text, and a missing store apart from every code.
    return F.when(store.isNull(), "no store").otherwise(F.concat(F.lit("store "), store))


def publish_store_reports(spark: SparkSession, raw_store_lines: DataFrame, out_dir: str) -> DataFrame:
    """Write the sales report of every store, each in its own folder, and return all of them.

    Lines without a store have a report of their own.  Amounts keep their
    fractions.  ``read_store_report`` opens the report of one store.
    """
    lines = prepare_store_lines(raw_store_lines)
    products = materialize(product_stats(lines, keys=["store"]))
    calendar = materialize(calendar_stats(lines, by=["store"]))
    reports = reports_by(products, calendar, "store").withColumn("folder", _store_folder(F.col("store")))
    # Rebalancing gives a store one file, and splits it further only when it is large.
    publish(reports.hint("rebalance", "folder"), f"{out_dir.rstrip('/')}/reports", partition_by=["folder"])
    return read_published(spark, f"{out_dir.rstrip('/')}/reports").drop("folder")


def read_store_report(spark: SparkSession, out_dir: str, store: str | None) -> DataFrame:
    """The report of one store (None: of lines without a store), reading only its folder."""
    reports = read_published(spark, f"{out_dir.rstrip('/')}/reports")
    return reports.where(F.col("folder") == _store_folder(F.lit(store).cast("string"))).drop("folder")


# ---------------------------------------------------------------- states of the data


def first_arrivals(raw: DataFrame) -> DataFrame:
    """Every file line once, with the time it first landed."""
    others = [name for name in raw.columns if name not in ("source_file", "line_no", "file_ts")]
    some, once = split_repeated(raw)
    first = some.groupBy("source_file", "line_no").agg(F.min(F.struct("file_ts", *others)).alias("first"))
    return once.unionByName(first.select("source_file", "line_no", "first.*"))


def report_changes(raw: DataFrame, cutoff: datetime) -> DataFrame:
    """Figures of the sales report that files landing at or after ``cutoff`` changed or added.

    Both reports come from one scan: a line that landed before the cut-off
    counts in the old and the new one, any other only in the new one.  A line
    delivered again later keeps its first landing time and so changes
    nothing.  Nulls equal each other.
    """
    early = F.col("file_ts") < F.timestamp_seconds(F.lit(cutoff.timestamp()))
    lines = prepare_lines(first_arrivals(raw), dedupe=False).withColumn("early", early)
    products = materialize(product_stats(lines, keys=["early"]))
    calendar = materialize(calendar_stats(lines, by=["early"]))

    def states(stats: DataFrame, measures: list[str]) -> DataFrame:
        keys = [name for name in stats.columns if name not in (*measures, "early")]
        seen = F.explode(F.when(F.col("early"), F.array(F.lit("old"), F.lit("new"))).otherwise(F.array(F.lit("new"))))
        return stats.select(seen.alias("state"), *keys, *measures).groupBy("state", *keys).agg(*[F.sum(name).alias(name) for name in measures])

    sums = [name for name in products.columns if name not in ("early", "product")]
    # A report over no lines still has its averages and segments.
    zeros = F.struct(F.lit(None).cast("string").alias("product"), *[F.lit(0).cast("long").alias(name) for name in sums])
    empty = raw.sparkSession.range(1).select(F.explode(F.array(F.lit("old"), F.lit("new"))).alias("state"), zeros.alias("z")).select("state", "z.*")
    per_product = materialize(states(products, sums).unionByName(empty))
    both = materialize(reports_by(per_product, materialize(states(calendar, ["lines", "revenue"])), "state"))

    of = lambda state: F.max(F.when(F.col("state") == state, F.struct("value")))
    compared = both.groupBy(*_KEY).agg(of("old").alias("old"), of("new").alias("new"))
    added = F.col("old").isNull()
    changed = compared.where(added | ~F.col("old.value").eqNullSafe(F.col("new.value")))
    return changed.select(
        *_KEY, F.when(added, "added").otherwise("changed").alias("change"), F.col("old.value").alias("old_value"), F.col("new.value").alias("new_value")
    )
