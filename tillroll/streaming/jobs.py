"""Streaming jobs that keep results current while invoice files arrive.

Common design:

* Lines are read from a landing folder as files arrive.  A file line
  delivered again is dropped by its key ``(source_file, line_no)``, however
  late the copy comes and in whatever order files land.  The keys that have
  arrived are stored as tables, of which a batch reads only the range of files
  that it brings lines of; executors hold no state.
* Each batch reduces its new lines to sums per small key (week, day, product)
  and adds them to those of the last batch.
* Every micro-batch publishes its output under its epoch number with the
  restart-safe ``publish``: a batch replayed after a failure finds its
  output complete, or replaces a partial write.  Progress lives in the
  checkpoint location, so a restarted query neither loses nor repeats
  files.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.dates import iso_week, iso_year
from tillroll.functions.numeric import sum0
from tillroll.operators.cleaning import prepare_lines
from tillroll.operators.stats import product_stats
from tillroll.plans import report
from tillroll.plans.publish import completed_attempt, publish, publish_all, read_published
from tillroll.sources import csv_upload
from tillroll.streaming.sources import csv_line_stream, invoice_line_stream

KEY = ["source_file", "line_no"]


def _epoch_dir(out_dir: str, epoch: int) -> str:
    return f"{out_dir.rstrip('/')}/epoch-{epoch:09d}"


def _epoch_names(spark: SparkSession, out_dir: str) -> list[tuple[int, str]]:
    """Epochs that have a folder, newest first."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(out_dir)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return []
    paths = [status.getPath() for status in fs.listStatus(folder) if status.isDirectory()]
    return sorted(((int(p.getName().split("-")[1]), p.toString()) for p in paths if p.getName().startswith("epoch-")), reverse=True)


def _is_complete(spark: SparkSession, folder: str) -> bool:
    return completed_attempt(spark, folder) is not None


def latest_snapshot(spark: SparkSession, out_dir: str, before: int | None = None) -> DataFrame | None:
    """The newest complete epoch output (optionally older than ``before``)."""
    for epoch, folder in _epoch_names(spark, out_dir):
        if (before is None or epoch < before) and (path := completed_attempt(spark, folder)):
            return spark.read.parquet(path)
    return None


def all_epochs(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """Union of every complete epoch output (for appended outputs)."""
    paths = [path for _, folder in _epoch_names(spark, out_dir) if (path := completed_attempt(spark, folder))]
    return spark.read.parquet(*paths) if paths else None


#: After so many batches, the keys of all earlier ones are gathered in one table.
GATHER_EVERY = 100


def arrived_keys(spark: SparkSession, out_dir: str, epoch: int) -> DataFrame | None:
    """Keys of all lines that arrived before a batch: the last gathered table and the batches after it."""
    gathered = [(at, folder) for at, folder in _epoch_names(spark, f"{out_dir}/keys_until") if at <= epoch and _is_complete(spark, folder)][:1]
    since = gathered[0][0] if gathered else 0
    later = [folder for at, folder in _epoch_names(spark, f"{out_dir}/keys") if since <= at < epoch]
    paths = [path for folder in [*(folder for _, folder in gathered), *later] if (path := completed_attempt(spark, folder))]
    return spark.read.parquet(*paths) if paths else None


def _start(
    stream: DataFrame, use: Callable[[DataFrame, int], None], out_dir: str, checkpoint: str, trigger: dict | None, columns: Sequence[str] = ()
) -> StreamingQuery:
    """Start a query that calls ``use`` with the lines of each micro-batch that have not arrived before, and its number.

    With ``columns``, invoice lines are prepared first (``prepare_lines``) and
    only their keys and these columns are compared, moved and kept.
    """
    spark, out_dir = stream.sparkSession, out_dir.rstrip("/")

    def sink(batch: DataFrame, epoch: int) -> None:
        if columns:
            batch = prepare_lines(batch, dedupe=False).select(*KEY, *columns)
        new, before = batch.dropDuplicates(KEY), arrived_keys(spark, out_dir, epoch)
        if before is not None:
            if epoch % GATHER_EVERY == 0:
                publish(before.repartitionByRange(*KEY).sortWithinPartitions(*KEY), _epoch_dir(f"{out_dir}/keys_until", epoch))
            span = batch.agg(F.min("source_file").alias("first"), F.max("source_file").alias("last")).first()
            new = new.join(before.where(F.col("source_file").between(span["first"], span["last"])), KEY, "left_anti")
        new = new.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            publish(new.select(*KEY).sortWithinPartitions(*KEY), _epoch_dir(f"{out_dir}/keys", epoch))
            use(new, epoch)
        finally:
            new.unpersist()

    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def _added(now: DataFrame, before: DataFrame | None, keys: list[str], latest: tuple[str, ...] = ()) -> DataFrame:
    """Sums of this batch and all before it; columns in ``latest`` keep their largest value instead."""
    both = now if before is None else now.unionByName(before)
    total = lambda name: F.max(name) if name in latest else F.sum(name).cast("long")
    return both.groupBy(*keys).agg(*[total(name).alias(name) for name in now.columns if name not in keys])


def weekly_revenue(
    spark: SparkSession, landing: str, out_dir: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Lines and revenue per ISO (year, week) of sale, kept current.

    Late lines count in their own sale week: the aggregation is keyed by
    sale week, not by arrival window.
    """
    keys = ["iso_year", "iso_week"]

    def use(new: DataFrame, epoch: int) -> None:
        dated = new.where(F.col("invoice_date").isNotNull())
        weekly = dated.groupBy(iso_year("invoice_date").alias("iso_year"), iso_week("invoice_date").alias("iso_week")).agg(
            F.count(F.lit(1)).alias("lines"), sum0("line_total").alias("revenue")
        )
        publish(_added(weekly, latest_snapshot(spark, out_dir, before=epoch), keys), _epoch_dir(out_dir, epoch))

    return _start(invoice_line_stream(spark, landing), use, out_dir, checkpoint, trigger, ["invoice_date", "line_total"])


def units_by_product(
    spark: SparkSession, landing: str, out_dir: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Lines, units and revenue per cleaned product, kept current."""

    def use(new: DataFrame, epoch: int) -> None:
        sold = product_stats(new, names=["lines", "units", "revenue"])
        publish(_added(sold, latest_snapshot(spark, out_dir, before=epoch), ["product"]), _epoch_dir(out_dir, epoch))

    return _start(invoice_line_stream(spark, landing), use, out_dir, checkpoint, trigger, ["product", "units", "line_total"])


def delay_days() -> Column:
    """Days from the sale to the (UTC) date on which its file landed."""
    return F.date_diff(F.to_date(F.to_utc_timestamp("file_ts", F.current_timezone())), F.col("invoice_date"))


def daily_revenue_closed(
    spark: SparkSession, landing: str, out_dir: str, checkpoint: str, lateness_days: int = 7, trigger: dict | None = None
) -> StreamingQuery:
    """Daily revenue of the days that are closed.

    A day closes when files land more than ``lateness_days`` after it; lines
    that arrive later than that are left out (``late_lines`` lists them).
    Landing time alone decides, so a mistyped sale date closes nothing.  Each
    micro-batch publishes all closed days (date, lines, units, revenue).
    """
    timely = delay_days() <= lateness_days

    def use(new: DataFrame, epoch: int) -> None:
        dated = new.where(F.col("invoice_date").isNotNull())
        daily = dated.groupBy(F.col("invoice_date").alias("date")).agg(
            F.count(F.when(timely, 1)).alias("lines"),
            sum0(F.when(timely, F.col("units"))).alias("units"),
            sum0(F.when(timely, F.col("line_total"))).alias("revenue"),
            F.max(F.date_add("invoice_date", delay_days())).alias("landed"),
        )
        days = f"{out_dir.rstrip('/')}/days"
        publish(_added(daily, latest_snapshot(spark, days, before=epoch), ["date"], latest=("landed",)), _epoch_dir(days, epoch))
        known = read_published(spark, _epoch_dir(days, epoch))
        newest = known.agg(F.max("landed").alias("newest"))  # one row
        closed = known.where("lines > 0").join(F.broadcast(newest), F.date_diff("newest", "date") > lateness_days)
        publish(closed.select("date", "lines", "units", "revenue"), _epoch_dir(out_dir, epoch))

    return _start(invoice_line_stream(spark, landing), use, out_dir, checkpoint, trigger, ["invoice_date", "units", "line_total", "file_ts"])


def late_lines(
    spark: SparkSession, landing: str, out_dir: str, checkpoint: str, lateness_days: int = 7, trigger: dict | None = None
) -> StreamingQuery:
    """The lines that ``daily_revenue_closed`` leaves out, with their delay, as they arrive."""

    def use(new: DataFrame, epoch: int) -> None:
        late = new.withColumn("delay_days", delay_days()).where(F.col("delay_days") > lateness_days)
        columns = ["source_file", "line_no", F.col("invoice_date").alias("date"), "file_ts", "delay_days", F.col("line_total").alias("revenue")]
        publish(late.select(*columns), _epoch_dir(out_dir, epoch))

    return _start(invoice_line_stream(spark, landing), use, out_dir, checkpoint, trigger, ["invoice_date", "line_total", "file_ts"])


def sales_report(
    spark: SparkSession, landing: str, out_dir: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the nine report results current as files arrive.

    Each batch reduces its new lines to per-product and per-(week, weekday)
    statistics, adds them to the previous snapshot (sums merge), publishes
    the new snapshot and derives the nine results and the long table from
    it.  Work per batch follows the batch and the (small) statistics, not
    the history.
    """
    out_dir = out_dir.rstrip("/")

    def use(new: DataFrame, epoch: int) -> None:
        stats = {"product_stats": (product_stats(new), ["product"]), "calendar_stats": (report.calendar_stats(new), ["iso_week", "weekday"])}
        publish_all(
            {
                _epoch_dir(f"{out_dir}/{name}", epoch): _added(now, latest_snapshot(spark, f"{out_dir}/{name}", before=epoch), keys)
                for name, (now, keys) in stats.items()
            }
        )
        results = report.report_results(*[read_published(spark, _epoch_dir(f"{out_dir}/{name}", epoch)) for name in stats])
        sections = {f"{_epoch_dir(f'{out_dir}/results', epoch)}/{name}": results[name] for name in report.SECTIONS}
        sections[_epoch_dir(f"{out_dir}/long_table", epoch)] = report.long_table(results)
        publish_all(sections)

    return _start(invoice_line_stream(spark, landing), use, out_dir, checkpoint, trigger, ["product", "invoice_date", "unit_price", "unit_cost", "units", "line_total", "line_profit"])


def csv_ingest(
    spark: SparkSession, landing: str, out_dir: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Validate uploaded CSV lines as they arrive.

    Valid lines are appended as typed invoice lines, invalid ones to a
    quarantine with their reason, each per micro-batch.  Headers seen so
    far are kept, and so are lines that arrive before their file's header:
    the batch that brings it reads them too.
    """
    out_dir = out_dir.rstrip("/")

    def use(batch: DataFrame, epoch: int) -> None:
        waiting = latest_snapshot(spark, f"{out_dir}/waiting", before=epoch)
        batch = (batch if waiting is None else batch.unionByName(waiting)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            headers = csv_upload.file_headers(batch)
            publish(headers, _epoch_dir(f"{out_dir}/headers", epoch))
            # Stored headers are read only for files whose line 1 is not in this batch.
            orphans = batch.join(headers, "source_file", "left_anti")
            known = None if orphans.isEmpty() else all_epochs(spark, f"{out_dir}/headers")
            parsed = csv_upload.parse_upload_lines(batch, known_headers=known, dedupe=False)
            parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
            publish(csv_upload.valid_invoice_lines(parsed), _epoch_dir(f"{out_dir}/invoice_lines", epoch))
            publish(csv_upload.quarantined_lines(parsed), _epoch_dir(f"{out_dir}/quarantine", epoch))
            publish(orphans if known is None else orphans.join(known, "source_file", "left_anti"), _epoch_dir(f"{out_dir}/waiting", epoch))
            parsed.unpersist()
        finally:
            batch.unpersist()

    return _start(csv_line_stream(spark, landing), use, out_dir, checkpoint, trigger)
