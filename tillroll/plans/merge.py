"""Incremental merge of arriving invoice files into the cleaned table.

Files arrive over time; those of one landing time (``file_ts``) are one
batch.  A batch is cleaned and merged into the target by file line
``(source_file, line_no)``: keys not yet in the target are inserted, keys
already there are left unchanged.

The target is a folder of steps.  A step merges a run of consecutive
batches at once, which inserts exactly what merging them one by one would
(the first arrival of a key wins, and within a step the earliest landing
time is kept).  Each step is published restart-safely (see
``tillroll.plans.publish``), so:

* re-applying a batch inserts nothing (its keys are already present);
* the files merged so far are kept beside the target with their landing times,
  so a later run merges exactly those it has not seen, whenever they landed;
* a job stopped part-way resumes after the last complete step, and a
  partly written step is ignored.

Steps are written sorted by key, and the target is read only within the batch's range of
``source_file`` names: the filter reaches the Parquet scan, whose row-group
statistics skip the rest (landing files are named by date, so a new batch
touches a narrow range).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.cleaning import clean_lines
from tillroll.operators.matching import KEY, split_repeated, without_stored
from tillroll.plans.publish import completed_attempt, publish
from tillroll.schema import CLEAN_COLUMNS

FILE = ["source_file", "file_ts"]
#: A step of more lines is read again to find the few that must be shuffled.
REREAD_LINES = 1_000_000


def step_names(spark: SparkSession, target_dir: str) -> list[str]:
    """Folders of the target's steps, oldest first."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(target_dir)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(folder) if s.isDirectory() and s.getPath().getName().startswith("step-"))


def read_steps(spark: SparkSession, target_dir: str, part: str) -> DataFrame | None:
    """A dataset that steps keep, over every step that has it complete."""
    found = [completed_attempt(spark, f"{target_dir.rstrip('/')}/{name}/{part}") for name in step_names(spark, target_dir)]
    paths = [path for path in found if path]
    return spark.read.parquet(*paths) if paths else None


def read_target(spark: SparkSession, target_dir: str) -> DataFrame | None:
    """The merged lines of every complete step."""
    return read_steps(spark, target_dir, "lines")


def _earliest(lines: DataFrame) -> DataFrame:
    """The earliest arrival of each key; an aggregate (not a window), so many copies of one line are combined map-side."""
    others = [c for c in lines.columns if c not in KEY]
    first = lines.groupBy(*KEY).agg(F.min_by(F.struct(*others), "file_ts").alias("_row"))
    return first.select(*[c if c in KEY else F.col(f"_row.{c}").alias(c) for c in lines.columns])


def merge_step(spark: SparkSession, batch_raw: DataFrame, target_dir: str) -> None:
    """Merge raw lines into the target as its next step, then record its files and their landing times."""
    names = step_names(spark, target_dir)
    step_dir = f"{target_dir.rstrip('/')}/step-{int(names[-1][5:]) + 1 if names else 0:06d}"
    span = batch_raw.agg(F.min("source_file").alias("lo"), F.max("source_file").alias("hi"), F.count(F.lit(1)).alias("lines")).first()
    large = span["lines"] > REREAD_LINES
    target = read_target(spark, target_dir)
    nearby = None if target is None else target.where(F.col("source_file").between(span["lo"], span["hi"])).select(*KEY)
    if large:
        some, once = split_repeated(batch_raw if nearby is None else without_stored(batch_raw, nearby))
        batch = once.unionByName(_earliest(some))
    else:
        batch = _earliest(batch_raw)
        if nearby is not None:
            batch = batch.join(nearby, KEY, "left_anti")
    publish(clean_lines(batch, dedupe=False).select(*CLEAN_COLUMNS).sortWithinPartitions(*KEY), f"{step_dir}/lines")
    publish(batch_raw.select(*FILE).distinct(), f"{step_dir}/files")


def step_edges(raw: DataFrame, steps: int) -> list[tuple[int | None, int | None]]:
    """Landing-time ranges (epoch seconds, lower bound exclusive) of about ``steps`` steps.

    Edges come from approximate quantiles of the landing time, so only
    ``steps`` numbers reach the driver however many batches there are.
    Every range holds whole batches: a landing time never spans two steps.
    """
    secs = F.col("file_ts").cast("long")
    qs = [i / steps for i in range(1, steps)]
    row = raw.agg(F.min(secs).alias("lo"), F.percentile_approx(secs, qs, 10_000).alias("cuts")).first()
    if row is None or row["lo"] is None:
        return []
    cuts = sorted(set(row["cuts"] or []))
    bounds = [None, *cuts, None]
    return list(zip(bounds[:-1], bounds[1:]))


def merge_arrivals(spark: SparkSession, raw: DataFrame, target_dir: str, steps: int = 8, reapply: bool = False) -> DataFrame:
    """Merge the files of ``raw`` that the target has not seen, in about ``steps`` steps.

    With ``reapply`` all files are merged, also those seen before.  Returns
    the merged target.  Running it again, or after a stop, leaves the target as
    an uninterrupted run would.
    """
    seen = None if reapply else read_steps(spark, target_dir, "files")
    pending = raw if seen is None else raw.join(seen.distinct(), FILE, "left_anti").select(*raw.columns)
    for lo, hi in step_edges(pending, steps):
        # Timestamps as literals reach the Parquet scan.
        batch = pending
        if lo is not None:
            batch = batch.where(F.col("file_ts") >= F.timestamp_seconds(F.lit(lo + 1)))
        if hi is not None:
            batch = batch.where(F.col("file_ts") < F.timestamp_seconds(F.lit(hi + 1)))
        merge_step(spark, batch, target_dir)
    target = read_target(spark, target_dir)
    if target is None:
        return spark.createDataFrame([], clean_lines(raw).schema)
    return target
