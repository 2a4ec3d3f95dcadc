"""Restart-safe publishing of named datasets.

A dataset lives in its own folder.  Each write goes to a new
``attempt-<id>`` subfolder, and Spark's file committer writes the
``_SUCCESS`` marker only once every task's output is committed.  So:

* a complete dataset is one whose folder holds an attempt with
  ``_SUCCESS``; a job started again skips it;
* a partly written attempt (a run stopped mid-write) has no marker and is
  ignored by readers; the next run writes a fresh attempt beside it, which
  replaces it;
* nothing is ever deleted or overwritten, and readers see exactly one
  complete attempt, so no dataset shows rows twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

_MARKER = "_SUCCESS"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def completed_attempt(spark: SparkSession, dataset_dir: str) -> str | None:
    """Path of the complete attempt of a dataset, or None if it has none."""
    fs, folder = _fs_and_path(spark, dataset_dir)
    if not fs.exists(folder):
        return None
    done = []
    for status in fs.listStatus(folder):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("attempt-"):
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), _MARKER)):
                done.append(status.getPath().toString())
    return sorted(done)[0] if done else None


def publish(df: DataFrame, dataset_dir: str, fmt: str = "parquet", partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as the dataset at ``dataset_dir`` unless it is already complete.

    Columns in ``partition_by`` become folders, which readers can open one by
    one.  Returns the path of the complete attempt.
    """
    spark = df.sparkSession
    existing = completed_attempt(spark, dataset_dir)
    if existing:
        return existing
    target = f"{dataset_dir.rstrip('/')}/attempt-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").format(fmt).partitionBy(*partition_by).save(target)
    # Readers pick the first complete attempt; report the same one.
    return completed_attempt(spark, dataset_dir)


def publish_all(datasets: dict[str, DataFrame], fmt: str = "parquet", parallel: int = 4) -> dict[str, str]:
    """Publish independent datasets (folder -> DataFrame), several at a time.

    Each write is its own Spark job; submitting them from a few threads lets
    the scheduler run small writes side by side instead of one after another.
    """
    if not datasets:
        return {}
    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(datasets)))) as pool:
        futures = {folder: pool.submit(publish, df, folder, fmt) for folder, df in datasets.items()}
        return {folder: f.result() for folder, f in futures.items()}


def read_published(spark: SparkSession, dataset_dir: str, fmt: str = "parquet", schema=None) -> DataFrame:
    """Read the complete attempt of a dataset; fails if there is none."""
    path = completed_attempt(spark, dataset_dir)
    if path is None:
        raise FileNotFoundError(f"no complete dataset under {dataset_dir}")
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def json_records(df: DataFrame, fields: dict[str, str] | None = None) -> DataFrame:
    """One JSON object per row (column ``record``), optionally renaming fields.

    ``fields`` maps column -> field name; NULLs are written as ``null``.
    """
    from pyspark.sql import functions as F

    names = fields or {c: c for c in df.columns}
    record = F.to_json(F.struct(*[F.col(c).alias(n) for c, n in names.items()]), {"ignoreNullFields": "false"})
    return df.select(record.alias("record"))
