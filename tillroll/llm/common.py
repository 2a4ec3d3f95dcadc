"""Helpers shared by the corpus operators: Arrow mapping and written intermediates."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import fresh_work_path


def map_batches(df: DataFrame, make: Callable[[], Callable[[pa.RecordBatch], pa.RecordBatch | None]], schema: str, rows: int | None = None) -> DataFrame:
    """Apply ``make()`` once per task and the function it returns to every Arrow batch, or to every ``rows`` rows of it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            for start in range(0, batch.num_rows, rows or batch.num_rows or 1):
                if (out := work(batch.slice(start, rows))) is not None:
                    yield out

    return df.mapInArrow(run, schema)


_recorded: ContextVar[list[str] | None] = ContextVar("recorded", default=None)


@contextmanager
def recording(paths: list[str]) -> Iterator[None]:
    """Add the folder of every table that ``written`` makes inside this block to ``paths``."""
    token = _recorded.set(paths)
    try:
        yield
    finally:
        _recorded.reset(token)


def remove_tables(spark: SparkSession, paths: list[str]) -> None:
    """Delete tables that ``written`` made in this run, given as ``recording`` collected them."""
    for path in paths:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    Later steps then start from files, so a lost executor never repeats the
    work before them, and several steps can use the result.
    """
    path = fresh_work_path(df.sparkSession, name)
    if (recorded := _recorded.get()) is not None:
        recorded.append(path)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_and_text(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The two columns an operator reads, as ``doc_id`` and ``text`` (null text: empty)."""
    return df.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def carried(keep: tuple[str, ...]) -> list[Column]:
    """The columns to carry through an operator, as one struct ``kept``, so that no name can clash."""
    return [F.struct(*[F.col(f"`{name}`") for name in keep]).alias("kept")] if keep else []


def columns_of(df: DataFrame, names: list[str]) -> str:
    """Schema text of some of a DataFrame's columns."""
    return ", ".join(f"`{name}` {df.schema[name].dataType.simpleString()}" for name in names)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder`` (default: the folder TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
