"""Streaming readers over landing folders where files keep arriving."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.schema import CSV_LINES, INVOICE_LINES


def invoice_line_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Invoice lines (Parquet, declared schema) as files land under ``landing``."""
    reader = spark.readStream.schema(INVOICE_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def csv_line_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw uploaded CSV lines (Parquet, one physical line per row) as they land."""
    reader = spark.readStream.schema(CSV_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)
