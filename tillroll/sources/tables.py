"""Readers for the invoice tables.

All readers take paths as arguments and return lazy DataFrames, so column
pruning and filter pushdown reach the Parquet or CSV scan.
"""

from __future__ import annotations

import csv
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.schema import ENGLISH_HEADER, INVOICE_LINES, NUMBER_COLUMNS, SEGMENT_RULES, SPANISH_HEADER, STORE_LINES


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw invoice lines, read with the declared schema (no inference)."""
    return spark.read.schema(INVOICE_LINES).parquet(table_path(tables_dir, "invoice_lines"))


def read_store_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw lines of the stores' tills, read with the declared schema."""
    return spark.read.schema(STORE_LINES).parquet(table_path(tables_dir, "store_lines"))


def read_segment_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = read_table(spark, tables_dir, "segment_rules")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in SEGMENT_RULES.fields])


def _csv_groups(spark: SparkSession, path: str) -> list[tuple[list[str], bool, list[str]]]:
    """Files under ``path`` with equal headers: column names, whether fields may hold line breaks, and the files.

    One pass over the text finds each file's first line, and whether any line
    has an odd number of quotes, as every line does that a quoted field goes
    on from.  One row for each file reaches Spark's driver, which lists them anyway.
    """
    meta = F.col("_metadata")
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("value"),
        meta["file_path"].alias("file"),
        F.struct(meta["file_block_start"].alias("split"), F.monotonically_increasing_id().alias("place")).alias("at"),
        ((F.length("value") - F.length(F.replace("value", F.lit('"')))) % 2 == 1).alias("open_quote"),
    )
    files = lines.groupBy("file").agg(F.min_by("value", "at").alias("header"), F.max("open_quote").alias("breaks"))
    groups = files.groupBy(F.rtrim(F.ltrim("header", F.lit("\ufeff")), F.lit("\r")).alias("header"), "breaks").agg(F.collect_list("file").alias("files"))
    english = dict(zip(SPANISH_HEADER, ENGLISH_HEADER))
    found = []
    for row in groups.collect():
        names = [name.strip() for name in next(csv.reader([row.header]), [])]
        found.append(([english.get(name, name) for name in names], row.breaks, sorted(map(unquote, row.files))))
    return sorted(found)


def read_sales_csv(spark: SparkSession, path: str, infer_schema: bool = False) -> DataFrame:
    """Read UTF-8, comma-separated sales files that each have a header line.

    Every file is read by its own header: English or Spanish names, in any
    order, with or without further columns (text; null in files without them).
    Fields keep their spaces; quoted fields follow RFC 4180 (``""`` for a
    quote, line breaks allowed).  Files without line breaks inside fields are
    read in several tasks when large.

    Invoice ids, names and dates stay text, so ``0012`` keeps its zeros.
    Amounts are 64-bit integers; with ``infer_schema``, those of a column that
    holds anything else are doubles.
    """
    parts = []
    for names, breaks, files in _csv_groups(spark, path):
        missing = [name for name in ENGLISH_HEADER if name not in names]
        if missing:
            raise ValueError(f"{files[0]} has no column {', '.join(missing)}")
        reader = (
            spark.read.schema(T.StructType([T.StructField(name, T.StringType()) for name in names]))
            .option("header", True)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("encoding", "UTF-8")
            .option("quote", '"')
            .option("escape", '"')
            .option("multiLine", breaks)
        )
        parts.append(reader.csv(files))
    if not parts:
        parts = [spark.createDataFrame([], T.StructType([T.StructField(name, T.StringType()) for name in ENGLISH_HEADER]))]
    df = reduce(lambda one, other: one.unionByName(other, allowMissingColumns=True), parts)
    amounts = {name: F.trim(F.col(name)) for name in NUMBER_COLUMNS}
    kinds = dict.fromkeys(amounts, "long")
    if infer_schema:
        fraction = {name: F.max(text.isNotNull() & text.try_cast("long").isNull()).alias(name) for name, text in amounts.items()}
        found = df.agg(*fraction.values()).first()
        kinds = {name: "double" if found[name] else "long" for name in amounts}
    extra = [name for name in df.columns if name not in ENGLISH_HEADER]
    return df.select(*[amounts[name].cast(kinds[name]).alias(name) if name in amounts else name for name in ENGLISH_HEADER], *extra)
