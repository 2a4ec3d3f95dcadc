"""Checks on how invoice files were delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.cleaning import distinct_lines
from tillroll.operators.matching import split_repeated
from tillroll.schema import INVOICE_LINES


def duplicate_deliveries(raw: DataFrame) -> DataFrame:
    """File lines delivered more than once, with the number of copies and landing time."""
    some, _ = split_repeated(raw)
    return (
        some.groupBy("source_file", "line_no")
        .agg(F.count(F.lit(1)).alias("copies"), F.max("file_ts").alias("file_ts"))
        .where(F.col("copies") > 1)
    )


def dedupe_invoice_lines(raw: DataFrame) -> DataFrame:
    """Every delivered file line once, with its raw values unchanged."""
    return distinct_lines(raw, reread=True).select(*INVOICE_LINES.fieldNames())


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over ``invoice_lines`` stating what the functions above return.

DUPLICATE_DELIVERIES_SQL = """SELECT source_file, line_no, count(*) AS copies, max(file_ts) AS file_ts
FROM invoice_lines GROUP BY source_file, line_no HAVING count(*) > 1"""
DEDUPE_INVOICE_LINES_SQL = """SELECT invoice_id, product, invoice_date, unit_price, unit_cost, units, source_file, line_no, file_ts
FROM (SELECT DISTINCT ON (source_file, line_no) * FROM invoice_lines)"""
