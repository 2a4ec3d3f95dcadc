"""Declared schemas and column vocabularies."""

from __future__ import annotations

from pyspark.sql import types as T

# Invoice lines as the tills deliver them: one row per file line, raw text
# and signed amounts.
INVOICE_LINES = T.StructType(
    [
        T.StructField("invoice_id", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("invoice_date", T.StringType()),
        T.StructField("unit_price", T.LongType()),
        T.StructField("unit_cost", T.LongType()),
        T.StructField("units", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("file_ts", T.TimestampType()),
    ]
)

# Lines of the stores' tills, with fractional prices; ``line_id`` names a line.
STORE_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("store", T.StringType()),
        T.StructField("invoice_id", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("invoice_date", T.StringType()),
        T.StructField("unit_price", T.DecimalType(10, 2)),
        T.StructField("unit_cost", T.DecimalType(10, 2)),
        T.StructField("units", T.LongType()),
    ]
)

# The six business columns of a sale line, in their standard order.
SALE_COLUMNS = ["invoice_id", "product", "invoice_date", "unit_price", "unit_cost", "units"]
NUMBER_COLUMNS = ["unit_price", "unit_cost", "units"]

# Header names of back-office CSV exports; the Spanish vocabulary maps to
# the English one position by position.
ENGLISH_HEADER = ["invoice_id", "product", "invoice_date", "unit_price", "unit_cost", "units"]
SPANISH_HEADER = ["num_factura", "producto", "fecha_factura", "precio_venta", "precio_coste", "unidades_vendidas"]

# Raw text lines of uploaded CSV exports, one row per physical line.
CSV_LINES = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("file_ts", T.TimestampType()),
    ]
)

# The cleaned table every report reads.
CLEAN_COLUMNS = [
    "source_file",
    "line_no",
    "invoice_id",
    "product",
    "invoice_date",
    "unit_price",
    "unit_cost",
    "units",
    "line_total",
    "line_profit",
]

SEGMENT_RULES = T.StructType(
    [
        T.StructField("segment", T.StringType()),
        T.StructField("rule", T.StringType()),
        T.StructField("product", T.StringType()),
    ]
)
