"""Cleaning of raw invoice lines.

Two stages:

``prepare_lines`` is JVM-only: it keeps each delivered file line once,
parses the sale date and applies the sign policy to price and units, and
adds ``line_total`` and ``line_profit``.  The product is left as typed.

``clean_lines`` additionally folds the product name on every line; it is
what gets written as the cleaned table.  Aggregating reports do not need
it: they group by the raw spelling and fold the group keys (see
``tillroll.operators.stats``), which keeps Python off the per-row path.

Sign policies (``negatives``):

``"abs"`` (default)
    Price and units become absolute values, so a reversal line counts as
    a second sale; this keeps the figures the shop has always reported.
``"drop"``
    Lines whose raw price or raw units is negative are removed first.
``"net"``
    Units keep their sign (price is still absolute), so reversals subtract.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import sale_date
from tillroll.functions.text import fold_product
from tillroll.operators.matching import KEY, split_repeated
from tillroll.schema import CLEAN_COLUMNS

NEGATIVE_POLICIES = ("abs", "drop", "net")

# Columns every prepared line carries besides the cleaned ones: the raw
# signs (for reversal reports) and the landing time (for lateness).
PREPARED_COLUMNS = CLEAN_COLUMNS + ["raw_unit_price", "raw_units", "file_ts"]


def distinct_lines(raw: DataFrame, reread: bool = False) -> DataFrame:
    """Keep each delivered file line, keyed by ``(source_file, line_no)``, once.

    Repeated deliveries are equal in every column, so any copy will do.  The
    plan is a partial aggregate on the key before the shuffle, so a line
    delivered many times costs one row per map task, however hot it is.

    With ``reread``, a first pass over the keys finds the lines that may have
    copies, and a second one shuffles only those.
    """
    if not reread:
        return raw.dropDuplicates(KEY)
    some, once = split_repeated(raw)
    return once.unionByName(some.dropDuplicates(KEY))


def prepare_lines(raw: DataFrame, negatives: str = "abs", dedupe: bool = True, reread: bool = False) -> DataFrame:
    """Typed, signed-amount-corrected lines; the product stays as typed.

    ``reread`` is that of ``distinct_lines``.
    """
    if negatives not in NEGATIVE_POLICIES:
        raise ValueError(f"negatives must be one of {NEGATIVE_POLICIES}, got {negatives!r}")
    lines = raw
    raw_price = F.col("unit_price")
    raw_units = F.col("units")
    if negatives == "drop":
        negative = F.coalesce(raw_price < 0, F.lit(False)) | F.coalesce(raw_units < 0, F.lit(False))
        lines = lines.where(~negative)
    price = F.abs(raw_price)
    units = raw_units if negatives == "net" else F.abs(raw_units)
    lines = lines.select(
        "source_file",
        "line_no",
        "invoice_id",
        "product",
        sale_date("invoice_date").alias("invoice_date"),
        price.alias("unit_price"),
        F.col("unit_cost"),
        units.alias("units"),
        raw_price.alias("raw_unit_price"),
        raw_units.alias("raw_units"),
        "file_ts",
    )
    # Copies go after parsing: dates and amounts aggregate by hash, text would need a sort.
    lines = distinct_lines(lines, reread) if dedupe else lines
    return lines.withColumns(
        {
            "line_total": F.col("unit_price") * F.col("units"),
            "line_profit": (F.col("unit_price") - F.col("unit_cost")) * F.col("units"),
        }
    ).select(*PREPARED_COLUMNS)


def prepare_store_lines(raw: DataFrame) -> DataFrame:
    """Lines of the stores' tills with dates parsed and amounts absolute, as ``prepare_lines`` gives them.

    Every row is a line of its own.  Prices are decimals and stay exact, also
    in ``line_total`` and ``line_profit``.  The product is left as typed.
    """
    price, units = F.abs("unit_price"), F.abs("units")
    return raw.select(
        "store",
        "invoice_id",
        "product",
        sale_date("invoice_date").alias("invoice_date"),
        price.alias("unit_price"),
        "unit_cost",
        units.alias("units"),
        (price * units).alias("line_total"),
        ((price - F.col("unit_cost")) * units).alias("line_profit"),
    )


def clean_lines(raw: DataFrame, negatives: str = "abs", dedupe: bool = True) -> DataFrame:
    """The cleaned table: prepared lines with the product name folded per line."""
    prepared = prepare_lines(raw, negatives=negatives, dedupe=dedupe, reread=True)
    return prepared.withColumn("product", fold_product("product")).select(*CLEAN_COLUMNS)


def write_clean_lines(clean: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write the cleaned table as Parquet.

    Rows are clustered by sale date within each file so that date filters
    of later reports skip row groups by their min/max statistics.
    """
    clean.sortWithinPartitions("invoice_date").write.mode(mode).parquet(path)


# DuckDB form of the product fold, for reference SQL over the shop's data:
# compatibility forms that occur in till input (full-width ASCII, no-break
# and ideographic spaces, Latin ligatures, the trade mark sign) are mapped first, then accents
# are stripped, non-ASCII deleted, the name lower-cased and trimmed.
FOLD_PRODUCT_SQL = """trim(lower(regexp_replace(strip_accents(
  replace(replace(replace(replace(replace(replace(replace(replace(
    translate({col},
      '！＂＃＄％＆＇（）＊＋，－．／０１２３４５６７８９：；＜＝＞？＠ＡＢＣＤＥＦＧＨＩＪＫＬＭＮＯＰＱＲＳＴＵＶＷＸＹＺ［＼］＾＿｀ａｂｃｄｅｆｇｈｉｊｋｌｍｎｏｐｑｒｓｔｕｖｗｘｙｚ｛｜｝～',
      '!"#$%&''()*+,-./0123456789:;<=>?@ABCDEFGHIJKLMNOPQRSTUVWXYZ[\\]^_`abcdefghijklmnopqrstuvwxyz{{|}}~'),
    chr(160), ' '), chr(12288), ' '), chr(64256), 'ff'), chr(64257), 'fi'), chr(64258), 'fl'), chr(64259), 'ffi'), chr(64260), 'ffl'), chr(8482), 'TM')
), '[^\\x00-\\x7F]', '', 'g')), chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||' ')"""


def lines_sql(negatives: str = "abs") -> str:
    """DuckDB CTE ``lines``: the prepared lines of ``invoice_lines`` (reference SQL)."""
    units = "units" if negatives == "net" else "abs(units)"
    where = "WHERE NOT (coalesce(unit_price < 0, false) OR coalesce(units < 0, false))" if negatives == "drop" else ""
    fold = FOLD_PRODUCT_SQL.format(col="product")
    return f"""WITH lines AS (
  SELECT source_file, line_no, invoice_id,
         {fold} AS product,
         product AS raw_product,
         TRY_CAST(NULLIF(regexp_extract(invoice_date, '^(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1), '') AS DATE) AS invoice_date,
         abs(unit_price) AS unit_price, unit_cost, {units} AS units,
         unit_price AS raw_unit_price, units AS raw_units, file_ts,
         abs(unit_price) * {units} AS line_total,
         (abs(unit_price) - unit_cost) * {units} AS line_profit
  FROM (SELECT DISTINCT ON (source_file, line_no) * FROM invoice_lines) d
  {where}
)
"""


CLEAN_INVOICE_LINES_SQL = lines_sql() + """SELECT source_file, line_no, invoice_id, product, invoice_date,
  unit_price, unit_cost, units, line_total, line_profit FROM lines"""
CLEAN_INVOICE_LINES_DROP_SQL = lines_sql("drop") + """SELECT source_file, line_no, invoice_id, product, invoice_date,
  unit_price, unit_cost, units, line_total, line_profit FROM lines"""
CLEAN_INVOICE_LINES_NET_SQL = lines_sql("net") + """SELECT source_file, line_no, invoice_id, product, invoice_date,
  unit_price, unit_cost, units, line_total, line_profit FROM lines"""
