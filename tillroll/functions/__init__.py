"""Column expressions used across the library (JVM-side unless noted)."""

from tillroll.functions.dates import iso_week, iso_week_start, iso_year, sale_date, weekday_name
from tillroll.functions.numeric import growth_pct, ratio, round2, sum0, truncate_to_long
from tillroll.functions.text import fold_product, fold_text

__all__ = [
    "fold_product",
    "fold_text",
    "growth_pct",
    "iso_week",
    "iso_week_start",
    "iso_year",
    "ratio",
    "round2",
    "sale_date",
    "sum0",
    "truncate_to_long",
    "weekday_name",
]
