"""Product-name folding.

Till operators type the same product in many ways: with or without accents,
in any case, with full-width letters, ligatures, no-break spaces or stray
whitespace around it.  ``fold_product`` maps all of those to one name:

1. Unicode NFKD (compatibility decomposition),
2. delete every character outside ASCII,
3. lower-case,
4. strip outer ASCII whitespace (tab to carriage return, the four
   information separators and space); inner spaces stay.

Spark has no NFKD function, so step 1-4 run in an Arrow-batched pandas UDF.
Each batch folds only its distinct values.  Callers that aggregate should
group by the raw spelling first and fold the (few) group keys afterwards;
the fold is idempotent, so folding an already-clean name is harmless.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Characters Python's str.strip() removes from ASCII text: tab, line feed,
# vertical tab, form feed, carriage return, file/group/record/unit separators
# and space.
OUTER_WHITESPACE = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f "


def fold_text(value: str | None) -> str | None:
    """Fold one product name (the pure-Python definition of the fold)."""
    if value is None:
        return None
    ascii_only = unicodedata.normalize("NFKD", value).encode("ascii", "ignore").decode("ascii")
    return ascii_only.lower().strip(OUTER_WHITESPACE)


def _make_fold_udf():
    # Built inside a factory so the function is pickled by value and
    # executors do not need this package installed.
    def fold_series(names: pd.Series) -> pd.Series:
        folded = {
            value: unicodedata.normalize("NFKD", value).encode("ascii", "ignore").decode("ascii").lower().strip(OUTER_WHITESPACE)
            for value in names.dropna().unique()
        }
        out = names.map(folded, na_action="ignore")
        return out.astype(object).where(names.notna(), None)

    return F.pandas_udf(fold_series, StringType())


_FOLD_UDFS: dict[int, object] = {}


def fold_product(col: Column | str) -> Column:
    """Column expression folding a product name; NULL stays NULL."""
    from pyspark import SparkContext

    # One UDF object per SparkContext: it holds a handle into that context.
    key = id(SparkContext._active_spark_context)
    if key not in _FOLD_UDFS:
        _FOLD_UDFS.clear()
        _FOLD_UDFS[key] = _make_fold_udf()
    return _FOLD_UDFS[key](F.col(col) if isinstance(col, str) else col)
