"""Per-product aggregation that folds names after aggregating.

Every per-product result is built from sums and counts, which merge: the
sum over a cleaned product equals the sum, over its raw spellings, of the
per-spelling sums.  So the plan is

    lines --(partial agg, shuffle)--> one row per (spelling, keys)
          --(fold the spelling)-->   one row per (spelling, keys), cleaned
          --(small shuffle)-->       one row per (product, keys)

The expensive shuffle carries pre-aggregated rows, a hot product costs one
row per map task, and the Python fold runs once per distinct spelling.
Input lines may carry raw or already-cleaned names: the fold is idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import fold_product
from tillroll.session import fresh_work_path


def line_measures() -> dict[str, Column]:
    """Mergeable per-line measures: output name -> expression summed per group."""
    return {
        "lines": F.lit(1).cast("long"),
        "units": F.col("units"),
        "revenue": F.col("line_total"),
        "profit": F.col("line_profit"),
        "cost_total": F.col("unit_cost") * F.col("units"),
        "price_sum": F.col("unit_price"),
        "price_n": F.col("unit_price").isNotNull().cast("long"),
        "cost_sum": F.col("unit_cost"),
        "cost_n": F.col("unit_cost").isNotNull().cast("long"),
        "dated_lines": F.col("invoice_date").isNotNull().cast("long"),
    }


def materialize(df: DataFrame) -> DataFrame:
    """Write a small intermediate result that feeds several branches, and read it back.

    Without it each branch would re-run the scan, dedupe and aggregation
    below it; with it they all read one copy, written as a table in the
    shared checkpoint folder (one job, lineage cut, readable after the loss
    of any executor).
    """
    path = fresh_work_path(df.sparkSession, "materialized")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def fold_keys(df: DataFrame, column: str = "product") -> DataFrame:
    """Replace a product column of an aggregate by its folded name."""
    return df.withColumn(column, fold_product(column))


def product_rollup(
    lines: DataFrame,
    measures: dict[str, Column],
    keys: Sequence[str | Column] = (),
) -> DataFrame:
    """Sum ``measures`` per cleaned product and ``keys``.

    ``measures`` maps an output name to a per-line expression; each output
    is the SQL sum of it (NULL when every value is NULL; callers apply
    their own zero rule).  ``keys`` are extra grouping columns or named
    expressions over the lines.
    """
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    per_spelling = lines.groupBy(F.col("product"), *key_cols).agg(
        *[F.sum(expr).alias(name) for name, expr in measures.items()]
    )
    key_names = [c for c in per_spelling.columns if c not in measures]
    folded = fold_keys(per_spelling)
    return folded.groupBy(*key_names).agg(*[F.sum(name).alias(name) for name in measures])


def product_stats(lines: DataFrame, keys: Sequence[str | Column] = (), names: Sequence[str] | None = None) -> DataFrame:
    """Standard mergeable measures per cleaned product (and ``keys``).

    Sums of no values are 0; ``lines`` counts every line, nulls included.
    Unused measures are pruned by the optimizer, so selecting a few columns
    of the result costs only those.
    """
    measures = line_measures()
    chosen = {n: measures[n] for n in (names or measures)}
    rolled = product_rollup(lines, chosen, keys)
    return rolled.withColumns({n: F.coalesce(F.col(n), F.lit(0).cast("long")) for n in chosen})


def product_keys(lines: DataFrame) -> DataFrame:
    """Distinct cleaned product names (NULL once if any line has none)."""
    spellings = lines.select("product").distinct()
    return fold_keys(spellings).distinct()
