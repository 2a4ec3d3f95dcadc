"""Global row numbering and running sums without a single-partition window.

``Window.orderBy(...)`` with no partitioning moves every row into one task.
Here the rows are range-partitioned on the sort order instead, each
partition is sorted locally and numbered, and per-partition counts (one
row per partition, a size fixed by the partition count) give every
partition its offset.  Only the offsets table is broadcast.

The numbered rows are written to the shared folder as soon as they are
numbered: the offsets and the final join read that fixed copy, so they
cannot disagree however adaptive execution later re-plans the reads, a lost
executor recomputes nothing upstream, and the upstream work runs once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.stats import materialize

_POS_BITS = 33  # monotonically_increasing_id = partition index << 33 | position


def rank_rows(
    df: DataFrame,
    order: Sequence[Column],
    rank_col: str = "rank",
    running: Sequence[str] = (),
    partitions: int | None = None,
    stored: bool = False,
) -> DataFrame:
    """Add ``rank_col`` = 1, 2, ... in ``order`` (which must be a total order).

    Finding the ranges reads ``df`` once more than numbering it, so it is
    written first, unless it is ``stored`` already: a written or cached table.

    For every column in ``running`` a ``running_<col>`` column holds the sum
    of that column over this row and all rows before it.
    """
    order = list(order)
    df = df if stored else materialize(df)
    # Without an explicit count, adaptive execution sizes the ranges and may
    # coalesce neighbours; a task then holds contiguous ranges, still in order.
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    ranged = ranged.sortWithinPartitions(*order)
    rid = F.monotonically_increasing_id()
    numbered = materialize(
        ranged.withColumn("_rid", rid).withColumns(
            {
                "_part": F.shiftright(F.col("_rid"), _POS_BITS),
                "_pos": F.col("_rid").bitwiseAND(F.lit((1 << _POS_BITS) - 1)),
            }
        )
    )
    per_part = numbered.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(c).alias(f"_s_{c}") for c in running]
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "_part",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"),
        *[F.coalesce(F.sum(f"_s_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in running],
    )
    out = numbered.join(F.broadcast(offsets), "_part").withColumn(rank_col, F.col("_off") + F.col("_pos") + 1)
    if running:
        local = Window.partitionBy("_part").orderBy("_pos").rowsBetween(Window.unboundedPreceding, 0)
        out = out.withColumns(
            {f"running_{c}": F.col(f"_off_{c}") + F.sum(c).over(local) for c in running}
        )
    return out.drop("_rid", "_part", "_pos", "_off", *[f"_off_{c}" for c in running])


def top_n(df: DataFrame, order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order``, numbered from 1.

    ``orderBy().limit()`` plans as a distributed top-k: each partition keeps
    its own best ``n`` and only those are merged.
    """
    best = df.orderBy(*order).limit(n)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("long"))
