"""The distributed row numbering against a sort in Python."""

from __future__ import annotations

import random

import pytest

from pyspark.sql import functions as F

from tillroll.operators.ranking import rank_rows, top_n


@pytest.mark.parametrize("partitions", [None, 6])
def test_rank_rows_with_ties_nulls_and_running_sums(spark, partitions):
    rnd = random.Random(7)
    names = [None] + [f"p{i:04d}" for i in range(3000)]
    rows = [(n, rnd.randint(0, 50)) for n in names]
    df = spark.createDataFrame(rows, "product string, units long").repartition(7)
    got = rank_rows(
        df,
        [F.col("units").desc(), F.col("product").asc_nulls_last()],
        running=["units"],
        partitions=partitions,
    )
    got = sorted(got.collect(), key=lambda r: r["rank"])
    want = sorted(rows, key=lambda r: (-r[1], r[0] is None, r[0] or ""))
    assert [(r["product"], r["units"]) for r in got] == want
    assert [r["rank"] for r in got] == list(range(1, len(rows) + 1))
    running, total = [], 0
    for _, u in want:
        total += u
        running.append(total)
    assert [r["running_units"] for r in got] == running


def test_no_task_ranks_all_rows(spark):
    ranked = rank_rows(spark.range(2000), [F.col("id")], partitions=4)
    assert "row_number" not in ranked._jdf.queryExecution().optimizedPlan().toString()


def test_top_n(spark):
    df = spark.createDataFrame([(f"p{i}", i % 4) for i in range(20)], "product string, units long")
    got = top_n(df, [F.col("units").desc(), F.col("product")], 3).collect()
    assert [(r["product"], r["rank"]) for r in got] == [("p11", 1), ("p15", 2), ("p19", 3)]
