"""File lines that come more than once are found without shuffling all lines."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tillroll.operators.cleaning import distinct_lines
from tillroll.operators.deliveries import duplicate_deliveries
from tillroll.operators.matching import KEY, split_repeated, without_stored

# Lines that come once, twice, three and four times, at both ends of a block of 64, and missing keys.
KEYS = [("a", 0), ("a", 63), ("a", 63), ("a", 64), ("a", 64), ("a", 64), ("a", 127), ("b", 63), ("b", -1), ("b", -1)]
KEYS += [("c", 5)] * 4 + [("c", 6)] * 2 + [("c", 7), ("d", None), ("d", None), (None, 3), (None, 3), (None, 4)]


def _lines(spark):
    return spark.createDataFrame(KEYS, "source_file string, line_no long").withColumn("file_ts", F.timestamp_seconds(F.lit(0)))


def test_every_line_with_copies_is_told_apart(spark):
    some, once = ([tuple(row) for row in part.select(*KEY).collect()] for part in split_repeated(_lines(spark)))
    assert Counter(some + once) == Counter(KEYS)
    assert all(KEYS.count(key) == 1 for key in once)
    assert {("a", 0), ("b", 63), (None, 4)} <= set(once)


def test_lines_stay_once_and_copies_are_counted(spark):
    assert Counter(tuple(row) for row in distinct_lines(_lines(spark), reread=True).select(*KEY).collect()) == Counter(set(KEYS))
    found = {(row.source_file, row.line_no): row.copies for row in duplicate_deliveries(_lines(spark)).collect()}
    assert found == {key: count for key, count in Counter(KEYS).items() if count > 1}


def test_only_lines_that_may_have_copies_are_shuffled(spark):
    lines = spark.range(20_000).select(F.lit("a").alias("source_file"), F.col("id").alias("line_no"), F.col("id").alias("units"))
    some, once = split_repeated(lines.union(lines.where("line_no % 1000 = 0")))
    assert some.count() < 100
    assert once.count() > 19_900


@pytest.mark.parametrize("stored", [[("x", 1)], [("a", 63), ("b", -1), ("d", None)], sorted({key for key in KEYS if None not in key} - {("a", 0)}), KEYS])
def test_stored_lines_are_left_out(spark, stored):
    found = without_stored(_lines(spark), spark.createDataFrame(stored, "source_file string, line_no long"))
    # A line without a full key is never known.
    assert Counter(tuple(row) for row in found.select(*KEY).collect()) == Counter(key for key in KEYS if None in key or key not in stored)
