"""Find file lines that come more than once without moving all lines.

A file's lines are numbered, so 64 neighbouring ones fit in the bits of one
number.  Those numbers are compared instead of the lines; only lines that they
name, and a few others, are then shuffled and compared exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ["source_file", "line_no"]


def split_by_keys(docs: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``docs`` whose key is in ``keys``, among a few others, and the rows whose key surely is not.

    A bitmap of hashed keys, of 8 MB at most, tells them apart, so that only
    the first, usually few, need a shuffle to find their match.
    """
    bit = F.pmod("key", F.lit(1 << 26))
    bucket, place = F.bitmap_bucket_number(bit), F.bitmap_bit_position(bit)
    maps = keys.groupBy(bucket.alias("bucket")).agg(F.bitmap_construct_agg(place).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    found = F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))
    marked = docs.join(F.broadcast(maps), bucket == F.col("bucket"), "left")
    return marked.where(found).select(*docs.columns), marked.where(~found).select(*docs.columns)


#: A line's place among its 64 neighbours, as a bit.
_BIT = "shiftleft(1L, cast(coalesce(line_no & 63, 0) as int))"


def _keys_of_bits(blocks: DataFrame) -> DataFrame:
    """Hashed keys of the lines that ``bits`` names in each block."""
    places = F.filter(F.sequence(F.lit(0), F.lit(63)), lambda place: F.getbit("bits", place) == 1)
    found = blocks.select("source_file", "block", F.explode(places).alias("place"))
    return found.select(F.xxhash64("source_file", F.shiftleft("block", 6) + F.col("place")).alias("key"))


def _repeated_keys(lines: DataFrame) -> DataFrame:
    """Hashed keys of all file lines that have copies, among a few others."""
    bit = F.expr(_BIT)
    blocks = lines.groupBy("source_file", F.shiftright("line_no", 6).alias("block")).agg(
        F.count(F.lit(1)).alias("rows"), F.bit_or(bit).alias("held"), F.bit_xor(bit).alias("odd")
    )
    even = F.col("held").bitwiseAND(F.bitwise_not("odd"))
    copies = F.col("rows") - F.bit_count("held")
    # Either lines that came twice explain all copies, or any line of the block may have some.
    return _keys_of_bits(blocks.where(copies > 0).withColumn("bits", F.when(copies == F.bit_count(even), even).otherwise(F.col("held"))))


def split_repeated(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose file line comes more than once, among a few others, and the rows whose line surely comes once."""
    some, once = split_by_keys(lines.withColumn("key", F.xxhash64(*KEY)), _repeated_keys(lines))
    return some.select(*lines.columns), once.select(*lines.columns)


def without_stored(lines: DataFrame, stored: DataFrame) -> DataFrame:
    """The rows of ``lines`` whose file line is not in ``stored``; a line without a full key is in no table.

    Whichever are fewer, the new lines or the known ones, are looked up exactly.
    """
    block, bit, none = F.shiftright("line_no", 6).alias("block"), F.expr(_BIT), F.lit(0).cast("long")
    sides = lines.select("source_file", block, bit.alias("here"), none.alias("there")).unionByName(
        stored.dropna(subset=KEY).select("source_file", block, none.alias("here"), bit.alias("there"))
    )
    blocks = sides.groupBy("source_file", "block").agg(F.bit_or("here").alias("here"), F.bit_or("there").alias("there"))
    known, new = F.col("here").bitwiseAND(F.col("there")), F.col("here").bitwiseAND(F.bitwise_not("there"))
    count = blocks.agg(F.sum(F.bit_count(known)).alias("known"), F.sum(F.bit_count(new)).alias("new")).first()
    if not count["known"]:
        return lines
    if not count["new"]:
        return lines.limit(0)
    few_known = count["known"] < count["new"]
    keys = _keys_of_bits(blocks.withColumn("bits", known if few_known else new))
    some, rest = split_by_keys(lines.withColumn("key", F.xxhash64(*KEY)), keys)
    near = split_by_keys(stored.select(*KEY, F.xxhash64(*KEY).alias("key")), keys)[0]
    found = some.join(near.select(*KEY), KEY, "left_anti").select(*lines.columns)
    return found.unionByName(rest.select(*lines.columns)) if few_known else found
