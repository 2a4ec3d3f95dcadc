"""Group documents whose sets of word n-grams are similar.

The documents and their n-grams form a sparse matrix.  Its product with itself
has the size of every two documents' overlap; two documents are linked when
their Jaccard similarity, in hundredths, reaches a bound.  The matrix is
multiplied in blocks of columns, and the bound on the similarity keeps the
blocks small: of a set of n, at most n - ceil(bound * n) n-grams can be
missing from a similar set, so any two similar sets share one of their first
n - ceil(bound * n) + 1 in a common order.  Rare n-grams come first, by a count
of all texts' n-grams; otherwise phrases that unrelated texts share would tie
more and more of them together as a collection grows.

* Equal sets are one row of the matrix, however many documents have them.
* A column with few rows gives pairs of rows; their whole overlap is counted.
* A column with many rows, as in large families of near copies, gives links
  to its first row only.  Families tied together that way are multiplied
  completely, tile by tile; a tile gives no more links than it has rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import map_batches, written
from tillroll.llm.components import connected_components
from tillroll.llm.words import ROWS, Words, mixed, portions
from tillroll.operators.matching import split_by_keys

#: Up to so many rows, a column gives all its pairs.
PAIRED_ROWS = 48
#: Rows in a tile of a family's product.
TILE = 1024
#: N-grams are counted by their first bits in at most so many cells, each of these parts for itself.
CELLS, PARTS = 1 << 25, 64


def _sets(texts: list[bytes], size: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Each text's sorted n-gram hashes, and a number that equal sets share (0: no words)."""
    sets: list[np.ndarray] = []
    for start, end in portions(texts):
        words = Words(texts[start:end], lower=True)
        runs = words.runs(size)
        for first, last in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
            if last - first >= size:
                sets.append(np.unique(runs[first : last - size + 1]))
            elif last > first:
                few = words.hashes[first:last] * np.arange(3, 3 + 2 * (last - first), 2, dtype=np.uint64)
                sets.append(mixed(few.sum(keepdims=True, dtype=np.uint64) + np.uint64(last - first)))
            else:
                sets.append(np.zeros(0, np.uint64))
    sums = np.array([x.sum(dtype=np.uint64) ^ np.bitwise_xor.reduce(x * np.uint64(0x9E3779B97F4A7C15)) for x in sets], np.uint64)
    sizes = np.array([len(x) for x in sets], np.uint64)
    return sets, np.where(sizes > 0, mixed(sums + sizes) | np.uint64(1), np.uint64(0)).view(np.int64)


def _column_sets(texts: pa.Array, size: int) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
    """The same for a column of texts, some at a time, since n-grams take more memory than their text."""
    for at in range(0, len(texts), 200):
        yield _sets(texts.slice(at, 200).cast(pa.binary()).to_pylist(), size)


def _packed_cells(sets: list[np.ndarray]) -> list[bytes]:
    """The cells that n-grams are counted in, for each part as packed steps from one to the next."""
    cells = np.sort(np.concatenate([np.zeros(0, "<u4"), *sets]))
    starts = np.arange(PARTS + 1) * (CELLS // PARTS)
    cuts = np.searchsorted(cells, starts).tolist()
    steps = [np.diff(cells[a:b], prepend=np.uint32(start)) for a, b, start in zip(cuts[:-1], cuts[1:], starts[:-1], strict=True)]
    return [zlib.compress(x.view(np.uint8).reshape(-1, 4).T.tobytes(), 1) for x in steps]


def _part_counts(table: pa.Table, cells: int) -> pa.Table:
    """How many n-grams fall into each of a part's cells, in eighths of a doubling."""
    counts = np.zeros(CELLS // PARTS, np.int64)
    for packed in table.column("packed"):
        steps = np.frombuffer(zlib.decompress(packed.as_py()), np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()
        np.add.at(counts, np.cumsum(steps, dtype=np.int64), 1)
    counts = counts.reshape(cells // PARTS, -1).sum(axis=1)
    levels = np.minimum(np.round(8 * np.log2(counts + 1)), 255).astype(np.uint8)
    return pa.table({"part": table.column("part").slice(0, 1), "levels": pa.array([levels.tobytes()], pa.binary())})


def _frequencies(classes: DataFrame) -> np.ndarray:
    """How frequent the n-grams of each cell are: one byte a cell, and about eight n-grams a cell while there are enough."""
    total = classes.agg(F.sum("n_shingles")).first()[0] or 0
    cells = min(CELLS, max(PARTS, 1 << (total // 8).bit_length()))
    parts = classes.where("cells is not null").select(F.posexplode("cells").alias("part", "packed"))
    levels = np.zeros((PARTS, cells // PARTS), np.uint8)
    for row in parts.groupBy("part").applyInArrow(lambda table: _part_counts(table, cells), "part int, levels binary").toLocalIterator():
        levels[row["part"]] = np.frombuffer(row["levels"], np.uint8)
    return levels.ravel()


def _parity(values: np.ndarray) -> np.ndarray:
    """Which groups of n-grams (by their last bits) a set holds an odd number of, 64 groups to a number.

    Two sets differ by at least as many n-grams as their parities do.  There
    are 1,024 groups, or the next power of two for a larger set, so that the
    parities of large sets tell them apart too.
    """
    groups = max(1024, 1 << (len(values) - 1).bit_length()) if len(values) else 1024
    odd = np.bincount((values & np.uint64(groups - 1)).astype(np.int64), minlength=groups) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _halved(parity: Column, other: Column) -> Column:
    """The parity with half as many groups if it has more than the other."""
    half = (F.size(parity) / 2).cast("int")
    both = F.zip_with(F.slice(parity, 1, half), F.slice(parity, half + 1, half), lambda x, y: x.bitwiseXOR(y))
    return F.when(F.size(parity) > F.size(other), both).otherwise(parity)


def _least_shared(size: np.ndarray, percent: int) -> np.ndarray:
    """How many of a set's n-grams a similar set has at least."""
    return -(-size * percent // 100)


def _classes(docs: DataFrame, size: int) -> DataFrame:
    """Per row: class of equal sets, n_shingles and parity; some rows also hold the cells of a batch's n-grams."""

    def make():
        seen: set[int] = set()

        def work(batch):
            classes, sizes, parities, cells = [], [], [], []
            for sets, found in _column_sets(batch.column("text"), size):
                classes.append(found)
                sizes += [len(x) for x in sets]
                parities += [_parity(x) for x in sets]
                new = [x for x, c in zip(sets, found.tolist(), strict=True) if c and c not in seen and not seen.add(c)]
                cells += [(x >> np.uint64(65 - CELLS.bit_length())).astype("<u4") for x in new]
            held = pa.array([_packed_cells(cells), *[None] * (len(sizes) - 1)], pa.list_(pa.binary()))
            columns = [batch.column("doc_id"), batch.column("key"), pa.array(np.concatenate(classes)), pa.array(sizes, pa.int64())]
            return pa.RecordBatch.from_arrays(
                [*columns, pa.array(parities, pa.list_(pa.int64())), held], ["doc_id", "key", "class", "n_shingles", "parity", "cells"]
            )

        return work

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs, make, f"doc_id {kind}, key long, class long, n_shingles long, parity array<long>, cells array<binary>")


def _columns(docs: DataFrame, size: int, percent: int, blocks: int, frequent) -> DataFrame:
    """The first n-grams of each distinct set, in blocks of the matrix's columns."""
    schema = "block int, hashes binary, rows binary, places binary, classes binary, sizes binary"

    def make():
        levels = frequent.value
        shift = np.uint64(65 - len(levels).bit_length())
        seen: set[int] = set()

        def first(values: np.ndarray) -> np.ndarray:
            count = len(values) - int(_least_shared(np.int64(len(values)), percent)) + 1
            return values[np.argsort(levels[(values >> shift).astype(np.int64)], kind="stable")[:count]]

        def work(batch):
            new = []
            for sets, classes in _column_sets(batch.column("text"), size):
                new += [(first(x), c, len(x)) for x, c in zip(sets, classes.tolist(), strict=True) if c and c not in seen and not seen.add(c)]
            if not new:
                return None
            lengths = [len(x) for x, _, _ in new]
            hashes, rows = np.concatenate([x for x, _, _ in new]), np.repeat(np.arange(len(new)), lengths)
            places = np.concatenate([np.arange(x) for x in lengths])
            classes, sizes = np.array([c for _, c, _ in new], np.int64), np.array([n for _, _, n in new], "<u4")
            order = np.argsort(hashes)
            hashes, rows, places = hashes[order], rows[order], places[order]
            block = ((hashes >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)
            cuts = np.searchsorted(block, np.arange(blocks + 1, dtype=np.uint64))
            out = []
            for number, (start, end) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                if end > start:
                    used, local = np.unique(rows[start:end], return_inverse=True)
                    short = (hashes[start:end] >> np.uint64(8)).astype("<u4")
                    out.append((number, short.tobytes(), local.astype("<u4").tobytes(), places[start:end].astype("<u4").tobytes(), classes[used].tobytes(), sizes[used].tobytes()))
            kinds = [pa.int32(), *[pa.binary()] * 5]
            return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*out, strict=True), kinds, strict=True)], [x.split(" ")[0] for x in schema.split(", ")])

        return work

    return map_batches(docs, make, schema, ROWS)


def _multiply(table: pa.Table, percent: int) -> pa.Table:
    """Pairs of rows that a block of columns ties together; of crowded columns, only ties to the first row (``crowd``)."""
    hashes, rows, places, classes, sizes, base = [], [], [], [], [], 0
    for part in table.to_pylist():
        hashes.append(np.frombuffer(part["hashes"], "<u4"))
        rows.append(np.frombuffer(part["rows"], "<u4").astype(np.int64) + base)
        places.append(np.frombuffer(part["places"], "<u4").astype(np.int64))
        classes.append(np.frombuffer(part["classes"], np.int64))
        sizes.append(np.frombuffer(part["sizes"], "<u4").astype(np.int64))
        base += len(classes[-1])
    hashes, rows, places, classes, sizes = map(np.concatenate, (hashes, rows, places, classes, sizes))
    classes, keep, same = np.unique(classes, return_index=True, return_inverse=True)
    rows, sizes = same[rows], sizes[keep]
    order = np.lexsort((rows, hashes))
    hashes, rows, places = hashes[order], rows[order], places[order]
    once = np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])])
    hashes, rows, places = hashes[once], rows[once], places[once]
    starts = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
    counts = np.diff(np.append(starts, len(hashes)))
    found, crowds = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    total = len(classes)
    for count in np.unique(counts[(counts > 1) & (counts <= PAIRED_ROWS)]):
        begin = starts[counts == count]
        left, right = np.triu_indices(count, 1)
        for at in range(0, len(begin), max(1, 2_000_000 // len(left))):
            i = (begin[at : at + max(1, 2_000_000 // len(left)), None] + left).ravel()
            j = (begin[at : at + max(1, 2_000_000 // len(left)), None] + right).ravel()
            # What is left after this column bounds the overlap; the sizes say how large it must be.
            most = np.minimum(sizes[rows[i]] - places[i], sizes[rows[j]] - places[j])
            fit = most * (100 + percent) >= percent * (sizes[rows[i]] + sizes[rows[j]])
            found.append(np.unique(rows[i[fit]] * total + rows[j[fit]]))
    for start, count in zip(starts[counts > PAIRED_ROWS].tolist(), counts[counts > PAIRED_ROWS].tolist(), strict=True):
        crowds.append(np.unique(rows[start] * total + rows[start + 1 : start + count]))
    pairs, crowd = np.unique(np.concatenate(found)), np.unique(np.concatenate(crowds))
    both = np.concatenate([pairs, crowd])
    return pa.table({"a": classes[both // total], "b": classes[both % total], "crowd": np.arange(len(both)) >= len(pairs)})


def _unpacked(packed: list[bytes], size: int) -> list[np.ndarray]:
    """The sets of compressed texts."""
    return _sets([zlib.decompress(x) for x in packed], size)[0]


def _tile_links(table: pa.Table, size: int, percent: int) -> pa.Table:
    """Similar sets in two tiles of a family, as a forest: the product's counts, without repeated ties."""
    classes = table.column("class").to_numpy()
    sets = _unpacked(table.column("packed").to_pylist(), size)
    sizes = np.array([len(x) for x in sets])
    columns, rows = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(columns, kind="stable")
    columns, rows = columns[order], rows[order]
    cuts = np.flatnonzero(np.concatenate([[True], columns[1:] != columns[:-1], [True]]))
    overlap = np.zeros((len(sets), len(sets)), np.int32)
    for start, end in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
        if end - start > 1:
            here = rows[start:end]
            overlap[here[:, None], here] += 1
    similar = overlap * (100 + percent) >= percent * (sizes[:, None] + sizes)
    root = np.arange(len(sets))
    ties = []
    for row in range(len(sets)):
        if root[row] == row:  # walk everything this row reaches once
            waiting = [row]
            while waiting:
                here = waiting.pop()
                for other in np.flatnonzero(similar[here] & (root > row)).tolist():
                    root[other] = row
                    ties.append((row, other))
                    waiting.append(other)
    a, b = (np.array(x, np.int64) for x in (zip(*ties, strict=True) if ties else ([], [])))
    return pa.table({"a": classes[a], "b": classes[b]})


def similar_documents(df: DataFrame, size: int = 5, percent: int = 75, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``percent`` hundredths.

    Words are runs of characters other than white space, with A-Z lowered; a
    document's set holds its distinct runs of ``size`` words, or the whole text
    as one if it is shorter.  Returns a row for each row of ``df``: doc_id,
    n_shingles, class (equal sets have equal numbers; null without words) and
    component_id, the smallest id reachable through links; also key, a number of
    the row's id and text, and component, one of the linked classes.  A text that is null
    or has no word is linked with nothing.  Rows with equal ids are separate
    documents.
    """
    spark = df.sparkSession
    blocks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    text = F.coalesce(F.col(text_col), F.lit(""))
    docs = df.select(F.col(id_col).alias("doc_id"), text.alias("text"), F.xxhash64(F.col(id_col), text).alias("key"))
    classes = written(_classes(docs, size), "classes")
    frequent = spark.sparkContext.broadcast(_frequencies(classes))
    rows = classes.select("doc_id", "key", F.when(F.col("class") != 0, F.col("class")).alias("class"), "n_shingles")

    columns = _columns(docs.select("text"), size, percent, blocks, frequent)
    ties = written(columns.groupBy("block").applyInArrow(lambda table: _multiply(table, percent), "a long, b long, crowd boolean"), "ties")
    # Parities and sizes rule out most pairs that only share a few n-grams.
    sketch = classes.where("class != 0").groupBy("class").agg(F.first("n_shingles").alias("n"), F.first("parity").alias("parity"))
    one_side = lambda name: sketch.select(F.col("class").alias(name), F.struct("n", "parity").alias(f"of_{name}"))
    a, b = F.col("of_a.parity"), F.col("of_b.parity")
    apart = F.aggregate(F.zip_with(_halved(a, b), _halved(b, a), lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, x: total + x)
    # Without an answer, the parities' lengths being too unlike, the whole sets decide.
    near = F.coalesce(apart * (100 + percent) <= (F.col("of_a.n") + F.col("of_b.n")) * (100 - percent), F.lit(True))
    pairs = ties.where("not crowd").select("a", "b").distinct().join(one_side("a"), "a").join(one_side("b"), "b").where(near)
    pairs = written(pairs.select("a", "b"), "pairs")
    families = connected_components(ties.where("crowd").select("a", "b")).select(F.col("node").alias("class"), F.col("component").alias("family"))

    # One text of each class that is tied to another gives the whole set again, and packs far smaller than its hashes.
    needed = pairs.select(F.explode(F.array("a", "b")).alias("class")).union(families.select("class")).distinct()
    chosen = written(rows.join(needed, "class").groupBy("class").agg(F.min("key").alias("key")), "chosen")
    one = split_by_keys(docs, chosen)[0].join(chosen, "key").select("class", "text")

    def make_packed():
        def work(batch):
            packed = [zlib.compress(x) for x in batch.column("text").cast(pa.binary()).to_pylist()]
            return pa.RecordBatch.from_arrays([batch.column("class"), pa.array(packed, pa.binary())], ["class", "packed"])

        return work

    # Rows that repeat both id and text have the same key, so a class may come more than once.
    texts = written(map_batches(one, make_packed, "class long, packed binary"), "texts").groupBy("class").agg(F.first("packed").alias("packed"))

    def make_overlap():
        def work(batch):
            a, b = (batch.column(name).to_numpy() for name in ("a", "b"))
            left, right = batch.column("left"), batch.column("right")
            similar, sets = [], {}
            for at in range(len(a)):
                if len(sets) > 2000:
                    sets.clear()
                for name, packed in ((a[at], left), (b[at], right)):
                    if name not in sets:
                        sets[name] = _unpacked([packed[at].as_py()], size)[0]
                x, y = sets[a[at]], sets[b[at]]
                shared = len(x) + len(y) - len(np.unique(np.concatenate([x, y])))
                similar.append(shared * (100 + percent) >= percent * (len(x) + len(y)))
            return pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(similar, pa.bool_()))

        return work

    side = lambda name, to: texts.select(F.col("class").alias(name), F.col("packed").alias(to))
    links = map_batches(pairs.join(side("a", "left"), "a").join(side("b", "right"), "b").select("a", "b", "left", "right"), make_overlap, "a long, b long")

    sized = families.join(families.groupBy("family").agg(F.ceil(F.count("*") / TILE).alias("tiles")), "family")
    placed = sized.join(texts, "class").withColumn("tile", F.pmod(F.xxhash64("class"), F.col("tiles")))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1))
    tiled = placed.select("family", "class", "packed", "tile", other.alias("with")).withColumns({"low": F.least("tile", "with"), "high": F.greatest("tile", "with")})
    crowded = tiled.groupBy("family", "low", "high").applyInArrow(lambda table: _tile_links(table.select(["class", "packed"]), size, percent), "a long, b long")

    joined = connected_components(links.unionByName(crowded)).select(F.col("node").alias("class"), "component")
    smallest = rows.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("first")).join(joined, "class", "left")
    smallest = smallest.withColumn("component", F.coalesce("component", "class"))
    named = smallest.join(smallest.groupBy("component").agg(F.min("first").alias("component_id")), "component").select("class", "component", "component_id")
    return rows.join(named, "class", "left").select("doc_id", "n_shingles", "class", F.coalesce("component_id", "doc_id").alias("component_id"), "key", "component")


def one_of_similar(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Exactly one row of ``df`` for each group of similar documents: that with the smallest id, null ids last.

    Groups follow from the texts alone, so a row without an id stays if nothing
    resembles it, and of rows that repeat both id and text one stays.  Texts
    without words resemble nothing and all stay.
    """
    groups = written(similar_documents(df, id_col=id_col, text_col=text_col).select("doc_id", "key", "component"), "groups")
    rows = groups.where("component is not null").groupBy("component", "key").agg(F.min("doc_id").alias("id"), F.count("*").alias("copies"))
    first = rows.groupBy("component").agg(F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "key", "copies")).alias("first"))
    chosen = written(first.select("first.key", "first.copies").union(groups.where("component is null").select("key", F.lit(1).cast("long")).distinct()), "chosen")
    docs = df.select(F.struct(*[F.col(f"`{name}`") for name in df.columns]).alias("row"), F.xxhash64(F.col(id_col), F.coalesce(F.col(text_col), F.lit(""))).alias("key"))
    # Most rows stay, and only those whose key may be another's are shuffled.
    others = written(groups.select("key").distinct().join(chosen.where("copies = 1"), "key", "left_anti"), "others")
    possible, single = split_by_keys(docs, others)
    again = possible.join(chosen.where("copies > 1").select("key"), "key").groupBy("key").agg(F.first("row").alias("row"))
    return single.select("row.*").union(possible.join(others, "key", "left_anti").select("row.*")).union(again.select("row.*"))
