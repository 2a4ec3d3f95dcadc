"""Fingerprints that tell how two versions of a document differ.

A document's paragraphs are hashed into the cells of an invertible Bloom lookup
table, whose size follows their number.  Subtracting one version's table from
another's cancels what both have; peeling off cells that hold a single paragraph
recovers the rest.  If too many differ for the tables' size, each gives its own
paragraphs back, and larger tables are built from those.  So two fingerprints
tell how alike their documents are, without the documents.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.words import mixed

#: Cells in each third of a fingerprint's table, at least; every paragraph is in one cell of each third.
LEAST = 8
#: A cell: how many paragraphs it holds, the sum of their digests and the sum of their checks.
CELL = np.dtype([("count", "u1"), ("total", "<u4"), ("check", "<u2")])
#: Bytes that decide whether a paragraph is cut after them, one in how many places is cut, and the longest piece.
NEAR, SELDOM, LONGEST = 8, 64, 96


def pieces(texts: list[str]) -> tuple[bytes, np.ndarray, np.ndarray]:
    """All texts' bytes, where their pieces end, and which text each piece is of.

    Pieces end after lines and sentences, and where the last bytes' own hash
    says so: a change elsewhere in the text moves no cut, and prose without
    line feeds or spaces is cut too.  What never comes to such a place is cut
    at a fixed length, so every longer text has several pieces.
    """
    encoded = [b"\0" * NEAR + text.encode() for text in texts]  # no text's cuts depend on the one before it
    sizes = np.array([len(x) for x in encoded], np.int64)
    data = b"".join(encoded)
    flat = np.frombuffer(data, np.uint8)
    ends = np.cumsum(sizes)
    begins = ends - sizes + NEAR
    hashed = np.zeros(len(flat), np.uint64)
    for k in range(NEAR):
        hashed[k:] += flat[: len(flat) - k].astype(np.uint64) << np.uint64(8 * k)
    cut = mixed(hashed) % np.uint64(SELDOM) == 0
    cut |= flat == 10
    cut[1:] |= (flat[1:] == 32) & (flat[:-1] == 46)
    cut[(begins[:, None] - np.arange(1, NEAR + 1)).ravel()] = False
    cut[begins - 1] = True
    cut[ends - 1] = True
    places = np.flatnonzero(cut) + 1
    gaps = np.diff(places, prepend=0)
    more = np.maximum(gaps - 1, 0) // LONGEST
    within = np.arange(more.sum()) - np.repeat(np.cumsum(more) - more, more) + 1
    places = np.sort(np.concatenate([places, np.repeat(places - gaps, more) + within * LONGEST]))
    owner = np.searchsorted(ends, places - 1, side="right")
    return data, places, owner


def paragraphs(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Digests of 32 bits of all paragraphs (lines, cut after sentences and further, see ``pieces``), and how many each text has.

    A paragraph that a text repeats gets another digest each time.  A text's
    digests are in ascending order, each once.
    """
    import xxhash

    digest, (data, ends, owner) = xxhash.xxh3_64_intdigest, pieces(texts)
    begins = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    real = begins >= (np.cumsum([len(text.encode()) + NEAR for text in texts]) - [len(text.encode()) for text in texts])[owner]
    begins, ends, owner = begins[real], ends[real], owner[real]
    found = np.array([digest(data[a:b]) for a, b in zip(begins.tolist(), ends.tolist(), strict=True)], np.uint64)
    order = np.lexsort((found, owner))
    same = np.concatenate([[False], (found[order][1:] == found[order][:-1]) & (owner[order][1:] == owner[order][:-1])]) if len(found) else np.zeros(0, bool)
    at = np.arange(len(found))
    repeat = np.zeros(len(found), np.uint64)
    repeat[order] = (at - np.maximum.accumulate(np.where(same, 0, at))).astype(np.uint64) if len(found) else repeat
    short = mixed(found + repeat * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)
    every = np.unique(owner.astype(np.uint64) << np.uint64(32) | short)
    return (every & np.uint64(0xFFFFFFFF)).astype(np.uint32), np.bincount((every >> np.uint64(32)).astype(np.int64), minlength=len(texts))


def _check(keys: np.ndarray) -> np.ndarray:
    return mixed(keys ^ np.uint64(0xA5A5A5A5A5A5A5A5)).astype(np.uint16)


@dataclass
class Tables:
    """The tables of several documents, end to end; ``third`` has a third of each one's number of cells, a power of two."""

    third: np.ndarray
    count: np.ndarray
    total: np.ndarray
    check: np.ndarray

    @classmethod
    def of(cls, third: np.ndarray, owner: np.ndarray, keys: np.ndarray) -> Tables:
        """Tables that hold each key for the document that owns it."""
        cells = int(3 * third.sum())
        made = cls(third, np.zeros(cells, np.uint8), np.zeros(cells, np.uint32), np.zeros(cells, np.uint16))
        made.add(made.places(owner, keys), keys, np.ones(len(keys), bool))
        return made

    def first(self) -> np.ndarray:
        return 3 * (np.cumsum(self.third) - self.third)

    def places(self, owner: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """The three cells of each key."""
        third, first, keys = self.third[owner], self.first()[owner], keys.astype(np.uint64)
        slot = lambda part: mixed(keys | np.uint64((part + 1) << 32)).astype(np.int64) & (third - 1)
        return np.array([first + part * third + slot(part) for part in range(3)])

    def add(self, places: np.ndarray, keys: np.ndarray, plus: np.ndarray) -> None:
        """Put keys into their cells, or take out those that are not ``plus``; sums wrap around."""
        check = _check(keys.astype(np.uint64))
        for place in places:
            np.add.at(self.count, place, np.where(plus, 1, 255).astype(np.uint8))
            np.add.at(self.total, place, np.where(plus, keys, -keys))
            np.add.at(self.check, place, np.where(plus, check, -check))

    def take(self, rows: np.ndarray) -> Tables:
        """The tables of some of the documents."""
        third = self.third[rows]
        cells = np.repeat(self.first()[rows] - 3 * (np.cumsum(third) - third), 3 * third) + np.arange(3 * third.sum())
        return Tables(third, self.count[cells], self.total[cells], self.check[cells])

    def folded(self, third: np.ndarray) -> Tables:
        """The same keys in smaller tables, where cells with equal last bits of their number are one."""
        if (third == self.third).all():
            return self
        holder = np.repeat(np.arange(len(third)), 3 * self.third)
        part, slot = np.divmod(np.arange(len(holder)) - self.first()[holder], self.third[holder])
        cells = int(3 * third.sum())
        small = Tables(third, np.zeros(cells, np.uint8), np.zeros(cells, np.uint32), np.zeros(cells, np.uint16))
        place = small.first()[holder] + part * third[holder] + (slot & (third[holder] - 1))
        for name in ("count", "total", "check"):
            np.add.at(getattr(small, name), place, getattr(self, name))
        return small

    def without(self, other: Tables) -> Tables:
        """Cell by cell differences; what both hold is gone."""
        return Tables(self.third, self.count - other.count, self.total - other.total, self.check - other.check)

    def peeled(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Keys that are alone in a cell, one after the other: owner, key and sign of each, and which tables became empty."""
        left = Tables(self.third, self.count.copy(), self.total.copy(), self.check.copy())
        holder = np.repeat(np.arange(len(self.third)), 3 * self.third)
        cells, keys, signs = np.arange(len(holder)), [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for _ in range(int(3 * self.third.max(initial=0))):  # a table that can be peeled gives up a key each time
            cells = cells[(left.count[cells] == 1) | (left.count[cells] == 255)]
            plus = left.count[cells] == 1
            key, check = (np.where(plus, x[cells], -x[cells]) for x in (left.total, left.check))
            true = (_check(key.astype(np.uint64)) == check) & (left.places(holder[cells], key) == cells).any(axis=0)
            if not true.any():
                break
            named, once = np.unique(holder[cells[true]].astype(np.uint64) << np.uint64(32) | key[true], return_index=True)
            key, plus, owner = key[true][once], plus[true][once], holder[cells[true][once]]
            places = left.places(owner, key)
            left.add(places, key, ~plus)
            keys.append(named)
            signs.append(np.where(plus, 1, -1))
            cells = np.unique(places)
        # A key that was taken out by mistake is put back later, and is nothing in the end.
        named, at = np.unique(np.concatenate(keys), return_inverse=True)
        sign = np.bincount(at, np.concatenate(signs), len(named)).astype(np.int64)
        named, sign = named[sign != 0], sign[sign != 0]
        full = np.bincount(holder[(left.count != 0) | (left.total != 0) | (left.check != 0)], minlength=len(self.third)) > 0
        return (named >> np.uint64(32)).astype(np.int64), (named & np.uint64(0xFFFFFFFF)).astype(np.uint32), sign, ~full


def _thirds(keys: np.ndarray) -> np.ndarray:
    """A third of the cells that so many keys need, most likely, to be peeled."""
    return np.maximum(LEAST, 1 << np.ceil(np.log2(np.maximum(keys, 1) / 2)).astype(np.int64).clip(0))


def tables(found: tuple[np.ndarray, np.ndarray]) -> Tables:
    """Each document's table, as small as gives all its paragraphs back; equal documents have equal ones."""
    keys, counts = found
    owner, third = np.repeat(np.arange(len(counts)), counts), _thirds(counts)
    open_ = np.arange(len(counts))
    while len(open_):
        number = np.full(len(counts), -1)
        number[open_] = np.arange(len(open_))
        mine = number[owner] >= 0
        made = Tables.of(third[open_], number[owner[mine]], keys[mine])
        done = made.peeled()[3]
        if done.all() and len(open_) == len(counts):
            return made
        open_ = open_[~done]
        third[open_] *= 2
    return Tables.of(third, owner, keys)


def differences(a: Tables, b: Tables) -> tuple[np.ndarray, np.ndarray]:
    """For each pair of documents, how many paragraphs only the first and only the second has."""
    only = np.zeros((2, len(a.third)), np.int64)
    least = np.minimum(a.third, b.third)
    open_, third, left = np.arange(len(least)), np.maximum(a.third, b.third), a.folded(least).without(b.folded(least))
    own = None
    while len(open_):
        owner, _, sign, done = left.peeled()
        for side, mine in enumerate((sign > 0, sign < 0)):
            only[side, open_[done]] = np.bincount(owner[mine], minlength=len(open_))[done]
        if done.all():
            break
        if own is None:  # too many differ: both tables' own paragraphs go into larger ones
            own = [x.take(open_[~done]).peeled()[:2] for x in (a, b)]
        else:
            number = np.where(done, -1, np.cumsum(~done) - 1)
            own = [(number[owner[number[owner] >= 0]], keys[number[owner] >= 0]) for owner, keys in own]
        open_, third = open_[~done], 2 * third[~done]
        left = Tables.of(third, *own[0]).without(Tables.of(third, *own[1]))
    return only[0], only[1]


def likeness(a: Tables, b: Tables) -> np.ndarray:
    """Paragraphs that both documents of each pair have, as a share of all they have (1 if none)."""
    first = a.first()
    held = np.add.reduceat(a.count, np.stack([first, first + a.third], axis=1).ravel(), dtype=np.int64)[::2] if len(first) else first
    only_a, only_b = differences(a, b)
    return np.where(held + only_b > 0, (held - only_a) / np.maximum(held + only_b, 1), 1.0)


def fingerprints(made: Tables) -> list[str]:
    """Each document's table as text."""
    cells = np.zeros(len(made.count), CELL)
    cells["count"], cells["total"], cells["check"] = made.count, made.total, made.check
    ends = 3 * np.cumsum(made.third)
    return [base64.b64encode(cells[end - size : end].tobytes()).decode() for end, size in zip(ends.tolist(), (3 * made.third).tolist(), strict=True)]


def read_fingerprints(prints: list[str]) -> Tables:
    """The tables that fingerprints were written from, to compare them with ``likeness``."""
    cells = [np.frombuffer(base64.b64decode(x), CELL) for x in prints]
    every = np.concatenate([np.zeros(0, CELL), *cells])
    return Tables(np.array([len(x) // 3 for x in cells], np.int64), every["count"].copy(), every["total"].astype(np.uint32), every["check"].astype(np.uint16))


def compare_with_edits(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of every document and of an edited version of it.

    The edit replaces the last half of the text by as much from the start of
    the next document, in descending order of ids (null ids last, rows with
    equal ids by text); the first follows the last.  Returns doc_id, n_chars,
    edited_text, fingerprint, edited_fingerprint, near_edited and near_next
    (likeness of the fingerprint to the edited text's and to the next
    document's, 0 to 1).  Null texts are empty; an empty table gives an empty one.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    number = F.coalesce(F.col(id_col).cast("long"), F.lit(-(2**63)))
    docs = df.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), number.alias("id"))
    edges = np.unique(docs.approxQuantile("id", [k / parts for k in range(1, parts)], 0.2 / parts)) if parts > 1 else np.zeros(0)

    @F.pandas_udf("long")
    def descending(ids):
        import pandas as pd

        return pd.Series(-np.searchsorted(edges, ids.to_numpy().astype(np.float64)))

    docs = docs.withColumn("part", descending("id"))
    # Each part needs one document more, the first of the next part: a row for each part, however large the table.
    firsts = [tuple(row) for row in docs.select("part", "id").groupBy("part").agg(F.max("id")).orderBy("part").collect()]
    before = {part: firsts[at - 1][0] for at, (part, _) in enumerate(firsts)}
    spark = df.sparkSession
    guests = spark.createDataFrame([(part, top, before[part]) for part, top in firsts], "part long, id long, host long")
    homes = F.array(F.struct(F.col("part"), F.lit(0).alias("guest")), F.struct(F.col("host").alias("part"), F.lit(1).alias("guest")))
    placed = docs.join(F.broadcast(guests), ["part", "id"], "left").select("doc_id", "text", "id", F.when(F.col("host").isNull(), F.slice(homes, 1, 1)).otherwise(homes).alias("homes"))
    ordered = placed.select("doc_id", "text", "id", F.inline("homes")).repartitionById(parts, F.pmod("part", F.lit(parts)).cast("int")).sortWithinPartitions("part", "guest", F.desc("id"), "text")
    names = ["doc_id", "n_chars", "edited_text", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = pa.Table.from_batches([batch.slice(at, 1000)])
                rows = pa.concat_tables([held, rows]) if held else rows
                held = rows.slice(rows.num_rows - 1)
                texts, guest = rows.column("text").to_pylist(), rows.column("guest").to_numpy()
                own = np.flatnonzero(guest[:-1] == 0)
                if not len(own):
                    continue
                found = tables(paragraphs(texts))
                halves = [len(texts[i]) // 2 for i in own]
                edited = [texts[i][: len(texts[i]) - half] + texts[i + 1][:half] for i, half in zip(own, halves, strict=True)]
                here, changed = found.take(own), tables(paragraphs(edited))
                columns = [
                    rows.column("doc_id").take(pa.array(own)).combine_chunks(), pa.array([len(texts[i]) for i in own], pa.int64()), pa.array(edited, pa.string()),
                    pa.array(fingerprints(here)), pa.array(fingerprints(changed)), pa.array(likeness(here, changed)), pa.array(likeness(here, found.take(own + 1))),
                ]
                yield pa.RecordBatch.from_arrays(columns, names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_chars long, edited_text string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return ordered.select("doc_id", "text", "guest").mapInArrow(run, schema)
