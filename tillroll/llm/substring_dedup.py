"""Remove passages that an earlier document has already.

Two documents that share a long run of words need not hold it at the same
place.  Short windows are therefore hashed only at places whose number, modulo
a period, lies in a difference cover: any two shifts of a long match meet at
such a place in both documents.  Windows seen in more than one place mark
where documents may repeat each other; there, every full-length run is hashed
and looked up, so that what is removed is exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import carried, columns_of, map_batches, written
from tillroll.llm.words import ROWS, Words, portions
from tillroll.operators.matching import split_by_keys

#: Every shift modulo 31 is the difference of two of these numbers.
PERIOD, COVER = 31, (1, 5, 11, 24, 25, 27)

_PLACES = "block int, hashes binary, docs binary, places binary, keys binary, ids binary"
#: Places of several documents: their keys, how many places each has, and all places one after the other.
_PARCELS = "part int, keys binary, sizes binary, places binary"


def _packets(blocks: int, hashes: np.ndarray, docs: np.ndarray, places: np.ndarray, keys: np.ndarray, ids: np.ndarray, rest: np.dtype) -> list[tuple]:
    """One row for each block of hash values, with the documents it mentions."""
    order = np.argsort(hashes, kind="stable")
    hashes, docs, places = hashes[order], docs[order], places[order]
    # The block is the hash's share of the whole range; what is left of the hash tells it apart inside.
    block = _share(hashes, blocks)
    cuts = np.searchsorted(block, np.arange(blocks + 1, dtype=np.uint64))
    rows = []
    for number, (start, end) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
        if end > start:
            used, local = np.unique(docs[start:end], return_inverse=True)
            kept = hashes[start:end] if rest == np.uint64 else (hashes[start:end] >> np.uint64(8)).astype(rest)
            rows.append((number, kept.tobytes(), local.astype("<u4").tobytes(), places[start:end].astype("<u4").tobytes(), keys[used].tobytes(), ids[used].tobytes()))
    return rows


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "string": pa.string()}
    fields = [part.split(" ") for part in schema.split(", ")]
    columns = zip(*rows, strict=True) if rows else [[] for _ in fields]
    return pa.RecordBatch.from_arrays([pa.array(x, kinds[kind]) for x, (_, kind) in zip(columns, fields, strict=True)], [name for name, _ in fields])


def _share(values: np.ndarray, shares: int) -> np.ndarray:
    """Which of equal shares of the whole range of 64-bit numbers each value lies in."""
    return ((values >> np.uint64(32)) * np.uint64(shares)) >> np.uint64(32)


def _parcels(parts: int, docs: np.ndarray, places: np.ndarray, keys: np.ndarray) -> list[tuple]:
    """Places in one row for each range of document keys, however many documents it holds."""
    part = _share(keys.view(np.uint64), parts)
    order = np.lexsort((docs, part[docs]))
    docs, places = docs[order], places[order].astype("<u4")
    cuts = np.searchsorted(part[docs], np.arange(parts + 1, dtype=np.uint64))
    rows = []
    for number, (start, end) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
        if end > start:
            used, sizes = np.unique(docs[start:end], return_counts=True)
            rows.append((number, keys[used].tobytes(), sizes.astype("<u4").tobytes(), places[start:end].tobytes()))
    return rows


def _gathered(table: pa.Table) -> pa.Table:
    """All places of each document of a range."""
    join = lambda name, kind: np.frombuffer(b"".join(table.column(name).to_pylist()), kind)
    keys, places = np.repeat(join("keys", np.int64), join("sizes", "<u4")), join("places", "<u4")
    order = np.argsort(keys, kind="stable")
    keys, places = keys[order], places[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    rows = [(int(keys[start]), places[start:end].tobytes()) for start, end in zip(starts, [*starts[1:], len(keys)], strict=True)]
    return pa.Table.from_batches([_batch(rows, "key long, marks binary")])


def _repeated(table: pa.Table, parts: int, earlier: bool, rest: np.dtype) -> list[tuple]:
    """Of a block's windows, those seen elsewhere too, or (``earlier``) in a document with a smaller id."""
    hashes, docs, places, keys, ids, base = [], [], [], [], [], 0
    for row in table.to_pylist():
        key = np.frombuffer(row["keys"], np.int64)
        hashes.append(np.frombuffer(row["hashes"], rest))
        docs.append(np.frombuffer(row["docs"], "<u4").astype(np.int64) + base)
        places.append(np.frombuffer(row["places"], "<u4"))
        keys.append(key)
        ids.append(np.frombuffer(row["ids"], np.int64))
        base += len(key)
    hashes, docs, places, keys, ids = map(np.concatenate, (hashes, docs, places, keys, ids))
    order = np.argsort(hashes, kind="stable")
    hashes, docs, places = hashes[order], docs[order], places[order]
    starts = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
    sizes = np.diff(np.append(starts, len(hashes)))
    hit = np.repeat(np.minimum.reduceat(ids[docs], starts), sizes) < ids[docs] if earlier else np.repeat(sizes > 1, sizes)
    return _parcels(parts, docs[hit], places[hit], keys)


def _windows(df: DataFrame, blocks: int, length: int, marked: bool) -> DataFrame:
    """Hashed windows in packets, and places already known to repeat as parcels (with negative blocks).

    Of the windows of a batch that are equal, only the first document's go into
    packets, so a passage that many documents hold does not fill one block.
    Without ``marked``, these are short windows at cover places; with it, all
    windows of ``length`` words that begin near the marks of a document.
    """
    anchor = length - PERIOD + 1
    rest = np.dtype(np.uint64 if marked else np.uint32)

    def candidates(words: Words, texts: int, marks: list[bytes] | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        size = length if marked else anchor
        runs = words.runs(size)
        at = np.arange(len(runs))
        doc = np.repeat(np.arange(texts), np.diff(words.first))[: len(runs)]
        place = at - words.first[doc]
        inside = at + size <= words.first[doc + 1]
        if marked:
            near = np.zeros(len(words.hashes) + 2, np.int32)
            for number, found in enumerate(marks):
                start = words.first[number] + np.frombuffer(found, "<u4").astype(np.int64)
                np.add.at(near, np.maximum(start + anchor - length, words.first[number]), 1)
                np.add.at(near, start + 1, -1)
            inside &= np.cumsum(near)[: len(runs)] > 0
        else:
            inside &= np.isin(np.arange(PERIOD), COVER)[place % PERIOD] & (np.diff(words.first)[doc] >= length)
        return runs[inside], doc[inside], place[inside]

    def make():
        def work(batch):
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            keys, ids = batch.column("key").to_numpy(), batch.column("id").to_numpy()
            marks = batch.column("marks").to_pylist() if marked else None
            parts = []
            for start, end in portions(texts):
                found = candidates(Words(texts[start:end]), end - start, marks[start:end] if marked else None)
                parts.append((found[0], found[1] + start, found[2]))
            hashes, docs, places = (np.concatenate(x) for x in zip(*parts, strict=True))
            order = np.lexsort((ids[docs], hashes))
            hashes, docs, places = hashes[order], docs[order], places[order]
            starts = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])) if len(hashes) else np.zeros(0, np.int64)
            sizes = np.diff(np.append(starts, len(hashes)))
            first = np.repeat(ids[docs[starts]], sizes) == ids[docs]
            if marked:  # in a document with a larger id, the window is a repeat for certain
                known, sent = ~first, first
            else:  # a window met twice needs no other proof; one of its places stands for it elsewhere
                known = np.repeat(sizes > 1, sizes)
                sent = np.zeros(len(hashes), bool)
                sent[starts] = True
            rows = _packets(blocks, hashes[sent], docs[sent], places[sent], keys, ids, rest)
            rows += [(-1 - part, sizes, None, found, holders, None) for part, holders, sizes, found in _parcels(blocks, docs[known], places[known], keys)]
            return _batch(rows, _PLACES)

        return work

    return map_batches(df, make, _PLACES, ROWS)


def _places_of_repeats(windows: DataFrame, parts: int, earlier: bool) -> DataFrame:
    """For every document (by key) the places (``marks``) of its windows that are repeats."""
    rest = np.dtype(np.uint64 if earlier else np.uint32)

    def find(table: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_batch(_repeated(table, parts, earlier, rest), _PARCELS)])

    across = windows.where("block >= 0").groupBy("block").applyInArrow(find, _PARCELS)
    within = windows.where("block < 0").select((-1 - F.col("block")).alias("part"), "keys", F.col("hashes").alias("sizes"), "places")
    return across.unionByName(within).groupBy("part").applyInArrow(_gathered, "key long, marks binary")


def remove_repeated_passages(df: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text", keep: tuple[str, ...] = (), as_is: bool = False) -> DataFrame:
    """Remove every word that lies in a run of ``length`` words which a document with a smaller id holds too.

    Runs are judged on the texts as given.  Returns doc_id, n_words,
    n_removed, kept_text (the words left, joined by one space; with ``as_is``,
    a text that loses nothing stays as it is) and ``kept``, a struct of the
    columns in ``keep``.  Null and empty texts have no words.  A null id counts as the largest; rows with equal ids
    are not earlier than each other, and each is judged by its own text.
    """
    if length < PERIOD:
        raise ValueError(f"length must be at least {PERIOD}")
    blocks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    number = F.coalesce(F.col(id_col).cast("long"), F.lit(2**63 - 1))
    text = F.coalesce(F.col(text_col), F.lit(""))
    names = ["doc_id", "kept"] if keep else ["doc_id"]
    key = F.xxhash64(number, text).alias("key")
    texts = df.select(text.alias("text"), number.alias("id"), key)
    marks = written(_places_of_repeats(written(_windows(texts, blocks, length, False), "anchors"), blocks, False), "marks")
    # Of the texts, only those that may hold a repeat are shuffled.
    marked = split_by_keys(texts, marks)[0].join(marks, "key")
    repeats = written(_windows(marked, blocks, length, True), "windows")
    found = written(_places_of_repeats(repeats, blocks, True).withColumnRenamed("marks", "repeats"), "repeats")

    def make():
        def work(batch):
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            rows = []
            for text, places in zip(texts, batch.column("repeats").to_pylist(), strict=True):
                words = (text or b"").split()
                if places:
                    change = np.zeros(len(words) + 1, np.int32)
                    start = np.unique(np.frombuffer(places, "<u4"))
                    change[start] += 1
                    change[start + length] -= 1
                    covered = np.cumsum(change[:-1]) > 0
                    left = [word for word, gone in zip(words, covered.tolist(), strict=True) if not gone]
                else:
                    left = words
                new_text = text if as_is and len(left) == len(words) else b" ".join(left)
                rows.append((len(words), len(words) - len(left), new_text if new_text is None else new_text.decode()))
            new = _batch(rows, "n_words long, n_removed long, kept_text string")
            return pa.RecordBatch.from_arrays([*(batch.column(name) for name in names), *new.columns], [*names, *new.schema.names])

        return work

    docs = df.select(F.col(id_col).alias("doc_id"), *carried(keep), F.col(text_col).alias("text"), key)
    some, rest = split_by_keys(docs, found)
    some, rest = some.join(found, "key", "left"), rest.withColumn("repeats", F.lit(None).cast("binary"))
    rows = [x.select(*names, "text", "repeats") for x in (rest, some)]
    return map_batches(rows[0].unionByName(rows[1]), make, f"{columns_of(docs, names)}, n_words long, n_removed long, kept_text string", ROWS)
