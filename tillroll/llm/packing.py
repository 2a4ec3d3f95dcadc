"""Pack tokenized documents into fixed-length training sequences.

All documents are laid end to end in one long token stream, which is cut
every ``length`` tokens; a document that crosses a cut becomes several
pieces.  Positions in the stream need two passes: the first tokenizes and
counts each partition's tokens, the second adds the totals of the partitions
before it.  Only the last sequence can be short.
"""

from __future__ import annotations

import functools
import os
import re
from array import array

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.common import id_and_text, map_batches, tokenizer_file, written

#: Words whose ids a task remembers before it starts afresh; bounds memory only.
REMEMBERED_WORDS = 800_000

#: A word and the punctuation that closes it, which the vocabulary never joins.
_CLOSED = re.compile(rb"(.*[a-z0-9])([^a-z0-9'\x80-\xff]+)", re.S)


@functools.cache  # tasks that follow each other in a Python worker share the vocabulary and the words
def _word_encoder(path: str):
    """A function from texts to their token ids, as little-endian 32-bit numbers.

    The vocabulary ignores white space and never joins across it, so each
    space-separated word is encoded once and its ids are reused.  It also
    ignores case, so ASCII letters are lowered first to meet fewer words.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    known: dict[bytes, bytes] = {}

    def encode(texts: list[bytes]) -> list[bytes]:
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        split = [text.lower().replace(b"\n", b" ").split(b" ") for text in texts]
        new = set().union(*split).difference(known)
        closed = {word: found.groups() for word in new if (found := _CLOSED.fullmatch(word))}
        parts = list(new.difference(closed).union(*closed.values()).difference(known))
        for at in range(0, len(parts), 20_000):
            part = parts[at : at + 20_000]
            for word, found in zip(part, tokenizer.encode_batch_fast([x.decode() for x in part], add_special_tokens=False), strict=True):
                known[word] = array("I", found.ids).tobytes()
        for word, (start, end) in closed.items():
            known[word] = known[start] + known[end]
        return [b"".join(map(known.__getitem__, words)) for words in split]

    return encode


def tokenize_documents(df: DataFrame, vocabulary: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of each document and its place in its partition's token stream.

    Returns doc_id, part (the partition), part_start (tokens before it in that
    partition), n_tokens and ids (binary, little-endian 32-bit), closed by
    ``end_id``.  A null or empty text gives ``end_id`` alone.
    """
    end = np.array([end_id], "<u4").tobytes()

    def make():
        encode, part, start = _word_encoder(vocabulary), TaskContext.get().partitionId(), 0

        def work(batch):
            nonlocal start
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            ids = [x + end for at in range(0, len(texts), 250) for x in encode(texts[at : at + 250])]
            sizes = np.array([len(x) // 4 for x in ids], np.int64)
            starts = start + np.cumsum(sizes) - sizes
            start += int(sizes.sum())
            return pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.full(len(ids), part, np.int32)), pa.array(starts), pa.array(sizes), pa.array(ids, pa.binary())],
                ["doc_id", "part", "part_start", "n_tokens", "ids"],
            )

        return work

    docs = id_and_text(df, id_col, text_col)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs, make, f"doc_id {kind}, part int, part_start long, n_tokens long, ids binary")


def pack_documents(
    df: DataFrame, vocabulary: str | None = None, end_id: int = 2, length: int = 4096, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Pieces of documents, each in one sequence of at most ``length`` tokens.

    Returns doc_id, start (the document's tokens before the piece), length,
    piece_ids (binary, little-endian 32-bit), doc_tokens, sequence_id and
    offset (where in its sequence the piece begins).  Every row is a document
    of its own, repeated or null ids included; an empty table gives no pieces.
    """
    tokens = written(tokenize_documents(df, vocabulary or tokenizer_file("word_bpe_49k.json"), end_id, id_col, text_col), "tokens")
    totals = tokens.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    # One row per partition of the first pass, so small enough to order and to broadcast.
    before = totals.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before"))
    placed = tokens.join(F.broadcast(before), "part").withColumn("at", F.col("before") + F.col("part_start"))
    size = F.lit(length).cast("long")

    def piece(sequence):
        first = F.greatest(F.col("at"), sequence * size)
        count = F.least(F.col("at") + F.col("n_tokens"), (sequence + 1) * size) - first
        start = first - F.col("at")
        return F.struct(
            start.alias("start"),
            count.alias("length"),
            F.substring("ids", (start * 4 + 1).cast("int"), (count * 4).cast("int")).alias("piece_ids"),
            F.col("n_tokens").alias("doc_tokens"),
            sequence.alias("sequence_id"),
            (first - sequence * size).alias("offset"),
        )

    floor = lambda x: F.floor(x / size)
    sequences = F.sequence(floor(F.col("at")), floor(F.col("at") + F.col("n_tokens") - 1))
    return placed.select("doc_id", F.inline(F.transform(sequences, piece)))
