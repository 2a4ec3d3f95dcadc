"""Encode text with a byte-level BPE vocabulary, and decode it again.

Encoding replays the vocabulary's merges over all new words of a batch
together: an index lists, for every pair of neighbouring tokens, where it
stands; merges are applied in rank order, and each touches only the
neighbours of the places it joins.
"""

from __future__ import annotations

import base64
import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import id_and_text, map_batches, tokenizer_file

#: Pieces of text that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Words whose ids a task remembers before it starts afresh; bounds memory only.
REMEMBERED_WORDS = 500_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Merges:
    """The vocabulary's merges by the ranks of the two tokens that they join."""

    def __init__(self, ranks: dict[bytes, int]):
        find, pairs = ranks.get, []
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = find(token[:cut]), find(token[cut:])
                if left is not None and right is not None:
                    pairs.append((left << 32 | right, rank))
        table = np.array(sorted(pairs), np.int64).reshape(-1, 2)
        self.keys, self.results = table[:, 0].copy(), table[:, 1].copy()
        self.single = np.array([ranks[bytes([value])] for value in range(256)], np.int64)
        #: Tokens that take part in a merge of a lower rank than their own.
        left, right = self.keys >> 32, self.keys & 0xFFFFFFFF
        self.turns_back = set(left[self.results < left].tolist()) | set(right[self.results < right].tolist())

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each pair joins into, or -1."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.results[at], -1)


def replay_merges(words: list[bytes], merges: Merges) -> list[bytes]:
    """Token ids of each word (little-endian 32-bit numbers), by merging its lowest-ranked pair until none is left.

    All words lie in one flat array of tokens.  ``where`` maps a rank to the
    places whose token and right neighbour join into that token.  Of places
    that overlap, and of merges that make a pair of a lower rank possible,
    only the first in each word is applied before the index is read again.
    """
    sizes = np.array([len(word) for word in words], np.int64)
    total = int(sizes.sum())
    if not total:
        return [b""] * len(words)
    word_of = np.repeat(np.arange(len(words)), sizes)
    # One more place at the end stands for "no neighbour"; no pair joins with it.
    token = np.append(merges.single[np.frombuffer(b"".join(words), np.uint8)], -1)
    after = np.append(np.where(np.append(word_of[1:] == word_of[:-1], False), np.arange(1, total + 1), total), total)
    before = np.append(np.where(np.append(False, word_of[1:] == word_of[:-1]), np.arange(-1, total - 1), total), total)
    joins = np.full(total + 1, -1, np.int64)
    where: dict[int, list[np.ndarray]] = {}
    queue: list[int] = []

    def index(places: np.ndarray) -> None:
        right = after[places]
        found = np.where(right < total, merges.rank(token[places], np.maximum(token[right], 0)), -1)
        joins[places] = found
        places, found = places[found >= 0], found[found >= 0]
        if not len(found):
            return
        order = np.argsort(found, kind="stable")
        places, found = places[order], found[order]
        cuts = np.flatnonzero(found[1:] != found[:-1]) + 1
        for rank, start, end in zip(found[np.append(0, cuts)].tolist(), [0, *cuts.tolist()], [*cuts.tolist(), len(found)], strict=True):
            if rank not in where:
                where[rank] = []
                heapq.heappush(queue, rank)
            where[rank].append(places[start:end])

    index(np.arange(total))
    while queue:
        rank = heapq.heappop(queue)
        lists = where.pop(rank)
        places = np.unique(np.concatenate(lists)) if len(lists) > 1 else np.sort(lists[0])
        places = places[joins[places] == rank]
        if not len(places):
            continue
        if len(places) > 1 and (rank in merges.turns_back or (after[places[:-1]] == places[1:]).any()):
            first = np.append(True, word_of[places[1:]] != word_of[places[:-1]])
            if not first.all():
                where[rank] = [places[~first]]
                heapq.heappush(queue, rank)
                places = places[first]
        right = after[places]
        beyond = after[right]
        token[places] = rank
        joins[right] = -1
        token[right] = -1
        after[places] = beyond
        before[beyond] = places
        previous = before[places]
        index(np.concatenate([places, previous[previous < total]]))
    left = token[:-1] >= 0
    ids = token[:-1][left].astype("<u4").tobytes()
    ends = np.cumsum(np.bincount(word_of[left], minlength=len(words)) * 4).tolist()
    return [ids[start:end] for start, end in zip([0, *ends], ends)]


def _text_encoder(path: str):
    """A function from texts to their ids, as little-endian 32-bit numbers."""
    import regex

    ranks, pieces = read_ranks(path), regex.compile(SPLIT_PATTERN).findall
    merges = Merges(ranks)
    beside_space = regex.compile(r"\s | \s").search
    known: dict[str, bytes] = {}

    def learn(chunks: list[str]) -> None:
        split = {chunk: pieces(chunk) for chunk in chunks}
        words = {word: word.encode() for found in split.values() for word in found}
        # A word that is a token itself stays whole, whatever its merges would give.
        ids = {word: np.array([ranks[text]], "<u4").tobytes() for word, text in words.items() if text in ranks}
        new = [word for word in words if word not in ids]
        ids.update(zip(new, replay_merges([words[word] for word in new], merges), strict=True))
        known.update((chunk, b"".join(map(ids.__getitem__, found))) for chunk, found in split.items())

    def cut(text: str) -> list[str]:
        # A space between two non-spaces always begins a new piece, so texts can be cut there.
        if beside_space(text) or "\0" in text:
            return pieces(text)
        return text.replace(" ", "\0 ").split("\0")

    def encode(texts: list[str]) -> list[bytes]:
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        new: set[str] = set()
        for text in texts:
            new.update(chunk for chunk in cut(text) if chunk not in known)
        chunks = list(new)
        for at in range(0, len(chunks), 100_000):
            learn(chunks[at : at + 100_000])
        return [b"".join(map(known.__getitem__, cut(text))) for text in texts]

    return encode


def _as_lists(ids: list[bytes]) -> pa.Array:
    offsets = np.zeros(len(ids) + 1, np.int32)
    np.cumsum([len(x) // 4 for x in ids], out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(ids), "<i4")))


def encode_documents(df: DataFrame, vocabulary: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns doc_id, n_chars and ids (array of int) for every row.

    Null and empty texts have no ids; special tokens are ordinary text; equal
    rows give equal results; other columns are left out.
    """
    vocabulary = vocabulary or tokenizer_file("byte_bpe_multi_50k.tiktoken")

    def make():
        encode = _text_encoder(vocabulary)

        def work(batch):
            texts = batch.column("text").to_pylist()
            ids = [x for at in range(0, len(texts), 4000) for x in encode(texts[at : at + 4000])]
            return pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(list(map(len, texts)), pa.int64()), _as_lists(ids)], ["doc_id", "n_chars", "ids"]
            )

        return work

    docs = id_and_text(df, id_col, text_col)
    return map_batches(docs, make, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_chars long, ids array<int>")


def decode_documents(df: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Add ``decoded``, the bytes that the column ``ids`` stands for (null ids: null)."""
    vocabulary = vocabulary or tokenizer_file("byte_bpe_multi_50k.tiktoken")

    def make():
        token = {rank: part for part, rank in read_ranks(vocabulary).items()}.__getitem__

        def work(batch):
            texts = []
            for ids in batch.column("ids"):
                texts.append(b"".join(map(token, ids.values.to_numpy().tolist())) if ids.is_valid else None)
            return pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, "decoded"])

        return work

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    return map_batches(df, make, f"{columns}, decoded binary")
