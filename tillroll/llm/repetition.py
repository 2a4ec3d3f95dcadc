"""Quality rules on repetition: how much of a text stands in n-grams or lines that it has already.

Junk pages repeat themselves: the same phrase, menu or line fills them.  For
several n-gram lengths, rolling hashes find the runs of words that occur more
than once in their text, and the characters inside such runs are measured
against all characters in words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillroll.llm.common import id_and_text, map_batches
from tillroll.llm.words import Words, mixed, portions

#: Length of repeated n-grams in words -> largest share of characters that may stand in them.
NGRAM_SHARES = {5: 0.30, 7: 0.28, 10: 0.25}
#: Largest share of characters that may stand in lines equal to an earlier one.
LINE_SHARE = 0.30
#: Most symbols a word on average; tables torn apart and broken encodings have more.
SYMBOLS_PER_WORD = 0.3
#: Fewest words of a text worth keeping.
LEAST_WORDS = 10

SYMBOLS = b"#*$%&|<>"

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _repeated_lines(text: bytes) -> tuple[int, int]:
    """Lines with a word that equal an earlier line of the text, and the characters in their words."""
    seen: set[bytes] = set()
    repeats = characters = 0
    for line in text.split(b"\n"):
        if line in seen:
            repeats += 1
            characters += len(b"".join(line.split()).decode())
        elif line.strip():
            seen.add(line)
    return repeats, characters


def _covered(words: Words, lengths: list[int]) -> dict[int, np.ndarray]:
    """For each length, ascending, which words stand in an n-gram that their text has twice or more."""
    texts = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    ends = words.first[texts + 1] if len(texts) else texts
    starts, found = np.arange(len(texts)), {}
    for length in lengths:
        # A longer n-gram can only repeat where the shorter one before it did.
        starts = starts[starts + length <= ends[starts]]
        keys = mixed(words.runs(length)[starts] + texts[starts].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        order = np.argsort(keys, kind="stable")
        same = keys[order][1:] == keys[order][:-1]
        twice = np.zeros(len(keys), bool)
        twice[order[1:][same]] = twice[order[:-1][same]] = True
        starts = starts[twice]
        edges = np.zeros(len(texts) + 1, np.int64)
        np.add.at(edges, starts, 1)
        np.add.at(edges, starts + length, -1)
        found[length] = np.cumsum(edges[:-1]) > 0
    return found


def _measure(texts: list[bytes], lengths: list[int]) -> dict[str, np.ndarray]:
    words = Words(texts)
    per_text = lambda values: np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[words.first])
    # Bytes that continue a UTF-8 character are not counted.
    characters = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80, dtype=np.int64)])
    length = characters[words.end] - characters[words.begin]
    lines = np.array([_repeated_lines(text) for text in texts], np.int64).reshape(-1, 2)
    covered = _covered(words, lengths)
    out = {
        "n_words": np.diff(words.first),
        "word_chars": per_text(length),
        "n_symbols": np.array([len(text) - len(text.translate(None, SYMBOLS)) for text in texts], np.int64),
        "n_dup_lines": lines[:, 0],
        "n_repeat_words": per_text(covered[lengths[0]]),
        "line_chars": lines[:, 1],
    }
    return out | {f"chars_{n}": per_text(length * covered[n]) for n in lengths}


def judge_repetition(
    df: DataFrame,
    ngram_shares: dict[int, float] | None = None,
    line_share: float = LINE_SHARE,
    symbols_per_word: float = SYMBOLS_PER_WORD,
    least_words: int = LEAST_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Measure every text's repetition and say whether it is worth keeping.

    Words are runs of characters other than white space.  Returns doc_id,
    n_words, word_chars (characters in words), n_symbols (of ``#*$%&|<>``),
    n_dup_lines (lines with a word that equal an earlier one), n_repeat_words
    (words inside repeated n-grams of the shortest length), ``shares`` (of
    characters in repeated n-grams by length, and in repeated lines as length
    0) and kept.

    A text is kept if it has ``least_words`` words, at most
    ``symbols_per_word`` symbols for each, and no share exceeds its limit.  Null and empty texts have no words and are not kept.  Every row
    is judged by its own text, repeated rows and null ids included; an empty
    table gives an empty result.
    """
    limits = dict(sorted((ngram_shares or NGRAM_SHARES).items()))
    lengths = list(limits)

    def make():
        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            parts = [_measure(texts[start:end], lengths) for start, end in portions(texts)]
            found = {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}
            most = np.maximum(found["word_chars"], 1)
            shares = np.stack([found["line_chars"] / most, *[found[f"chars_{n}"] / most for n in lengths]], axis=1)
            kept = (found["n_words"] >= least_words) & (found["n_symbols"] <= symbols_per_word * found["n_words"])
            kept &= (shares <= [line_share, *limits.values()]).all(axis=1)
            measured = pa.array([list(zip([0, *lengths], row, strict=True)) for row in shares.tolist()], pa.map_(pa.int32(), pa.float64()))
            columns = [batch.column("doc_id"), *(pa.array(found[name]) for name in _COUNTS), measured, pa.array(kept)]
            return pa.RecordBatch.from_arrays(columns, ["doc_id", *_COUNTS, "shares", "kept"])

        return work

    counts = ", ".join(f"{name} long" for name in _COUNTS)
    schema = f"doc_id {df.schema[id_col].dataType.simpleString()}, {counts}, shares map<int,double>, kept boolean"
    return map_batches(id_and_text(df, id_col, text_col), make, schema)
