"""Draw documents that resemble a target collection, by importance resampling.

Words and pairs of words are hashed into buckets.  A bucket gains by how much
more common it is in the target texts than in the corpus, and a document
weighs the mean gain of its features.  Adding Gumbel noise and keeping the
highest scores then draws documents without replacement, in proportion to
their weights.

The cutoff is found without sorting the corpus: a quantile sketch gives a
bracket of scores around it, exact counts outside the bracket confirm or widen
it, and only documents inside are put in order.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import id_and_text, map_batches, written
from tillroll.operators.ranking import rank_rows

BUCKETS = 10_000

# Words are runs of digits, letters a to z and characters outside ASCII, whose UTF-8 bytes are all above 0x7F.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_GAP = re.compile(rb"[^0-9a-z\x80-\xff]")

def _feature_hashes(text: bytes, piece: int = 1_000_000) -> Iterator[tuple[int, np.ndarray]]:
    """Number of words and hashes of all single words and pairs, for one ``piece`` of a text after the other."""
    text, at, before = text.lower(), 0, None
    while at < len(text):
        gap = _GAP.search(text, at + piece)
        end = gap.start() if gap else len(text)
        words = _WORD.findall(text, at, end)
        at = end
        if words:
            singles = list(map(crc32, words))
            # A pair's hash goes on from that of its first word and the space.
            opened = list(map(crc32, repeat(b" "), singles))
            pairs = map(crc32, words if before is not None else words[1:], opened if before is None else [before, *opened])
            hashes = np.fromiter((*singles, *pairs), np.uint32)
            before = opened[-1]
            yield len(words), hashes


def _bucket_counts(df: DataFrame, buckets: int) -> np.ndarray:
    """How often each bucket occurs in all texts of ``df``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column("text").cast(pa.binary()):
                for _, hashes in _feature_hashes(text.as_py()):
                    found += np.bincount(hashes % buckets, minlength=buckets)
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(found[used])], ["bucket", "n"])

    total = np.zeros(buckets, np.int64)
    # One row for each bucket, however large the corpus is.
    for bucket, n in df.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        total[bucket] = n
    return total


def bucket_gains(corpus: DataFrame, target: DataFrame, text_col: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """For each bucket, a thousand times the logarithm of how much likelier it is in the target, rounded down.

    Counts cover all texts of both tables (null: none); every bucket counts once more, so none is impossible.
    """
    of = lambda df: _bucket_counts(df.select(F.coalesce(F.col(text_col), F.lit("")).alias("text")), buckets)
    ours, wanted = of(corpus), of(target)
    ratio = (wanted + 1.0) * (ours.sum() + float(buckets)) / ((ours + 1.0) * (wanted.sum() + float(buckets)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh(df: DataFrame, gains: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The mean gain of every text's features, rounded down: doc_id, n_words, n_features, weight (no features: 0)."""

    def make():
        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            rows = []
            for text in batch.column("text").cast(pa.binary()):
                words = features = gain = 0
                for n, hashes in _feature_hashes(text.as_py()):
                    words, features, gain = words + n, features + len(hashes), gain + int(gains[hashes % len(gains)].sum())
                rows.append((words, features, gain // features if features else 0))
            columns = np.array(rows, np.int64).reshape(-1, 3).T
            return pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns)], ["doc_id", "n_words", "n_features", "weight"])

        return work

    return map_batches(id_and_text(df, id_col, text_col), make, f"doc_id {df.schema[id_col].dataType.simpleString()}, n_words long, n_features long, weight long")


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, rounded down; the seed and id decide it, so a lost task repeats it."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(F.log(-F.log(uniform)) * -1000.0)


def _bracket(scores: DataFrame, drawn: int, total: int) -> tuple[int, int, int]:
    """Scores between which the last one drawn lies, and how many lie above them."""
    margin = 0.001
    while True:
        ends = [max(0.0, 1 - drawn / total - margin), min(1.0, 1 - drawn / total + margin)]
        low, high = scores.select(F.percentile_approx("score", ends, 10_000)).first()[0]
        above, inside = scores.agg(
            F.count(F.when(F.col("score") > high, 1)), F.count(F.when(F.col("score").between(low, high), 1))
        ).first()
        if above < drawn <= above + inside:
            return low, high, above
        margin *= 8


def draw_highest(scored: DataFrame, percent: int, eligible: Column) -> DataFrame:
    """Rank the best ``percent`` of the eligible rows by score (ties: smaller doc_id); other rows get a null rank.

    ``scored`` has doc_id and score, and is a written table.  Of n eligible
    rows, exactly floor(percent * n / 100) are drawn, repeated rows counted one by one.
    A null id counts as the largest.
    """
    last = F.col("doc_id").isNull()
    order = [F.col("score").desc(), last.asc(), F.col("doc_id").asc()]
    candidates = scored.where(eligible)
    total = candidates.count()
    drawn = percent * total // 100
    none = F.lit(None).cast("long").alias("rank")
    if not drawn:
        return scored.select("*", none)
    low, high, above = _bracket(candidates, drawn, total)
    inside = rank_rows(candidates.where(F.col("score").between(low, high)).select("score", "doc_id"), order)
    edge = inside.where(F.col("rank") == drawn - above).first()
    if edge.doc_id is None:
        before = F.lit(True)
    else:
        before = ~last & (F.col("doc_id") <= F.lit(edge.doc_id))
    chosen = eligible & ((F.col("score") > edge.score) | ((F.col("score") == edge.score) & before))
    ranked = rank_rows(scored.where(chosen), order)
    # Rows equal to the last one drawn may exceed the number asked for.
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return ranked.unionByName(scored.where(~F.coalesce(chosen, F.lit(False))).select("*", none))


def resample(
    df: DataFrame,
    target: DataFrame,
    percent: int = 25,
    least_words: int = 20,
    seed: int = 7,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Draw ``percent`` of the documents of ``df`` with at least ``least_words`` words, favouring those like ``target``.

    Returns doc_id, n_words, n_features, weight, score and rank (1 is the
    highest score; null: not drawn) for every row.  Null and empty texts have
    no features, weigh 0 and are not drawn.  Rows with equal ids get equal
    noise; each is drawn or not by itself.  An empty target makes common
    features heavy and rare ones light; an empty table gives an empty result.
    """
    weighed = weigh(df, bucket_gains(df, target, text_col), id_col, text_col)
    scored = written(weighed.withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed)), "scores")
    return draw_highest(scored, percent, F.col("n_words") >= least_words)
