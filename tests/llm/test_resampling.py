"""Importance resampling against a plain version, on made-up texts."""

from __future__ import annotations

import math
import re
from hashlib import sha256
from zlib import crc32

from pyspark.sql import functions as F

from tillroll.llm.resampling import _feature_hashes, draw_highest, resample


def _features(text: str | None) -> list[int]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))
    return [crc32(x.encode()) % 10_000 for x in [*words, *map(" ".join, zip(words, words[1:]))]]


def _gains(corpus: list, target: list) -> list[int]:
    ours, wanted = ([0] * 10_000, [0] * 10_000)
    for texts, counts in ((corpus, ours), (target, wanted)):
        for text in texts:
            for bucket in _features(text):
                counts[bucket] += 1
    total = lambda counts: sum(counts) + 10_000
    return [math.floor(1000 * math.log((t + 1) * total(ours) / ((s + 1) * total(wanted)))) for s, t in zip(ours, wanted)]


def test_pieces_of_a_long_text_have_all_its_features():
    text = "Ärzte über 2024, and the Sea... is-wide " * 20 + "end" * 30
    found = list(_feature_hashes(text.encode(), piece=50))
    assert len(found) > 10
    assert sorted(int(x) % 10_000 for _, hashes in found for x in hashes) == sorted(_features(text))


def test_weights_scores_and_draw(spark):
    words = "The law of Ärzte über 2024 and the sea is wide o'er Zürich, 水 again".split()
    texts = [" ".join(words[(i * k) % len(words)] for k in range(i % 40)) for i in range(300)] + [None, "", "?!", "wide sea " * 3000]
    target = ["the wide sea", "Wide sea again", None]
    docs = spark.createDataFrame([(i, text, 1) for i, text in enumerate(texts)], "doc_id long, text string, score int")
    got = {row.doc_id: row for row in resample(docs, spark.createDataFrame([(t,) for t in target], "text string")).collect()}
    gains, scores = _gains(texts, target), {}
    for i, text in enumerate(texts):
        features = _features(text)
        weight = sum(gains[x] for x in features) // len(features) if features else 0
        noise = math.floor(-1000 * math.log(-math.log((int(sha256(f"7:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32)))
        assert (got[i].n_features, got[i].weight, got[i].score) == (len(features), weight, weight + noise)
        if len(features) >= 39:
            scores[i] = -(weight + noise)
    best = sorted(scores, key=lambda i: (scores[i], i))[: len(scores) * 25 // 100]
    assert {i: row.rank for i, row in got.items() if row.rank} == {i: n for n, i in enumerate(best, 1)}
    assert len(got) == len(texts)


def test_ties_repeated_rows_and_null_ids(spark, tmp_path):
    rows = [(i, 5) for i in range(40)] + [(3, 5)] * 30 + [(None, 5)] * 10 + [(100, 9), (101, 1)]
    spark.createDataFrame(rows, "doc_id long, score long").write.parquet(str(tmp_path / "scores"))
    scored = spark.read.parquet(str(tmp_path / "scores"))
    for percent in (0, 10, 50, 93, 100):
        got = draw_highest(scored, percent, F.lit(True)).collect()
        count = percent * len(rows) // 100
        want = sorted(rows, key=lambda row: (-row[1], row[0] is None, row[0] or 0))[:count]
        assert len(got) == len(rows)
        assert [(row.doc_id, row.score) for row in sorted((r for r in got if r.rank), key=lambda r: r.rank)] == want
        assert sorted(row.rank for row in got if row.rank) == list(range(1, count + 1))


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "sea " * 30)], "doc_id long, text string")
    assert resample(docs.limit(0), docs).count() == 0
    assert resample(docs, docs.limit(0), percent=100).first().rank == 1
