"""Repetition measures against plain counting, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tillroll.llm.repetition import judge_repetition


def _inside_repeats(words: list[str], size: int) -> set[int]:
    runs = [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]
    count = Counter(runs)
    return {at + k for at, run in enumerate(runs) if count[run] > 1 for k in range(size)}


def _lines(text: str) -> list[str]:
    seen, repeats = set(), []
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeats += [line] if line in seen else []
            seen.add(line)
    return repeats


def test_measures_equal_plain_counting(spark):
    rng = random.Random(3)
    some = lambda n: "".join(rng.choice(["a", "bé", "水", "c$", "d"]) + rng.choice([" ", "\n", "\t", "  ", " "]) for _ in range(n))
    texts = [some(rng.randint(0, 60)) for _ in range(300)] + [None, "", " \n \n", "a b c d e", "x\nx\nx \nx", some(50_000)]
    rows = [(i, text, True, "clash") for i, text in enumerate(texts)] + [(None, "a " * 9, True, ""), (7, texts[7], True, "")]
    got = judge_repetition(spark.createDataFrame(rows, "doc_id long, text string, kept boolean, n_words string")).collect()
    assert len(got) == len(rows)
    for row in got:
        text = "a " * 9 if row.doc_id is None else texts[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        assert row.n_words == len(words) and row.word_chars == sum(map(len, words))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text)) and row.n_dup_lines == len(_lines(text))
        assert row.n_repeat_words == len(_inside_repeats(words, 5))
        for size in (5, 7, 10):
            inside = sum(len(words[at]) for at in _inside_repeats(words, size))
            assert row.shares[size] == pytest.approx(inside / max(row.word_chars, 1))
        in_lines = sum(len("".join(re.findall(r"[^\x20\x09-\x0D]+", line))) for line in _lines(text))
        assert row.shares[0] == pytest.approx(in_lines / max(row.word_chars, 1))


def test_which_texts_are_kept(spark):
    prose = " ".join(f"word{i}" for i in range(100))
    texts = {"prose": prose, "short": "too short to keep", "twice": prose + "\n" + prose, "lines": "\n".join(["same line here"] * 9 + [prose[:200]]), "symbols": prose.replace(" ", " | "), "quote": prose + " word1 word2 word3 word4 word5"}
    got = judge_repetition(spark.createDataFrame(list(texts.items()), "doc_id string, text string")).collect()
    assert {row.doc_id for row in got if row.kept} == {"prose", "quote"}
    assert judge_repetition(spark.createDataFrame([], "doc_id string, text string")).count() == 0
