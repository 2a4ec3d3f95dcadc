"""Stages of the corpus pipeline on small invented documents."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def _table(spark, rows):
    """Documents given as (id, text, language)."""
    return spark.createDataFrame([(i, text, lang, "made up", len(text or "")) for i, text, lang in rows], SCHEMA)


def test_text_in_no_learned_language_goes_and_clean_text_stays(spark):
    rnd = random.Random(3)
    parts = {"aa": ["thon", "ing", "wher", "ed", "the"], "bb": ["sch", "ung", "über", "keit", "der"]}
    make = lambda lang: " ".join(rnd.choice(parts[lang]) + rnd.choice(parts[lang]) for _ in range(60))
    clean = [(n, make(lang), lang) for n, lang in enumerate(["aa", "bb"] * 100)]
    noise = ["".join(rnd.choice("abcdefghijklmnopqrstuvwxyz    ") for _ in range(500)) for _ in range(10)]  # made-up letter noise
    odd = [(900 + n, text, None) for n, text in enumerate([*noise, "Все люди рождаются свободными и равными в своем достоинстве и правах. " * 4, "12 34", None])]
    kept = {r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, _table(spark, clean + odd), "").collect()}
    assert kept == {i for i, _, _ in clean}


def test_documents_with_letters_stay_when_none_has_a_language(spark):
    table = _table(spark, [(1, "some words", None), (2, "12 34", None), (3, None, None)])
    assert [r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, table, "").collect()] == [1]


def test_one_document_of_each_group_stays(spark):
    words = lambda n: " ".join(f"w{n}x{k}" for k in range(30))
    rows = [(1, words(1)), (1, words(1)), (2, words(1)), (2, words(2)), (None, words(3)), (None, words(4)), (None, words(4)), (None, words(2)), (5, ""), (6, None), (1, words(5))]
    table = _table(spark, [(i, text, "en") for i, text in rows])
    kept = [(r["doc_id"], r["text"]) for r in corpus_pipeline.keep_one_of_similar(spark, table, "").collect()]
    want = [(1, words(1)), (2, words(2)), (None, words(3)), (None, words(4)), (5, ""), (6, None), (1, words(5))]
    assert sorted(kept, key=str) == sorted(want, key=str)


def _sentences(rnd, lang, count):
    """Made-up sentences in one of two made-up languages."""
    parts = {"aa": ["thon", "ing", "wher", "ed", "the"], "bb": ["sch", "ung", "über", "keit", "der"]}[lang]
    return " ".join("".join(rnd.choice(parts) for _ in range(3)) for _ in range(count))


def test_all_stages_run_and_leave_only_the_result(spark, tmp_path):
    rnd = random.Random(8)
    passage = _sentences(rnd, "aa", 70)
    rows = [(n, _sentences(rnd, lang, 90), lang) for n, lang in enumerate(["aa", "bb"] * 60)]
    rows += [(200, rows[0][1], "aa"), (201, rows[2][1] + " more", "aa")]  # copies of 0 and 2
    rows += [(n, f"{_sentences(rnd, 'aa', 40)}\n {passage} {_sentences(rnd, 'aa', 40)}", "aa") for n in (300, 301)]
    rows += [(400, _sentences(rnd, "aa", 50) + ' token = "q8Zr41LmX0vTb7Ks93NdWy5C"', "aa"), (500, "12 34", None), (501, None, None)]  # made-up token
    _table(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    kept, docs = {}, spark.read.parquet(str(tmp_path / "documents.parquet"))
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        result = stage(spark, docs, str(tmp_path))
        if number < 4:
            assert result.columns == docs.columns
        result.write.parquet(str(tmp_path / str(number)))
        docs = spark.read.parquet(str(tmp_path / str(number)))
        kept[name] = {row.doc_id: row.asDict().get("text") for row in docs.collect()}
    texts = {n: text for n, text, _ in rows}
    assert set(texts) - set(kept["language"]) == {500, 501}
    assert set(kept["language"]) - set(kept["near duplicates"]) == {200, 201}
    cut = kept["repeated passages"]
    assert cut[300] == texts[300] and cut[301] == " ".join(texts[301].replace(passage, "").split()) and cut[1] == texts[1]
    assert "q8Zr41" not in kept["secrets"][400] and kept["secrets"][1] == texts[1]
    assert set(kept["packing"]) == set(kept["secrets"])

    whole = corpus_pipeline.run(spark, str(tmp_path))
    pieces = lambda df: sorted((row.doc_id, row.start, row.length, bytes(row.piece_ids)) for row in df.collect())
    assert [x[:3] for x in pieces(whole) if x[1] == 0 and x[2] < 300] and {x[0] for x in pieces(whole)} == set(kept["packing"])


def test_a_result_not_yet_written_can_still_be_read(spark):
    words = lambda n: " ".join(f"w{n}x{k}" for k in range(60))
    first = corpus_pipeline.keep_one_of_similar(spark, _table(spark, [(1, words(1), "en"), (2, words(1), "en"), (3, words(2), "en")]), "")
    second = corpus_pipeline.remove_repeated_passages(spark, first, "")
    assert {row.doc_id for row in second.collect()} == {1, 3} == {row.doc_id for row in first.collect()}
