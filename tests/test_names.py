"""Typing slips, chains of suggestions and names that cleaning runs together, on small made-up catalogues."""

from __future__ import annotations

import random

from tillroll.operators.names import fold_collisions, intended_products, merge_corrected, name_corrections, spelling_counts


def _within_one(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def _all_pairs(names: dict[str, int]) -> dict[str, str]:
    found = {}
    for name, lines in names.items():
        better = [(-n, other) for other, n in names.items() if n > lines and _within_one(name, other)]
        if better:
            found[name] = min(better)[1]
    return found


def test_corrections_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    texts = {"": 3, "a": 2, "b": 9, "falda": 50, "fald": 50, "falda ": 1}
    while len(texts) < 400:
        texts["".join(rng.choice("ab ") for _ in range(rng.randint(1, 6)))] = rng.randint(1, 5)
    names: dict[str, int] = {}
    for text, lines in texts.items():
        names[text.strip()] = names.get(text.strip(), 0) + lines
    got = name_corrections(spark.createDataFrame(list(texts.items()), "product string, lines long")).collect()
    assert {row.product: row.suggestion for row in got} == _all_pairs(names)
    assert len(got) == len({row.product for row in got})
    assert all(row.lines == names[row.product] and row.suggestion_lines == names[row.suggestion] for row in got)


def test_corrections_of_long_names_and_of_nothing(spark):
    long = "abrigo " * 80
    rows = [(long + "azul", 9), (long + "azil", 1), (long, 4)]
    got = name_corrections(spark.createDataFrame(rows, "product string, lines long")).collect()
    assert [(row.product, row.suggestion) for row in got] == [(long + "azil", long + "azul")]
    assert name_corrections(spark.createDataFrame([], "product string, lines long")).count() == 0


def test_suggestions_are_followed_to_their_end(spark):
    chain = [(f"p{i}", f"p{i + 1}") for i in range(11)] + [("q", "p3")]
    got = intended_products(spark.createDataFrame(chain, "product string, suggestion string")).collect()
    assert {row.product: row.intended for row in got} == {name: "p11" for name, _ in chain}


def test_spellings_are_counted_over_all_tables(spark):
    tills = spark.createDataFrame([("Falda", 1), ("Falda", 2), (None, 3)], "product string, line_no long")
    stores = spark.createDataFrame([("Falda",), ("falda",)], "product string")
    assert {tuple(row) for row in spelling_counts(tills, stores).collect()} == {("Falda", 3), ("falda", 1)}


def test_only_deleted_letters_make_names_collide(spark):
    alike = ["Corsé", "corse", "CORSÉ ", "　corse", "Ｃorse"]  # accents, case, width and outer spaces
    deleted = ["Straße", "Strae", "Polo 🌸", "polo", "花", ""]
    apart = ["STRASSE"]  # ß is deleted, SS stays: another product
    rows = [(text, 1) for text in alike + deleted + apart]
    got = {row.raw_product: (row.product, row.full_name) for row in fold_collisions(spark.createDataFrame(rows, "product string, lines long")).collect()}
    assert got == {
        "Straße": ("strae", "straße"), "Strae": ("strae", "strae"), "Polo 🌸": ("polo", "polo 🌸"), "polo": ("polo", "polo"), "花": ("", "花"), "": ("", ""),
    }


def test_sales_of_slips_join_the_product_they_mean(spark):
    # Made-up names: "fald" leads to "falda", which leads to "faldas"; "polo" stands alone.
    rows = [("Falda", 4, 10, 1.5), ("falda ", 1, 1, 0.5), ("fald", 2, None, None), ("faldas", 9, 20, 2.25), ("polo", 1, None, None), ("", 3, 1, 1.0)]
    got = merge_corrected(spark.createDataFrame(rows, "product string, lines long, units long, revenue double")).collect()
    assert {tuple(row[:1]) + (tuple(row.merged),) + tuple(row[2:]) for row in got} == {
        ("faldas", ("fald", "falda"), 7, 16, 31, 4.25), ("polo", (), 0, 1, 0, 0.0), ("", (), 0, 3, 1, 1.0),
    }
