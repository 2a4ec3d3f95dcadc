"""Small hand-made tables pinning down the report's semantics."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from helpers import to_pandas
from tillroll.functions.numeric import round2
from tillroll.functions.text import fold_text
from tillroll.operators import periods, products, segments
from tillroll.operators.cleaning import clean_lines, prepare_lines
from tillroll.schema import INVOICE_LINES

TS = dt.datetime(2023, 2, 1, 20, 0)

# Made-up invoice lines: accent, case and space variants of one product, a
# reversal of T4 (negated price and units, cost 0), a zero price, and two
# dates whose ISO week belongs to another calendar year.
EDGE_ROWS = [
    ("T1", "Pantalón", "2023-01-01", 100, 40, 2),
    ("T2", " PANTALON ", "2023-01-02", 50, 30, 4),
    ("T3", "Vestido", "2023-01-03", 80, 86, 1),
    ("T4", "Camisa", "2023-01-16", 30, 10, 5),
    ("T4", "Camisa", "2023-01-16", -30, 0, -5),
    ("T5", "Falda", "2023-01-23", 0, 5, 3),
    ("T6", "Falda", "2024-01-02", 20, 5, 3),
]


def _raw(spark, rows):
    data = [(*r, "inbox/t.csv", i + 2, TS) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, INVOICE_LINES)


@pytest.fixture(scope="module")
def edge(spark):
    return prepare_lines(_raw(spark, EDGE_ROWS))


def _pairs(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_catalog_folds_spellings(edge):
    assert sorted(r[0] for r in products.product_catalog(edge).collect()) == ["camisa", "falda", "pantalon", "vestido"]


def test_units_ranked_with_name_tie_break(edge):
    got = sorted(products.units_by_product(edge).collect(), key=lambda r: r["rank"])
    assert [(r["product"], r["units"], r["rank"]) for r in got] == [
        ("camisa", 10, 1), ("falda", 6, 2), ("pantalon", 6, 3), ("vestido", 1, 4)
    ]


def test_margin_truncates_toward_zero(edge):
    assert _pairs(products.margin_by_product(edge), "product", "margin_pct") == [
        ("camisa", 83), ("falda", 50), ("pantalon", 53), ("vestido", -7)
    ]


def test_weekly_growth_merges_years_and_handles_zero_base(edge):
    rows = [tuple(r) for r in periods.weekly_sales_growth(edge).orderBy("iso_week").collect()]
    assert rows[:3] == [(1, 340, 0.0), (3, 300, -11.76), (4, 0, -100.0)]
    assert rows[3][:2] == (52, 200) and rows[3][2] == math.inf


def test_average_sale_value_is_per_line(edge):
    assert periods.average_sale_value(edge).first()[0] == pytest.approx(120.0)


def test_weekday_counts(edge):
    got = {r["weekday"]: r["sales_count"] for r in periods.sales_by_weekday(edge).collect()}
    assert got == {"Monday": 4, "Tuesday": 2, "Sunday": 1}


def test_profit_can_be_negative(edge):
    assert _pairs(products.profit_by_product(edge), "product", "profit") == [
        ("camisa", 250), ("falda", 30), ("pantalon", 200), ("vestido", -6)
    ]


def test_net_sales_nets_nothing(edge):
    assert _pairs(products.net_sales_by_product(edge), "product", "net_sales") == [
        ("camisa", 300), ("falda", 60), ("pantalon", 400), ("vestido", 80)
    ]


def test_segments_overlap_and_multiply_aggregates(edge):
    got = [tuple(r) for r in segments.segment_comparison(edge).collect()]
    assert got == [("upper", 352.0, 1540.0, 244.0, 32.0, 46.67), ("lower", 431.6, 3250.0, 224.0, 33.2, 50.0)]


def test_net_policy_subtracts_reversals(spark):
    net = prepare_lines(_raw(spark, EDGE_ROWS), negatives="net")
    assert _pairs(products.net_sales_by_product(net), "product", "net_sales")[0] == ("camisa", 0)
    dropped = prepare_lines(_raw(spark, EDGE_ROWS), negatives="drop")
    assert dropped.count() == 6


def test_empty_table(spark):
    empty = prepare_lines(_raw(spark, []))
    seg = [tuple(r) for r in segments.segment_comparison(empty).collect()]
    assert seg == [("upper", None, 0.0, 0.0, None, None), ("lower", None, 0.0, 0.0, None, None)]
    assert periods.average_sale_value(empty).first()[0] is None
    assert products.units_by_product(empty).count() == 0
    assert periods.weekly_sales_growth_filled(empty).count() == 0


def test_nulls_and_zero_price(spark):
    # Made-up lines with missing values in every column that may be missing.
    rows = [
        (None, None, "2023-03-01", 10, 4, 2),
        ("X1", "Gorro", None, None, 3, 1),
        ("X1", "gorro", "2023-03-01T10:00:00", 0, 2, None),
        ("X2", "Gorro", "not a date", 5, None, 1),
    ]
    lines = prepare_lines(_raw(spark, rows))
    m = {r["product"]: r["margin_pct"] for r in products.margin_by_product(lines).collect()}
    # gorro: sum(price)=5 over 3 lines, sum(cost)=5 over 3 lines -> margin 0
    assert m["gorro"] == 0 and m[None] == 60
    assert periods.weekly_sales_growth(lines).count() == 1
    dated = {r["date"]: r["lines"] for r in periods.daily_revenue(lines).collect()}
    assert dated == {dt.date(2023, 3, 1): 2}
    assert periods.average_sale_value(lines).first()[0] == pytest.approx((20 + 5) / 4)


@pytest.mark.parametrize(
    "raw, folded",
    [
        ("Straße", "strae"),
        ("ﬁno", "fino"),
        ("連衣裙", ""),
        ("\tPolo Entallada Blanco\n", "polo entallada blanco"),
        ("\xa0Camiseta\xa0", "camiseta"),
        ("Ｃａｍｉｓａ", "camisa"),
        ("Pantalón", "pantalon"),
        ("Camisa  Oxford", "camisa  oxford"),
        ("Polo Łódź", "polo odz"),
    ],
)
def test_fold(spark, raw, folded):
    assert fold_text(raw) == folded
    df = spark.createDataFrame([(raw,)], "product string")
    assert df.select(F.col("product")).transform(lambda d: d.withColumn("p", _fold_col())).first()["p"] == folded
    assert fold_text(folded) == folded


def _fold_col():
    from tillroll.functions.text import fold_product

    return fold_product("product")


def test_clean_table_is_idempotent(spark):
    clean = clean_lines(_raw(spark, EDGE_ROWS))
    again = clean.withColumn("product", _fold_col())
    assert sorted(map(tuple, clean.collect())) == sorted(map(tuple, again.collect()))


@pytest.mark.parametrize("x, want", [(0.125, 0.12), (1.015, 1.01), (8.345, 8.35), (-2.5, -2.5), (12.3449, 12.34)])
def test_round_half_even_like_numpy(spark, x, want):
    assert spark.range(1).select(round2(F.lit(x))).first()[0] == want


def test_results_do_not_depend_on_partitioning(spark, edge):
    a = to_pandas(products.product_summary(edge)).sort_values("product").reset_index(drop=True)
    b = to_pandas(products.product_summary(edge.repartition(5))).sort_values("product").reset_index(drop=True)
    assert a.equals(b)


def test_options(spark, edge):
    by_year = periods.weekly_sales_growth(edge, by_year=True).orderBy("iso_year", "iso_week").collect()
    assert [(r["iso_year"], r["iso_week"]) for r in by_year][0] == (2022, 52)
    custom = segments.segment_comparison(edge, segments={"dresses": F.col("product") == "vestido"}).collect()
    assert [r["segment"] for r in custom] == ["dresses"] and custom[0]["avg_price"] == 80.0


def test_json_records(spark):
    import json

    from tillroll.plans.publish import json_records

    df = spark.createDataFrame([("a", 1), (None, 2)], "product string, units long")
    got = [json.loads(r[0]) for r in json_records(df, {"product": "name", "units": "value"}).collect()]
    assert got == [{"name": "a", "value": 1}, {"name": None, "value": 2}]


def test_name_fold_with_many_spellings_in_one_task(spark):
    from pyspark.sql import functions as F

    from tillroll.functions.text import fold_product

    names = spark.range(0, 150_001, 1, 1).select(F.when(F.col("id") % 30 == 0, "Falda").otherwise(F.concat(F.lit("P"), "id")).alias("product"))
    folded = names.select(fold_product("product").alias("product"))
    assert folded.where("product is null").count() == 0
    assert folded.where("product = 'falda'").count() == 5001


def test_average_of_lines_without_amounts_is_zero(spark):
    from tillroll.operators.periods import average_sale_value

    assert average_sale_value(spark.createDataFrame([(None,)], "line_total long")).first()[0] == 0
