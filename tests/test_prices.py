"""Typical prices from merged monthly sketches, against exact ranks."""

from __future__ import annotations

import duckdb

from tillroll.operators.cleaning import prepare_lines
from tillroll.operators.prices import PRICE_QUANTILES, PRICE_RANKS_SQL, monthly_price_sketches, price_quantiles_over_time
from tillroll.plans import jobs
from tillroll.schema import INVOICE_LINES


def test_prices_have_about_the_rank_asked_for(spark, odd):
    con = duckdb.connect()
    con.sql(f"CREATE VIEW invoice_lines AS SELECT * FROM '{odd}/invoice_lines.parquet'")
    exact = con.sql(PRICE_RANKS_SQL).df()
    exact["upto"] = exact.sort_values("price").groupby(["product", "period"]).lines.cumsum()
    ranks = {(p, period, price): (upto - n + 1, upto) for p, period, price, n, upto in exact.itertuples(index=False)}
    sizes = exact.groupby(["product", "period"]).lines.sum().to_dict()
    got = jobs.price_quantiles_over_time(spark, odd).toPandas()
    assert len(got) == len(sizes) * len(PRICE_QUANTILES)
    for product, period, q, n, price in got.itertuples(index=False):
        low, high = ranks[product, period, price]
        assert n == sizes[product, period]
        assert low - max(1, 0.02 * n) <= q * n <= high + max(1, 0.02 * n), (product, period, q)
    steps = got.sort_values("q").groupby(["product", "period"]).price
    assert steps.apply(lambda x: x.is_monotonic_increasing).all()


def test_periods_merge_months(spark):
    rows = [("i", "Falda", f"2024-{month:02d}-01", month * 10, 1, 1, "f", month, None) for month in range(1, 13)]
    rows += [("i", None, "2024-01-01", 1, 1, 1, "f", 20, None), ("i", "Falda", None, 1, 1, 1, "f", 21, None), ("i", "Falda", "2024-01-01", None, 1, 1, "f", 22, None)]
    monthly = monthly_price_sketches(prepare_lines(spark.createDataFrame(rows, INVOICE_LINES)))
    assert monthly.count() == 12
    got = {row.period: (row.lines, row.price) for row in price_quantiles_over_time(monthly, [0.5]).collect()}
    assert len(got) == 12 + 4 + 2
    assert got["2024-07"] == (1, 70) and got["2024-Q4"][0] == 3 and got["2024-Q4"][1] in (100, 110, 120)
    assert got["2024"] == got["all"] and got["all"][0] == 12 and 50 <= got["all"][1] <= 70
