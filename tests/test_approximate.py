"""Approximate results stay within their stated distance of exact ones."""

from __future__ import annotations

import math

import pandas as pd
import pytest

import brute_force as bf
from tillroll.plans import jobs


@pytest.fixture(scope="module")
def exact(sf001):
    return bf.lines(pd.read_parquet(f"{sf001}/invoice_lines.parquet"))


def test_sale_value_quantiles(spark, sf001, exact):
    values = exact["line_total"].dropna().astype(int).sort_values().to_list()
    got = {row.q: row.value for row in jobs.sale_value_quantiles(spark, sf001).collect()}
    assert sorted(got) == [0.25, 0.5, 0.75, 0.9, 0.99]
    for q, value in got.items():
        ranks = [at for at, x in enumerate(values, 1) if x == value]
        wanted, allowed = math.ceil(q * len(values)), 0.01 * len(values)
        assert ranks and ranks[0] - allowed <= wanted <= ranks[-1] + allowed


def test_approx_invoices_by_product(spark, sf001, exact):
    named = exact[exact["invoice_id"].notna()].assign(product=lambda x: x["product"].fillna("(none)"))
    want = named.groupby("product")["invoice_id"].agg(["nunique", "size"])
    got = {row["product"] if row["product"] is not None else "(none)": row for row in jobs.approx_invoices_by_product(spark, sf001).collect()}
    assert set(got) == set(want.index)
    near = [abs(got[name].invoices - count) <= 0.05 * count for name, count in want["nunique"].items()]
    assert sum(near) >= 0.95 * len(near)
    assert all(got[name].lines == size for name, size in want["size"].items())
