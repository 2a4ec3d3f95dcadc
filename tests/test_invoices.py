"""Reversal matching and products bought together, on hand-worked rows."""

from __future__ import annotations

from itertools import combinations

from tillroll.operators.cleaning import prepare_lines
from tillroll.operators.invoices import products_bought_together, reversal_net_report
from tillroll.schema import INVOICE_LINES


def _lines(spark, rows):
    """Lines from (invoice, product, date, price, units)."""
    full = [(i, p, d, price, 1, units, "f", n, None) for n, (i, p, d, price, units) in enumerate(rows)]
    return prepare_lines(spark.createDataFrame(full, INVOICE_LINES))


def test_reversals_undo_equal_lines_once(spark):
    day = "2024-03-01"
    lines = _lines(
        spark,
        [
            ("A", "Falda", day, 10, 2),
            ("A", "falda ", day, -10, -2),  # undone
            ("A", "FALDA", day, -10, -2),  # one reversal too many
            ("A", "Falda", day, -10, 2),  # one negative sign: a sale, and no original
            ("A", None, day, 5, 1),
            ("A", None, day, -5, -1),  # no product: matches nothing
            ("A", "Falda", None, -10, -2),  # no date: matches nothing
            ("A", "Falda", day, None, 3),
            ("B", "Polo", day, -7, -1),
            ("B", "Polo", day, -7, -1),
            (None, "Polo", day, -7, -1),
            ("C", "Polo", day, 7, 0),
        ],
    )
    got = {row.invoice_id: row for row in reversal_net_report(lines).collect()}
    assert set(got) == {"A", "B", "C"}
    entry = lambda row: [(x["product"], x["date"] and str(x["date"]), x["price"], x["units"]) for x in row.unmatched]
    assert (got["A"].gross_amount, got["A"].net_amount, got["A"].reversals) == (45, -20, 4)
    assert entry(got["A"]) == [(None, day, 5, 1), ("falda", None, 10, 2), ("falda", day, 10, 2)]
    assert (got["B"].gross_amount, got["B"].net_amount) == (0, -14) and entry(got["B"]) == [("polo", day, 7, 1)] * 2
    assert (got["C"].gross_amount, got["C"].reversals, got["C"].unmatched) == (0, 0, [])


def test_pairs_of_a_very_large_invoice(spark):
    baskets = {"big": {f"p{i:04d}" for i in range(1500)}, "small": {"p0001", "p0003", "x"}, "one": {"x"}, "empty name": {"", "x"}}
    rows = [(invoice, item, "2024-03-01", 1, 1) for invoice, items in baskets.items() for item in items]
    rows += [("small", " P0001", None, None, None), ("small", None, None, 1, 1), (None, "x", None, 1, 1)]
    got = products_bought_together(_lines(spark, rows)).toPandas()
    together: dict[tuple, int] = {}
    for items in baskets.values():
        for pair in combinations(sorted(items), 2):
            together[pair] = together.get(pair, 0) + 1
    held = {item: sum(item in items for items in baskets.values()) for items in baskets.values() for item in items}
    assert len(got) == len(together)
    assert dict(zip(zip(got.product_a, got.product_b), got.invoices)) == together
    rows = got[got.product_a.isin(["", "p0001"])]
    for a, b, n, share_a, share_b, lift in rows.itertuples(index=False):
        assert (share_a, share_b) == (n / held[a], n / held[b]) and abs(lift - n * 4 / (held[a] * held[b])) < 1e-12
