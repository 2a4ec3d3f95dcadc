"""Streaming jobs on small landing folders built by the test."""

from __future__ import annotations

import datetime as dt
import tempfile

from tillroll.schema import CSV_LINES, INVOICE_LINES
from tillroll.streaming import jobs as sjobs


def _wave(spark, landing, name, rows):
    spark.createDataFrame(rows, INVOICE_LINES).write.parquet(f"{landing}/{name}")


def _line(n, date, landed, units=1, price=10, file="inbox/f.csv"):
    # Made-up sale line: product "Gorro", cost 4.
    return (f"F{n}", "Gorro", date, price, 4, units, file, n, landed)


def test_daily_revenue_closes_days_and_drops_late_lines(spark):
    base = tempfile.mkdtemp(prefix="stream-daily-")
    landing, out, chk = f"{base}/landing", f"{base}/out", f"{base}/chk"

    def run():
        sjobs.daily_revenue_closed(spark, f"{landing}/*", out, chk, lateness_days=2).awaitTermination()

    t0 = dt.datetime(2024, 3, 1, 20)
    first = _line(1, "2024-03-01", t0, units=2)
    _wave(spark, landing, "w0", [first, first, _line(2, "2024-03-02", t0)])  # a copy delivered twice
    run()
    _wave(spark, landing, "w1", [_line(3, "2024-03-10", t0 + dt.timedelta(days=9), file="inbox/g.csv")])
    run()
    # A line for 1 March landing after the day closed: dropped.
    _wave(spark, landing, "w2", [_line(4, "2024-03-01", t0 + dt.timedelta(days=10), units=7, file="inbox/h.csv")])
    run()
    _wave(spark, landing, "w3", [_line(5, "2024-03-20", t0 + dt.timedelta(days=19), file="inbox/k.csv")])
    run()
    closed = {r["date"]: (r["lines"], r["units"], r["revenue"]) for r in sjobs.latest_snapshot(spark, out).collect()}
    assert closed[dt.date(2024, 3, 1)] == (1, 2, 20)
    assert closed[dt.date(2024, 3, 2)] == (1, 1, 10)
    assert closed[dt.date(2024, 3, 10)] == (1, 1, 10)
    assert dt.date(2024, 3, 20) not in closed  # still open


def test_weekly_revenue_counts_redeliveries_once(spark):
    base = tempfile.mkdtemp(prefix="stream-weekly-")
    landing, out, chk = f"{base}/landing", f"{base}/out", f"{base}/chk"
    t0 = dt.datetime(2024, 3, 4, 20)
    line = _line(1, "2024-03-04", t0, units=3)
    _wave(spark, landing, "w0", [line, _line(2, "2024-03-05", t0)])
    sjobs.weekly_revenue(spark, f"{landing}/*", out, chk).awaitTermination()
    # The same file line again in a later delivery, and a late line for the same week.
    _wave(spark, landing, "w1", [line, _line(3, "2024-03-06", t0 + dt.timedelta(hours=5), file="inbox/g.csv")])
    sjobs.weekly_revenue(spark, f"{landing}/*", out, chk).awaitTermination()
    rows = [tuple(r) for r in sjobs.latest_snapshot(spark, out).collect()]
    assert rows == [(2024, 10, 3, 50)]


def test_future_sale_date_closes_no_day_and_late_lines_are_listed(spark):
    base = tempfile.mkdtemp(prefix="stream-late-")
    landing, t0 = f"{base}/landing", dt.datetime(2024, 3, 1, 20)
    waves = [
        [_line(1, "2034-03-01", t0), _line(2, "2024-03-01", t0)],
        [_line(3, "2024-03-01", t0 + dt.timedelta(days=1), file="inbox/g.csv")],
        [_line(4, "2024-03-01", t0 + dt.timedelta(days=9), file="inbox/h.csv")],
    ]
    for number, rows in enumerate(waves):
        _wave(spark, landing, f"w{number}", rows)
        sjobs.daily_revenue_closed(spark, f"{landing}/*", f"{base}/daily", f"{base}/chk").awaitTermination()
        sjobs.late_lines(spark, f"{landing}/*", f"{base}/late", f"{base}/chk-late").awaitTermination()
    daily = [tuple(r) for r in sjobs.latest_snapshot(spark, f"{base}/daily").collect()]
    assert daily == [(dt.date(2024, 3, 1), 2, 2, 20)]
    late = sjobs.all_epochs(spark, f"{base}/late").collect()
    assert [(r["line_no"], r["delay_days"], r["revenue"]) for r in late] == [(4, 9, 10)]


def test_files_landing_out_of_order_are_counted(spark):
    base = tempfile.mkdtemp(prefix="stream-order-")
    landing, t0 = f"{base}/landing", dt.datetime(2024, 3, 8, 20)
    for number, back in enumerate((0, 3)):
        _wave(spark, landing, f"w{number}", [_line(number, "2024-03-05", t0 - dt.timedelta(days=back), file=f"inbox/{number}.csv")])
        sjobs.weekly_revenue(spark, f"{landing}/*", f"{base}/out", f"{base}/chk").awaitTermination()
    assert [tuple(r) for r in sjobs.latest_snapshot(spark, f"{base}/out").collect()] == [(2024, 10, 2, 20)]


def test_csv_lines_wait_for_their_header(spark):
    base = tempfile.mkdtemp(prefix="stream-csv-")
    t0 = dt.datetime(2024, 3, 1, 20)
    # Made-up upload whose second line lands before its header.
    lines = [(2, "F1,Gorro,2024-03-01,10,4,1"), (1, "invoice_id,product,invoice_date,unit_price,unit_cost,units")]
    for number, (line_no, text) in enumerate(lines):
        spark.createDataFrame([("upload/a.csv", line_no, text, t0)], CSV_LINES).write.parquet(f"{base}/landing/w{number}")
        sjobs.csv_ingest(spark, f"{base}/landing/*", f"{base}/out", f"{base}/chk").awaitTermination()
    rows = sjobs.all_epochs(spark, f"{base}/out/invoice_lines").collect()
    assert [(r["invoice_id"], r["line_no"], r["unit_price"]) for r in rows] == [("F1", 2, 10)]


def test_keys_are_gathered_and_lines_still_count_once(spark, monkeypatch):
    monkeypatch.setattr(sjobs, "GATHER_EVERY", 2)
    base = tempfile.mkdtemp(prefix="stream-gather-")
    t0 = dt.datetime(2024, 3, 4, 20)
    lines = [_line(number, "2024-03-04", t0, file=f"inbox/{number % 3}.csv") for number in range(7)]
    for number in range(7):  # every batch brings all lines so far again
        _wave(spark, f"{base}/landing", f"w{number}", lines[: number + 1])
        sjobs.units_by_product(spark, f"{base}/landing/*", f"{base}/out", f"{base}/chk").awaitTermination()
        assert [tuple(r) for r in sjobs.latest_snapshot(spark, f"{base}/out").collect()] == [("gorro", number + 1, number + 1, 10 * (number + 1))]
    keys = sjobs.arrived_keys(spark, f"{base}/out", 7)
    assert keys.count() == keys.distinct().count() == 7


def test_batches_keep_only_the_columns_a_result_needs(spark, monkeypatch):
    kept, kind = [], type(spark.range(1))
    persist = kind.persist
    monkeypatch.setattr(kind, "persist", lambda df, *level: kept.append(df.columns) or persist(df, *level))
    base = tempfile.mkdtemp(prefix="stream-narrow-")
    landed = dt.datetime(2024, 3, 4, 20)
    _wave(spark, f"{base}/landing", "w0", [_line(n, "2024-03-04", landed) for n in (1, 1, 2)])
    sjobs.weekly_revenue(spark, f"{base}/landing/*", f"{base}/out", f"{base}/chk").awaitTermination()
    assert kept == [["source_file", "line_no", "invoice_date", "line_total"]]
    assert [tuple(r) for r in sjobs.latest_snapshot(spark, f"{base}/out").collect()] == [(2024, 10, 2, 20)]
