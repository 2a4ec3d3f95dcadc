"""Whole-report publishing, restarts, dashboard records and incremental merges."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from helpers import to_pandas
from tillroll.operators.cleaning import clean_lines, prepare_lines
from tillroll.operators.stats import product_stats
from tillroll.plans import merge, report
from tillroll.plans.publish import completed_attempt, publish, read_published
from tillroll.sources.tables import read_invoice_lines


@pytest.fixture(scope="module")
def raw(spark, sf001):
    return read_invoice_lines(spark, sf001)


def _rows(df):
    return sorted((r["section"], r["label"] or "", r["metric"], r["value"]) for r in df.collect())


def test_restart_gives_same_report_as_one_run(spark, raw):
    base = tempfile.mkdtemp(prefix="report-")
    whole = report.publish_report(spark, raw, f"{base}/whole")
    assert whole.count() > 0
    resumed_dir = f"{base}/resumed"
    report.publish_report(spark, raw, resumed_dir, sections=report.SECTIONS[:3])
    # A run stopped while writing the fourth dataset leaves an attempt
    # without its commit marker behind.
    partial = f"{resumed_dir}/{report.SECTIONS[3]}/attempt-stopped"
    spark.range(5).write.parquet(partial)
    os.remove(os.path.join(partial, "_SUCCESS"))
    resumed = report.publish_report(spark, raw, resumed_dir)
    assert _rows(resumed) == _rows(whole)
    for name in report.SECTIONS:
        assert completed_attempt(spark, f"{resumed_dir}/{name}").split("/")[-1] != "attempt-stopped"
    keys = resumed.groupBy("section", "label", "metric").count()
    assert keys.where("count > 1").count() == 0


def test_long_table_matches_results(spark, raw):
    lines = prepare_lines(raw)
    results = report.report_results(product_stats(lines), report.calendar_stats(lines))
    long = report.long_table(results)
    sections = [r[0] for r in long.select("section").distinct().collect()]
    assert sorted(sections) == sorted(report.SECTIONS)
    units = {r["label"]: r["value"] for r in long.where("section = 'units_by_product'").collect()}
    direct = {r["product"]: float(r["units"]) for r in results["units_by_product"].collect()}
    assert units == direct


def test_dashboard_records(spark, raw):
    lines = prepare_lines(raw)
    results = report.report_results(product_stats(lines), report.calendar_stats(lines))
    recs = to_pandas(report.dashboard_records(results))
    assert sorted(recs["widget"].unique()) == list(range(1, 10))
    assert not recs.duplicated(["widget", "position"]).any()
    first = json.loads(recs[recs.widget == 1]["record"].iloc[0])
    names = [p for p in first["Lista productos"] if p is not None]
    assert names == sorted(names)
    seg = [json.loads(r) for r in recs[recs.widget == 9].sort_values("position")["record"]]
    assert [s["name"] for s in seg] == ["ropa superior", "ropa inferior"]
    assert set(seg[0]) == {"name", "coste total", "ventas netas", "ganancias", "coste promedio", "precio venta promedio"}
    ind = json.loads(recs[recs.widget == 5]["record"].iloc[0])
    assert ind["title"] == "Promedio por venta" and ind["color"] == "success"


def test_merge_is_idempotent_and_resumable(spark, raw):
    base = tempfile.mkdtemp(prefix="merge-")
    expected = sorted(map(tuple, clean_lines(raw).collect()))
    # Stop after a first part of the batches, then run everything twice.
    times = sorted(r[0] for r in raw.select("file_ts").distinct().collect())
    cut = times[len(times) // 3]
    merge.merge_arrivals(spark, raw.where(F.col("file_ts") <= F.lit(cut)), f"{base}/t", steps=3)
    merged = merge.merge_arrivals(spark, raw, f"{base}/t", steps=5)
    again = merge.merge_arrivals(spark, raw, f"{base}/t", steps=5)
    assert sorted(map(tuple, merged.collect())) == expected
    assert sorted(map(tuple, again.collect())) == expected


def test_merge_takes_new_batches_once_whenever_they_landed(spark, raw):
    target = tempfile.mkdtemp(prefix="merge-new-") + "/t"
    times = sorted(r[0] for r in raw.select("file_ts").distinct().collect())
    held = [times[1], times[-1]]  # an early and the newest batch arrive after the others
    merge.merge_arrivals(spark, raw.where(~F.col("file_ts").isin(held)), target, steps=2)
    for _ in range(2):
        merged = merge.merge_arrivals(spark, raw, target, steps=2)
    again = merge.merge_arrivals(spark, raw, target, steps=1, reapply=True)
    keys = sorted(map(tuple, raw.select(*merge.KEY).distinct().collect()))
    assert sorted(map(tuple, merged.select(*merge.KEY).collect())) == keys
    assert sorted(map(tuple, again.select(*merge.KEY).collect())) == keys


def test_publish_skips_complete_dataset(spark):
    base = tempfile.mkdtemp(prefix="publish-")
    first = publish(spark.range(3), f"{base}/d")
    second = publish(spark.range(10), f"{base}/d")
    assert first == second
    assert read_published(spark, f"{base}/d").count() == 3


def test_publish_all_writes_each_dataset_once(spark):
    from tillroll.plans.publish import publish_all

    base = tempfile.mkdtemp(prefix="publish-all-")
    datasets = {f"{base}/d{i}": spark.range(i + 1) for i in range(6)}
    first = publish_all(datasets)
    again = publish_all({k: spark.range(100) for k in datasets})
    assert first == again
    assert [read_published(spark, k).count() for k in datasets] == [1, 2, 3, 4, 5, 6]


def test_each_widget_reads_its_own_records(spark, raw):
    lines = prepare_lines(raw)
    records = report.dashboard_records(report.report_results(product_stats(lines), report.calendar_stats(lines)))
    out = tempfile.mkdtemp(prefix="widgets-")
    publish(records, f"{out}/all_records")
    stored = read_published(spark, f"{out}/all_records")
    report.publish_dashboard_records(stored, out)
    for widget, name in report.WIDGET_NAMES.items():
        want = [json.loads(row.record) for row in stored.where(F.col("widget") == widget).orderBy("position").collect()]
        got = [json.loads(row.value) for row in read_published(spark, f"{out}/{widget}_{name}", fmt="text").collect()]
        assert got and sorted(got, key=str) == sorted(want, key=str)


def test_large_steps_merge_the_same_lines_without_shuffling_them_all(spark, monkeypatch):
    line = spark.range(3000).select(
        F.lit("FV1").alias("invoice_id"), F.lit("Falda").alias("product"), F.lit("2023-01-02").alias("invoice_date"),
        F.lit(5).cast("long").alias("unit_price"), F.lit(3).cast("long").alias("unit_cost"), F.col("id").alias("units"),
        F.concat(F.lit("inbox/"), (F.col("id") % 6).cast("string")).alias("source_file"), F.floor(F.col("id") / 6).alias("line_no"),
        F.timestamp_seconds(F.col("id") % 6 * 1000).alias("file_ts"),
    )
    later = line.where("line_no < 50").withColumns({"units": F.lit(-1).cast("long"), "file_ts": F.timestamp_seconds(F.lit(2500))})
    raw = line.unionByName(later)
    grouped, earliest = [], merge._earliest
    monkeypatch.setattr(merge, "REREAD_LINES", 0)
    monkeypatch.setattr(merge, "_earliest", lambda lines: grouped.append(lines.count()) or earliest(lines))
    target = tempfile.mkdtemp(prefix="merge-large-") + "/t"
    merge.merge_arrivals(spark, raw, target, steps=3)
    merged = merge.merge_arrivals(spark, raw, target, steps=1, reapply=True).select(*merge.KEY, "units").collect()
    assert sum(grouped) < 1000
    arrived = {}
    for row in sorted(raw.select("file_ts", *merge.KEY, F.abs("units").alias("units")).collect()):
        arrived.setdefault((row.source_file, row.line_no), row.units)
    assert sorted(map(tuple, merged)) == sorted((*key, units) for key, units in arrived.items())
