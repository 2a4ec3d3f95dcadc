"""Reports per store and changes between two states, against separate reports."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from tillroll.plans.report import publish_report
from tillroll.plans.side_by_side import publish_store_reports, read_store_report, report_changes
from tillroll.schema import STORE_LINES
from tillroll.sources.tables import read_invoice_lines, read_store_lines

CUTOFF = datetime(2025, 1, 1, tzinfo=timezone.utc)


def _figures(report):
    return {(row.section, row.label, row.metric): row.value for row in report.collect()}


def test_each_store_has_the_report_of_its_lines(spark, odd, tmp_path):
    raw = read_store_lines(spark, odd)
    reports = publish_store_reports(spark, raw, str(tmp_path / "all"))
    stores = [row.store for row in reports.select("store").distinct().collect()]
    assert None in stores and len(stores) > 30
    for number, store in enumerate([None, "ST04"]):
        own = raw.where(F.col("store").eqNullSafe(store)).withColumns({"source_file": F.lit("store"), "line_no": F.col("line_id"), "file_ts": F.lit(None).cast("timestamp")})
        alone = read_store_report(spark, str(tmp_path / "all"), store)
        assert "PartitionFilters: [isnotnull(folder" in alone._jdf.queryExecution().toString()
        assert _figures(alone) == _figures(publish_report(spark, own, str(tmp_path / f"own-{number}")))


def test_store_codes_stay_text(spark, tmp_path):
    rows = [(1, "07", "i", "Polo", "2024-01-02", 1, 1, 1), (2, "7", "i", "Polo", "2024-01-02", 1, 1, 2), (3, "", "i", "Polo", None, 1, 1, 3), (4, None, "i", None, None, None, None, None)]
    raw = spark.createDataFrame(rows, "line_id long, store string, invoice_id string, product string, invoice_date string, unit_price int, unit_cost int, units long")
    raw = raw.select(*[F.col(field.name).cast(field.dataType) for field in STORE_LINES])
    reports = publish_store_reports(spark, raw, str(tmp_path))
    units = reports.where("metric = 'units'").select("store", "value").collect()
    assert {tuple(row) for row in units} == {("07", 1.0), ("7", 2.0), ("", 3.0), (None, 0.0)}
    assert _figures(read_store_report(spark, str(tmp_path), "07"))["units_by_product", "polo", "units"] == 1.0


def test_changes_are_the_difference_of_two_reports(spark, odd, tmp_path):
    raw = read_invoice_lines(spark, odd)
    old = _figures(publish_report(spark, raw.where(F.col("file_ts") < F.lit(CUTOFF)), str(tmp_path / "old")))
    new = _figures(publish_report(spark, raw, str(tmp_path / "new")))
    want = {key: ("changed" if key in old else "added", old.get(key), value) for key, value in new.items() if key not in old or old[key] != value}
    again = raw.where(F.col("file_ts") < F.lit(CUTOFF)).withColumn("file_ts", F.col("file_ts") + timedelta(days=900))
    got = report_changes(raw.unionByName(again), CUTOFF).collect()
    assert {(row.section, row.label, row.metric): (row.change, row.old_value, row.new_value) for row in got} == want
    assert len(got) == len(want)


def test_changes_since_before_the_first_line(spark, odd):
    got = report_changes(read_invoice_lines(spark, odd), datetime(2000, 1, 1, tzinfo=timezone.utc)).collect()
    changed = {(row.section, row.label) for row in got if row.change == "changed"}
    assert changed == {("average_sale_value", None), ("segment_comparison", "upper"), ("segment_comparison", "lower")}
