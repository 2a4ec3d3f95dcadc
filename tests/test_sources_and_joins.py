"""Readers of sales files."""

from __future__ import annotations

import tempfile

import pytest

from tillroll.sources.tables import read_sales_csv


def test_read_sales_csv_english_header_with_inference(spark):
    path = tempfile.mkdtemp(prefix="csv-") + "/sales.csv"
    # Made-up export with a quoted name holding a comma and a leading space.
    with open(path, "w", encoding="utf-8") as f:
        f.write("invoice_id,product,invoice_date,unit_price,unit_cost,units\n")
        f.write('T1,"Camisa, manga larga",2023-01-02,30,10,5\n')
        f.write("T2, Blusa,2023-01-03,-12,0,-1\n")
    for infer in (True, False):
        rows = read_sales_csv(spark, path, infer_schema=infer).orderBy("invoice_id").collect()
        assert [r["product"] for r in rows] == ["Camisa, manga larga", " Blusa"]
        assert [(r["unit_price"], r["units"]) for r in rows] == [(30, 5), (-12, -1)]
        assert dict(read_sales_csv(spark, path, infer_schema=infer).dtypes)["units"] == "bigint"


def test_each_file_is_read_by_its_own_header(spark, tmp_path):
    # Made-up exports: other column orders and languages, a byte-order mark, line breaks in fields, an extra column.
    files = {
        "a b.csv": "invoice_id,product,invoice_date,unit_price,unit_cost,units\n0012,Falda,2023-01-02,30,10,5\n",
        "b.csv": "invoice_id,product,invoice_date,unit_cost,unit_price,units\n0013,Falda,2023-01-02,10,30,5\n",
        "c.csv": '\ufeffunidades_vendidas,producto,precio_coste,precio_venta,fecha_factura,num_factura\r\n5,"Fal""da\nlarga",10,30,2023-01-02,0014\r\n',
        "d.csv": "invoice_id,product,invoice_date,unit_price,unit_cost,units,till\n0015,Falda,,,10,,7\n",
        "empty.csv": "",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text, encoding="utf-8", newline="")
    rows = {row.invoice_id: row for row in read_sales_csv(spark, str(tmp_path)).collect()}
    assert set(rows) == {"0012", "0013", "0014", "0015"}
    assert {(row.unit_price, row.unit_cost, row.units) for key, row in rows.items() if key != "0015"} == {(30, 10, 5)}
    assert rows["0014"]["product"] == 'Fal"da\nlarga' and rows["0015"].unit_price is None
    assert [rows[key].till for key in sorted(rows)] == [None, None, None, "7"]


def test_amounts_are_inferred_and_ids_are_not(spark, tmp_path):
    (tmp_path / "a.csv").write_text("invoice_id,product,invoice_date,unit_price,unit_cost,units\n0012,7,2023-01-02,12.5,10,5\n")
    row = read_sales_csv(spark, str(tmp_path), infer_schema=True).first()
    assert tuple(row) == ("0012", "7", "2023-01-02", 12.5, 10, 5)


def test_large_files_are_read_in_several_tasks(spark, tmp_path):
    header = "invoice_id,product,invoice_date,unit_price,unit_cost,units\n"
    (tmp_path / "long.csv").write_text(header + "".join(f"{n:05d},Falda,2023-01-02,1,1,{n}\n" for n in range(5000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "32768")
    try:
        df = read_sales_csv(spark, str(tmp_path))
        assert df.rdd.getNumPartitions() > 3
        assert df.agg({"units": "sum"}).first()[0] == sum(range(5000)) and df.count() == 5000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_missing_columns_are_named(spark, tmp_path):
    (tmp_path / "a.csv").write_text("invoice_id,product\n1,Falda\n")
    with pytest.raises(ValueError, match="invoice_date"):
        read_sales_csv(spark, str(tmp_path))
