import collections

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cauce.plans import receipts as jobs

# A made-up register receipt for the tests.
GOOD = """- numero_caja: 10
- compras:
  - compra:
    - producto:
      - {nombre: A, cantidad: 8, precio_unitario: 550}
      - {nombre: S, cantidad: 1, precio_unitario: 1200}
  - compra:
    - producto:
      - {nombre: J, cantidad: 20, precio_unitario: 200}
    - producto:
      - {nombre: S, cantidad: 3, precio_unitario: 1200}
      - {nombre: A, cantidad: 2, precio_unitario: 550}
  - compra:
    - producto:
      - {nombre: A, cantidad: 1, precio_unitario: 550}
"""


def test_metrics_fixture(spark):
    lines = spark.createDataFrame(
        [(20, "A", 8, 550), (20, "S", 1, 1200), (22, "J", 20, 200), (22, "S", 3, 1200), (24, "A", 2, 550)],
        "register int, name string, quantity int, unit_price int").withColumn(
        "amount", F.col("quantity").cast("long") * F.col("unit_price"))
    got = {r.metric: r.value for r in jobs.sales_metrics(lines).collect()}
    assert got["caja_con_mas_ventas"] == "22" and got["caja_con_menos_ventas"] == "24"
    assert got["producto_de_mayor_ingreso"] == "A"
    assert got["producto_mas_vendido_por_unidad"] == "J"
    units = {r.name: r.units for r in jobs.units_by_product(lines).collect()}
    assert units == {"J": 20, "A": 10, "S": 4}
    rev = {r.register: r.revenue for r in jobs.revenue_by_register(lines).collect()}
    assert rev == {22: 7600, 20: 5600, 24: 1100}


def test_positional_quartiles_fixture(spark):
    amounts = [1100, 1200, 1200, 1650, 2200, 2400, 2400, 2400, 3000, 3600, 3600, 4800]
    df = spark.createDataFrame([(a,) for a in amounts], "amount long")
    got = {r.name: r.value for r in jobs.positional_quartiles(df).collect()}
    assert got == {"percentile_25_por_caja": 1650, "percentile_50_por_caja": 2400, "percentile_75_por_caja": 3600}


def test_sales_job_writes_reports(spark, sf_dir, tmp_path):
    files = spark.read.parquet(f"{sf_dir}/receipt_files.parquet")
    report = jobs.register_sales_job(files, str(tmp_path))
    assert report.metrics.count() == 7
    csv = spark.read.option("header", "true").csv(str(tmp_path / "product_units"))
    assert csv.columns == ["name", "units"]
    assert len(list((tmp_path / "product_units").glob("*.csv"))) == 1
