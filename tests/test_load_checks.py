"""Load checks, join losses and training tables on small made-up rows."""

import csv
import datetime
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from cauce.plans import game_hits, pet_features, receipts, tables, wine_pairs
from cauce.sources.activity_exports import load_exports


def receipt(register, quantity, price):
    # A made-up register receipt for the tests.
    return (f"- numero_caja: {register}\n- compras:\n  - compra:\n    - producto:\n"
            f"      - {{nombre: A, cantidad: {quantity}, precio_unitario: {price}}}\n")


def test_resends_and_receipt_days(spark, tmp_path):
    files = [("caja_1_20240229_b.yaml", receipt(1, 3, 5_000_000_000)), ("caja_1_20240229_a.yaml", receipt(1, 3, 5_000_000_000)),
             ("caja_1_20230229_c.yaml", receipt(1, 1, 7)), ("copy.yaml", receipt(2, -1, 4)), ("caja_2_20240101_x.txt", receipt(2, -1, 4)),
             ("bad1.yaml", "- compras: []"), ("bad2.yaml", "- compras: []")]
    spark.createDataFrame(files, "file_name string, content string").write.parquet(f"{tmp_path}/receipt_files.parquet")
    assert [tuple(r) for r in receipts.receipt_resend_audit(spark, str(tmp_path)).collect()] == [
        ("caja_1_20240229_a.yaml", 1, 2, 15_000_000_000, 15_000_000_000)]
    assert {tuple(r) for r in receipts.receipt_register_daily_sales(spark, str(tmp_path)).collect()} == {
        (1, datetime.date(2024, 2, 29), 30_000_000_000, 2, 2), (1, None, 7, 1, 1), (2, None, -4, 1, 1)}


def test_missing_values_of_a_table(spark):
    rows = spark.createDataFrame([(1, 2.0, ""), (None, float("nan"), "N/A"), (3, None, "x"), (4, 1.0, "y")], "a int, b double, c string")
    got = [tuple(r) for r in tables.missing_values(rows, "t").collect()]
    assert got == [("t", "a", 1, 4, 2, 50.0), ("t", "b", 2, 4, 2, 50.0), ("t", "c", 0, 4, 2, 50.0)]
    assert {r.percent_lost for r in tables.missing_values(rows.limit(0), "t").collect()} == {None}


def test_join_losses_name_the_reason(spark):
    facts = spark.createDataFrame([("a", 1.0), ("a", float("nan")), ("b", 2.0), (" A ", 3.0), ("zz", None), (None, 5.0)], "k string, v double")
    others = spark.createDataFrame([("a", True), ("a", False), ("b", False), (None, True)], "k string, ok boolean")
    got = tables.join_losses(facts, F.col("k"), F.col("v"), others, F.col("k"), F.col("ok")).collect()
    assert {tuple(r) for r in got} == {("matched", 2, 1.0), ("incomplete", 1, 2.0), ("variant", 1, 3.0), ("unmatched", 1, None),
                                       ("no_key", 1, 5.0)}


def test_platforms_and_years(spark):
    rows = [("[{'Platform': 'PC'}, {'Platform': \"Pia's\"}, {'Platform': 'PC'}]", "3/25/2001"), ("[]", "2001-2-30"), (None, "TBA"), ("PC", "5-4-1999")]
    got = spark.createDataFrame(rows, "p string, release_date string").select(game_hits.platform_count("p"), game_hits.release_year())
    assert [tuple(r) for r in got.collect()] == [(2, 2001), (0, None), (None, None), (None, 1999)]


def test_hits_take_the_best_sale_and_the_median_score(spark, tmp_path):
    sales = spark.createDataFrame([("Uno", "PC", 0.05), ("UNO", "PC", 0.3), ("Uno", None, 0.1), ("Dos", "PC", 1.5), ("Dos", "XB", None)],
                                  "game_title string, console string, total_sales float")
    assert {tuple(r) for r in game_hits.sales_classes(sales).collect()} == {("uno", "PC", "Yes"), ("uno", "Not Specified", "No")}
    scores = spark.createDataFrame([(1.0,), (2.0,), (2.0,), (9.0,), (float("nan"),), (None,)], "user_score float")
    texts = scores.select("user_score", *[F.lit(None).cast("string").alias(c) for c in ("genres", "publisher", "product_rating")])
    filled = game_hits.filled_catalog(texts).collect()
    assert sorted(r.user_score for r in filled) == [1.0, 2.0, 2.0, 2.0, 2.0, 9.0] and {r.genres for r in filled} == {"Not Specified"}


def test_pet_features_are_standardised_and_named(spark, small_dir, tmp_path):
    rows = pet_features.pet_feature_table(spark, small_dir, f"{tmp_path}/wide").collect()
    values = {}
    for r in rows:
        values.setdefault(r.feature, []).append(r.value)
    wide = spark.read.parquet(f"{tmp_path}/wide")
    assert set(wide.columns) == {"pet_id", "label", *values} and len({len(v) for v in values.values()}) == 1
    for v in values.values():
        assert statistics.mean(v) == pytest.approx(0, abs=1e-9)
        assert not any(v) or statistics.stdev(v) == pytest.approx(1)


def test_pair_density_matches_the_formula(spark):
    r = np.random.default_rng(6)
    p = r.normal(size=(40, 2)) @ np.array([[1.0, 0.6], [0.0, 0.5]])
    rows = [("a", "b", float(x), float(y), 1 + i % 2) for i, (x, y) in enumerate(p)]
    line = [("c", "d", float(i), 2.0 * i, 1) for i in range(9)]
    points = spark.createDataFrame(rows + line, "x_feature string, y_feature string, x double, y double, n long")
    got = wine_pairs.pair_density(points, grid=6).collect()
    every = np.repeat(p, [x[4] for x in rows], axis=0)
    h = np.cov(every.T) * len(every) ** (-1 / 3)
    assert len(got) == 36
    for g in got:
        at = [p[:, k].min() + i * (p[:, k].max() - p[:, k].min()) / 5 for k, i in enumerate((g.i, g.j))]
        far = np.einsum("ni,ij,nj->n", at - every, np.linalg.inv(h), at - every)
        assert g.density == pytest.approx(np.exp(-far / 2).sum() / (2 * np.pi * len(every) * np.linalg.det(h) ** 0.5), abs=1e-11)


def test_exports_load_by_name_with_text_unchanged(spark, tmp_path):
    # Made-up names that hold every character that CSV treats specially.
    names = [' Ana "la" Rojas ', "a,b\\", "two\nlines", "back\\\"slash", "Núñez", "", "\\"]
    with open(tmp_path / "atletas.csv", "w", newline="", encoding="utf-8") as out:
        csv.writer(out, quoting=csv.QUOTE_ALL, lineterminator="\n").writerows([[f"{i}@x.test", n, "CR"] for i, n in enumerate(names)])
    (tmp_path / "nadar.csv").write_text("1@x.test,120,400,,31,2024-1-2\n")
    got = load_exports(spark, [f"{tmp_path}/atletas.csv", f"{tmp_path}/nadar.csv"]).collect()
    assert [r.full_name for r in sorted(got, key=lambda r: r.email) if r.source == "atletas"] == [n or None for n in names]
    swim = next(r for r in got if r.source == "nadar")
    assert (swim.heart_rate, swim.distance_m, swim.strokes, swim.climb_m, swim.session_date) == (120, 400, None, None, "2024-1-2")
    with pytest.raises(KeyError, match="other.csv"):
        load_exports(spark, [f"{tmp_path}/other.csv"])
