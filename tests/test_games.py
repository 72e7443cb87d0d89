import pytest
from pyspark.sql import functions as F

from cauce.operators import cleaning
from cauce.sources.tables import SCHEMAS
from cauce.plans import games, games_sql
from tests.compare import assert_same_rows

CASES = [
    (games.game_catalog_etl, games_sql.GAME_CATALOG_ETL_SQL),
    (games.catalog_score_nan_to_zero, games_sql.CATALOG_SCORE_NAN_TO_ZERO_SQL),
    (games.game_catalog_profile, games_sql.GAME_CATALOG_PROFILE_SQL),
    (games.game_sales_latest_upsert, games_sql.GAME_SALES_LATEST_UPSERT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same_rows(job(spark, sf_dir), duck, sql, digits=5)


def test_upsert_is_idempotent(spark, sf_dir):
    sales = spark.read.parquet(f"{sf_dir}/game_sales.parquet")
    once = games.upsert_latest(None, sales)
    twice = games.upsert_latest(once, sales)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_merge_order_of_snapshots_does_not_matter(spark, tmp_path):
    # Made-up snapshots; the first two tie on date and sales, and only the picture tells them apart.
    row = {"game_title": "A", "console": "PC", "last_update": "2024-01-02", "total_sales": 1.0, "img": "b.png", "na_sales": 0.1}
    blank = {c: None for c in SCHEMAS["game_sales"].names}
    exports = {"one": [row, {**row, "game_title": "Only in one"}], "two": [{**row, "img": "a.png", "na_sales": 0.2}]}
    for name, rows in exports.items():
        spark.createDataFrame([tuple({**blank, **r}.values()) for r in rows], SCHEMAS["game_sales"]).write.parquet(
            f"{tmp_path}/{name}/game_sales.parquet")
    results = []
    for order in (("one", "two"), ("two", "one")):
        for name in order:
            merged = games.game_sales_latest_upsert(spark, f"{tmp_path}/{name}", f"{tmp_path}/latest-{order[0]}")
        results.append(sorted(map(str, merged.collect())))
    assert results[0] == results[1] and len(results[0]) == 2


def test_null_profile_and_fills(spark):
    df = spark.createDataFrame([(None, 43, None), (2, None, 200), (3, None, None), (None, 33, None), (5, None, None)],
                               "a int, b int, c int")
    got = {r.column: r.missing for r in cleaning.null_profile(df).collect()}
    assert got == {"a": 2, "b": 3, "c": 4}
    filled = cleaning.fill_constant(df, {"a": 1})
    assert [r.a for r in filled.collect()] == [1, 2, 3, 1, 5]
    mean_int = cleaning.fill_mean(df, "b")
    assert sorted(r.b for r in mean_int.collect()) == [33, 38, 38, 38, 43]
    dbl = spark.createDataFrame([(250.45,), (546.77,), (344.19,), (None,)], "x double")
    assert round(sorted(r.x for r in cleaning.fill_mean(dbl, "x").collect())[2], 2) == 380.47
    text = spark.createDataFrame([("a",)], "s string")
    with pytest.raises(TypeError):
        cleaning.fill_mean(text, "s")


def test_lowercase_strings_only(spark):
    df = spark.createDataFrame([("AbC", "XyZ", 5)], "a string, b string, n int")
    assert cleaning.lowercase_strings(df).first() == ("abc", "xyz", 5)


def test_etl_stages_through_parquet(spark, sf_dir, tmp_path):
    cat = spark.read.parquet(f"{sf_dir}/game_catalog.parquet")
    sal = spark.read.parquet(f"{sf_dir}/game_sales.parquet")
    out = games.catalog_sales_etl(cat, sal, games.parquet_stage(str(tmp_path)))
    assert out.result.count() == games.catalog_sales_etl(cat, sal).result.count()
    before = {r.column: r.missing for r in out.catalog_nulls_before.collect()}
    after = {r.column: r.missing for r in out.catalog_nulls_after.collect()}
    assert after["genres"] == 0 and before["genres"] > 0
    assert games.main([sf_dir, str(tmp_path / "cli")]) == 0
