import pyarrow.parquet as pq

from cauce.plans import activity, images, wine


def test_corruption_shares_and_repeatability(spark, sf_dir):
    a = images.image_corruption(spark, sf_dir, seed=3)
    b = images.image_corruption(spark.read.parquet(f"{sf_dir}/grey_images.parquet").sparkSession, sf_dir, seed=3)
    assert a.exceptAll(b).count() == 0
    src = {r.image_id: r.pixels for r in images.images_with_pixels(spark, sf_dir).collect()}
    white = black = total = 0
    for r in a.collect():
        old = src[r.image_id]
        assert len(old) == len(r.pixels)
        for x, y in zip(old, r.pixels):
            assert y in (x, 0, 255)
            total += 1
            white += y == 255
            black += (y == 0 and x != 0)
    assert total >= 10_000
    assert abs(white / total - 0.6) < 0.02


def test_wine_feature_table_caps(spark, sf_dir):
    out = wine.wine_feature_table(spark, sf_dir)
    counts = {r.quality: r["count"] for r in out.groupBy("quality").count().collect()}
    assert counts.get(5, 0) <= 120 and counts.get(6, 0) <= 120 and counts.get(7, 0) <= 100
    raw = pq.read_table(f"{sf_dir}/wine_samples.parquet").to_pandas().drop_duplicates("sample_id").dropna()
    for q in set(raw.quality) - {5, 6, 7}:
        assert counts[q] == (raw.quality == q).sum()
    again = wine.wine_feature_table(spark, sf_dir)
    assert sorted(out.collect()) == sorted(again.collect())


def test_roster_merge_idempotent(spark, sf_dir):
    once = activity.athlete_roster_merge(spark, sf_dir)
    raw = spark.read.parquet(f"{sf_dir}/athletes.parquet")
    assert once.count() == raw.select("email").distinct().count()
    twice = activity.merge_roster(once, raw)
    assert twice.exceptAll(once).count() == 0 and once.exceptAll(twice).count() == 0


def test_roster_merges_add_up(spark, tmp_path):
    # Made-up exports that overlap in one email.
    exports = {"one": [("a@x", "A", "Peru"), ("b@x", "B", "Peru")], "two": [("b@x", "B", "Chile"), ("c@x", "C", None)]}
    for name, rows in exports.items():
        spark.createDataFrame(rows, "email string, full_name string, country string").write.parquet(
            f"{tmp_path}/{name}/athletes.parquet")
        merged = activity.athlete_roster_merge(spark, f"{tmp_path}/{name}", f"{tmp_path}/table")
    assert sorted(map(tuple, merged.collect())) == [("a@x", "A", "Peru"), ("b@x", "B", "Chile"), ("c@x", "C", None)]
