"""Thresholds found row by row equal those of the cost curves."""

from pyspark.sql import functions as F

from cauce.operators import thresholding as th
from cauce.plans import activity, images


def test_row_thresholds_equal_cost_curves(spark, sf_dir):
    found = images.image_min_error_threshold(spark, sf_dir)
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    curves = th.optimal_threshold(images.image_threshold_costs(spark, sf_dir), "image_id",
                                  images.images_with_pixels(spark, sf_dir).select("image_id"))
    want = {r.image_id: r for r in curves.collect()}
    got = found.collect()
    assert len(got) == len(want)
    for r in got:
        w = want[r.image_id]
        assert r.threshold == w.threshold and (r.cost is None) == (w.cost is None) and abs((r.cost or 0) - (w.cost or 0)) < 1e-9


def test_median_heart_rates(spark, sf_dir, duck):
    want = duck.execute("""
        with l as (select email, heart_rate, 'run' as sport from run_log union all select email, heart_rate, 'swim' from swim_log)
        select country, sport, count(*), median(heart_rate) from l join (select distinct email, country from athletes) using (email)
        where heart_rate is not null group by all""").fetchall()
    got = activity.heart_rate_approx_median(spark, sf_dir).withColumn("n", F.col("n").cast("long")).collect()
    assert {(r.country, r.n, r.median_est) for r in got} == {(c, n, m) for c, _, n, m in want}
