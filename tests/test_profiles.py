import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from cauce.plans import houses, pets, stats_sql, tables, wine
from tests.compare import assert_same_rows

CASES = [
    (wine.wine_alcohol_anova, stats_sql.WINE_ALCOHOL_ANOVA_SQL, ["k", "n", "f"]),
    (wine.wine_bartlett, stats_sql.WINE_BARTLETT_SQL, ["k", "n", "statistic"]),
    (wine.wine_gaussian_likelihood, stats_sql.WINE_GAUSSIAN_LIKELIHOOD_SQL, None),
    (wine.wine_alcohol_density, stats_sql.WINE_ALCOHOL_DENSITY_SQL, None),
    (wine.wine_pair_histogram, stats_sql.WINE_PAIR_HISTOGRAM_SQL, None),
    (houses.house_describe, stats_sql.HOUSE_DESCRIBE_SQL, None),
    (houses.house_feature_trends, stats_sql.HOUSE_FEATURE_TRENDS_SQL, None),
    (houses.house_price_box, stats_sql.HOUSE_PRICE_BOX_SQL, None),
    (pets.pet_category_index, stats_sql.PET_CATEGORY_INDEX_SQL, None),
    (pets.pet_correlation_matrix, stats_sql.PET_CORRELATION_MATRIX_SQL, None),
    (pets.pet_count_bayes, stats_sql.PET_COUNT_BAYES_SQL, None),
    (tables.raw_table_shapes, stats_sql.RAW_TABLE_SHAPES_SQL, None),
]


@pytest.mark.parametrize("job,sql,cols", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, job, sql, cols):
    out = job(spark, sf_dir)
    if cols:
        out = out.select(*cols)
    assert_same_rows(out, duck, sql, digits=6)


def _wine(sf_dir):
    return pq.read_table(f"{sf_dir}/wine_samples.parquet").to_pandas().drop_duplicates("sample_id")


def test_p_values_in_range(spark, sf_dir):
    a = wine.wine_alcohol_anova(spark, sf_dir).first()
    b = wine.wine_bartlett(spark, sf_dir).first()
    assert 0 <= a.p_value <= 1 and 0 <= b.p_value <= 1


def test_normal_qq_against_numpy(spark, sf_dir):
    out = wine.wine_normal_qq(spark, sf_dir).orderBy("i").toPandas()
    vals = np.sort(_wine(sf_dir).alcohol.dropna().to_numpy())
    n = len(vals)
    assert list(out.i) == list(range(1, n + 1))
    assert np.allclose(out.value.to_numpy(), vals)
    m = (np.arange(1, n + 1) - 0.3175) / (n + 0.365)
    m[-1] = 0.5 ** (1 / n)
    m[0] = 1 - m[-1]
    from statistics import NormalDist
    theo = np.array([NormalDist().inv_cdf(p) for p in m])
    assert np.allclose(out.theoretical.to_numpy(), theo, atol=1e-7)
    slope, icpt = np.polyfit(theo, vals, 1)
    assert math.isclose(out.slope[0], slope, rel_tol=1e-6) and math.isclose(out.intercept[0], icpt, rel_tol=1e-6)


def test_binned_ks_against_numpy(spark, sf_dir):
    from statistics import NormalDist
    out = {r.measurement: r for r in wine.wine_ks_normality(spark, sf_dir).collect()}
    df = _wine(sf_dir)
    for col in ("alcohol", "ph", "chlorides"):
        x = df[col].dropna().to_numpy()
        counts, edges = np.histogram(x, bins=10, range=(x.min(), x.max()))
        e = edges[1:]
        n = counts.sum()
        mean = (counts * e).sum() / n
        sd = math.sqrt((counts * (e - mean) ** 2).sum() / (n - 1))
        cdf = np.cumsum(counts) / n
        d = max(abs(cdf[i] - NormalDist().cdf((e[i] - mean) / sd)) for i in range(10))
        r = out[col]
        assert r.n == n and math.isclose(r.mean, mean, rel_tol=1e-9) and math.isclose(r.d, d, rel_tol=1e-6)
        assert r.reject == (d > 1.223 / math.sqrt(n))


def test_ks_fixture_from_counts(spark):
    counts = [8, 25, 88, 172, 243, 252, 220, 49, 13, 6]
    uppers = [150, 250, 350, 450, 550, 650, 750, 850, 950, 1000]
    rows = [(float(u),) for c, u in zip(counts, uppers) for _ in range(c)]
    df = spark.createDataFrame(rows, "x double")
    n = sum(counts)
    mean = sum(c * u for c, u in zip(counts, uppers)) / n
    assert n == 1076 and abs(mean - 593.02974) < 1e-5
