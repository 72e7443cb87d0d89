import math
from decimal import ROUND_HALF_EVEN, Decimal
from fractions import Fraction

import numpy as np
import pyarrow.parquet as pq
import pytest

from cauce.plans import audio, images


def _round3(x):
    """Half-even at 3 decimals on the exact value."""
    return float((Decimal(x.numerator) / Decimal(x.denominator)).quantize(Decimal("0.001"), ROUND_HALF_EVEN))


def brute_costs(counts):
    n_total = sum(counts)
    out = []
    for t in range(len(counts)):
        row = []
        for side in (range(0, t), range(t + 1, len(counts))):
            s0 = sum(counts[z] for z in side)
            s1 = sum(counts[z] * z for z in side)
            s2 = sum(counts[z] * z * z for z in side)
            p = _round3(Fraction(s0, n_total))
            if s0 == 0:
                row += [p, None, None]
            else:
                mean = Fraction(s1, s0)
                var = Fraction(s2, s0) - mean * mean
                row += [p, _round3(mean), _round3(var)]
        p1, m1, v1, p2, m2, v2 = row
        cost = None
        if p1 and p2 and v1 and v2:
            cost = 1 + 2 * (p1 * math.log(math.sqrt(v1)) + p2 * math.log(math.sqrt(v2))) \
                - 2 * (p1 * math.log(p1) + p2 * math.log(p2))
        out.append((t, p1, m1, v1, p2, m2, v2, cost))
    return out


def brute_threshold(counts):
    costs = [(round(c, 9), t, c) for t, *_, c in brute_costs(counts) if c is not None and c < 100]
    if not costs:
        return 0, None
    best = min(costs)
    return best[1], best[2]


@pytest.fixture(scope="module")
def grey(small_dir):
    return pq.read_table(f"{small_dir}/grey_images.parquet").to_pandas()


def test_costs_and_thresholds_match_brute_force(spark, small_dir, grey):
    some = grey[grey.pixels.notna()].head(4)
    got = {(r.image_id, r.t): r for r in images.image_threshold_costs(spark, small_dir)
           .where(f"image_id in ({','.join(str(i) for i in some.image_id)})").collect()}
    best = {r.image_id: r for r in images.image_min_error_threshold(spark, small_dir).collect()}
    for image_id, px in zip(some.image_id, some.pixels):
        counts = np.bincount(np.asarray(px, dtype=np.int64), minlength=256).tolist()
        for t, p1, m1, v1, p2, m2, v2, cost in brute_costs(counts):
            r = got[(image_id, t)]
            assert (r.p1, r.mean1, r.var1, r.p2, r.mean2, r.var2) == (p1, m1, v1, p2, m2, v2)
            assert (r.cost is None) == (cost is None)
            if cost is not None:
                assert math.isclose(r.cost, cost, rel_tol=1e-12, abs_tol=1e-12)
        t, c = brute_threshold(counts)
        assert best[image_id].threshold == t and best[image_id].lo == float(t)


def test_synthetic_two_peaks_threshold(spark):
    # Two normal peaks from fixed means and variances; the best cut is 166.
    from pyspark.sql import functions as F
    from cauce.operators import thresholding as th
    z = np.arange(256)
    h = 5000 * np.exp(-(z - 149.45) ** 2 / (2 * 15.36)) + 3000 * np.exp(-(z - 219.49) ** 2 / (2 * 10.05))
    counts = np.rint(h).astype(int).tolist()
    bins = spark.createDataFrame([(1, i, c) for i, c in enumerate(counts)], "id long, z int, n long")
    costs = th.threshold_costs(bins, "id")
    best = th.optimal_threshold(costs, "id", bins.select("id").distinct()).first()
    assert best.threshold == brute_threshold(counts)[0] == 166


def test_binarize_and_three_level_laws(spark, small_dir):
    out = images.image_binarize(spark, small_dir).collect()
    for r in out:
        assert set(r.pixels) <= {0, 255, r.threshold}
    three = images.image_three_level(spark, small_dir).collect()
    for r in three:
        assert set(r.pixels) <= {0, 130, 255}
        assert 0 <= r.low + r.mid + r.high <= 1 + 1e-12


def brute_pieces(counts, cuts):
    """Moments between the cuts and the distance of their normal curves, one grey level at a time."""
    total, edges = sum(counts), [-1, *cuts, 256]
    moments = []
    for lo, hi in zip(edges, edges[1:]):
        inside = range(lo + 1, hi)
        n = sum(counts[z] for z in inside)
        mean = Fraction(sum(counts[z] * z for z in inside), n) if n else None
        var = Fraction(sum(counts[z] * z * z for z in inside), n) - mean * mean if n else None
        moments.append((_round3(Fraction(n, total)), _round3(mean) if n else None, _round3(var) if n else None))
    overlap = 0.0
    for z in range(256):
        p, mean, var = moments[sum(z >= c for c in cuts)]
        if not p or not var:
            return moments, None
        overlap += math.sqrt(p * math.exp(-(z - mean) ** 2 / (2 * var)) / math.sqrt(2 * math.pi * var) * counts[z] / total)
    return moments, -math.log(overlap)


def test_fitted_pieces_match_brute_force(spark, small_dir, grey):
    counts = {i: np.bincount(p, minlength=256).tolist() for i, p in zip(grey.image_id, grey.pixels) if p is not None}
    for r in images.image_threshold_fit(spark, small_dir).collect():
        assert r.threshold == brute_threshold(counts[r.image_id])[0]
        assert r.distance == pytest.approx(brute_pieces(counts[r.image_id], [r.threshold])[1], abs=1e-12)
    # The second pair of cuts leaves grey levels on both sides, so that all three curves exist.
    for cuts in ((8, 170), (60, 150)):
        rows = images.image_three_class_moments(spark, small_dir, *cuts).collect()
        assert len(rows) == 3 * len(counts)
        for r in rows:
            moments, distance = brute_pieces(counts[r.image_id], cuts)
            assert (r.p, r.mean, r.var) == moments[r.region - 1]
            assert r.distance == (None if distance is None else pytest.approx(distance, abs=1e-12))


def test_images_without_pixels_have_no_fit(spark, tmp_path):
    rows = [(1, 3, "train", []), (2, 3, "train", [5, 5, 5]), (3, 3, "train", None)]
    spark.createDataFrame(rows, "image_id long, label int, split string, pixels array<int>").write.parquet(
        f"{tmp_path}/grey_images.parquet")
    found = {r.image_id: r for r in images.image_threshold_fit(spark, str(tmp_path)).collect()}
    assert {i: (r.threshold, r.distance) for i, r in found.items()} == {1: (0, None), 2: (0, None)}
    three = images.image_three_class_moments(spark, str(tmp_path)).where("region = 1").collect()
    assert {(r.image_id, r.p, r.mean, r.var, r.distance) for r in three} == {(1, None, None, None, None), (2, 1.0, 5.0, 0.0, None)}


def test_audio_mask_laws(spark, small_dir):
    clips = pq.read_table(f"{small_dir}/audio_clips.parquet").to_pandas().set_index("clip_id")
    for r in audio.audio_clip_mask(spark, small_dir).collect():
        x = np.asarray(clips.loc[r.clip_id, "samples"], dtype=np.float32)
        y = np.asarray(r.samples, dtype=np.float32)
        assert len(x) == len(y)
        assert np.all((y == x) | (y == 0))
        v = (x.astype(np.float64) - x.min()) / (x.max() - x.min()) * 255
        counts = np.bincount(np.floor(v).astype(int), minlength=300).tolist()
        assert r.threshold == brute_threshold(counts)[0]


FLAT, CHECKS, ODD_CHECKS = [1] * 9, [2, 0, 2, 0, 2, 0, 2, 0, 2], [0, 2, 0, 2, 0, 2, 0, 2, 0]
STRIPES = [[0, 0, 0, 1, 1, 1, 2, 2, 2], [2, 2, 2, 1, 1, 1, 0, 0, 0], [1, 1, 1, 0, 0, 0, 2, 2, 2]]
SMALL_IMAGE = "image_id long, label int, pixels array<int>"


def test_small_images_are_classified(spark, monkeypatch):
    monkeypatch.setattr(images, "PIXELS", 9)

    def frame(*rows):
        return spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], SMALL_IMAGE)

    patterned = [(1, CHECKS), (1, ODD_CHECKS), *[(2, s) for s in STRIPES]]
    train = frame((0, FLAT), *patterned)
    assert {r.label: r.prior for r in images.class_priors(train).collect()} == {0: 1 / 6, 1: 2 / 6, 2: 3 / 6}
    assert all(r.p == 1.0 for r in images.histogram_model(train).where("label = 0").collect())
    found = images.histogram_predict(train, frame((None, ODD_CHECKS), (None, [1, 2, 1, 1, 0, 0, 2, 2, 1]))).collect()
    assert [r.prediction for r in found] == [1, 2]
    # Without training images there is nothing to predict; a value outside 0..255 was never seen.
    assert images.histogram_predict(train.limit(0), frame((None, FLAT))).first().prediction is None
    assert images.histogram_predict(train, frame((None, [*FLAT[1:], 999]))).first().prediction == 0

    g = images.gaussian_model(frame((0, [1, 1, 1, 2, 2, 2, 1, 3, 3]), (0, [1, 1, 1, 2, 2, 2, 3, 3, 3]), *patterned)
                              ).orderBy("pos").collect()
    assert [r.mu for r in g if r.label == 0] == [1, 1, 1, 2, 2, 2, 2, 3, 3]
    assert all(abs(r.sigma - math.sqrt(2)) < 1e-12 for r in g if r.label == 1)
    train = frame((0, FLAT), (0, [2] * 9), *patterned)
    test = frame((None, ODD_CHECKS), (None, [1, 2, 1, 1, 0, 1, 2, 1, 1]))
    found = images.gaussian_predict(test, images.gaussian_model(train), images.class_priors(train)).orderBy("image_id")
    assert [r.prediction for r in found.collect()] == [1, 2]


def test_histogram_predictions_match_brute_force(spark, sf_dir):
    grey = pq.read_table(f"{sf_dir}/grey_images.parquet").to_pandas()
    grey = grey[[p is not None and len(p) == 1024 for p in grey.pixels]]
    train = grey[(grey.split == "train") & grey.label.notna()]
    stacks = {int(c): np.stack(g.pixels) for c, g in train.groupby("label")}
    for r in images.image_histogram_bayes_predict(spark, sf_dir).collect():
        px = np.asarray(grey.loc[grey.image_id == r.image_id, "pixels"].iloc[0])
        scores = {}
        for c, stack in stacks.items():
            p = (stack == px).mean(axis=0)
            scores[c] = round(-np.log(np.where(p == 0, 1e-5, p)).sum() - math.log(len(stack) / len(train)), 6)
        assert r.prediction == min(scores, key=lambda c: (scores[c], c))


def test_class_profiles_and_distances_match_brute_force(spark, small_dir, grey):
    full = grey[[p is not None and len(p) == 1024 for p in grey.pixels]]
    train = full[(full.split == "train") & full.label.notna()]
    stacks = {int(c): np.stack(g.pixels) for c, g in train.groupby("label")}
    seen = 0
    for r in images.image_class_pixel_profile(spark, small_dir).where("pos % 100 = 7").collect():
        column = stacks[r.label][:, r.pos]
        assert r.n == (column == r.value).sum()
        sigma = column.std(ddof=1) if len(column) > 1 else 0
        if sigma == 0:
            assert r.fitted is None
        else:
            peak = np.bincount(column).max()
            assert r.fitted == pytest.approx(peak * math.exp(-(r.value - column.mean()) ** 2 / (2 * sigma**2)), abs=1e-9)
        seen += 1
    assert seen

    named = grey[grey.label.notna() & grey.pixels.notna()]
    shares = {int(c): np.bincount(np.concatenate(list(g.pixels)), minlength=256) for c, g in named.groupby("label")}
    found = images.bhattacharyya_classes(spark, small_dir).collect()
    assert len(found) == len(shares) * (len(shares) - 1) // 2
    for r in found:
        p, q = (shares[c] / shares[c].sum() for c in (r.class_a, r.class_b))
        assert r.distance == pytest.approx(-math.log(np.sqrt(p * q).sum()), abs=1e-12)


def test_bayes_jobs_run(spark, small_dir):
    pri = images.image_class_priors(spark, small_dir).collect()
    assert abs(sum(r.prior for r in pri) - 1) < 1e-12
    h = images.image_histogram_bayes_predict(spark, small_dir)
    g = images.image_gaussian_bayes_predict(spark, small_dir)
    assert h.count() == g.count() > 0
    m = images.image_histogram_bayes_model(spark, small_dir)
    sums = m.groupBy("label", "pos").sum("p").collect()
    assert all(abs(r["sum(p)"] - 1) < 1e-9 for r in sums)


def test_each_image_is_scored_once(spark):
    """A filter on the outcome doesn't call the classifier a second time."""
    from pyspark.sql import functions as F

    from cauce.operators import pixel_bayes as pb
    counts, sizes = np.ones((2, 9, 257), dtype=np.uint32), np.array([1, 1])
    best = pb.classifier(spark, np.array([3, 5]), sizes[None], [(counts, sizes)], pb.histogram_costs)
    found = spark.createDataFrame([(1, 3, FLAT)], SMALL_IMAGE).select(best("pixels", F.lit(0).cast("long")).alias("x"))
    called = found.select(F.explode("x").alias("label")).where("label is not null")
    assert called._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert [r.label for r in called.collect()] == [3]
