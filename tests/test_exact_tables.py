import pytest

from cauce.plans import activity, activity_sql, images, images_sql
from tests.compare import assert_same_rows

CASES = [
    (activity.distinct_athletes_approx, activity_sql.DISTINCT_ATHLETES_SQL),
    (activity.athlete_roster_merge, activity_sql.ATHLETE_ROSTER_MERGE_SQL),
    (images.image_class_priors, images_sql.IMAGE_CLASS_PRIORS_SQL),
    (images.image_gaussian_bayes_model, images_sql.IMAGE_GAUSSIAN_BAYES_MODEL_SQL),
    (images.image_histogram_bayes_model, images_sql.IMAGE_HISTOGRAM_BAYES_MODEL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same_rows(job(spark, sf_dir), duck, sql, digits=6)
