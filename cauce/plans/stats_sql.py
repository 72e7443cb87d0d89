"""Reference SQL (DuckDB dialect) for the wine, house, pet and load-check
profiles."""

from cauce.plans.activity_sql import equal_bin_sql

_WINE = "(select distinct * from wine_samples)"
_ALC = f"(select * from {_WINE} where alcohol is not null and quality is not null)"

WINE_ALCOHOL_ANOVA_SQL = f"""
with g as (select quality, count(*) as ni, avg(alcohol) as mi, var_pop(alcohol) as vi from {_ALC} group by 1),
t as (select count(*) as k, sum(ni) as n, sum(ni * mi) / sum(ni) as grand, sum(ni * vi) as wss from g),
b as (select sum(ni * power(mi - t.grand, 2)) as bss from g, t)
select cast(k as int) as k, cast(n as bigint) as n,
       case when k >= 2 and n > k and wss / (n - k) > 0 then (bss / (k - 1)) / (wss / (n - k)) end as f
from t, b
"""

WINE_BARTLETT_SQL = f"""
with g as (select quality, count(*) as ni, var_samp(alcohol) as s2 from {_ALC} group by 1 having count(*) >= 2),
t as (select count(*) as k, sum(ni) as n, sum((ni - 1) * s2) as pss, sum((ni - 1) * ln(s2)) as sl,
             sum(1.0 / (ni - 1)) as si from g)
select cast(k as int) as k, cast(n as bigint) as n,
       ((n - k) * ln(pss / (n - k)) - sl) / (1 + (si - 1.0 / (n - k)) / (3.0 * (k - 1))) as statistic
from t
"""

WINE_GAUSSIAN_LIKELIHOOD_SQL = f"""
with g as (select quality, avg(alcohol) as mu, stddev_samp(alcohol) as sd, count(*) as n from {_ALC} group by 1)
select a.sample_id, a.quality, a.alcohol, g.mu, case when g.n >= 2 and g.sd > 0 then g.sd end as sigma,
       case when g.n >= 2 and g.sd > 0
            then exp(-power(a.alcohol - g.mu, 2) / (2 * g.sd * g.sd)) / (g.sd * sqrt(2 * pi())) end as density
from {_ALC} a join g using (quality)
"""

WINE_ALCOHOL_DENSITY_SQL = f"""
with r as (select min(alcohol) as a, max(alcohol) as b from {_ALC}),
g as (select quality, count(*) as n, stddev_samp(alcohol) * power(count(*), -0.2) as h from {_ALC}
      group by 1 having count(*) >= 2 and stddev_samp(alcohol) > 0),
k as (select unnest(range(0, 200)) as k),
pts as (select g.quality, g.n, g.h, k.k, r.a + k.k * (r.b - r.a) / 199.0 as x from g, k, r)
select p.quality, cast(p.k as int) as k, p.x,
       sum(exp(-power((p.x - d.alcohol) / p.h, 2) / 2)) / (p.n * p.h * sqrt(2 * pi())) as density
from pts p join {_ALC} d on d.quality = p.quality group by p.quality, p.k, p.x, p.n, p.h
"""

WINE_PAIR_HISTOGRAM_SQL = f"""
with d as (select alcohol as x, volatile_acidity as y from {_WINE} where alcohol is not null and volatile_acidity is not null),
r as (select case when min(x) = max(x) then min(x) - 0.5 else min(x) end as xl,
             case when min(x) = max(x) then max(x) + 0.5 else max(x) end as xh,
             case when min(y) = max(y) then min(y) - 0.5 else min(y) end as yl,
             case when min(y) = max(y) then max(y) + 0.5 else max(y) end as yh from d)
select {equal_bin_sql('x', 'xl', 'xh', 10)} as alcohol_bin,
       {equal_bin_sql('y', 'yl', 'yh', 10)} as acidity_bin,
       count(*) as n
from d, r group by 1, 2
"""

_HOUSE_FEATURES = {"bedrooms": "bedrooms", "bathrooms": "bathrooms", "sqft_living": "sqft_living",
                   "sqft_lot": "sqft_lot", "floors": "try_cast(floors as double)", "condition": "condition",
                   "yr_built": "yr_built"}

HOUSE_DESCRIBE_SQL = "\nunion all\n".join(
    f"select '{name}' as \"column\", count(x) as n, avg(x) as mean, stddev_samp(x) as stddev, min(x) as min, "
    f"max(x) as max from (select cast({expr} as double) as x from houses)"
    for name, expr in {"price": "try_cast(price as double)", **_HOUSE_FEATURES}.items())

HOUSE_FEATURE_TRENDS_SQL = "\nunion all\n".join(
    f"select '{name}' as feature, regr_count(y, x) as n, case when regr_sxx(y, x) > 0 then regr_slope(y, x) end as slope, "
    f"case when regr_sxx(y, x) > 0 then regr_intercept(y, x) end as intercept, "
    f"case when regr_sxx(y, x) > 0 then power(corr(y, x), 2) end as r2 "
    f"from (select try_cast(price as double) as y, cast({expr} as double) as x from houses "
    f"where try_cast(price as double) is not null)"
    for name, expr in _HOUSE_FEATURES.items())

HOUSE_PRICE_BOX_SQL = """
with d as (select condition, try_cast(price as double) as p from houses
           where condition is not null and try_cast(price as double) is not null),
q as (select condition, count(*) as n, quantile_cont(p, 0.25) as q1, quantile_cont(p, 0.5) as median,
             quantile_cont(p, 0.75) as q3 from d group by 1)
select q.condition, q.n, q.q1, q.median, q.q3,
       min(p) filter (where p >= q1 - 1.5 * (q3 - q1)) as whisker_lo,
       max(p) filter (where p <= q3 + 1.5 * (q3 - q1)) as whisker_hi,
       count(*) filter (where p < q1 - 1.5 * (q3 - q1) or p > q3 + 1.5 * (q3 - q1)) as outliers
from d join q using (condition) group by q.condition, q.n, q.q1, q.median, q.q3
"""

_PETS = "(select distinct * from pets)"

PET_CATEGORY_INDEX_SQL = "\nunion all\n".join(
    f"select '{c}' as \"column\", value, n, cast(row_number() over (order by n desc, value) - 1 as int) as code "
    f"from (select {c} as value, count(*) as n from {_PETS} where {c} is not null group by 1)"
    for c in ("pet_type", "breed", "color", "size"))

_NUM = ("age_months", "weight_kg", "vaccinated", "health_condition", "days_in_shelter", "adoption_fee",
        "previous_owner", "adoption_status")


def _corr_sql() -> str:
    base = (f"(select {', '.join(c if c != 'adoption_status' else 'cast(adoption_status as double) as adoption_status' for c in _NUM)} "
            f"from {_PETS} where adoption_status in ('0', '1') and "
            + " and ".join(f"{c} is not null" for c in _NUM[:-1]) + ")")
    parts = []
    for a in _NUM:
        for b in _NUM:
            r = "1.0" if a == b else f"greatest(-1.0, least(1.0, corr({a}, {b})))"
            parts.append(f"select '{a}' as col_a, '{b}' as col_b, case when stddev_pop({a}) > 0 and "
                         f"stddev_pop({b}) > 0 then {r} end as r from {base}")
    return "\nunion all\n".join(parts)


PET_CORRELATION_MATRIX_SQL = _corr_sql()

PET_COUNT_BAYES_SQL = f"""
with d as (select * from {_PETS} where adoption_status in ('0', '1') and vaccinated is not null
           and health_condition is not null and previous_owner is not null),
l as (select unnest(['0', '1']) as label), v as (select unnest([0, 1]) as v),
c as (select l.label, a.v as vaccinated, b.v as health_condition, e.v as previous_owner from l, v a, v b, v e),
n as (select adoption_status as label, count(*) as nc from d group by 1)
select c.label, c.vaccinated, c.health_condition, c.previous_owner,
       coalesce((select nc from n where n.label = c.label), 0) / (select count(*) from d)
       * coalesce((select count(*) from d where adoption_status = c.label and d.vaccinated = c.vaccinated)
                  / nullif((select nc from n where n.label = c.label), 0), 0)
       * coalesce((select count(*) from d where adoption_status = c.label and d.health_condition = c.health_condition)
                  / nullif((select nc from n where n.label = c.label), 0), 0)
       * coalesce((select count(*) from d where adoption_status = c.label and d.previous_owner = c.previous_owner)
                  / nullif((select nc from n where n.label = c.label), 0), 0) as score
from c
"""

_RAW = ("athletes", "run_log", "swim_log", "receipt_files", "game_catalog", "game_sales", "pets", "houses",
        "wine_samples", "press_runs", "grey_images", "audio_clips")

RAW_TABLE_SHAPES_SQL = "\nunion all\n".join(
    f"select '{t}' as table_name, (select count(*) from {t}) as n_rows, "
    f"cast((select count(*) from (describe {t})) as int) as n_columns" for t in _RAW)
