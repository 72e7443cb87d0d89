"""Reference SQL (DuckDB dialect) for the press-run jobs."""


def minutes_sql(c: str) -> str:
    """Duration text to minutes: 'D days H:M:S' or 'H:M<any>S', read from the start."""
    s = f"regexp_replace({c}, '\\s+', '', 'g')"
    lg = "^([0-9]+)days([0-9]+):([0-9]+):([0-9]+)"
    sh = "^([0-9]+):([0-9]+).([0-9]+)"
    return (f"(case when regexp_matches({s}, '{lg}') then "
            f"cast(regexp_extract({s}, '{lg}', 1) as double) * 1440 + cast(regexp_extract({s}, '{lg}', 2) as double) * 60"
            f" + cast(regexp_extract({s}, '{lg}', 3) as double) + cast(regexp_extract({s}, '{lg}', 4) as double) / 60"
            f" when regexp_matches({s}, '{sh}') then "
            f"cast(regexp_extract({s}, '{sh}', 1) as double) * 60 + cast(regexp_extract({s}, '{sh}', 2) as double)"
            f" + cast(regexp_extract({s}, '{sh}', 3) as double) / 60 end)")


_RUNS = """(select run_id, broken as actual, inspection_score as s,
                   case when inspection_score >= 0.5 then 'Yes' else 'No' end as predicted
            from press_runs where broken in ('Yes', 'No') and inspection_score is not null)"""

PRESS_CONFUSION_MATRIX_SQL = f"""
with g as (select a.v as actual, p.v as predicted from (values ('Yes'), ('No')) a(v), (values ('Yes'), ('No')) p(v))
select g.actual, g.predicted, count(r.run_id) as n from g left join {_RUNS} r
  on r.actual = g.actual and r.predicted = g.predicted group by 1, 2
"""

_PER_CLASS = f"""
with c as (select v as class_label,
  (select count(*) from {_RUNS} where actual = v and predicted = v) as tp,
  (select count(*) from {_RUNS} where predicted = v) as pp,
  (select count(*) from {_RUNS} where actual = v) as ap from (values ('Yes'), ('No')) t(v)),
p as (select class_label, coalesce(tp / nullif(pp, 0), 0) as precision, coalesce(tp / nullif(ap, 0), 0) as recall,
             ap as support from c),
q as (select *, case when precision + recall > 0 then 2 * precision * recall / (precision + recall) else 0 end as f1 from p)
"""

PRESS_CLASS_REPORT_SQL = _PER_CLASS + """
select class_label, precision, recall, f1, support from q
union all select 'macro avg', avg(precision), avg(recall), avg(f1), sum(support) from q
union all select 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
                 sum(f1 * support) / sum(support), sum(support) from q
"""

PRESS_WEIGHTED_PRF_SQL = _PER_CLASS + f"""
select (select avg(case when actual = predicted then 1.0 else 0.0 end) from {_RUNS}) as accuracy,
       sum(precision * support) / sum(support) as weighted_precision, sum(recall * support) / sum(support) as weighted_recall,
       sum(f1 * support) / sum(support) as weighted_f1, (select count(*) from {_RUNS}) as runs from q
"""

_COUNTS = f"""
with c as (select s, count(*) filter (where actual = 'Yes') as pos, count(*) filter (where actual = 'No') as neg
           from {_RUNS} group by s),
k as (select s, pos, neg, sum(pos) over (order by s desc) as cp, sum(neg) over (order by s desc) as cn,
             sum(pos) over () as P, sum(neg) over () as N from c)
"""

PRESS_ROC_CURVE_SQL = _COUNTS + """
select s as threshold, case when P > 0 and N > 0 then cn / N end as fpr, case when P > 0 and N > 0 then cp / P end as tpr from k
union all select null, 0.0, 0.0
"""

PRESS_ROC_AUC_SQL = _COUNTS + """
select case when max(P) > 0 and max(N) > 0 then sum(neg * (2 * cp - pos) / 2.0) / (max(P) * max(N)) end as auc,
       cast(max(P) as bigint) as positives, cast(max(N) as bigint) as negatives from k
"""

PRESS_PR_CURVE_SQL = _COUNTS + """
select s as threshold, cp / (cp + cn) as precision, case when P > 0 then cp / P end as recall from k
union all select null, 1.0, 0.0
"""

PRESS_AVERAGE_PRECISION_SQL = _COUNTS + """
select case when max(P) > 0 then sum(pos / P * cp / (cp + cn)) end as average_precision,
       cast(max(P) as bigint) as positives from k
"""

PRESS_EXPONENTIAL_LIKELIHOOD_SQL = f"""
with r as (select run_id, process_entity, {minutes_sql('tank_change_period')} as minutes from press_runs),
d as (select * from r where process_entity is not null and minutes is not null),
e as (select process_entity, case when avg(minutes) <> 0 then 1 / avg(minutes) end as rate from d group by 1)
select d.run_id, d.process_entity, d.minutes, e.rate, e.rate * exp(-e.rate * d.minutes) as density
from d join e using (process_entity)
"""

PRESS_MIXED_BAYES_SQL = f"""
with d as (select run_id, broken, tank_temperature as t, {minutes_sql('tank_change_period')} as m from press_runs
           where broken in ('Yes', 'No') and tank_temperature is not null),
r as (select * from d where m is not null),
p as (select broken, ln(count(*) / (select count(*) from r)) as lp, avg(t) as mu, stddev_samp(t) as sd,
             1 / avg(m) as rate from r group by 1),
s as (select r.run_id, r.broken, p.broken as c,
             round(p.lp - ln(p.sd) - 0.5 * ln(2 * pi()) - power(r.t - p.mu, 2) / (2 * p.sd * p.sd)
                   + ln(p.rate) - p.rate * r.m, 9) as score from r, p)
select y.run_id, y.broken, case when n.score > y.score then 'No' else 'Yes' end as prediction
from s y join s n on y.run_id = n.run_id and y.c = 'Yes' and n.c = 'No'
"""

_FEAT = ("tank_temperature", "mass_end_run", "tank_change_period", "group_index", "qty_removed")

PRESS_RUN_FEATURE_TABLE_SQL = f"""
with a as (select run_id, tank_temperature, {minutes_sql('mass_end_run')} as mass_end_run,
                  {minutes_sql('tank_change_period')} as tank_change_period, cast(group_index as double) as group_index,
                  qty_removed, unit_disposition, broken
           from press_runs where size = '20mm' and tank_temperature is not null and mass_end_run is not null
             and tank_change_period is not null and group_index is not null and qty_removed is not null
             and unit_disposition is not null and broken is not null),
b as (select * from a where mass_end_run is not null and tank_change_period is not null),
m as (select {', '.join(f'min({c}) as mn_{c}, max({c}) as mx_{c}' for c in _FEAT)} from b),
s as (select run_id, unit_disposition, broken, qty_removed as grams,
             {', '.join(f'case when mx_{c} <> mn_{c} then round_even(({c} - mn_{c}) / (mx_{c} - mn_{c}), 6) end as {c}' for c in _FEAT)}
      from b, m)
select run_id, {', '.join(_FEAT)}, case when broken = 'Yes' then 1 else 0 end as broken
from s where unit_disposition = '*PASS' and grams between 0.15 and 0.23 and broken in ('Yes', 'No')
"""

PRESS_ENTITY_DRIFT_SQL = """
with w as (select process_entity, cast(date_trunc('week', end_run_at) as date) as week_start, count(*) as runs,
                  avg(inspection_score) as mean_score, avg(case when broken = 'Yes' then 1.0 else 0.0 end) as broken_share,
                  avg(case when inspection_score >= 0.5 then 1.0 else 0.0 end) as call_share
           from press_runs where broken in ('Yes', 'No') and inspection_score is not null and not isnan(inspection_score)
             and end_run_at is not null group by all)
select *, mean_score - broken_share as gap,
       mean_score - broken_share - lag(mean_score - broken_share) over (partition by process_entity order by week_start) as gap_change
from w
"""
