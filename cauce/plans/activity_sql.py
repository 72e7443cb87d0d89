"""Reference SQL (DuckDB dialect) stating what the activity jobs return.

Tests run these over the same Parquet tables, registered as views under
their table names, and compare the results with the Spark jobs.
"""

# Session date text to a date: the first whole-text layout that matches.
_DATE = """coalesce(
  case when regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') then try_strptime({c}, '%Y-%m-%d') end,
  case when regexp_full_match({c}, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}') then try_strptime({c}, '%d-%m-%Y') end,
  case when regexp_full_match({c}, '[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}}') then try_strptime({c}, '%Y/%m/%d') end,
  case when regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') then try_strptime({c}, '%d/%m/%Y') end)::date"""


def session_date_sql(column: str) -> str:
    return _DATE.format(c=column)


def equal_bin_sql(x: str, lo: str, hi: str, bins: int) -> str:
    """Equal-width bin 1..bins, the last closed, corrected against the edges."""
    w = f"(({hi} - {lo}) / {float(bins)})"
    raw = f"least(greatest(cast(floor(({x} - {lo}) / {w}) as int) + 1, 1), {bins})"
    return (f"(case when {x} = {hi} then {bins} else {raw} "
            f"- (case when {x} < {lo} + ({raw} - 1) * {w} then 1 else 0 end) "
            f"+ (case when {raw} < {bins} and {x} >= {lo} + {raw} * {w} then 1 else 0 end) end)")


ACTIVITY_LEADERBOARD_SQL = f"""
with roster as (
  select distinct email, full_name, country from athletes
  where email is not null and full_name is not null and country is not null),
days as (
  select sport, email, d, sum(distance_m) as day_sum, count(*) as day_rows
  from (select 'Correr' as sport, email, distance_m, {session_date_sql('session_date')} as d from run_log
        union all
        select 'Nadar', email, distance_m, {session_date_sql('session_date')} from swim_log) t
  group by sport, email, d
  having email is not null and d is not null and sum(distance_m) is not null),
totals as (
  select r.full_name, r.country, cast(sum(day_sum) as bigint) as total_distance_m,
         sum(day_sum / day_rows) as sum_daily_avg
  from days join roster r using (email) group by r.full_name, r.country)
select full_name, country, total_distance_m, sum_daily_avg from (
  select *, row_number() over (partition by country order by total_distance_m desc, full_name) as rn
  from totals) where rn <= 5
"""

MARATHON_RUNNERS_SQL = """
select distinct email, full_name, country from athletes
where email in (select email from run_log where distance_m >= 42195)
"""

ATHLETE_CUMULATIVE_DISTANCE_SQL = f"""
with days as (
  select email, {session_date_sql('session_date')} as session_date, cast(sum(distance_m) as bigint) as day_distance
  from run_log where email is not null and distance_m is not null
  group by 1, 2 having session_date is not null)
select email, session_date, day_distance,
       cast(sum(day_distance) over (partition by email order by session_date) as bigint) as cumulative_distance
from days
"""

_HR = """(select 'Correr' as sport, heart_rate from run_log where heart_rate is not null
          union all select 'Nadar', heart_rate from swim_log where heart_rate is not null)"""

HEART_RATE_ECDF_SQL = f"""
with c as (select sport, heart_rate, count(*) as n from {_HR} group by 1, 2)
select sport, heart_rate, n,
       sum(n) over (partition by sport order by heart_rate) / sum(n) over (partition by sport) as cum_share
from c
"""

HEART_RATE_STEM_LEAF_SQL = f"""
select sport, cast(floor(heart_rate / 10) as int) as stem,
       cast(heart_rate - 10 * floor(heart_rate / 10) as int) as leaf, count(*) as n
from {_HR} group by 1, 2, 3
"""

HEART_RATE_HISTOGRAM_SQL = f"""
with r as (select sport, case when min(heart_rate) = max(heart_rate) then min(heart_rate) - 0.5 else min(heart_rate) end as lo,
                  case when min(heart_rate) = max(heart_rate) then max(heart_rate) + 0.5 else max(heart_rate) end as hi
           from {_HR} group by 1),
b as (select r.sport, r.lo, r.hi, g.bin from r, (select unnest(range(1, 21)) as bin) g),
x as (select h.sport, {equal_bin_sql('h.heart_rate', 'r.lo', 'r.hi', 20)} as bin
      from {_HR} h join r using (sport)),
c as (select sport, bin, count(*) as n from x group by 1, 2),
t as (select sport, count(*) as total from {_HR} group by 1)
select b.sport, b.bin, b.lo + (b.bin - 1) * (b.hi - b.lo) / 20.0 as lo,
       case when b.bin = 20 then b.hi else b.lo + b.bin * (b.hi - b.lo) / 20.0 end as hi,
       coalesce(c.n, 0) as n, coalesce(c.n, 0) / t.total as share
from b left join c using (sport, bin) join t using (sport)
"""

RUN_DISTANCE_HISTOGRAM_EDGES_SQL = """
with e as (select * from (values (1, 0, 1000), (2, 1000, 2000), (3, 2000, 5000), (4, 5000, 10000),
                                 (5, 10000, 21097), (6, 21097, 42195), (7, 42195, 60000)) v(bin, lo, hi)),
x as (select distance_m from run_log where distance_m between 0 and 60000),
c as (select e.bin, count(x.distance_m) as n from e left join x
        on x.distance_m >= e.lo and (x.distance_m < e.hi or (e.bin = 7 and x.distance_m = 60000)) group by e.bin)
select e.bin, cast(e.lo as bigint) as lo, cast(e.hi as bigint) as hi, c.n,
       c.n / ((select count(*) from x) * (e.hi - e.lo)) as density
from e join c using (bin)
"""

_DIST = """(select 'Correr' as sport, cast(distance_m as double) as x from run_log where distance_m is not null
            union all select 'Nadar', distance_m from swim_log where distance_m is not null)"""

RUN_DISTANCE_SKEWNESS_SQL = f"""
with m as (select sport, count(*) as n, avg(x) as mean, stddev_samp(x) as s from {_DIST} group by 1)
select m.sport, m.n, m.mean,
       case when m.n >= 2 and m.s > 0 then avg(power(d.x - m.mean, 3)) / power(m.s, 3) end as skewness
from {_DIST} d join m using (sport) group by m.sport, m.n, m.mean, m.s
"""

RUN_DISTANCE_JARQUE_BERA_SQL = f"""
with m as (select sport, count(*) as n, avg(x) as mean from {_DIST} group by 1),
c as (select m.sport, m.n, avg(power(d.x - m.mean, 2)) as m2, avg(power(d.x - m.mean, 3)) as m3,
             avg(power(d.x - m.mean, 4)) as m4 from {_DIST} d join m using (sport) group by m.sport, m.n),
s as (select sport, n, case when m2 > 0 then m3 / power(m2, 1.5) end as skew,
             case when m2 > 0 then m4 / (m2 * m2) - 3 end as excess_kurtosis from c)
select sport, n, skew, excess_kurtosis, n / 6.0 * (skew * skew + excess_kurtosis * excess_kurtosis / 4) as jb,
       exp(-(n / 6.0 * (skew * skew + excess_kurtosis * excess_kurtosis / 4)) / 2) as p_value from s
"""

SYNC_LAG_PROFILE_SQL = f"""
with l as (
  select 'Correr' as sport, cast(timezone('UTC', synced_at) as date) - {session_date_sql('session_date')} as lag from run_log
  union all
  select 'Nadar', cast(timezone('UTC', synced_at) as date) - {session_date_sql('session_date')} from swim_log),
b as (select sport, case when lag is null then 'unparsed' when lag < 0 then 'negative' when lag = 0 then '0'
                         when lag = 1 then '1' when lag <= 3 then '2-3' when lag <= 7 then '4-7'
                         when lag <= 30 then '8-30' else '31+' end as lag_bucket from l)
select sport, lag_bucket, count(*) as n, count(*) / sum(count(*)) over (partition by sport) as share
from b group by 1, 2
"""

SWIM_RUN_HEART_RATE_KS_SQL = """
with r as (select heart_rate as x from run_log where heart_rate is not null),
s as (select heart_rate as x from swim_log where heart_rate is not null),
v as (select distinct x from (select x from r union all select x from s)),
f as (select v.x, (select count(*) from r where r.x <= v.x) / (select count(*) from r) as fr,
             (select count(*) from s where s.x <= v.x) / (select count(*) from s) as fs from v)
select (select count(*) from r) as n_run, (select count(*) from s) as n_swim, max(abs(fr - fs)) as d
from f
"""

# The same statistic with its asymptotic Kolmogorov p-value: the alternating
# series for λ ≥ 1, its equivalent theta form below, clipped to [0, 1].
SWIM_RUN_HEART_RATE_KS_FULL_SQL = f"""
with t as ({SWIM_RUN_HEART_RATE_KS_SQL}),
l as (select *, sqrt(n_run * n_swim / (n_run + n_swim)) * d as lam from t),
k as (select unnest(range(1, 101)) as k)
select n_run, n_swim, d,
       least(1.0, greatest(0.0, case when lam <= 0 then 1.0
            when lam < 1 then 1 - sqrt(2 * pi()) / lam
                 * (select sum(exp(-power(2 * k - 1, 2) * pi() * pi() / (8 * lam * lam))) from k)
            else 2 * (select sum(case when k % 2 = 1 then 1 else -1 end * exp(-2 * k * k * lam * lam)) from k)
       end)) as p_value
from l
"""

DISTINCT_ATHLETES_SQL = f"""
with a as (select email, strftime({session_date_sql('session_date')}, '%Y-%m') as month from run_log
           where email is not null
           union all
           select email, strftime({session_date_sql('session_date')}, '%Y-%m') from swim_log where email is not null),
p as (select distinct email, country from athletes)
select p.country, a.month, cast(count(distinct a.email) as double) as athletes_est
from a join p using (email) where a.month is not null group by 1, 2
"""

ATHLETE_ROSTER_MERGE_SQL = "select distinct email, full_name, country from athletes"
