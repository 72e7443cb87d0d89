"""Reference SQL (DuckDB dialect) for the image class and model tables."""

_TRAIN = "(select * from grey_images where split = 'train' and label is not null and len(pixels) = 1024)"
_LONG = f"""(select label, cast(p.pos - 1 as int) as pos, p.value
             from {_TRAIN} g, unnest(g.pixels) with ordinality as p(value, pos))"""

IMAGE_CLASS_PRIORS_SQL = f"""
select label, count(*) as n, count(*) / sum(count(*)) over () as prior from {_TRAIN} group by label
"""

IMAGE_GAUSSIAN_BAYES_MODEL_SQL = f"""
select label, pos, count(*) as n, avg(value) as mu, case when count(*) >= 2 then stddev_samp(value) end as sigma
from {_LONG} group by label, pos
"""

IMAGE_HISTOGRAM_BAYES_MODEL_SQL = f"""
with c as (select label, count(*) as nc from {_TRAIN} group by label)
select l.label, l.pos, cast(l.value as int) as value, count(*) as n, count(*) / max(c.nc) as p
from {_LONG} l join c using (label) group by l.label, l.pos, l.value
"""
