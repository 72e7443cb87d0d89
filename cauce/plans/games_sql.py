"""Reference SQL (DuckDB dialect) for the game catalogue jobs."""

_DATE5 = """coalesce(
  case when regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') then try_strptime({c}, '%Y-%m-%d') end,
  case when regexp_full_match({c}, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}') then try_strptime({c}, '%d-%m-%Y') end,
  case when regexp_full_match({c}, '[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}}') then try_strptime({c}, '%Y/%m/%d') end,
  case when regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') then
    coalesce(try_strptime({c}, '%d/%m/%Y'), try_strptime({c}, '%m/%d/%Y')) end)::date"""

GAME_CATALOG_ETL_SQL = f"""
with m as (select cast(avg(user_score) as float) as mean from game_catalog
           where user_score is not null and not isnan(user_score)),
cat as (select lower(title) as title, {_DATE5.format(c='release_date')} as release_date,
               lower(coalesce(genres, 'Not Specified')) as genres,
               lower(coalesce(product_rating, 'Not Specified')) as product_rating,
               case when user_score is null or isnan(user_score) then (select mean from m) else user_score end as user_score
        from game_catalog where title is not null and release_date is not null),
sal as (select lower(game_title) as game_title, lower(coalesce(console, 'Not Specified')) as console,
               lower(coalesce(game_publisher, 'Not Specified')) as publisher, total_sales
        from game_sales where game_title is not null and total_sales is not null and not isnan(total_sales))
select s.game_title, s.console, s.publisher, c.release_date, c.genres as genre, c.product_rating as rating,
       c.user_score, s.total_sales
from sal s join cat c on s.game_title = c.title
"""

CATALOG_SCORE_NAN_TO_ZERO_SQL = """
select title, case when isnan(user_score) then cast(0 as float) else user_score end as user_score from game_catalog
"""

_COLS = ("title", "release_date", "developer", "publisher", "genres", "product_rating", "user_score",
         "user_ratings_count", "platforms_info")


def _profile_sql() -> str:
    parts = []
    for c in _COLS:
        miss = f"({c} is null or isnan({c}))" if c == "user_score" else f"{c} is null"
        parts.append(f"select '{c}' as \"column\", 'missing' as measure, cast(null as varchar) as value, "
                     f"count(*) filter (where {miss}) as n from game_catalog")
        parts.append(f"select '{c}', 'distinct', null, count(distinct {c}) filter (where not {miss}) from game_catalog")
    parts.append("select 'product_rating', 'count_' || case when user_score >= 8 and not isnan(user_score) "
                 "then 'Yes' else 'No' end, product_rating, count(*) from game_catalog group by 2, 3")
    return "\nunion all\n".join(parts)


GAME_CATALOG_PROFILE_SQL = _profile_sql()

GAME_SALES_LATEST_UPSERT_SQL = """
with k as (select *, lower(game_title) as title_key, try_strptime(last_update, '%Y-%m-%d')::date as lu
           from game_sales
           where game_title is not null and console is not null and last_update is not null
             and regexp_full_match(last_update, '[0-9]{4}-[0-9]{2}-[0-9]{2}')),
r as (select *, row_number() over (partition by title_key, console
                                   order by lu desc, total_sales desc nulls last, img) as rn
      from k where lu is not null)
select title_key, console, lu as last_update, game_title, total_sales, na_sales, jp_sales, pal_sales,
       other_sales, critic_score from r where rn = 1
"""
