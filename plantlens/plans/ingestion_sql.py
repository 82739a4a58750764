"""Reference SQL (DuckDB) for the ingestion and cleaning jobs.

Each constant states in plain SQL what the job of the same name returns, over views
named after the lab tables.  Tests run them in DuckDB and compare with the Spark jobs.
"""

from plantlens.settings import CONCENTRATIONS, FIRST_DAY, INFLUENTS, MEASURES, RAW_MEASURES


def _num(col: str, junk_zero: bool = False) -> str:
    t = f"trim(replace({col}, ',', '.'), '. ')"
    v = (f"case when regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
         f"then try_cast({t} as double) end")
    if junk_zero:
        v = f"case when {col} is not null then coalesce({v}, 0.0) end"
    return v


def _date(col: str) -> str:
    t = f"trim(translate({col}, '/,', '..'), '.')"
    return (f"case when regexp_full_match({t}, '[0-9]{{1,2}}\\.[0-9]{{1,2}}\\.[0-9]{{4}}') "
            f"then cast(try_strptime({t}, '%d.%m.%Y') as date) end")


def within_bounds(col: str) -> str:
    lo = f"(select lower_open from parameter_limits where measure = '{col}')"
    hi = f"(select upper_open from parameter_limits where measure = '{col}')"
    return f"(({lo} is null or {col} > {lo}) and ({hi} is null or {col} < {hi}))"


LATEST_CTE = """
latest as (
  select * exclude (rn) from (
    select *, row_number() over (partition by source_file, line_no order by loaded_at desc) as rn
    from lab_rows) where rn = 1
)"""


def _parsed_cte(junk_zero: bool) -> str:
    cols = ",\n    ".join(f"{_num(m, junk_zero)} as {m}" for m in MEASURES)
    raw_complete = " and ".join(f"{m} is not null" for m in CONCENTRATIONS)
    return f"""
parsed as (
  select source_file, line_no, plant_id, raw_date, {_date('raw_date')} as obs_date,
    ({raw_complete}) as raw_complete,
    {cols}
  from latest
)"""


_ZERO = " or ".join(f"coalesce({m} = 0, false)" for m in CONCENTRATIONS)
_EFF_CAPS = " and ".join(f"coalesce({within_bounds(m)}, false)" for m in ("cod_out", "bod5_out"))
_INF_CAPS = " and ".join(f"coalesce({within_bounds(m)}, false)" for m in INFLUENTS)
_FLOW = f"coalesce({within_bounds('q_flow')}, false)"
_MISSING = " or ".join(f"{m} is null" for m in MEASURES)


def _daily(where_missing: str, junk_zero: bool) -> str:
    avgs = ", ".join(f"avg({m}) as {m}" for m in MEASURES)
    return f"""with {LATEST_CTE.strip()},
{_parsed_cte(junk_zero).strip()},
daily as (
  select plant_id, obs_date, {avgs}
  from parsed
  where raw_date is not null and not ends_with(raw_date, '(2)') and obs_date >= date '{FIRST_DAY}'
    and not ({where_missing}) and {_FLOW} and not ({_ZERO}) and {_EFF_CAPS} and {_INF_CAPS}
  group by plant_id, obs_date
)
"""


# The latest load of every sheet line with its parsed cells.
PARSED_CTES = f"with {LATEST_CTE.strip()},\n{_parsed_cte(False).strip()}\n"

# The canonical cleaned daily frame as a CTE named ``clean`` (frame C).
CLEAN_CTE = _daily(_MISSING, False) + """, clean as (
  select *, sin(2 * pi() * dayofyear(obs_date) / 365.25) as sin_year,
         cos(2 * pi() * dayofyear(obs_date) / 365.25) as cos_year
  from daily
)
"""

CLEAN_DAILY_MEASUREMENTS_SQL = CLEAN_CTE + f"""
select plant_id, obs_date, {', '.join(MEASURES)}, sin_year, cos_year from clean
"""

CLEAN_DAILY_REPORTED_SQL = _daily("not raw_complete", True) + """
select plant_id, obs_date, n_in, n_out, bod5_out, q_flow from daily
"""

PARSE_SHEET_DATES_SQL = f"""
select raw_date, {_date('raw_date')} as obs_date
from (select distinct raw_date from lab_rows where raw_date is not null)
"""

PARSE_SHEET_NUMBERS_SQL = f"""
select raw_text, {_num('raw_text')} as value_null, {_num('raw_text', True)} as value_zero
from (select distinct raw_text from (
  select unnest([{', '.join(RAW_MEASURES)}]) as raw_text from lab_rows) where raw_text is not null)
"""

INGEST_LAB_SHEETS_SQL = f"with {LATEST_CTE.strip()}\nselect * from latest"

QUARANTINE_BAD_ROWS_SQL = f"""with {LATEST_CTE.strip()},
{_parsed_cte(False).strip()}
select source_file, line_no, plant_id, raw_date, rule from (
  select *, case
    when raw_date is null then 'null_date'
    when ends_with(raw_date, '(2)') then 'repeat_marker'
    when obs_date is null or obs_date < date '{FIRST_DAY}' then 'bad_date'
    when {_MISSING} then 'missing_measure'
    when not {_FLOW} then 'flow_range'
    when {_ZERO} then 'zero_value'
    when not ({_EFF_CAPS}) then 'effluent_cap'
    when not ({_INF_CAPS}) then 'influent_cap'
  end as rule from parsed) where rule is not null
"""

CLEANING_CASCADE_SQL = f"""with {LATEST_CTE.strip()},
{_parsed_cte(True).strip()},
tagged as (
  select plant_id, obs_date, case
    when raw_date is null or ends_with(raw_date, '(2)') then 2
    when obs_date is null or obs_date < date '{FIRST_DAY}' or not raw_complete then 3
    when not {_FLOW} then 4
    when {_ZERO} then 5
    when not ({_EFF_CAPS}) then 6
    when not ({_INF_CAPS}) then 7
  end as removed_at from parsed
),
wide as (
  select plant_id, count(*) as s1,
    count(*) filter (where removed_at is null or removed_at > 2) as s2,
    count(*) filter (where removed_at is null or removed_at > 3) as s3,
    count(*) filter (where removed_at is null or removed_at > 4) as s4,
    count(*) filter (where removed_at is null or removed_at > 5) as s5,
    count(*) filter (where removed_at is null or removed_at > 6) as s6,
    count(*) filter (where removed_at is null) as s7,
    count(distinct obs_date) filter (where removed_at is null) as s8
  from tagged group by plant_id
)
select plant_id, step_no, step, rows_left from (
  select plant_id, 1 as step_no, 'source' as step, s1 as rows_left from wide
  union all select plant_id, 2, 'repeats', s2 from wide
  union all select plant_id, 3, 'missing', s3 from wide
  union all select plant_id, 4, 'flow', s4 from wide
  union all select plant_id, 5, 'zeros', s5 from wide
  union all select plant_id, 6, 'effluent_caps', s6 from wide
  union all select plant_id, 7, 'influent_caps', s7 from wide
  union all select plant_id, 8, 'days', s8 from wide)
"""
