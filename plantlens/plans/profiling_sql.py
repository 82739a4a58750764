"""Reference SQL (DuckDB) for the profiling jobs, on top of the cleaned daily frame."""

from plantlens.plans.ingestion_sql import CLEAN_CTE
from plantlens.settings import MEASURES, PARAMETERS, RAW_MEASURES

_PAIRS = "\n  union all ".join(
    f"select plant_id, obs_date, q_flow, '{p}' as parameter, {p}_in as v_in, {p}_out as v_out from clean"
    for p in PARAMETERS)
PAIRS_CTE = CLEAN_CTE + f""", pairs as (
  {_PAIRS}
)
"""

SAMPLING_PROFILE_SQL = CLEAN_CTE + """, g as (
  select plant_id, obs_date, obs_date - lag(obs_date) over (partition by plant_id order by obs_date) as gap
  from clean
)
select plant_id, count(*) as n_days, min(obs_date) as first_date, max(obs_date) as last_date,
  cast(max(obs_date) - min(obs_date) + 1 as integer) as span_days,
  quantile_cont(gap, 0.5) as median_gap, avg(gap) as mean_gap,
  count(*) filter (where gap <= 2) / nullif(count(gap), 0) as share_gap_le2
from g group by plant_id
"""

COVERAGE_AUDIT_SQL = CLEAN_CTE + """, a as (
  select plant_id, count(*) as measured_days, max(obs_date) - min(obs_date) + 1 as calendar_days
  from clean group by plant_id
)
select plant_id, measured_days, calendar_days, calendar_days - measured_days as missing_days,
  100.0 * measured_days / calendar_days as pct_measured, 100.0 - 100.0 * measured_days / calendar_days as pct_missing
from a
"""

_LONG = "\n  union all ".join(f"select plant_id, '{m}' as measure, {m} as value from clean" for m in MEASURES)
DESCRIBE_COLUMNS_SQL = CLEAN_CTE + f""", long as (
  {_LONG}
)
select plant_id, measure, count(value) as n, avg(value) as mean, stddev_samp(value) as sd, min(value) as min,
  quantile_cont(value, 0.25) as q25, quantile_cont(value, 0.5) as q50, quantile_cont(value, 0.75) as q75,
  max(value) as max
from long group by plant_id, measure
"""

OVERALL_REMOVAL_SQL = PAIRS_CTE + """
select plant_id, parameter, avg(v_in) as mean_in, avg(v_out) as mean_out,
  100 * (1 - avg(v_out) / nullif(avg(v_in), 0)) as removal_pct
from pairs group by plant_id, parameter
"""

ATTENUATION_SQL = PAIRS_CTE + """, a as (
  select plant_id, parameter, stddev_samp(v_in) as sd_in, stddev_samp(v_out) as sd_out,
    avg(v_in) as m_in, avg(v_out) as m_out,
    case when var_pop(v_in) > 0 and var_pop(v_out) > 0 then corr(v_in, v_out) end as corr_in_out
  from pairs group by plant_id, parameter
)
select plant_id, parameter, sd_in, sd_out, sd_out / nullif(sd_in, 0) as sd_ratio,
  sd_in / nullif(m_in, 0) as cv_in, sd_out / nullif(m_out, 0) as cv_out,
  (sd_out / nullif(m_out, 0)) / nullif(sd_in / nullif(m_in, 0), 0) as cv_ratio, corr_in_out
from a
"""

MONTHLY_PROFILE_SQL = CLEAN_CTE + """
select plant_id, cast(month(obs_date) as integer) as month, count(*) as n, avg(n_in) as n_in, avg(n_out) as n_out,
  avg(bod5_out) as bod5_out, avg(q_flow) as q_flow, avg(temperature_in) as temperature_in,
  avg(100 * (1 - n_out / nullif(n_in, 0))) as removal_mean_of_ratios,
  100 * (1 - avg(n_out) / nullif(avg(n_in), 0)) as removal_ratio_of_means
from clean group by plant_id, month(obs_date)
"""

SEASONAL_CONTRAST_SQL = PAIRS_CTE + """
select p.plant_id, p.parameter, case when month(p.obs_date) in (6, 7, 8) then 'summer' else 'rest' end as season,
  count(*) as n, avg(100 * (1 - v_out / nullif(v_in, 0))) as removal_pct, avg(v_in) as mean_in,
  avg(v_out) as mean_out, avg(q_flow) as mean_q_flow,
  avg(case when l.breach_limit is not null then cast(v_out > l.breach_limit as double) end) as breach_rate
from pairs p left join parameter_limits l on l.measure = p.parameter || '_out'
group by p.plant_id, p.parameter, season
"""

SEASONAL_BY_YEAR_SQL = CLEAN_CTE + """, y as (
  select plant_id, cast(year(obs_date) as integer) as year, count(*) as n,
    avg(case when month(obs_date) in (6, 7, 8) then 100 * (1 - n_out / nullif(n_in, 0)) end) as summer_removal,
    avg(case when month(obs_date) not in (6, 7, 8) then 100 * (1 - n_out / nullif(n_in, 0)) end) as rest_removal
  from clean group by plant_id, year(obs_date) having count(*) > 40
)
select *, summer_removal - rest_removal as diff, summer_removal - rest_removal < 0 as summer_worse,
  count(*) filter (where summer_removal - rest_removal < 0) over (partition by plant_id) as worse_years
from y
"""

_DRIVERS = ("n_in", "temperature_in", "ph_in", "cod_in", "bod5_in", "p_in", "tss_in", "q_flow", "sin_year")
_DLONG = "\n  union all ".join(f"select plant_id, '{d}' as driver, {d} as v, n_out from clean" for d in _DRIVERS)
TARGET_CORRELATIONS_SQL = CLEAN_CTE + f""", long as (
  {_DLONG}
)
select plant_id, driver, case when var_pop(v) > 0 and var_pop(n_out) > 0 then corr(v, n_out) end as corr,
  count(*) as n
from long group by plant_id, driver
"""

CALENDAR_FEATURES_SQL = CLEAN_CTE + """
select plant_id, obs_date, cast(year(obs_date) as integer) as year, cast(month(obs_date) as integer) as month,
  cast(dayofyear(obs_date) as integer) as day_of_year, cast(isodow(obs_date) - 1 as integer) as weekday,
  month(obs_date) in (6, 7, 8) as is_summer, sin_year, cos_year, 100 * (1 - n_out / nullif(n_in, 0)) as removal_n
from clean
"""

_CELLS = ", ".join(RAW_MEASURES)
LATE_ARRIVAL_AUDIT_SQL = f"""with d as (
  select plant_id, loaded_at,
    case when regexp_full_match(t, '[0-9]{{1,2}}\\.[0-9]{{1,2}}\\.[0-9]{{4}}')
         then cast(try_strptime(t, '%d.%m.%Y') as date) end as obs_date
  from (select *, trim(translate(case when ends_with(raw_date, '(2)') then left(raw_date, length(raw_date) - 3)
                                 else raw_date end, '/,', '..'), '.') as t from lab_rows)
), p as (
  select plant_id, count(*) as rows, count(obs_date) as parsed_rows,
    count(*) filter (where cast(loaded_at as date) - obs_date > 30) as late_rows,
    cast(max(cast(loaded_at as date) - obs_date) as integer) as max_delay_days
  from d group by plant_id
), l as (
  select plant_id, source_file, line_no, count(distinct loaded_at) as loads,
    count(distinct row({_CELLS})) as versions
  from lab_rows group by plant_id, source_file, line_no
), r as (
  select plant_id, count(*) filter (where loads >= 2) as resent_lines,
    count(*) filter (where loads >= 2 and versions >= 2) as changed_lines
  from l group by plant_id
)
select p.*, coalesce(r.resent_lines, 0) as resent_lines, coalesce(r.changed_lines, 0) as changed_lines
from p left join r using (plant_id)
"""
