"""Reference SQL (DuckDB) for the reports by plant registry, on top of the cleaned daily frame."""

from plantlens.plans.ingestion_sql import CLEAN_CTE
from plantlens.plans.profiling_sql import PAIRS_CTE

PLANT_REGISTRY_REPORT_SQL = CLEAN_CTE + r""", lim as (
  select max(breach_limit) as n_limit from parameter_limits where measure = 'n_out'
), per_plant as (
  select plant_id, count(*) as n_days, min(obs_date) as first_date, max(obs_date) as last_date,
    avg(q_flow) as mean_q_flow, avg(n_in) as mean_n_in, avg(n_out) as mean_n_out,
    avg(cast(n_out > (select n_limit from lim) as double)) as breach_rate
  from clean group by plant_id
), reg as (
  select distinct on (plant_id) plant_id, plant_code,
    trim(regexp_replace(plant_name, '\s+', ' ', 'g')) as plant_name, country_code,
    lower(trim(process_type)) as process_type, design_flow_m3d, commissioned
  from plants
), joined as (
  select r.*, p.n_days, p.first_date, p.last_date, p.mean_q_flow,
    case when r.design_flow_m3d > 0 then p.mean_q_flow / r.design_flow_m3d end as flow_utilization,
    case when p.mean_n_in > 0 then 100.0 * (1 - p.mean_n_out / p.mean_n_in) end as n_removal_pct,
    p.breach_rate
  from reg r join per_plant p using (plant_id)
)
select *, count(*) over w as process_plants,
  n_removal_pct - avg(n_removal_pct) over w as removal_vs_process,
  breach_rate - avg(breach_rate) over w as breach_rate_vs_process
from joined window w as (partition by process_type)
"""

FLEET_SEASONAL_REPORT_SQL = PAIRS_CTE + """, days as (
  select plant_id, parameter, month(obs_date) in (6, 7, 8) as summer, 100 * (1 - v_out / v_in) as removal from pairs
), ranked as (
  select *, rank() over (partition by plant_id, parameter order by removal)
    + (count(*) over (partition by plant_id, parameter, removal) - 1) / 2.0 as mid,
    count(*) over (partition by plant_id, parameter, removal) as ties
  from days
), sums as (
  select plant_id, parameter, count(*) as n, count(*) filter (where summer) as n1, count(*) filter (where not summer) as n2,
    sum(mid) filter (where summer) as r1, sum(ties * ties - 1.0) as tied,
    avg(removal) filter (where not summer) - avg(removal) filter (where summer) as drop_points
  from ranked group by plant_id, parameter
), tested as (
  -- A two-sided p below 0.05 is a z above 1.959964.
  select *, (abs(r1 - n1 * (n1 + 1) / 2.0 - n1 * n2 / 2.0) - 0.5)
      / nullif(sqrt(n1 * n2 / 12.0 * (n + 1 - tied / (n * (n - 1.0)))), 0) > 1.959964 as differs
  from sums where n1 > 0 and n2 > 0
), counted as (
  select parameter, 'fleet' as group_type, 'all' as group_value, drop_points, differs from tested
  union all select parameter, 'process_type', process_type, drop_points, differs from tested join plants using (plant_id)
  union all select parameter, 'country_code', country_code, drop_points, differs from tested join plants using (plant_id)
)
select parameter, group_type, group_value, count(*) as n_plants, count(*) filter (where differs and drop_points > 0) as n_worse,
  count(*) filter (where differs and drop_points < 0) as n_better, median(drop_points) as median_drop
from counted group by all
"""
