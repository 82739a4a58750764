"""Reference SQL (DuckDB) for the jobs over several effluents."""

from plantlens.plans.ingestion_sql import CLEAN_CTE, PARSED_CTES, within_bounds
from plantlens.settings import EFFLUENTS, FIRST_DAY, INFLUENTS, MEASURES

_ABOVE = "\n  union all ".join(f"select plant_id, obs_date, q_flow, '{m}' as measure, {m} as value from clean" for m in MEASURES)

BREACH_EPISODES_SQL = CLEAN_CTE + f""", long as (
  {_ABOVE}
), numbered as (
  select l.*, breach_limit, row_number() over (partition by plant_id, l.measure order by obs_date) as pos,
    max(obs_date) over (partition by plant_id) as last_date
  from long l join parameter_limits p on l.measure = p.measure and breach_limit is not null
), above as (
  select *, pos - row_number() over (partition by plant_id, measure order by obs_date) as run
  from numbered where value > breach_limit
)
select plant_id, measure, min(obs_date) as start_date, max(obs_date) as end_date, count(*) as n_days,
  max(value) as peak, first(obs_date order by value desc, obs_date) as peak_date,
  sum((value - breach_limit) * q_flow) / 1000 as excess_kg, max(obs_date) < any_value(last_date) as ended
from above group by plant_id, measure, run
"""


def _target_days(target: str) -> str:
    source, needed = target.replace("_out", "_in"), (*INFLUENTS, target)
    rule = " and ".join(f"{m} <> 0 and {within_bounds(m)}" for m in needed)
    return (f"select plant_id, '{target}' as target, obs_date, {', '.join(f'avg({m}) as {m}' for m in INFLUENTS)}, "
            f"avg({target}) as y, avg({source}) as x from parsed "
            f"where not ends_with(raw_date, '(2)') and obs_date >= date '{FIRST_DAY}' and {rule} group by plant_id, obs_date")


# The daily frame of each effluent, cleaned on its own completeness.
CLEAN_BY_TARGET_SQL = PARSED_CTES + "\n  union all ".join(map(_target_days, EFFLUENTS))
