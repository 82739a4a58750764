"""Reference SQL (DuckDB) for the frame, split, baseline and alarm jobs.

Each constant states what the job of the same name returns, over views named after the
lab tables, on top of the cleaned daily frame ``clean`` of the ingestion SQL.
"""

from plantlens.plans.ingestion_sql import CLEAN_CTE
from plantlens.settings import INFLUENTS

_INF = ", ".join(INFLUENTS)
_W = "over (partition by plant_id order by obs_date)"
_YL = ", ".join(f"lag(n_out, {k}) {_W} as y_lag{k}" for k in range(1, 11))
_XL = ", ".join(f"lag(n_in, {k}) {_W} as x_lag{k}" for k in range(1, 11))
_YCOLS = ", ".join(f"y_lag{k}" for k in range(1, 11))
_XCOLS = ", ".join(f"x_lag{k}" for k in range(1, 11))
_ROLL = "(" + " + ".join(f"y_lag{k}" for k in range(1, 11)) + ") / 10.0"

NOWCAST_CTE = CLEAN_CTE + f""", lagged as (
  select plant_id, obs_date, n_out as label, {_INF}, q_flow, {_YL}, {_XL},
         row_number() {_W} as pos
  from clean
), nowcast as (
  select plant_id, obs_date, label, {_INF}, {_YCOLS}, {_XCOLS}, {_ROLL} as y_roll10, q_flow, pos
  from lagged where y_lag10 is not null and x_lag10 is not null
)
"""

NOWCAST_FRAME_SQL = NOWCAST_CTE + f"""
select plant_id, obs_date, label, {_INF}, {_YCOLS}, {_XCOLS}, y_roll10 from nowcast
"""

_FLAGS = ", ".join(f"cast(y_lag{k} > 15 as double) as flag_lag{k}" for k in range(1, 11))
_RATE = "(" + " + ".join(f"cast(y_lag{k} > 15 as double)" for k in range(1, 11)) + ") / 10.0"
EXCEEDANCE_CTE = NOWCAST_CTE + f""", exceed as (
  select plant_id, obs_date, {_INF}, {_YCOLS}, {_XCOLS}, y_roll10, q_flow, {_FLAGS},
         {_RATE} as breach_rate, cast(label > 15 as integer) as label
  from nowcast where pos > 20
)
"""

EXCEEDANCE_FRAME_SQL = EXCEEDANCE_CTE + "select * from exceed"

_HL = ", ".join(f"lag(n_out, {k}) {_W} as y_lag{k}" for k in range(1, 10))
_HX = ", ".join(f"lag(n_in, {k}) {_W} as x_lag{k}" for k in range(1, 10))
_HLEAD = ", ".join(f"lead(n_out, {h}) {_W} as label_{h}, lead(obs_date, {h}) {_W} as date_{h}"
                   for h in (1, 2, 3, 5, 7, 10))
_HUNION = "\n  union all ".join(
    f"select *, {h} as horizon, label_{h} as label, date_{h} as label_date from h where label_{h} is not null"
    for h in (1, 2, 3, 5, 7, 10))
HORIZON_FRAME_SQL = CLEAN_CTE + f""", h as (
  select plant_id, obs_date, {_INF}, sin_year, cos_year, n_out as y_lag0, {_HL}, n_in as x_lag0, {_HX},
         {_HLEAD}
  from clean
), u as (
  {_HUNION}
)
select plant_id, obs_date, label, {_INF}, sin_year, cos_year,
       ({' + '.join(f'y_lag{k}' for k in range(10))}) / 10.0 as y_roll10,
       {', '.join(f'y_lag{k}' for k in range(10))}, {', '.join(f'x_lag{k}' for k in range(10))},
       cast(horizon as integer) as horizon, label_date
from u where y_lag9 is not null and x_lag9 is not null
"""

BREACH_STATES_SQL = CLEAN_CTE + f""", b as (
  select plant_id, obs_date, cast(n_out > 15 as integer) as breach from clean
), p as (select *, lag(breach) {_W} as prev from b)
select plant_id, obs_date, breach,
  case when breach = 0 then 'compliant' when prev = 1 then 'ongoing' else 'onset' end as state,
  prev = 0 as prev_compliant
from p
"""


def _role(split: str) -> str:
    s = f"(select * from split_plan where split_name = '{split}')"
    return (f"case when obs_date < (select train_end from {s}) then 'train' "
            f"when obs_date < (select test_start from {s}) then 'embargo' "
            f"when obs_date <= (select test_end from {s}) then 'test' else 'unused' end")


ASSIGN_SPLITS_SQL = NOWCAST_CTE + """
select n.plant_id, n.obs_date, s.split_name,
  case when n.obs_date < s.train_end then 'train' when n.obs_date < s.test_start then 'embargo'
       when n.obs_date <= s.test_end then 'test' else 'unused' end as role
from nowcast n cross join split_plan s
"""

SPLIT_SUMMARY_SQL = NOWCAST_CTE + """, r as (
  select n.plant_id, n.obs_date, n.label, s.split_name,
    case when n.obs_date < s.train_end then 'train' when n.obs_date < s.test_start then 'embargo'
         when n.obs_date <= s.test_end then 'test' else 'unused' end as role
  from nowcast n cross join split_plan s
)
select plant_id, split_name, role, count(*) as n, min(obs_date) as first_date, max(obs_date) as last_date,
       avg(cast(label > 15 as double)) as breach_rate
from r group by plant_id, split_name, role
"""

BASELINE_CTE = NOWCAST_CTE + f""", roles as (
  select *, {_role('main')} as role from nowcast
), baseline as (
  select plant_id, obs_date, label, y_lag1 as persistence, y_roll10 as rolling,
    avg(case when role = 'train' then label end) over (partition by plant_id) as train_mean, role
  from roles
)
"""

BASELINE_FORECASTS_SQL = BASELINE_CTE + """
select plant_id, obs_date, label, persistence, rolling, train_mean from baseline where role = 'test'
"""

REGRESSION_METRICS_SQL = BASELINE_CTE + """, long as (
  select plant_id, label, 'persistence' as model, persistence as prediction from baseline where role = 'test'
  union all select plant_id, label, 'rolling', rolling from baseline where role = 'test'
  union all select plant_id, label, 'train_mean', train_mean from baseline where role = 'test'
), a as (
  select plant_id, model, count(*) as n, sum((label - prediction) ^ 2) as sse,
    sum((label - m) ^ 2) as sst, avg(abs(label - prediction) / abs(label)) as mape
  from (select *, avg(label) over (partition by plant_id, model) as m from long where prediction is not null)
  group by plant_id, model
)
select plant_id, model, n, case when sst > 0 then 1 - sse / sst end as r2, sqrt(sse / n) as rmse, mape from a
"""

STANDARDIZE_FEATURES_SQL = NOWCAST_CTE + f""", roles as (
  select *, {_role('main')} as role from nowcast
)
select plant_id, obs_date, role, {', '.join(
    f"({c} - avg(case when role = 'train' then {c} end) over (partition by plant_id)) / "
    f"coalesce(nullif(stddev_pop(case when role = 'train' then {c} end) over (partition by plant_id), 0), 1)"
    f" as z_{c}" for c in INFLUENTS)}
from roles where role in ('train', 'test')
"""

HOLDOUT_SPLIT_SQL = NOWCAST_CTE + f""", t as (
  select plant_id, obs_date, row_number() {_W} - 1 as pos, count(*) over (partition by plant_id) as n
  from nowcast where {_role('main')} = 'train'
)
select plant_id, obs_date, case when pos < floor(0.8 * n) then 'fit'
  when pos < floor(0.8 * n) + 10 then 'skip' else 'validate' end as part
from t
"""

ELIGIBLE_GROUPS_SQL = EXCEEDANCE_CTE + """, r as (
  select e.plant_id, e.label, s.split_name,
    case when e.obs_date < s.train_end then 'train' when e.obs_date < s.test_start then 'embargo'
         when e.obs_date <= s.test_end then 'test' else 'unused' end as role
  from exceed e cross join split_plan s
), a as (
  select plant_id, split_name, count(*) filter (where role = 'train') as n_train,
    count(*) filter (where role = 'test') as n_test,
    count(*) filter (where role = 'train' and label = 1) as n_train_events,
    cast(count(distinct label) filter (where role = 'test') as integer) as test_classes
  from r group by plant_id, split_name
)
select *, n_test >= 30 and n_train >= 100 and n_train_events >= 10 and test_classes = 2 as eligible from a
"""

ALARM_CTE = EXCEEDANCE_CTE + f""", scored as (
  select plant_id, obs_date, label, breach_rate as score from exceed where {_role('main')} = 'test'
)
"""

# AUC as the share of (positive, negative) pairs ordered correctly, ties one half.
ROC_AUC_SQL = ALARM_CTE + """
select p.plant_id, count(distinct p.obs_date) as n_pos, count(distinct n.obs_date) as n_neg,
  avg(case when p.score > n.score then 1.0 when p.score = n.score then 0.5 else 0.0 end) as auc
from scored p join scored n on p.plant_id = n.plant_id and p.label = 1 and n.label = 0
group by p.plant_id
"""

AVERAGE_PRECISION_SQL = ALARM_CTE + """, t as (
  select distinct plant_id, score as threshold from scored
), pr as (
  select t.plant_id, t.threshold,
    count(*) filter (where s.score >= t.threshold and s.label = 1) as tp,
    count(*) filter (where s.score >= t.threshold) as alarms,
    count(*) filter (where s.label = 1) as n_pos
  from t join scored s using (plant_id) group by t.plant_id, t.threshold
), steps as (
  select *, tp - coalesce(lag(tp) over (partition by plant_id order by threshold desc), 0) as new_tp from pr
)
select plant_id, sum(tp / alarms * new_tp / n_pos) as ap from steps where n_pos > 0 group by plant_id
"""

CONFUSION_METRICS_SQL = ALARM_CTE + """, a as (
  select plant_id, count(*) filter (where score > 0.5 and label = 1) as tp,
    count(*) filter (where score > 0.5 and label = 0) as fp,
    count(*) filter (where not score > 0.5 and label = 1) as fn,
    count(*) filter (where not score > 0.5 and label = 0) as tn
  from scored group by plant_id
)
select *, case when tp + fp > 0 then tp / (tp + fp) else 0.0 end as precision,
  case when tp + fn > 0 then tp / (tp + fn) else 0.0 end as recall,
  (tp + fn) / (tp + fp + fn + tn) as event_rate
from a
"""

THRESHOLD_SWEEP_SQL = ALARM_CTE + """, g as (
  select round(0.05 + 0.01 * i, 2) as threshold from range(56) t(i)
), a as (
  select s.plant_id, g.threshold, count(*) filter (where s.score >= g.threshold) as alarms,
    count(*) filter (where s.score >= g.threshold and s.label = 1) as tp,
    count(*) filter (where s.label = 1) as n_pos, count(*) as n
  from scored s cross join g group by s.plant_id, g.threshold
)
select plant_id, threshold, alarms, case when n_pos > 0 then tp / n_pos else 0.0 end as recall,
  case when alarms > 0 then tp / alarms end as precision, 100.0 * alarms / n as alarms_per_100
from a
"""

# Same-day onset rows of the main test period with the stand-in alarm score.
ONSET_CTE = CLEAN_CTE + f""", lagged as (
  select plant_id, obs_date, n_out, {_YL}, {_XL} from clean
), o as (
  select *, ({' + '.join(f'cast(y_lag{k} > 15 as double)' for k in range(1, 11))}) / 10.0 as breach_rate
  from lagged where y_lag10 is not null and x_lag10 is not null
), scored as (
  select plant_id, obs_date, n_out, cast(n_out > 15 as integer) as label, y_lag1 <= 15 as prev_compliant,
         breach_rate + y_lag1 / 100.0 as score, y_lag1 - 15 as closeness
  from o where {_role('main')} = 'test'
)
"""

ONSET_REPORT_SQL = ONSET_CTE + """, r as (select * from scored where prev_compliant),
auc as (
  select p.plant_id,
    avg(case when p.score > n.score then 1.0 when p.score = n.score then 0.5 else 0.0 end) as auc_score,
    avg(case when p.closeness > n.closeness then 1.0 when p.closeness = n.closeness then 0.5 else 0.0 end)
      as auc_closeness
  from r p join r n on p.plant_id = n.plant_id and p.label = 1 and n.label = 0 group by p.plant_id
)
select plant_id, count(*) as n, count(*) filter (where label = 1) as n_onsets, any_value(auc_score) as auc_score,
  any_value(auc_closeness) as auc_closeness, count(*) filter (where label = 1 and score >= 0.35) as caught,
  max(score) filter (where label = 1) as top_onset_score
from r join auc using (plant_id) group by plant_id
"""

EXEMPLAR_DAYS_SQL = ONSET_CTE + """, s as (
  select *, case when label = 0 then 'compliant' when prev_compliant then 'onset' else 'ongoing' end as state
  from scored
)
select plant_id, state, obs_date, score, n_out from (
  select *, row_number() over (partition by plant_id, state order by score desc, obs_date) as r
  from s where state in ('onset', 'ongoing')) where r = 1
"""
