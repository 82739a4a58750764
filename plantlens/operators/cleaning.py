"""Cleaning of raw sheet rows into a daily frame, with its audit trail.

Rules run on the latest load of each sheet line, in this order:

1. ``null_date`` and ``repeat_marker``: no date, or a second same-day sample marked ``(2)``;
2. ``bad_date``: the text is not a valid day-first date, or a placeholder before the first sampling day;
3. ``missing_measure``: a required measure is missing (after parsing, or on the raw
   text in the reported profile);
4. ``flow_range``, ``zero_value``, ``effluent_cap``, ``influent_cap``: open plausibility
   bounds of ``parameter_limits`` and the exact-zero rule.

The daily frame averages the surviving rows of each (plant, day).  Everything is one
projection and one aggregation, so Spark plans a single shuffle on ``(plant_id,
obs_date)`` with a partial (map-side) average; a plant with many rows per day does not
skew it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantlens.functions.calendar import annual_harmonics
from plantlens.functions.parsing import parse_date, parse_number
from plantlens.settings import (
    CANONICAL, CONCENTRATIONS, EFFLUENTS, FIRST_DAY, FLOW, INFLUENTS, MEASURES, RAW_MEASURES, REPORTED,
    SINGLE_TARGET, SPARSE, Bounds, CleaningProfile,
)

RULES = ("null_date", "repeat_marker", "bad_date", "missing_measure", "flow_range",
         "zero_value", "effluent_cap", "influent_cap")
CASCADE_STEPS = ("source", "repeats", "missing", "flow", "zeros", "effluent_caps",
                 "influent_caps", "days")
REPEAT_MARKER = "(2)"


def parse_rows(latest: DataFrame, profile: CleaningProfile = CANONICAL,
               measures=RAW_MEASURES) -> DataFrame:
    """Adds ``obs_date`` and replaces measure text by numbers under the profile's junk policy.

    The raw completeness flag ``_raw_complete`` is computed on the text first, for
    profiles that check completeness before parsing.

    The parsed values leave through ``inline``, behind which Spark leaves them alone.  Plain
    columns would be copied into every later rule that names them, and each text then parsed
    again for each rule.
    """
    raw_complete = F.lit(True)
    for m in profile.required:
        raw_complete = raw_complete & F.col(m).isNotNull()
    parsed = {
        "_raw_complete": raw_complete,
        "obs_date": parse_date("raw_date"),
        **{m: parse_number(m, profile.junk) for m in measures},
    }
    order = [*latest.columns, *[c for c in ("_raw_complete", "obs_date") if c not in latest.columns]]
    once = F.inline(F.array(F.struct(*[v.alias(c) for c, v in parsed.items()])))
    return latest.select(*[c for c in latest.columns if c not in parsed], once).select(*order)


def _inside(c: str, bounds: Bounds) -> Column | None:
    lo, hi = bounds.lower_of(c), bounds.upper_of(c)
    cond = None
    if lo is not None:
        cond = F.col(c) > F.lit(lo)
    if hi is not None:
        below = F.col(c) < F.lit(hi)
        cond = below if cond is None else cond & below
    return cond


def _fails_bounds(cols, bounds: Bounds) -> Column:
    fail = F.lit(False)
    for c in cols:
        cond = _inside(c, bounds)
        if cond is not None:
            fail = fail | ~F.coalesce(cond, F.lit(False))
    return fail


def rule_failures(profile: CleaningProfile, bounds: Bounds) -> list[tuple[str, Column]]:
    """The ordered (rule, fails) expressions of a profile over a parsed frame."""
    if profile.raw_required:
        missing = ~F.col("_raw_complete")
    else:
        missing = F.lit(False)
        for m in profile.required:
            missing = missing | F.col(m).isNull()
    rules = [
        ("null_date", F.col("raw_date").isNull()),
        ("repeat_marker", F.col("raw_date").endswith(REPEAT_MARKER)),
        ("bad_date", F.coalesce(F.col("obs_date") < F.lit(FIRST_DAY), F.lit(True))),
        ("missing_measure", missing),
    ]
    if profile.flow_range:
        rules.append(("flow_range", _fails_bounds([FLOW], bounds)))
    if profile.zero_rule:
        zero = F.lit(False)
        for m in (c for c in CONCENTRATIONS if c in profile.required):
            zero = zero | F.coalesce(F.col(m) == 0, F.lit(False))
        rules.append(("zero_value", zero))
    rules.append(("effluent_cap", _fails_bounds(profile.capped_effluents, bounds)))
    rules.append(("influent_cap", _fails_bounds(INFLUENTS, bounds)))
    return rules


def first_failed_rule(profile: CleaningProfile, bounds: Bounds) -> Column:
    """Name of the first rule a parsed row fails, null when it passes all of them."""
    return F.coalesce(*[F.when(fail, F.lit(name)) for name, fail in rule_failures(profile, bounds)])


def passing_rows(parsed: DataFrame, profile: CleaningProfile, bounds: Bounds) -> DataFrame:
    """Parsed rows that pass every rule of the profile, as one conjunctive filter."""
    keep = F.lit(True)
    for _, fail in rule_failures(profile, bounds):
        keep = keep & ~fail
    return parsed.where(keep)


def daily_mean(df: DataFrame, cols, keys=("plant_id",), date_col: str = "obs_date") -> DataFrame:
    """Averages repeated measurements of one day (after filtering)."""
    return df.groupBy(*keys, date_col).agg(*[F.avg(c).alias(c) for c in cols])


def clean_measurements(latest: DataFrame, bounds: Bounds, profile: CleaningProfile = CANONICAL,
                       keys=("plant_id",)) -> DataFrame:
    """The cleaned daily frame: one row per plant and sampling day, 13 measures, harmonics."""
    # A row without a text for a required cell fails whatever the others say, so it isn't parsed.
    filled = latest.select(*keys, "raw_date", *MEASURES).dropna(subset=["raw_date", *profile.required])
    kept = passing_rows(parse_rows(filled, profile, MEASURES), profile, bounds)
    daily = daily_mean(kept, MEASURES, keys)
    return daily.withColumns(annual_harmonics()).select(*keys, "obs_date", *MEASURES,
                                                        "sin_year", "cos_year")


def clean_by_target(latest: DataFrame, bounds: Bounds, profiles: dict[str, CleaningProfile] = SINGLE_TARGET,
                    keys=("plant_id",)) -> DataFrame:
    """``(keys..., target, obs_date, influents..., y, x)``: a daily frame for each effluent.

    A sheet line counts for every target whose profile it passes, so other effluents and the
    flow don't matter.  ``y`` is the target and ``x`` its own influent.  All targets come from
    one scan: a line is repeated once per target that it serves, and averaged by day.
    """
    parsed = parse_rows(latest.select(*keys, "raw_date", *MEASURES), CANONICAL, MEASURES)
    served = []
    for target, profile in profiles.items():
        fails = F.lit(False)
        for _, fail in rule_failures(profile, bounds):
            fails = fails | fail
        served.append(F.when(~fails, F.struct(F.lit(target).alias("target"), F.col(target).alias("y"),
                                              F.col(target.replace("_out", "_in")).alias("x"))))
    rows = parsed.select(*keys, "obs_date", *INFLUENTS, F.inline(F.array_compact(F.array(*served))))
    return daily_mean(rows, [*INFLUENTS, "y", "x"], [*keys, "target"])


def quarantine(latest: DataFrame, bounds: Bounds, profile: CleaningProfile = CANONICAL) -> DataFrame:
    """Every rejected sheet line with the first rule it fails."""
    parsed = parse_rows(latest.select("source_file", "line_no", "plant_id", "raw_date", *MEASURES),
                        profile, MEASURES)
    return (parsed.withColumn("rule", first_failed_rule(profile, bounds))
            .where(F.col("rule").isNotNull())
            .select("source_file", "line_no", "plant_id", "raw_date", "rule"))


def cleaning_cascade(latest: DataFrame, bounds: Bounds, profile: CleaningProfile = REPORTED) -> DataFrame:
    """Rows left after each cumulative cleaning step per plant, in one scan.

    Each row gets the index of the step that removes it; the counts of rows surviving
    each prefix of steps are conditional counts of one grouped aggregate.
    """
    parsed = parse_rows(latest.select("plant_id", "raw_date", *MEASURES), profile, MEASURES)
    fails = dict(rule_failures(profile, bounds))
    step_rules = [
        ("repeats", ["null_date", "repeat_marker"]),
        ("missing", ["bad_date", "missing_measure"]),
        ("flow", ["flow_range"]),
        ("zeros", ["zero_value"]),
        ("effluent_caps", ["effluent_cap"]),
        ("influent_caps", ["influent_cap"]),
    ]
    removed_at = F.lit(None).cast("int")
    for i, (_, names) in reversed(list(enumerate(step_rules, start=2))):
        fail = F.lit(False)
        for n in names:
            if n in fails:
                fail = fail | fails[n]
        removed_at = F.when(fail, F.lit(i)).otherwise(removed_at)
    tagged = parsed.select("plant_id", "obs_date", removed_at.alias("_removed_at"))
    survive = lambda step: F.col("_removed_at").isNull() | (F.col("_removed_at") > step)
    aggs = [F.count(F.lit(1)).alias("s1")]
    aggs += [F.count_if(survive(i)).alias(f"s{i}") for i in range(2, 8)]
    aggs.append(F.count_distinct(F.when(F.col("_removed_at").isNull(), F.col("obs_date"))).alias("s8"))
    wide = tagged.groupBy("plant_id").agg(*aggs)
    stack = ", ".join(f"{i}, '{name}', s{i}" for i, name in enumerate(CASCADE_STEPS, start=1))
    return wide.selectExpr(
        "plant_id", f"stack({len(CASCADE_STEPS)}, {stack}) as (step_no, step, rows_left)"
    ).select("plant_id", F.col("step_no").cast("int"), "step", F.col("rows_left").cast("long"))


def operational_daily(latest: DataFrame, bounds: Bounds, hrt_range=(0.1, 10.0),
                      keys=("plant_id",)) -> DataFrame:
    """Daily means of every measure, sparse ones included, for operational indicators.

    Rows need a valid date, a flow inside its range and influents inside their caps; no
    zero rule.  Retention times outside the open range are nulled before averaging.
    """
    profile = CleaningProfile("operational", required=(), zero_rule=False, capped_effluents=())
    cols = MEASURES + SPARSE
    parsed = parse_rows(latest.select(*keys, "raw_date", *cols), profile, cols)
    kept = passing_rows(parsed, profile, bounds)
    lo, hi = hrt_range
    hrt_ok = (F.col("hrt") > lo) & (F.col("hrt") < hi)
    kept = kept.withColumn("hrt", F.when(hrt_ok, F.col("hrt")))
    return daily_mean(kept, cols, keys)


__all__ = [
    "RULES", "CASCADE_STEPS", "parse_rows", "rule_failures", "first_failed_rule", "passing_rows",
    "daily_mean", "clean_measurements", "clean_by_target", "quarantine", "cleaning_cascade", "operational_daily",
    "EFFLUENTS",
]
