"""Quality rules that people can read: a decision list over text statistics.

The statistics and the rules are plain column expressions.  The list is learned from
labelled rows by sequential covering, after Cohen's RIPPER: a conjunction of thresholds is
grown to single out bad documents, pruned on other rows, and put behind the rules found
before; the documents it covers are then set aside.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantlens.llm.samples import labelled_sample

SPACES = " \t\n\x0b\f\r"
WINDOW = 8
ROWS_PER_LABEL = 4000
SHARES = ("symbol_share", "capital_share", "call_share", "repeat_share", "line_repeat_share", "distinct_share", "mean_word_chars")


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _repeat_words(words: Column) -> Column:
    """How many words stand in windows of ``WINDOW`` words that occur twice or more."""
    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, k + 1) - p, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    def repeated(ranked: Column) -> Column:
        starts = F.transform(ranked, lambda w, k: F.when(
            w["h"].eqNullSafe(F.get(ranked, k - 1)["h"]) | w["h"].eqNullSafe(F.get(ranked, k + 1)["h"]), w["i"]))
        return _let(F.sort_array(F.filter(starts, lambda p: p.isNotNull())), covered)

    def among(windows: Column) -> Column:
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(
            _let(F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))), repeated))

    def windows(hashes: Column) -> Column:
        return F.transform(F.slice(hashes, F.lit(1), F.size(hashes) - (WINDOW - 1)),
                           lambda h, i: F.xxhash64(F.slice(hashes, i + 1, F.lit(WINDOW))))

    enough = F.size(words) >= WINDOW
    return F.when(enough, _let(_let(F.transform(words, lambda w: F.xxhash64(w)), windows), among)).otherwise(0)


def _only(text: Column, kept: str) -> Column:
    """How many characters of the class ``kept`` a text has."""
    return F.length(F.regexp_replace(text, f"[^{kept}]+", "")).cast("long")


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with counts and shares of its ``text`` column; a null text counts as empty, and a
    share of nothing is 0.

    Words are runs of anything but space and ``\\x09``-``\\x0D``.
    """
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACES))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    stats = _let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.size(F.array_distinct(w)).alias("n_distinct"), _repeat_words(w).cast("long").alias("n_repeat_words")))
    out = docs.withColumns({
        "stats": stats, "n_symbols": _only(text, r"#*$%&|<>"), "n_capitals": _only(text, "A-Z"), "n_calls": _only(text, "!"),
        "line_counts": _let(lines, lambda x: F.struct(F.size(x).alias("all"), F.size(F.array_distinct(x)).alias("distinct")))})
    out = out.withColumns({c: F.col(f"stats.{c}") for c in ("n_words", "word_chars", "n_distinct", "n_repeat_words")}
                          | {"n_lines": F.col("line_counts.all"), "n_dup_lines": (F.col("line_counts.all") - F.col("line_counts.distinct")).cast("long")})
    share = lambda a, b: F.coalesce(F.try_divide(F.col(a).cast("double"), F.col(b).cast("double")), F.lit(0.0))
    return out.drop("stats", "line_counts").withColumns({
        "symbol_share": share("n_symbols", "word_chars"), "capital_share": share("n_capitals", "word_chars"),
        "call_share": share("n_calls", "word_chars"), "repeat_share": share("n_repeat_words", "n_words"),
        "line_repeat_share": share("n_dup_lines", "n_lines"), "distinct_share": share("n_distinct", "n_words"),
        "mean_word_chars": share("word_chars", "n_words")})


@dataclass(frozen=True)
class Condition:
    """One threshold on one statistic."""

    name: str
    above: bool
    bound: float

    def holds(self, rows: dict[str, np.ndarray]) -> np.ndarray:
        return rows[self.name] > self.bound if self.above else rows[self.name] <= self.bound

    def expression(self) -> Column:
        return F.col(self.name) > self.bound if self.above else F.col(self.name) <= self.bound


Rule = tuple[Condition, ...]


def _covers(rule: Rule, rows: dict[str, np.ndarray]) -> np.ndarray:
    return np.logical_and.reduce([c.holds(rows) for c in rule])


def _grow(rows: dict[str, np.ndarray], bad: np.ndarray, most: int) -> Rule:
    """Adds the threshold that gains most information about bad rows until none is left out."""
    rule, inside = [], np.ones(len(bad), bool)
    while len(rule) < most and (inside & ~bad).any():
        p, n = (inside & bad).sum(), inside.sum()
        best, gain = None, 0.0
        for name, values in rows.items():
            for bound in np.unique(np.quantile(values[inside], np.linspace(0, 1, 65), method="lower")):
                for above in (True, False):
                    kept = inside & Condition(name, above, 0).holds({name: values - bound})
                    p1, n1 = (kept & bad).sum(), kept.sum()
                    if p1 and (g := p1 * (np.log2(p1 / n1) - np.log2(p / n))) > gain + 1e-9:
                        best, gain = Condition(name, above, float(bound)), g
        if best is None:
            break
        rule.append(best)
        inside &= best.holds(rows)
    return tuple(rule)


def learn_rules(rows: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.9, most_rules: int = 12,
                most_conditions: int = 4) -> list[Rule]:
    """Rules for bad rows, in the order they were found.  Two thirds of the rows grow the rules;
    the rest prunes them, and a rule must be right about ``precision`` of those it covers there."""
    rules: list[Rule] = []
    grows = np.arange(len(bad)) % 3 != 2
    for _ in range(most_rules):
        pick = lambda which: ({k: v[which] for k, v in rows.items()}, bad[which])
        (grow_rows, grow_bad), (prune_rows, prune_bad) = pick(grows), pick(~grows)
        if not grow_bad.any() or not prune_bad.any() or not (rule := _grow(grow_rows, grow_bad, most_conditions)):
            break

        def worth(r: Rule) -> float:
            inside = _covers(r, prune_rows)
            return (2 * (inside & prune_bad).sum() - inside.sum()) / max(1, inside.sum())

        rule = max((rule[:k] for k in range(len(rule), 0, -1)), key=worth)
        if (worth(rule) + 1) / 2 < precision or not _covers(rule, prune_rows).any():
            break
        rules.append(rule)
        left = ~_covers(rule, rows)
        rows, bad, grows = {k: v[left] for k, v in rows.items()}, bad[left], grows[left]
    return rules


def fit_rules(docs: DataFrame, labels: DataFrame, rows_per_label: int = ROWS_PER_LABEL) -> list[Rule]:
    """Learns from ``labels (doc_id, label)``, where 0 marks bad documents, on at most
    ``rows_per_label`` rows of each label."""
    rows = text_statistics(labelled_sample(docs, labels, rows_per_label)).orderBy("doc_id").select("label", *SHARES).collect()
    table = np.array(rows, float).reshape(-1, 1 + len(SHARES))
    return learn_rules({name: table[:, i] for i, name in enumerate(SHARES, 1)}, table[:, 0] == 0)


def accepted(rules: list[Rule]) -> Column:
    """The decision list over the columns of ``text_statistics``: the first rule that holds rejects."""
    verdict = F.when(F.lit(False), False)
    for rule in rules:
        condition = rule[0].expression()
        for c in rule[1:]:
            condition = condition & c.expression()
        verdict = verdict.when(condition, False)
    return verdict.otherwise(True)
