"""Named data quality rules. A row passes only if the condition is true; null counts as a failure."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import Literal

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

ROWS_READ = "rows_read"
ROWS_DROPPED = "rows_dropped"


class ExpectationError(RuntimeError):
    """Raised when rows violate a rule whose action is `fail`."""


@dataclass(frozen=True)
class Rule:
    """A SQL condition and the action to take on a violation: count it, drop the row, or fail the write."""

    name: str
    condition: str
    action: Literal["warn", "drop", "fail"] = "drop"

    def __post_init__(self) -> None:
        if self.action not in ("warn", "drop", "fail"):
            raise ValueError(f"rule {self.name} has the unknown action {self.action!r}")

    @property
    def passes(self) -> Column:
        """Whether a row satisfies the condition; never null."""
        return coalesce(expr(self.condition), lit(False))


def is_accepted(rules: Sequence[Rule]) -> Column:
    """Return a predicate that is true for rows that pass every `drop` and `fail` rule."""
    return reduce(
        and_, (rule.passes for rule in rules if rule.action != "warn"), lit(True)
    )


def filter_accepted(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Filter on the raw conditions of the `drop` and `fail` rules to allow predicate pushdown."""
    return reduce(
        DataFrame.where, (rule.condition for rule in rules if rule.action != "warn"), df
    )


def failed_rule_names(rules: Sequence[Rule]) -> Column:
    """Return the comma-separated names of the rules a row fails, in alphabetical order."""
    sorted_rules = sorted(rules, key=lambda rule: rule.name)
    return concat_ws(",", *(when(~rule.passes, rule.name) for rule in sorted_rules))


def _counters(rules: Sequence[Rule]) -> list[Column]:
    return [
        count("*").alias(ROWS_READ),
        count_if(~is_accepted(rules)).alias(ROWS_DROPPED),
        *(count_if(~rule.passes).alias(rule.name) for rule in rules),
    ]


def explode_rule_results(rules: Sequence[Rule], counts: Column | DataFrame) -> Column:
    """Generate one row per rule from `counts`, which holds the input row count and each rule's failure count."""
    return inline(
        array(
            *(
                struct(
                    lit(rule.name).alias("rule_name"),
                    lit(rule.action).alias("action"),
                    (counts[ROWS_READ] - counts[rule.name]).alias("passed"),
                    counts[rule.name].alias("failed"),
                    try_divide(counts[rule.name], counts[ROWS_READ]).alias(
                        "failure_rate"
                    ),
                )
                for rule in rules
            )
        )
    )


def evaluate(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Evaluate each rule independently on all rows in a single pass, and return one row per rule."""
    counts_df = df.agg(*_counters(rules))
    return counts_df.select(explode_rule_results(rules, counts_df))


class RuleValidator:
    """Applies rules during a single write and counts failures without a second pass.

    Apply it after the last shuffle. Spark accumulates metrics from a job's final stage once per
    partition, whereas an earlier stage that is retried after an executor loss would double-count.
    """

    def __init__(self, rules: Sequence[Rule]):
        self._rules = rules
        self._observation = Observation()

    def apply(self, df: DataFrame) -> DataFrame:
        """Return the accepted rows. Run exactly one action on the result."""
        if not self._rules:
            return df
        return df.observe(self._observation, *_counters(self._rules)).filter(
            is_accepted(self._rules)
        )

    def verdict(self) -> Mapping[str, int]:
        """Return the completed action's counts, or raise `ExpectationError` if a `fail` rule was violated."""
        if not self._rules:
            return {}
        counts = self._observation.get
        violations = {
            rule.name: counts[rule.name]
            for rule in self._rules
            if rule.action == "fail" and counts[rule.name]
        }
        if violations:
            raise ExpectationError(f"rows broke failing rules: {violations}")
        return counts
