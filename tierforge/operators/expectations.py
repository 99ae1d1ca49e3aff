"""Data quality expectations whose metrics are collected in the same pass as the write."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tierforge.errors import ConfigError, ExpectationFailed
from tierforge.functions.basic import all_of, is_true

WARN, DROP, FAIL = ACTIONS = ("warn", "drop", "fail")
ROWS_READ = "numInputRows"
ROWS_REJECTED = "numRejectedRows"
_VIOLATIONS_METRIC_PREFIX = "numViolations:"


class Expectation(NamedTuple):
    """A SQL ``constraint`` that rows should satisfy. A null result counts as a violation.

    Violations are always counted. ``warn`` keeps the row, ``drop`` rejects it, ``fail`` aborts the update.
    """

    name: str
    constraint: str
    action: str = WARN

    @property
    def holds(self) -> Column:
        return is_true(F.expr(self.constraint))


def validate_expectations(expectations: Sequence[Expectation]) -> list[str]:
    errors, seen_names = [], set()
    for name, constraint, action in expectations:
        if not name or not constraint:
            errors.append("an expectation needs a name and a constraint")
        elif name in seen_names:
            errors.append(f"expectation '{name}' is defined twice")
        if action not in ACTIONS:
            errors.append(f"expectation '{name}' has the unknown action '{action}'")
        seen_names.add(name)
    return errors


def satisfies_expectations(expectations: Sequence[Expectation], action: str) -> Column:
    """Return a predicate that is true for rows satisfying all expectations with the given action."""
    return all_of(rule.holds for rule in expectations if rule.action == action)


class ValidatedBatch:
    """A batch with expectations applied. Write ``kept``, then call ``verdict`` before publishing the output."""

    def __init__(self, rows: DataFrame, expectations: Sequence[Expectation]):
        if errors := validate_expectations(expectations):
            raise ConfigError(errors)
        self._expectations = expectations
        self._observation = Observation()
        passes_drop_rules = satisfies_expectations(expectations, DROP)
        self.kept = rows.observe(
            self._observation,
            F.count("*").alias(ROWS_READ),
            F.count_if(~passes_drop_rules).alias(ROWS_REJECTED),
            *(
                F.count_if(~rule.holds).alias(_VIOLATIONS_METRIC_PREFIX + rule.name)
                for rule in expectations
            ),
        ).filter(passes_drop_rules)

    def verdict(self) -> dict[str, int]:
        """Return the observed metrics, or raise ``ExpectationFailed`` if a ``fail`` rule was violated."""
        metrics = self._observation.get
        fail_rule_counts = {
            rule.name: metrics[_VIOLATIONS_METRIC_PREFIX + rule.name]
            for rule in self._expectations
            if rule.action == FAIL
        }
        if violations := {
            name: count for name, count in fail_rule_counts.items() if count
        }:
            raise ExpectationFailed(violations)
        return metrics


def summarize_expectations(history: DataFrame) -> DataFrame:
    """Sum the passed, failed and written row counts for each rule across the commits that evaluated it."""
    metrics = F.col("operation_metrics")
    rule_counts = history.select(
        F.explode(metrics).alias("metric", "failed"),
        metrics[ROWS_READ].cast("bigint").alias("read"),
        metrics[ROWS_REJECTED].cast("bigint").alias("rejected"),
    ).filter(F.col("metric").startswith(_VIOLATIONS_METRIC_PREFIX))
    failed_count = F.col("failed").cast("bigint")
    return rule_counts.groupBy(
        F.substr("metric", F.lit(len(_VIOLATIONS_METRIC_PREFIX) + 1)).alias("rule_name")
    ).agg(
        F.sum(F.col("read") - failed_count).alias("passed_count"),
        F.sum(failed_count).alias("failed_count"),
        F.sum(F.col("read") - F.col("rejected")).alias("rows_written"),
    )


def build_row_count_metrics(expectations: Sequence[Expectation]) -> list[Column]:
    """Build row count aggregates, where read = written + rejected and warned rows are a subset of written rows."""
    passes_drop_rules = satisfies_expectations(expectations, DROP)
    return [
        F.count("*").alias("rows_read"),
        F.count_if(passes_drop_rules).alias("rows_written"),
        F.count_if(~passes_drop_rules).alias("rows_rejected"),
        F.count_if(
            passes_drop_rules & ~satisfies_expectations(expectations, WARN)
        ).alias("rows_warned"),
    ]
