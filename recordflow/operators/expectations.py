"""Row-level data quality rules that warn, drop or fail. A null condition counts as a violation."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

_CHECKED = "_checked"


class OnFailure(StrEnum):
    WARN = "warn"
    DROP = "drop"
    FAIL = "fail"


@dataclass(frozen=True)
class Expectation:
    name: str
    condition: Column
    on_failure: OnFailure = OnFailure.WARN

    @property
    def holds(self) -> Column:
        return self.condition.eqNullSafe(True)


def enforce_expectations(df: DataFrame, rules: Sequence[Expectation]) -> DataFrame:
    """Drop rows that violate a DROP rule. Reading a row that violates a FAIL rule fails the job."""
    for rule in rules:
        if rule.on_failure == OnFailure.DROP:
            df = df.filter(rule.condition)
        elif rule.on_failure == OnFailure.FAIL:
            df = df.filter(
                F.assert_true(rule.holds, f"A row breaks {rule.name}.").isNull()
            )
    return df


def get_rejected_rows(df: DataFrame, rules: Sequence[Expectation]) -> DataFrame:
    """Return rows that violate a DROP rule, with the first such rule's name as `broken_rule`."""
    violations = (
        F.when(~rule.holds, rule.name)
        for rule in rules
        if rule.on_failure == OnFailure.DROP
    )
    first_violation = F.coalesce(*violations, F.lit(None).cast("string"))
    return df.withColumn("broken_rule", first_violation).filter(
        F.col("broken_rule").isNotNull()
    )


def build_failure_counts(rules: Sequence[Expectation]) -> list[Column]:
    """Build one failure count per rule, aliased to the rule name, for `agg` or `observe`."""
    return [F.count_if(~rule.holds).alias(rule.name) for rule in rules]


def build_expectation_report(df: DataFrame, rules: Sequence[Expectation]) -> DataFrame:
    """Return one row per rule with `checked` and `failed` row counts, computed in a single pass."""
    return _lines(df.agg(*_build_count_aggregates(rules)), rules)


def enforce_and_report(
    df: DataFrame, rules: Sequence[Expectation], write: Callable[[DataFrame], object]
) -> DataFrame:
    """Pass the valid rows to `write` and return the expectation report observed during the write."""
    observation = Observation()
    write(
        enforce_expectations(
            df.observe(observation, *_build_count_aggregates(rules)), rules
        )
    )
    metric_names = (_CHECKED, *(rule.name for rule in rules))
    counts = (
        F.lit(observation.get.get(name, 0)).cast("bigint").alias(name)
        for name in metric_names
    )
    return _lines(df.sparkSession.range(1, numPartitions=1).select(*counts), rules)


def _build_count_aggregates(rules: Sequence[Expectation]) -> list[Column]:
    return [F.count("*").alias(_CHECKED), *build_failure_counts(rules)]


def _lines(counts_df: DataFrame, rules: Sequence[Expectation]) -> DataFrame:
    report_rows = (
        F.struct(
            F.lit(rule.name).alias("rule_name"),
            F.lit(rule.on_failure.value).alias("on_failure"),
            F.col(_CHECKED).alias("checked"),
            F.col(f"`{rule.name}`").alias("failed"),
        )
        for rule in rules
    )
    return counts_df.select(F.inline(F.array(*report_rows)))
