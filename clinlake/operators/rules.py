"""Named quality rules and the accept / quarantine split.

A ``Rule`` is a name and a boolean ``Column`` that is true when a row fails.
All rules of a dataset are evaluated in one projection into an array of the
names that fired; the accepted rows are those with an empty array, and the
quarantine gets one row per (row, failed rule) by exploding it. The same
flagged DataFrame feeds both outputs, so the rules run once per row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FAILED = "_failed_rules"


@dataclass(frozen=True)
class Rule:
    name: str
    fails: Column

    def __post_init__(self) -> None:
        if not self.name:
            raise ValueError("a rule needs a name")


def flag(df: DataFrame, rules: list[Rule], column: str = FAILED) -> DataFrame:
    """Add ``column``: the names of the rules each row fails, in rule order.

    A rule whose predicate is null does not fire; write predicates with
    two-valued logic (for instance ``coalesce(..., false)``) where null must
    count as a failure.
    """
    if not rules:
        return df.withColumn(column, F.array().cast("array<string>"))
    names = F.array(*[F.when(r.fails, F.lit(r.name)) for r in rules])
    return df.withColumn(column, F.filter(names, lambda x: x.isNotNull()))


def accepted(flagged: DataFrame, column: str = FAILED) -> DataFrame:
    """Rows that fail no rule, without the flag column."""
    return flagged.where(F.size(column) == 0).drop(column)


def failures(flagged: DataFrame, column: str = FAILED, rule_column: str = "failure_rule") -> DataFrame:
    """One row per (row, failed rule), with the rule name in ``rule_column``."""
    return (
        flagged.where(F.size(column) > 0)
        .withColumn(rule_column, F.explode(column))
        .drop(column)
    )
