"""Data-quality rules compiled into one aggregate, with a gate that stops a write.

Every rule of a report is evaluated in the same single pass (one ``agg`` with a count
per rule), instead of one action per rule.  A report row is
``rule, violations, total_rows, passed``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A named rule: ``violations`` is a Column aggregate counting offending rows."""

    name: str
    violations: Column


def not_null(column: str, name: str | None = None) -> Rule:
    """Rows whose column is NULL."""
    return Rule(name or f"{column}_not_null", F.count_if(F.col(column).isNull()))


def unique(column: str, name: str | None = None) -> Rule:
    """Rows minus distinct values, with NULL counting as one value.

    ``count_distinct`` ignores NULLs, so one is added back when any NULL is present.
    """
    distinct = F.count_distinct(F.col(column)) + F.max(F.col(column).isNull().cast("int"))
    return Rule(name or f"{column}_unique", F.count(F.lit(1)) - F.coalesce(distinct, F.lit(0)))


def non_negative(column: str, name: str | None = None) -> Rule:
    """Values below zero; NULL and NaN pass."""
    return Rule(name or f"{column}_non_negative", F.count_if(F.col(column) < 0))


def report(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Evaluate all rules in one aggregate and return one row per rule."""
    row = df.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.coalesce(r.violations, F.lit(0)).cast("long").alias(f"_v{i}") for i, r in enumerate(rules)],
    )
    stacked = F.explode(
        F.array(*[F.struct(F.lit(r.name).alias("rule"), F.col(f"_v{i}").alias("violations")) for i, r in enumerate(rules)])
    )
    return row.select(stacked.alias("r"), "_total").select(
        F.col("r.rule").alias("rule"),
        F.col("r.violations").alias("violations"),
        F.col("_total").cast("long").alias("total_rows"),
        (F.col("r.violations") == 0).alias("passed"),
    )


class QualityGateFailed(RuntimeError):
    def __init__(self, failed: list):
        self.failed = failed
        super().__init__("quality gate failed: " + ", ".join(f"{r.rule}={r.violations}" for r in failed))


def gate(df: DataFrame, rules: list[Rule]) -> list:
    """Evaluate the report (one small action) and raise when any rule fails.

    Returns the report rows, a handful of small values, when every rule passes.
    """
    rows = report(df, rules).collect()
    failed = [r for r in rows if not r.passed]
    if failed:
        raise QualityGateFailed(failed)
    return rows


def silver_rules(key: str, money: str | None) -> list[Rule]:
    """Key completeness, key uniqueness and, when given, non-negative money."""
    rules = [not_null(key, "key_not_null"), unique(key, "key_unique")]
    if money is not None:
        rules.append(non_negative(money, "money_non_negative"))
    return rules
