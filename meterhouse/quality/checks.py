"""Data quality checks, declared per model and column.

Each model is scanned once, regardless of the number of checks. Every check selects its candidate
violations from that scan, and a single aggregation counts them all.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when, zeroifnull

from meterhouse.functions.quoting import literal, quoted
from meterhouse.operators.relational import union_all
from meterhouse.operators.sizes import broadcast_if_small
from meterhouse.session import create_small_dataframe

log = logging.getLogger(__name__)

Models = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Check:
    """A rule for one column of one model. All checks except :class:`NotNull` ignore nulls."""

    model: str
    column: str

    name: ClassVar[str]
    # Maximum number of rows in which a candidate value may occur without violating the rule.
    allowed_rows: ClassVar[int] = 0
    # Whether failures are counted per row rather than per distinct value.
    counts_rows: ClassVar[bool] = False

    def suspect_sql(self) -> str:
        """Return the SQL predicate that selects candidate violations."""
        return f"{quoted(self.column)} IS NOT NULL"

    def needs(self) -> list[tuple[str, str]]:
        """Return the ``(model, column)`` pairs that the check depends on."""
        return [(self.model, self.column)]


@dataclass(frozen=True)
class Unique(Check):
    """Check that no value occurs in more than one row."""

    name = "unique"
    allowed_rows = 1


@dataclass(frozen=True)
class NotNull(Check):
    """Check that the column contains no nulls."""

    name = "not_null"
    counts_rows = True

    def suspect_sql(self) -> str:
        return f"{quoted(self.column)} IS NULL"


@dataclass(frozen=True)
class AcceptedValues(Check):
    """Check that every value is one of ``values``."""

    values: tuple[str | int, ...]

    name = "accepted_values"

    def suspect_sql(self) -> str:
        literals = (literal(v) if isinstance(v, str) else str(v) for v in self.values)
        return f"{quoted(self.column)} NOT IN ({', '.join(literals)})"


@dataclass(frozen=True)
class Relationship(Check):
    """Check referential integrity: every value must exist in the parent model's column."""

    parent_model: str
    parent_column: str

    name = "relationships"
    counts_rows = True

    def needs(self) -> list[tuple[str, str]]:
        return [*super().needs(), (self.parent_model, self.parent_column)]


def find_violations(
    models: Models, checks: Sequence[Check], include_columns: Sequence[str]
) -> DataFrame:
    """Return the rows that fail row-level checks, once per failed check.

    The result has ``column_name``, the ``include_columns`` and the failing ``value`` as a string.
    """
    if any(check.allowed_rows for check in checks):
        raise ValueError(
            "Uniqueness is a matter of values, not rows: use offending_values"
        )
    checks_by_id = dict(enumerate(checks))
    violations = _exclude_parent_matches(
        _candidate_violations(models, checks_by_id, include_columns),
        models,
        checks_by_id,
    )
    with_metadata = violations.join(_check_metadata(models, checks_by_id), "check")
    return with_metadata.select("column_name", *include_columns, "value")


def offending_values(models: Models, checks: Sequence[Check]) -> DataFrame:
    """Return each failing ``value`` and its ``n_records``, per ``model`` and ``column_name``."""
    violation_counts = _count_violations(models, dict(enumerate(checks)))
    return violation_counts.select("model", "column_name", "value", "n_records")


def quality_report(models: Models, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check with its number of ``failures`` and whether it ``passed``.

    A check whose model or column is missing fails with null ``failures``; the others still run.
    """
    available_columns = {
        (name, column.lower()) for name, df in models.items() for column in df.columns
    }
    runnable_checks = {}
    for check_id, check in enumerate(checks):
        if all(
            (model, column.lower()) in available_columns
            for model, column in check.needs()
        ):
            runnable_checks[check_id] = check
        else:
            log.warning("Cannot run %s: a model or column is absent", check)

    report = _check_metadata(models, dict(enumerate(checks)))
    failures = lit(None).cast("bigint")
    if runnable_checks:
        violations_by_check = _count_violations(models, runnable_checks).groupBy(
            "check"
        )
        report = report.join(
            violations_by_check.agg(
                expr("sum(if(counts_rows, n_records, 1)) AS found")
            ),
            "check",
            "left",
        )
        failures = when(
            col("check").isin(list(map(str, runnable_checks))), zeroifnull("found")
        )
    return report.select(
        "model",
        "column_name",
        "check_name",
        failures.alias("failures"),
        failures.eqNullSafe(0).alias("passed"),
    )


def _count_violations(models: Models, checks: Mapping[int, Check]) -> DataFrame:
    value_counts = (
        _candidate_violations(models, checks)
        .groupBy("check", "value")
        .agg(expr("count(*) n_records"))
    )
    over_threshold = value_counts.join(_check_metadata(models, checks), "check").filter(
        "n_records > allowed_rows"
    )
    return _exclude_parent_matches(over_threshold, models, checks)


def _candidate_violations(
    models: Models, checks: Mapping[int, Check], include_columns: Sequence[str] = ()
) -> DataFrame:
    """Return each row once per ``check`` whose predicate it matches, with the checked ``value``."""

    def scan_model(model: str) -> DataFrame:
        value_exprs = [
            f"if({check.suspect_sql()}, coalesce(CAST({quoted(check.column)} AS string), ''), NULL)"
            f" AS `{check_id}`"
            for check_id, check in checks.items()
            if check.model == model
        ]
        wide = models[model].selectExpr(*include_columns, *value_exprs)
        return wide.unpivot(list(include_columns), None, "check", "value").filter(
            "value IS NOT NULL"
        )

    return union_all(
        map(scan_model, dict.fromkeys(check.model for check in checks.values()))
    )


def _exclude_parent_matches(
    candidates: DataFrame, models: Models, checks: Mapping[int, Check]
) -> DataFrame:
    """Drop the candidates of relationship checks whose value exists in the parent model."""

    def select_parent_keys(check_id: int, check: Relationship) -> DataFrame:
        [(_, data_type)] = models[check.model].select(quoted(check.column)).dtypes
        value_expr = (
            f"CAST(try_cast({quoted(check.parent_column)} AS {data_type}) AS string)"
        )
        return models[check.parent_model].selectExpr(
            f"'{check_id}' AS check", f"{value_expr} AS value"
        )

    parent_keys = [
        select_parent_keys(*entry)
        for entry in checks.items()
        if isinstance(entry[1], Relationship)
    ]
    if not parent_keys:
        return candidates
    return candidates.join(
        broadcast_if_small(union_all(parent_keys)), ["check", "value"], "left_anti"
    )


def _check_metadata(models: Models, checks: Mapping[int, Check]) -> DataFrame:
    rows = (
        (
            str(check_id),
            check.model,
            check.column,
            check.name,
            check.allowed_rows,
            check.counts_rows,
        )
        for check_id, check in checks.items()
    )
    schema = (
        "check string, model string, column_name string, check_name string, allowed_rows int, "
        "counts_rows boolean"
    )
    return broadcast_if_small(
        create_small_dataframe(next(iter(models.values())).sparkSession, rows, schema)
    )
