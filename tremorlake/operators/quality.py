"""Data quality checks. Each check returns its violations, so an empty result means it passed."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from tremorlake import schemas
from tremorlake.operators.joins import lookup_join


class ColumnMismatch(NamedTuple):
    """A column that is missing, unexpected or of the wrong type according to a schema contract."""

    column_name: str
    problem: str
    expected_type: str | None
    actual_type: str | None


class ContractError(ValueError):
    """Raised when a DataFrame does not match the target table's schema contract."""

    def __init__(self, mismatches: list[ColumnMismatch]):
        super().__init__(
            "; ".join(
                "{}: {} (expected {}, got {})".format(*mismatch)
                for mismatch in mismatches
            )
        )
        self.mismatches = mismatches


def check_contract(df: DataFrame, contract: StructType) -> list[ColumnMismatch]:
    """Compare column names and exact types against the contract, ignoring order and nullability."""
    expected = {field.name: field.dataType.simpleString() for field in contract}
    actual = dict(df.dtypes)
    mismatches = []
    for name in expected | actual:
        if expected.get(name) != actual.get(name):
            problem = (
                "missing"
                if name not in actual
                else "unexpected" if name not in expected else "wrong_type"
            )
            mismatches.append(
                ColumnMismatch(name, problem, expected.get(name), actual.get(name))
            )
    return mismatches


def enforce_contract(df: DataFrame, contract: StructType) -> DataFrame:
    """Return ``df`` in the contract's column order, or raise :class:`ContractError` on any mismatch."""
    if mismatches := check_contract(df, contract):
        raise ContractError(mismatches)
    return df if df.columns == contract.names else df.select(contract.names)


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    return df.where(col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Return ``(value, occurrences)`` for each duplicated non-null value."""
    return _count_occurrences(df.where(col(column).isNotNull()), column).where(
        "occurrences > 1"
    )


def check_accepted_values(df: DataFrame, column: str, accepted: Sequence) -> DataFrame:
    """Return ``(value, occurrences)`` for each value not in ``accepted``. Nulls are allowed."""
    return _count_occurrences(df.where(~col(column).isin(*accepted)), column)


def check_relationships(
    child_df: DataFrame, column: str, parent_df: DataFrame, parent_column: str
) -> DataFrame:
    """Return the child rows whose non-null foreign key has no match in the parent."""
    parent_keys = parent_df.select(col(parent_column).alias(column)).distinct()
    return lookup_join(
        child_df.where(col(column).isNotNull()), parent_keys, [column], "left_anti"
    )


def null_profile(df: DataFrame, schema: StructType) -> DataFrame:
    """Count nulls for every field of ``schema`` in one pass. A required field fails if it has any."""
    counts = df.agg(
        count("*").alias("_rows"),
        *(F.expr(f"count({name}) AS {name}") for name in schema.names),
    )
    stack_args = ", ".join(
        f"'{field.name}', {not field.nullable}, _rows, _rows - {field.name}"
        for field in schema
    )
    profile = counts.selectExpr(
        f"stack({len(schema)}, {stack_args}) AS (column_name, required, total_rows, null_rows)"
    )
    return profile.selectExpr("*", "NOT required OR null_rows = 0 AS passed")


def any_required_null(required: Sequence[str] = schemas.REQUIRED_FIELDS) -> Column:
    return F.expr(" OR ".join(["false", *(f"{name} IS NULL" for name in required)]))


def over_limit(limits: Mapping[str, int] = schemas.TEXT_LIMITS) -> Column:
    """Return a condition that is true if any string exceeds the raw table's length limit. Never null."""
    return F.expr(
        f"coalesce({' OR '.join(_length_violation_predicates(limits).values())}, false)"
    )


def check_load_constraints(
    df: DataFrame, row_id: str, key: str = "event_id"
) -> DataFrame:
    """Return ``(row_id, column_name, rule_name)`` for each raw table constraint that a row would violate.

    Rows with the same ``row_id`` count as one row. Among rows with the same key, all but the lowest
    ``row_id`` violate the primary key.
    """
    rules = [(name, "not_null", f"{name} IS NULL") for name in schemas.REQUIRED_FIELDS]
    rules += [
        (name, "too_long", expr)
        for name, expr in _length_violation_predicates(schemas.TEXT_LIMITS).items()
    ]
    stack_args = ", ".join(f"'{name}', '{rule}', {expr}" for name, rule, expr in rules)
    violations = (
        df.where(any_required_null() | over_limit())
        .selectExpr(
            row_id,
            f"stack({len(rules)}, {stack_args}) AS (column_name, rule_name, broken)",
        )
        .where("broken")
        .drop("broken")
        .distinct()
    )
    keyed_df = df.where(col(key).isNotNull())
    # Join on the row id rather than the key to avoid skew from heavily duplicated keys.
    first_row_ids = keyed_df.groupBy(key).agg(F.min(row_id).alias(row_id))
    duplicates = (
        keyed_df.select(row_id).distinct().join(first_row_ids, row_id, "left_anti")
    )
    return violations.unionByName(
        duplicates.selectExpr(
            row_id, f"'{key}' AS column_name", "'duplicate_key' AS rule_name"
        )
    )


def _length_violation_predicates(limits: Mapping[str, int]) -> dict[str, str]:
    return {name: f"length({name}) > {limit}" for name, limit in limits.items()}


def _count_occurrences(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(col(column).cast("string").alias("value")).agg(
        count("*").alias("occurrences")
    )
