"""Declarative data tests, evaluated in a single query per table."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, lit, posexplode, when

from tremorlake import schemas
from tremorlake.operators import quality

# ``value`` is the offending value or, for row-level tests, the whole row as JSON.
VIOLATION_SCHEMA = schemas.struct(
    column_name=schemas.STRING,
    test_name=schemas.STRING,
    value=schemas.STRING,
    occurrences=schemas.LONG,
)

_FAILURES_PER_VALUE = {
    "not_null": "occurrences",
    "unique": "if(occurrences > 1, 1, 0)",
    "accepted_values": "1",
    "relationships": "if(in_parent, 0, occurrences)",
}


@dataclass(frozen=True)
class DataTest:
    """A data quality rule for a single column."""

    name: str
    column: str
    accepted: tuple = ()
    parent: str | None = None


def not_null(*columns: str) -> tuple[DataTest, ...]:
    return tuple(DataTest("not_null", column) for column in columns)


def unique(column: str) -> DataTest:
    return DataTest("unique", column)


def accepted_values(column: str, accepted: Sequence) -> DataTest:
    return DataTest("accepted_values", column, accepted=tuple(accepted))


def relationship(column: str, parent: str) -> DataTest:
    """Create a foreign key test: every non-null value must exist in the same-named column of table ``parent``."""
    return DataTest("relationships", column, parent=parent)


def count_failures(
    df: DataFrame, tests: Sequence[DataTest], parents: Mapping[str, DataFrame]
) -> dict[DataTest, int]:
    """Count the rows :func:`find_violations` would return for each test, in one scan and without a join.

    Each row emits at most one value per test. These values are aggregated together with the parent
    tables' keys, and each test's failure count is derived from the value counts.
    """
    exploded = df.select(
        posexplode(array(*map(_value_to_count, tests))).alias("test", "value")
    )
    value_dfs = [
        exploded.where("value IS NOT NULL").withColumn("in_parent", lit(False))
    ]
    for index, test in enumerate(tests):
        if test.parent:
            value_dfs.append(
                parents[test.parent].selectExpr(
                    str(index), f"string({test.column})", "true"
                )
            )
    value_counts = (
        reduce(DataFrame.union, value_dfs)
        .groupBy("test", "value")
        .agg(
            expr("count_if(NOT in_parent) AS occurrences"),
            expr("any(in_parent) AS in_parent"),
        )
    )
    failures_expr = f"sum(array({', '.join(_FAILURES_PER_VALUE[test.name] for test in tests)})[test])"
    failure_counts = dict(
        value_counts.groupBy("test").agg(expr(failures_expr)).collect()
    )
    return {test: failure_counts.get(index, 0) for index, test in enumerate(tests)}


def find_violations(
    df: DataFrame, test: DataTest, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one ``VIOLATION_SCHEMA`` row per failure of ``test``."""
    row_level_exprs = (
        f"to_json(struct({', '.join(df.columns)})) AS value",
        "1L AS occurrences",
    )
    match test.name:
        case "not_null":
            failures = quality.check_not_null(df, test.column).selectExpr(
                *row_level_exprs
            )
        case "unique":
            failures = quality.check_unique(df, test.column)
        case "accepted_values":
            failures = quality.check_accepted_values(df, test.column, test.accepted)
        case "relationships":
            orphans = quality.check_relationships(
                df, test.column, parents[test.parent], test.column
            )
            failures = orphans.selectExpr(*row_level_exprs)
        case _:
            raise ValueError(f"unknown data test {test.name!r}")
    return failures.selectExpr(
        f"'{test.column}' AS column_name", f"'{test.name}' AS test_name", "*"
    )


def violation_condition(test: DataTest) -> Column:
    """Return the row-level failure condition for ``test``. Always false for tests that compare rows."""
    return (
        _value_to_count(test).isNotNull()
        if test.name in ("not_null", "accepted_values")
        else lit(False)
    )


def _value_to_count(test: DataTest) -> Column:
    if test.name == "not_null":
        return expr(f"if({test.column} IS NULL, 'null', NULL)")
    value = col(test.column)
    return (
        when(~value.isin(*test.accepted), value)
        if test.name == "accepted_values"
        else value
    ).cast("string")
