"""Queries that run data quality checks on incoming reports, the raw table and the star schema."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tremorlake import schemas
from tremorlake.operators import quality
from tremorlake.plans import models
from tremorlake.plans.star import build_star_schema
from tremorlake.plans.warehouse import Warehouse
from tremorlake.queries.inputs import first_load
from tremorlake.queries.star import STAGED_EVENTS
from tremorlake.sources.dataset import read_table, read_tables, table_path
from tremorlake.sources.tables import create_small_df

_EVENT_TABLES = ("quake_reports", "stored_quakes")
_ACCEPTED_VALUES = {"status": schemas.STATUSES, "tsunami": schemas.TSUNAMI_FLAGS}
_FAILURE_COUNT_TEMPLATES = {
    "not_null": "SELECT count(*) FROM {model} WHERE {column} IS NULL",
    "unique": "SELECT count(*) FROM (SELECT 1 FROM {model} GROUP BY {column} HAVING count({column}) > 1)",
    "accepted_values": "SELECT count(DISTINCT {column}) FROM {model} WHERE {column} NOT IN {accepted}",
    "relationships": "SELECT count({column}) FROM {model} ANTI JOIN {parent} USING ({column})",
}


def star_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all six models regardless of failures and return the failure count for each of the 40 data tests."""
    warehouse = Warehouse.temporary(spark)
    build_star_schema(
        read_table(spark, data_dir, "stored_quakes"),
        warehouse,
        skip_after_failure=False,
    )
    return warehouse.test_results.read().drop("build_no")


STAR_DATA_TESTS_SQL = "WITH {models} {tests}".format(
    models=", ".join(
        f"{m.name} AS (SELECT DISTINCT {', '.join(m.schema.names)} FROM {STAGED_EVENTS})"
        for m in models.MODELS
    ),
    tests=" UNION ALL ".join(
        f"""SELECT '{model.name}' AS model, '{test.column}' AS column_name, '{test.name}' AS test_name,
            ({_FAILURE_COUNT_TEMPLATES[test.name].format(model=model.name, **vars(test))}) AS failures"""
        for model in models.MODELS
        for test in model.tests
    ),
)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each event field of the reports and flag required fields that contain any."""
    return quality.null_profile(
        read_table(spark, data_dir, "quake_reports"), schemas.EVENT
    )


CHECK_NOT_NULL_SQL = f"""
SELECT column_name, column_name IN {schemas.REQUIRED_FIELDS} AS required, total_rows, total_rows - filled AS null_rows,
       NOT required OR null_rows = 0 AS passed
FROM (SELECT count(*) AS total_rows, count(COLUMNS(* EXCLUDE (report_id, received_at))) FROM quake_reports)
UNPIVOT (filled FOR column_name IN ({", ".join(schemas.EVENT.names)}))
"""


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate event ids in the reports and key collisions in the network and location dimensions."""
    reports_df, events_df = read_tables(spark, data_dir, *_EVENT_TABLES)
    star_views = models.star_views(events_df)
    duplicates_by_check = {
        "report_event_id": quality.check_unique(reports_df, "event_id"),
        "network_event_code": quality.check_unique(
            star_views["network_dim"], "network_event_code"
        ),
        "location_key": quality.check_unique(
            star_views["location_dim"], "location_key"
        ),
    }
    duplicate_dfs = [
        df.selectExpr(f"'{name}' AS check_name", "*")
        for name, df in duplicates_by_check.items()
    ]
    return reduce(DataFrame.union, duplicate_dfs).withColumnRenamed(
        "value", "key_value"
    )


CHECK_UNIQUE_SQL = f"""
WITH keys AS (
    SELECT 'report_event_id' AS check_name, event_id AS key_value FROM quake_reports
    UNION ALL SELECT 'network_event_code', code FROM (SELECT DISTINCT code, network, sources FROM stored_quakes)
    UNION ALL SELECT 'location_key', location_key FROM (SELECT DISTINCT location_key, country, region FROM {STAGED_EVENTS}))
SELECT check_name, key_value, count(*) AS occurrences FROM keys GROUP BY ALL HAVING count(key_value) > 1
"""


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid statuses and tsunami flags in incoming and stored events."""
    violation_dfs = [
        quality.check_accepted_values(
            read_table(spark, data_dir, table), column, accepted
        ).selectExpr(
            f"'{table}' AS table_name",
            f"'{column}' AS column_name",
            "value AS bad_value",
            "occurrences",
        )
        for table in _EVENT_TABLES
        for column, accepted in _ACCEPTED_VALUES.items()
    ]
    return reduce(DataFrame.union, violation_dfs)


CHECK_ACCEPTED_VALUES_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {column}::TEXT AS bad_value, count(*) AS occurrences
        FROM {table} WHERE {column} NOT IN {accepted} GROUP BY {column}"""
    for table in _EVENT_TABLES
    for column, accepted in _ACCEPTED_VALUES.items()
)


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fact rows with an orphaned date or location key when the dimensions lag one load behind."""
    events_df = read_table(spark, data_dir, "stored_quakes")
    fact_df = models.star_views(events_df)["fact_table"].select(
        "event_id", "date_key", "location_key"
    )
    stale_views = models.star_views(first_load(events_df))
    orphan_dfs = [
        quality.check_relationships(
            fact_df, model.key, stale_views[model.name], model.key
        ).selectExpr(
            "event_id", f"'{model.key}' AS column_name", f"{model.key} AS missing_key"
        )
        for model in (models.DATE_DIM, models.LOCATION_DIM)
    ]
    return reduce(DataFrame.union, orphan_dfs)


CHECK_RELATIONSHIPS_SQL = f"""
SELECT event_id, column_name, missing_key
FROM (SELECT event_id, in_first_load, date_key, location_key FROM {STAGED_EVENTS})
UNPIVOT (missing_key FOR column_name IN (date_key, location_key))
QUALIFY NOT bool_or(in_first_load) OVER (PARTITION BY column_name, missing_key)
"""


def check_model_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try appending both event tables to the raw table as is. One is written; return the other's schema mismatches."""
    raw_table = Warehouse.temporary(spark).raw
    mismatches = []
    for name in _EVENT_TABLES:
        try:
            raw_table.append(spark.read.parquet(table_path(data_dir, name)))
        except quality.ContractError as error:
            mismatches += [(name, *mismatch) for mismatch in error.mismatches]
    columns = dict.fromkeys(
        ("table_name", *quality.ColumnMismatch._fields), schemas.STRING
    )
    return create_small_df(spark, mismatches, schemas.struct(**columns))


def check_load_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw table constraints that each report would violate."""
    return quality.check_load_constraints(
        read_table(spark, data_dir, "quake_reports"), "report_id"
    )


_CONSTRAINT_CHECKS = [
    *((name, "not_null", f"{name} IS NULL") for name in schemas.REQUIRED_FIELDS),
    *(
        (name, "too_long", f"length({name}) > {limit}")
        for name, limit in schemas.TEXT_LIMITS.items()
    ),
    (
        "event_id",
        "duplicate_key",
        "report_id > (SELECT min(report_id) FROM quake_reports WHERE event_id = r.event_id)",
    ),
]
CHECK_LOAD_CONSTRAINTS_SQL = " UNION ".join(
    f"SELECT report_id, '{column}' AS column_name, '{rule}' AS rule_name FROM quake_reports r WHERE {violation_predicate}"
    for column, rule, violation_predicate in _CONSTRAINT_CHECKS
)
