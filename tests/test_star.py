from datetime import datetime, timezone

import pytest
from tests.compare import assert_rows_equal
from tests.naive import location_key
from tests.samples import make_dataframe, stored
from tremorlake import schemas
from tremorlake.operators import joins
from tremorlake.plans import data_tests, models
from tremorlake.queries import star as queries
from tremorlake.sources.tables import Table


def test_models_define_forty_data_tests():
    assert sum(len(model.tests) for model in models.MODELS) == 40


def test_each_data_test_type_counts_violations(spark):
    df = make_dataframe(
        spark,
        schemas.struct(key=schemas.STRING),
        [{"key": key} for key in ("a", "b", "b", "B", None, None)],
    )
    parents = {"parent": spark.range(2).selectExpr("'a' AS key")}
    expected = {
        data_tests.not_null("key")[0]: 2,
        data_tests.unique("key"): 1,
        data_tests.accepted_values("key", ["a"]): 2,
        data_tests.relationship("key", "parent"): 3,
    }
    assert data_tests.count_failures(df, list(expected), parents) == expected
    assert {
        test: data_tests.find_violations(df, test, parents).count() for test in expected
    } == expected


def test_key_missing_from_large_dimension_is_null_in_fact_table(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 150)
    views = models.star_views(
        make_dataframe(
            spark, schemas.RAW_EVENT, [*map(stored, "abc"), stored("d", code=None)]
        )
    )
    views["network_dim"] = views["network_dim"].where("NOT network_event_code <=> 'b'")
    fact = models.FACT_TABLE.rows(views).select("event_id", "network_event_code")
    assert_rows_equal(fact, [("a", "a"), ("b", None), ("c", "c"), ("d", None)])


def test_incremental_builds_report_outcomes_and_row_counts(spark, data_dir, table):
    projections = {
        "staging_table": lambda row: (row["event_id"],),
        "date_dim": lambda row: (
            row["event_time"].date(),
            row["year"],
            row["month"],
            row["day"],
        ),
        "network_dim": lambda row: (row["code"], row["network"], row["sources"]),
        "location_dim": lambda row: (location_key(row), row["country"], row["region"]),
        "event_info_dim": lambda row: (row["event_id"],),
        "fact_table": lambda row: (row["event_id"],),
    }
    keys_by_model = {name: [] for name in projections}
    expected = []
    for build_no, year in enumerate((2023, 2024, 9999), start=1):
        source_rows = [
            row
            for row in table("stored_quakes")
            if row["event_time"] < datetime(year, 1, 1, tzinfo=timezone.utc)
        ]
        failed = {
            "staging_table": any(row["tsunami"] not in (0, 1) for row in source_rows),
            "event_info_dim": any(
                row["status"] not in (None, "automatic", "reviewed", "deleted")
                for row in source_rows
            ),
        }
        for name, project in projections.items():
            incoming_keys, existing_keys = [
                row[0] for row in set(map(project, source_rows))
            ], set(keys_by_model[name]) - {None}
            if name in ("network_dim", "location_dim"):
                failed[name] = None in incoming_keys or len(set(incoming_keys)) < len(
                    incoming_keys
                )
            skipped = name != "staging_table" and failed["staging_table"]
            skipped |= name == "fact_table" and (
                failed["network_dim"] or failed["location_dim"]
            )
            inserted_keys = (
                []
                if skipped
                else [key for key in incoming_keys if key not in existing_keys]
            )
            keys_by_model[name] += inserted_keys
            outcome = (
                "skipped" if skipped else "failed" if failed.get(name) else "passed"
            )
            expected.append(
                (build_no, name, outcome, len(inserted_keys), len(keys_by_model[name]))
            )
    assert_rows_equal(queries.build_star_schema(spark, data_dir), expected)
