import os
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, expr

from tests.compare import assert_rows_equal
from tests.samples import make_dataframe, stored
from tremorlake import schemas
from tremorlake.operators import joins
from tremorlake.operators.quality import ContractError
from tremorlake.queries.quality import check_model_contract
from tremorlake.schemas import DOUBLE, INT, STRING
from tremorlake.sources import scratch
from tremorlake.sources.database import DatabaseTable
from tremorlake.sources.tables import create_small_df

ITEM_SCHEMA = schemas.struct(key=STRING, value=INT, part=INT)


@pytest.fixture
def items(warehouse):
    table = warehouse.table("items", ITEM_SCHEMA, ["part"])
    table.append(
        create_small_df(
            warehouse.spark, [("a", 1, 1), ("b", 1, 2), ("c", 1, 3)], ITEM_SCHEMA
        )
    )
    return table


def test_append_new_skips_existing_keys_but_always_inserts_null_keys(spark, items):
    for expected in (2, 1):
        incoming = create_small_df(
            spark, [("a", 2, 9), ("a ", 2, 1), (None, 2, 1)], ITEM_SCHEMA
        )
        assert items.append_new(incoming, ["key"]) == expected
    assert_rows_equal(
        items.read().where("value = 2").select("key"), [("a ",), (None,), (None,)]
    )


def test_contract_violation_raises_and_writes_nothing(spark, warehouse):
    table = warehouse.table("items", ITEM_SCHEMA)
    with pytest.raises(ContractError) as exc_info:
        table.append(
            spark.range(1).selectExpr("'a' AS key", "1L AS value", "0 AS other")
        )
    problems = {
        mismatch.column_name: mismatch.problem for mismatch in exc_info.value.mismatches
    }
    assert problems == {"value": "wrong_type", "part": "missing", "other": "unexpected"}
    assert not Path(table.path).exists()


def test_columns_can_be_added_but_not_dropped_or_retyped(spark, warehouse, items):
    evolved_schema = schemas.struct(key=STRING, part=INT, extra=DOUBLE)
    warehouse.table("items", evolved_schema, ["part"]).append(
        create_small_df(spark, [("d", 1, 0.5)], evolved_schema)
    )
    assert_rows_equal(
        items.read().where("part = 1"), [("a", 1, 1, None), ("d", None, 1, 0.5)]
    )
    retyped_schema = schemas.struct(ITEM_SCHEMA, value=STRING)
    with pytest.raises(ContractError):
        warehouse.table("items", retyped_schema, ["part"]).append(
            create_small_df(spark, [], retyped_schema)
        )


def test_upsert_moves_and_deletes_rows_without_rewriting_other_partitions(spark, items):
    untouched_files = {path for path in items.read().inputFiles() if "part=3" in path}
    items.upsert(
        create_small_df(spark, [("a", 2, 4), ("b", 0, 2), ("d", 2, 4)], ITEM_SCHEMA),
        ["key"],
        col("value") == 0,
    )
    expected = [("a", 2, 4), ("c", 1, 3), ("d", 2, 4)]
    assert_rows_equal(items.read(), expected)
    assert_rows_equal(spark.table(items.register("upserted", "items")), expected)
    assert untouched_files < set(items.read().inputFiles())
    assert [Path(folder).name for folder in items.superseded_folders()] == [
        "part=1",
        "part=2",
    ]


def test_large_upsert_shuffles_keys_instead_of_full_rows(
    spark, warehouse, monkeypatch, settings, stages
):
    def make_wide_rows(start: int, end: int, partition_sql: str):
        text_sql = " || ".join(
            f"sha2(string(id + {start} + {n}.5), 512)" for n in range(4)
        )
        return (
            spark.range(start, end, 1, 1)
            .selectExpr("nullif(id, 19999)", text_sql, partition_sql)
            .toDF("key", "text", "part")
        )

    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    existing = make_wide_rows(0, 20_000, "1")
    updates = make_wide_rows(19_900, 40_000, "if(id % 1000 = 0, 2, 1)")
    table = warehouse.table(
        "wide", schemas.struct(key=schemas.LONG, text=STRING, part=INT), ["part"]
    )
    table.append(existing)
    full_shuffle_bytes = sum(stage.shuffleWriteBytes() for stage in stages())
    table.upsert(updates, ["key"])
    assert sum(stage.shuffleWriteBytes() for stage in stages()) < full_shuffle_bytes / 5
    assert_rows_equal(table.read(), existing.where("key < 19900").union(updates))


def test_anti_join_is_correct_with_saturated_bloom_filter(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "_FILTER_WORDS", 2)
    odd_ids = joins.Lookup.of(spark.range(1, 2000, 2))
    assert_rows_equal(
        joins.null_safe_anti_join(spark.range(2000), odd_ids, ["id"]),
        spark.range(0, 2000, 2),
    )


def test_table_with_relative_path_can_be_registered(spark, items):
    relative_table = replace(items, path=os.path.relpath(items.path))
    assert_rows_equal(
        spark.table(relative_table.register("nearby", "items")), items.read()
    )


def test_failed_replace_leaves_table_unchanged(items):
    original = items.read()
    with pytest.raises(SparkRuntimeException):
        items.replace(
            original.withColumn(
                "value", expr("if(key = 'c', raise_error('lost executor'), 2)")
            )
        )
    assert_rows_equal(items.read(), original)
    assert items.replace(original.where("key = 'a'")) == 1
    assert_rows_equal(items.read(), [("a", 1, 1)])


def test_database_preserves_edge_case_strings_and_skips_existing_ids(spark):
    table = DatabaseTable(
        spark, "jdbc:derby:memory:odd_text;create=true", "seismic.events", connections=2
    )
    events = [
        stored("a", place="北" * 40_000),
        stored("a ", status=None),
        stored("A"),
        stored("🌋" * 50, place=""),
    ]
    for batch in (events[:2], events):
        table.create_if_absent()
        table.append_new(make_dataframe(spark, schemas.RAW_EVENT, batch))
    assert_rows_equal(table.read(), make_dataframe(spark, schemas.RAW_EVENT, events))


def test_postgresql_ddl_declares_primary_key_and_column_types(spark):
    schema_ddl, table_ddl = DatabaseTable(
        spark, "jdbc:postgresql://host.invalid/db", "seismic.events"
    ).definition()
    assert schema_ddl == "CREATE SCHEMA seismic"
    for fragment in (
        '"event_id" VARCHAR(50) NOT NULL',
        '"place" TEXT,',
        '"region" TEXT',
        'PRIMARY KEY ("event_id")',
    ):
        assert fragment in table_ddl


def test_raw_contract_fails_for_reports_and_passes_for_stored_events(spark, data_dir):
    expected = [
        ("report_id", "unexpected", None, "bigint"),
        ("received_at", "unexpected", None, "timestamp"),
    ]
    expected += [
        (name, "wrong_type", "timestamp", "bigint")
        for name in ("event_time", "updated_time")
    ]
    expected += [
        (name, "missing", "int", None) for name in ("year", "month", "day", "hour")
    ]
    expected += [(name, "missing", "string", None) for name in ("country", "region")]
    assert_rows_equal(
        check_model_contract(spark, data_dir),
        [("quake_reports", *row) for row in expected],
    )


def test_scratch_folder_is_under_configured_checkpoint_dir(spark):
    assert spark.sparkContext.getConf().get(
        "spark.checkpoint.dir"
    ) in scratch.create_scratch_folder(spark, "trial")


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
