import json

import pytest
from pyspark.sql.types import StructField
from tests.compare import assert_rows_equal
from tests.samples import make_dataframe, make_message
from tremorlake import schemas
from tremorlake.plans.migrate import (
    migrate_log,
    migrated_log_table,
    unmigrated_messages_table,
)

OLD_FIELDS = [
    {"name": "count", "type": "int"},
    {"name": "note", "type": ["null", "string"]},
]


@pytest.fixture
def schema_files(tmp_path):
    def write_schemas(target_fields: list[dict]) -> dict[int, str]:
        for schema_id, fields in ((1, OLD_FIELDS), (2, target_fields)):
            (tmp_path / f"{schema_id}.avsc").write_text(
                json.dumps({"type": "record", "name": "R", "fields": fields})
            )
        return {schema_id: str(tmp_path / f"{schema_id}.avsc") for schema_id in (1, 2)}

    return write_schemas


def test_migration_resolves_fields_by_name_and_is_idempotent(
    spark, warehouse, schema_files
):
    schema_paths = schema_files(
        [
            {"name": "problem", "type": "string", "default": "é"},
            {"name": "count", "type": "double"},
        ]
    )
    # Every message except the first is deliberately corrupted.
    payloads = [
        b"\0\0\0\0\1\4\2\2x rest",
        None,
        b"\1\0\0\0\1",
        b"\0\0\0\0\3\4\0",
        b"\0\0\0\0\1\4",
    ]
    log_df = make_dataframe(
        spark,
        schemas.MESSAGE,
        [make_message(0, *entry) | {"msg_key": b"k"} for entry in enumerate(payloads)],
    )
    assert migrate_log(log_df, schema_paths, 2, warehouse) == 4
    expected_errors = zip(
        payloads[1:], ["no_value", "bad_header", "unknown_schema", "bad_body"]
    )
    assert_rows_equal(
        unmigrated_messages_table(warehouse, 2).read().select("msg_value", "problem"),
        expected_errors,
    )
    for _ in range(2):
        log_df = migrated_log_table(warehouse, 2).read()
        assert_rows_equal(
            log_df.select("msg_key", "msg_value"),
            [(b"k", b"\0\0\0\0\2\4\xc3\xa9" + bytes(7) + b"\x40")],
        )
        assert migrate_log(log_df, schema_paths, 2, warehouse) == 0


@pytest.mark.parametrize(
    "name, kind", [("new", ["null", "int"]), ("count", "string"), ("note", "string")]
)
def test_rejects_backward_incompatible_target_schema(
    spark, warehouse, schema_files, name, kind
):
    with pytest.raises(ValueError, match=name):
        migrate_log(
            make_dataframe(spark, schemas.MESSAGE, []),
            schema_files([{"name": name, "type": kind}]),
            2,
            warehouse,
        )
    assert not migrated_log_table(warehouse, 2).exists()
