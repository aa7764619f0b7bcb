"""Migrate a message log to another record schema using Avro schema resolution rules."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when
from pyspark.sql.types import StructField, StructType

from tremorlake import schemas
from tremorlake.functions.avro import from_avro, record_defaults, record_schema
from tremorlake.plans.warehouse import Warehouse
from tremorlake.schemas import DOUBLE, INT, LONG
from tremorlake.session import run_concurrently
from tremorlake.sources.files import SharedPath
from tremorlake.sources.messages import message_value, schema_id, strip_frame
from tremorlake.sources.scratch import materialize
from tremorlake.sources.tables import Table

# Type promotions that Avro allows, as (writer type, reader type) pairs.
TYPE_PROMOTIONS = ((INT, LONG), (INT, DOUBLE), (LONG, DOUBLE))


def migrated_log_table(warehouse: Warehouse, target_id: int) -> Table:
    return warehouse.table(f"message_log_schema_{target_id}", schemas.MESSAGE)


def unmigrated_messages_table(warehouse: Warehouse, target_id: int) -> Table:
    """Return the dead-letter table of messages that failed to migrate.

    Messages are stored unchanged with their ``problem``: no_value, bad_header, unknown_schema or bad_body.
    """
    return warehouse.table(
        f"unmigrated_to_schema_{target_id}",
        schemas.struct(schemas.MESSAGE, problem=schemas.STRING),
    )


def migrate_log(
    log_df: DataFrame,
    schema_files: Mapping[int, str],
    target_id: int,
    warehouse: Warehouse,
) -> int:
    """Re-encode each message with the schema ``target_id`` and return the number of failures.

    Each message is decoded with the ``.avsc`` file for its own schema id. Fields are matched by name, and
    missing fields take their default. Keys, partitions and offsets are preserved. A target that cannot read
    one of the writer schemas is rejected before anything is written. No shuffle is required.
    """
    avsc_by_id = {
        writer_id: SharedPath(warehouse.spark, path).read_text()
        for writer_id, path in schema_files.items()
    }
    target = record_schema(avsc_by_id[target_id])
    defaults = record_defaults(avsc_by_id[target_id])
    writers = {writer_id: record_schema(avsc) for writer_id, avsc in avsc_by_id.items()}
    resolved = [
        _resolve_to_reader_schema(col(f"as_{writer_id}"), writer, target, defaults)
        for writer_id, writer in writers.items()
    ]

    framed = log_df.select(schemas.MESSAGE.names).withColumns(
        {"schema_id": schema_id(), "body": strip_frame()}
    )
    bodies = {
        writer_id: when(col("schema_id") == writer_id, col("body"))
        for writer_id in writers
    }
    decoded = framed.withColumns(
        {
            f"as_{writer_id}": from_avro(bodies[writer_id], writer)
            for writer_id, writer in writers.items()
        }
    )
    problem_expr = f"""CASE
        WHEN msg_value IS NULL THEN 'no_value'
        WHEN schema_id IS NULL THEN 'bad_header'
        WHEN schema_id NOT IN ({", ".join(map(str, writers))}) THEN 'unknown_schema'
        WHEN record IS NULL THEN 'bad_body' END AS problem"""
    records = decoded.withColumn("record", coalesce(*resolved))
    records = records.selectExpr(*schemas.MESSAGE.names, problem_expr, "record.*")
    positional_schema = StructType(
        [
            StructField(f"field_{i}", field.dataType, field.nullable)
            for i, field in enumerate(target)
        ]
    )
    value = when(
        isnull("problem"), message_value(positional_schema, target_id)
    ).otherwise(col("msg_value"))
    rewritten = materialize(
        records.withColumn("msg_value", value).drop(*positional_schema.names)
    )
    _, failure_count = run_concurrently(
        warehouse.spark,
        lambda: migrated_log_table(warehouse, target_id).replace(
            rewritten.where("problem IS NULL").drop("problem")
        ),
        lambda: unmigrated_messages_table(warehouse, target_id).replace(
            rewritten.where("problem IS NOT NULL")
        ),
    )
    return failure_count


def _resolve_to_reader_schema(
    record: Column,
    writer: StructType,
    reader: StructType,
    defaults: Mapping[str, object],
) -> Column:
    """Project a decoded record onto the reader schema, naming fields by position to avoid column name collisions."""
    values = []
    for field in reader:
        if field.name in writer.names:
            writer_field = writer[field.name]
            compatible = (
                writer_field.dataType == field.dataType
                or (writer_field.dataType, field.dataType) in TYPE_PROMOTIONS
            )
            if not compatible or writer_field.nullable > field.nullable:
                raise ValueError(f"the target's {field} cannot read {writer_field}")
            values.append(record[field.name].cast(field.dataType))
        elif field.name in defaults and (
            field.nullable or defaults[field.name] is not None
        ):
            values.append(lit(defaults[field.name]).cast(field.dataType))
        else:
            raise ValueError(
                f"the target's field {field.name} is missing from an older schema and has no default"
            )
    return when(
        record.isNotNull(),
        struct(*(value.alias(f"field_{i}") for i, value in enumerate(values))),
    )
