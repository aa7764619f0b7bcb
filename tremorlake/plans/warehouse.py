"""Warehouse tables maintained by the jobs, stored under a single root directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, StructType

from tremorlake import schemas
from tremorlake.plans.data_tests import VIOLATION_SCHEMA
from tremorlake.plans.models import MODELS, Model
from tremorlake.schemas import BOOLEAN, DATE, INT, LONG, STRING, TIMESTAMP
from tremorlake.sources.database import DatabaseTable
from tremorlake.sources.scratch import create_scratch_folder
from tremorlake.sources.tables import Table

REQUEST_WINDOW_SCHEMA = schemas.struct(
    start_time=TIMESTAMP, end_time=TIMESTAMP, event_count=LONG, too_large=BOOLEAN
)
WINDOW_REQUEST_SCHEMA = schemas.struct(
    start_time=TIMESTAMP, end_time=TIMESTAMP, response_id=LONG
)
LOGGED_MESSAGE_SCHEMA = schemas.struct(
    schemas.MESSAGE, response_id=LONG, feature_no=INT
)
RESERVATION_SCHEMA = schemas.struct(
    response_id=LONG, batch_id=LONG, starts=ArrayType(LONG), counts=ArrayType(LONG)
)
PUBLISH_RUN_SCHEMA = schemas.struct(
    response_id=LONG, window_start=DATE, outcome=STRING, batch_id=LONG
)
LOAD_RUN_SCHEMA = schemas.struct(batch_id=LONG, outcome=STRING, messages=LONG)
REJECTED_MESSAGE_SCHEMA = schemas.struct(
    msg_partition=INT, msg_offset=LONG, event_id=STRING, fault=STRING
)
BUILD_OUTCOME_SCHEMA = schemas.struct(
    build_no=INT, model=STRING, outcome=STRING, rows_added=LONG, rows_total=LONG
)
TEST_RESULT_SCHEMA = schemas.struct(
    build_no=INT, model=STRING, column_name=STRING, test_name=STRING, failures=LONG
)


class Warehouse:
    """The tables that hold all job state. Each table is created on first write.

    ``record`` is the Avro schema of the messages that the jobs write and read. It may reorder the event's
    fields, omit optional fields (which are read as null), and add optional fields (which are not stored).
    If ``database`` is given, it is used as the raw table, and the six models are stored in the same database.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        record: StructType = schemas.EVENT,
        database: DatabaseTable | None = None,
    ):
        if mismatched_fields := _find_mismatched_fields(record):
            raise ValueError(
                f"the record differs from the event in the type or necessity of {mismatched_fields}"
            )
        self.spark = spark
        self.record = record
        self.database = database
        self.location = location.rstrip("/")
        self.request_windows = self.table("request_windows", REQUEST_WINDOW_SCHEMA)
        self.window_requests = self.table("window_requests", WINDOW_REQUEST_SCHEMA)
        self.responses = self.table("feed_responses", schemas.RESPONSE)
        self.reservations = self.table("offset_reservations", RESERVATION_SCHEMA)
        self.log = self.table("message_log", LOGGED_MESSAGE_SCHEMA)
        self.manifests = self.table("batch_manifests", schemas.MANIFEST)
        self.broker_manifests = self.table("broker_manifests", schemas.MANIFEST)
        self.publish_runs = self.table("publish_runs", PUBLISH_RUN_SCHEMA)
        self.raw = database or self.table(
            "raw_events", schemas.RAW_EVENT, ("year", "month")
        )
        self.event_batches = self.table(
            "event_batches", schemas.struct(event_id=STRING, batch_id=LONG)
        )
        self.load_runs = self.table("load_runs", LOAD_RUN_SCHEMA)
        self.rejected_messages = self.table(
            "rejected_messages", REJECTED_MESSAGE_SCHEMA
        )
        self.build_outcomes = self.table("build_outcomes", BUILD_OUTCOME_SCHEMA)
        self.test_results = self.table("test_results", TEST_RESULT_SCHEMA)

    @classmethod
    def temporary(
        cls, spark: SparkSession, database: DatabaseTable | None = None
    ) -> "Warehouse":
        """Create an empty warehouse that exists for the lifetime of the Spark application."""
        return cls(spark, create_scratch_folder(spark, "warehouse"), database=database)

    def table(
        self, name: str, schema: StructType, partition_by: Sequence[str] = ()
    ) -> Table:
        return Table(self.spark, f"{self.location}/{name}", schema, tuple(partition_by))

    def model(self, model: Model) -> Table | DatabaseTable:
        return (self.database.sibling if self.database else self.table)(
            model.name, model.schema
        )

    def violations(self, model: Model) -> Table:
        """Return the table of the model's data test violations for each build."""
        return self.table(
            f"{model.name}_violations", schemas.struct(VIOLATION_SCHEMA, build_no=INT)
        )

    def star(self) -> dict[str, DataFrame]:
        """Read the six models into DataFrames keyed by model name."""
        return {model.name: self.model(model).read() for model in MODELS}

    def stream_checkpoint(self, job: str) -> str:
        return f"{self.location}/_streams/{job}"

    def register(self, namespace: str) -> None:
        """Make the raw table and the six models queryable in SQL under ``namespace``."""
        self.raw.register(namespace, "raw_events")
        for model in MODELS:
            self.model(model).register(namespace, model.name)


def _find_mismatched_fields(record: StructType) -> list[str]:
    def get_field_specs(schema: StructType, other: StructType) -> set[tuple]:
        return {
            (f.name, f.dataType, f.nullable)
            for f in schema
            if f.name in other.names or not f.nullable
        }

    return sorted(
        {
            name
            for name, _, _ in get_field_specs(record, schemas.EVENT)
            ^ get_field_specs(schemas.EVENT, record)
        }
    )
