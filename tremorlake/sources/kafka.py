"""Read and write a Kafka topic as a message table. Requires Spark's ``spark-sql-kafka-0-10`` package and a broker."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from tremorlake import schemas
from tremorlake.sources.manifests import (
    manifest_ranges,
    offset_bounds,
    outer_bounds,
    select_batches,
    to_manifests,
)
from tremorlake.sources.tables import create_empty_df


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka source and sink. ``options``, such as ``kafka.linger.ms``, are passed to the connector unchanged."""

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def publish(self, messages_df: DataFrame) -> None:
        """Send ``(msg_key, msg_value, tag)`` rows with an idempotent producer. A failed delivery fails the job.

        The tag is sent as a header so that the producer can look up its messages' offsets afterwards.
        """
        headers_sql = (
            "array(named_struct('key', 'tag', 'value', binary(tag))) AS headers"
        )
        records_df = messages_df.selectExpr(
            "msg_key AS key", "msg_value AS value", headers_sql
        )
        records_df.write.format("kafka").options(**self.write_options()).save()

    def read(
        self, starting_offsets: str | None = None, ending_offsets: str | None = None
    ) -> DataFrame:
        """Batch-read the whole topic, or only the given partitions and offsets."""
        records_df = (
            self.spark.read.format("kafka")
            .options(**self.read_options(starting_offsets, ending_offsets))
            .load()
        )
        return as_messages(records_df)

    def read_batches(
        self, manifests_df: DataFrame, batch_ids: Sequence[int] | None = None
    ) -> DataFrame:
        """Run a single batch read spanning the offset ranges of the given batches (all by default)."""
        ranges_df = outer_bounds(
            manifest_ranges(select_batches(manifests_df, batch_ids))
        ).selectExpr("*", "0 AS batch_id")
        bounds = offset_bounds(to_manifests(ranges_df, "batch_id"), self.name).first()
        if bounds is None:
            return create_empty_df(self.spark, schemas.MESSAGE)
        return self.read(bounds.starting_offsets, bounds.ending_offsets)

    def read_since(self, epoch_ms: int) -> DataFrame:
        """Batch-read the topic starting from the given timestamp."""
        start_options = {
            "startingTimestamp": str(epoch_ms),
            "startingOffsetsByTimestampStrategy": "latest",
        }
        return replace(self, options={**self.options, **start_options}).read()

    def stream(self) -> DataFrame:
        return as_messages(
            self.spark.readStream.format("kafka").options(**self.read_options()).load()
        )

    def write_options(self) -> dict[str, str]:
        return self._with_connection(
            {
                "topic": self.name,
                "kafka.enable.idempotence": "true",
                "kafka.acks": "all",
            }
        )

    def read_options(
        self, starting_offsets: str | None = None, ending_offsets: str | None = None
    ) -> dict[str, str]:
        source_options = {"subscribe": self.name, "startingOffsets": "earliest"}
        if starting_offsets is not None:
            # A manifest omits idle partitions, so assign only the partitions it lists.
            partitions = [
                int(partition) for partition in json.loads(starting_offsets)[self.name]
            ]
            source_options = {
                "assign": json.dumps({self.name: partitions}),
                "startingOffsets": starting_offsets,
            }
        if ending_offsets is not None:
            source_options["endingOffsets"] = ending_offsets
        return self._with_connection(source_options | {"includeHeaders": "true"})

    def _with_connection(self, options: dict[str, str]) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **options, **self.options}


def as_messages(records_df: DataFrame) -> DataFrame:
    """Rename the Kafka connector's columns to match the message table and extract the ``tag`` header."""
    return records_df.selectExpr(
        "offset AS msg_offset",
        "partition AS msg_partition",
        "topic",
        "timestamp AS produced_at",
        "key AS msg_key",
        "value AS msg_value",
        "string(get(filter(headers, header -> header.key = 'tag'), 0).value) AS tag",
    )
