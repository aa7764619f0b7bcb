import json
from datetime import date

import pytest
from tests.compare import records
from tests.samples import DAY_MS, NOON_MS, make_dataframe, manifest, record, response
from tremorlake import schemas
from tremorlake.sources.kafka import KafkaTopic
from tremorlake.sources.tables import Table

NEXT_DAY = date(2024, 1, 6)
RESPONSES = [
    response(9, [*map(record, "abcdea"), record("late", event_time=NOON_MS + DAY_MS)]),
    response(
        2,
        [record(event_id, event_time=NOON_MS + DAY_MS) for event_id in "axy"],
        NEXT_DAY,
    ),
    response(3),
    response(4, [record("f"), record("g", depth=None)]),
    response(5, [record("h")], http_status=500),
    response(6, body="{"),
]
SENT = [(9, index) for index in range(6)] + [(2, index) for index in range(3)]


class RecordingTopic:
    """Fake Kafka connector that records published messages and can fail partway through the first publish."""

    def __init__(self, spark, accepted: int):
        self.spark = spark
        self.accepted = accepted
        self.sent = []

    def publish(self, messages_df):
        limit, self.accepted = self.accepted, None
        self.sent += records(messages_df)[:limit]
        if limit is not None:
            raise ConnectionError

    def read_since(self, epoch_ms):
        rows = [
            row | {"msg_partition": 0, "msg_offset": 100 + index}
            for index, row in enumerate(self.sent)
        ]
        return make_dataframe(
            self.spark, schemas.struct(schemas.MESSAGE, tag=schemas.STRING), rows
        )


def test_bounded_read_assigns_only_partitions_in_manifests(spark, monkeypatch):
    manifests_df = make_dataframe(
        spark,
        schemas.MANIFEST,
        [manifest(1, {2: (5, 9)}), manifest(2, {2: (10, 11), 0: (1, 1)})],
    )
    monkeypatch.setattr(KafkaTopic, "read", KafkaTopic.read_options)
    topic = KafkaTopic(spark, "broker.invalid:9092", "t")
    options = topic.read_batches(manifests_df)
    assert json.loads(options["assign"]) == {"t": [0, 2]}
    assert json.loads(options["startingOffsets"]) == {"t": {"0": 1, "2": 5}}
    assert json.loads(options["endingOffsets"]) == {"t": {"0": 2, "2": 12}}
    assert topic.write_options()["kafka.enable.idempotence"] == "true"
