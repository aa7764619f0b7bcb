"""Test streaming jobs on hand-built micro-batches, stopping after each batch and replaying the last one."""

from pathlib import Path

import pytest
from tests.compare import assert_rows_equal
from tests.samples import (
    DAY_MS,
    NOON_MS,
    make_dataframe,
    noon_plus,
    record,
    make_report,
    response,
    stored,
)
from tremorlake import schemas
from tremorlake.streaming import monitors, reports, reviews
from tremorlake.streaming.runs import run_available_now


def uncommit_last_batch(job, warehouse) -> None:
    """Delete the last batch's commit file and rerun the job, simulating a crash just before the commit."""
    (commits_dir,) = Path(warehouse.stream_checkpoint("")).glob("*/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        path.unlink(missing_ok=True)
    run_available_now(job)


@pytest.fixture
def run(spark, warehouse, tmp_path):
    def run_batches(make_job, schema, *batches):
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()
        job = make_job(
            spark.readStream.schema(schema).parquet(str(input_dir)), warehouse
        )
        for batch in batches:
            make_dataframe(spark, schema, batch).write.mode("append").parquet(
                str(input_dir)
            )
            run_available_now(job)
        uncommit_last_batch(job, warehouse)
        return job

    return run_batches


def test_redeliveries_are_deduplicated_regardless_of_delay(run, warehouse):
    first = [
        make_report(2, "a"),
        make_report(1, "a"),
        make_report(1, "a"),
        make_report(3, None),
        make_report(4, "b", updated_time=None),
    ]
    second = [
        make_report(5, "a", noon_plus(days=900), magnitude=9.0),
        make_report(6, "a", updated_time=-5),
    ]
    run(reports.drop_redeliveries, schemas.REPORT, first, second)
    assert_rows_equal(
        reports.report_versions(warehouse).read().select("report_id"), [(1,), (6,)]
    )


def test_stale_report_does_not_overwrite_or_undelete_event(run, warehouse):
    first = [
        make_report(1, "gone", updated_time=9, status="deleted"),
        make_report(2, "kept", updated_time=9),
        make_report(3, "moved"),
    ]
    second = [
        make_report(4, "gone", updated_time=1),
        make_report(5, "kept", updated_time=1),
    ]
    second += [
        make_report(6, "moved", event_time=NOON_MS - 99 * DAY_MS, status=None),
        make_report(7, "undated", event_time=None),
    ]
    run(reports.keep_latest, schemas.REPORT, first, second)
    current = reports.current_events(warehouse).select("event_id", "report_id")
    assert_rows_equal(current, [("kept", 2), ("moved", 6), ("undated", 7)])


def test_revisions_are_append_only_until_compaction(spark, warehouse, tmp_path):
    input_dir = tmp_path / "inbox"
    table = reports.latest_reports(warehouse)
    input_dir.mkdir()
    job = reports.keep_latest(
        spark.readStream.schema(schemas.REPORT).parquet(str(input_dir)),
        warehouse,
        compact_every=3,
    )
    batches = [
        [make_report(report_id, f"e{report_id}") for report_id in range(50)],
        [make_report(50, "e0")],
        [make_report(51, "e0")],
    ]
    for batch, expected_rows, expected_rewrites in zip(
        batches, (50, 51, 50), (0, 0, 1)
    ):
        make_dataframe(spark, schemas.REPORT, batch).write.mode("append").parquet(
            str(input_dir)
        )
        run_available_now(job)
        assert (table.read().count(), len(table.superseded_folders())) == (
            expected_rows,
            expected_rewrites,
        )
        assert (
            reports.current_events(warehouse).where("event_id = 'e0'").first().report_id
            == batch[0]["report_id"]
        )


def test_rows_dropped_by_watermark_are_counted(spark, warehouse, tmp_path, caplog):
    input_dir = tmp_path / "inbox"
    original_conf = spark.conf.getAll
    dropped_counts = []
    input_dir.mkdir()
    job = monitors.detect_bursts(
        spark.readStream.schema(schemas.RAW_EVENT).parquet(str(input_dir)), warehouse
    )
    for event in (stored("a"), stored("days late", noon_plus(days=-3))):
        make_dataframe(spark, schemas.RAW_EVENT, [event]).write.mode("append").parquet(
            str(input_dir)
        )
        dropped_counts.append(run_available_now(job))
    assert dropped_counts == [0, 1] and "dropped 1 rows as late" in caplog.text
    assert spark.conf.getAll == original_conf


def test_alert_levels_only_escalate(run, warehouse):
    magnitudes = [4.9, 6.1, 5.5, 6.9, 10.5, 8.0, 7.0, 10.0]
    input_reports = [
        make_report(report_id, "a", magnitude=magnitude)
        for report_id, magnitude in enumerate(magnitudes)
    ]
    run(monitors.raise_alerts, schemas.REPORT, input_reports[:3] * 2, input_reports[3:])
    expected = [("a", 6, 1, 6.1, None), ("a", 8, 5, 8.0, 6), ("a", 10, 7, 10.0, 8)]
    assert_rows_equal(monitors.alerts_table(warehouse).read(), expected)
    assert not Path(warehouse.stream_checkpoint("magnitude_alerts"), "state").exists()


def test_burst_continues_across_exact_one_hour_gap_and_restart(run, warehouse):
    historical_time = noon_plus(days=-20_000)
    first = [stored(event_id, historical_time) for event_id in "xyz"] + [
        stored("a"),
        stored("b", noon_plus(hours=1), magnitude=2.0),
    ]
    second = [
        stored("c", noon_plus(hours=2)),
        *(stored(event_id, noon_plus(hours=3, seconds=1)) for event_id in "def"),
    ]
    job = run(monitors.detect_bursts, schemas.RAW_EVENT, first, second)
    monitors.advance_watermark(warehouse, noon_plus(days=1))
    run_available_now(job)
    expected = [
        (historical_time, historical_time, 3, None),
        (noon_plus(), noon_plus(hours=2), 3, 2.0),
    ]
    expected += [
        (noon_plus(hours=3, seconds=1), noon_plus(hours=3, seconds=1), 3, None)
    ]
    assert_rows_equal(
        monitors.bursts(warehouse).read().select(monitors.BURST_SCHEMA.names),
        [(2, 2, *row) for row in expected],
    )


def test_reviews_are_matched_across_batch_boundaries(run, warehouse):
    def make_automatic_report(report_id, event_id, **offset):
        return make_report(report_id, event_id, noon_plus(**offset), status="automatic")

    deadline = noon_plus(hours=48)
    first = [
        make_automatic_report(1, "just in time"),
        make_automatic_report(2, "overdue"),
        make_automatic_report(3, "tie"),
        make_report(9, "tie", deadline),
    ]
    first += [make_report(4, "same instant", deadline)]
    second = [
        make_report(5, "just in time", deadline),
        make_report(8, "tie", deadline),
        make_automatic_report(6, "same instant", hours=48),
    ]
    second += [
        make_report(10, "overdue", noon_plus(hours=48, milliseconds=1)),
        make_automatic_report(11, "waiting", hours=50),
    ]
    run(reviews.time_reviews, schemas.REPORT, first * 2, second)
    for _ in range(2):
        reviews.flush_pending_reviews(warehouse)
    waits = (
        reviews.review_waits(warehouse)
        .read()
        .select("report_id", "review_report_id", "wait_ms")
    )
    assert_rows_equal(
        waits,
        [
            (1, 5, 2 * DAY_MS),
            (2, None, None),
            (3, 8, 2 * DAY_MS),
            (6, 4, 0),
            (11, None, None),
        ],
    )
