from tests.compare import assert_rows_equal
from tests.samples import DAY_MS, NOON_MS, make_dataframe, record, make_report, stored
from tremorlake import schemas
from tremorlake.plans import revisions


def test_merge_applies_upserts_and_deletes_idempotently(spark, warehouse):
    warehouse.raw.append(
        make_dataframe(
            spark,
            schemas.RAW_EVENT,
            map(stored, ["moved", "gone", "same second", "unsound"]),
        )
    )
    later_update = {"updated_time": NOON_MS + 1000}
    reports = [
        make_report(1, "moved", event_time=NOON_MS + 40 * DAY_MS, **later_update),
        make_report(2, "gone", status="deleted", **later_update),
        make_report(3, "same second", updated_time=NOON_MS + 999, status="deleted"),
        make_report(4, "unsound", depth=None, status="deleted", **later_update),
        make_report(5, "new", status="deleted"),
        make_report(6, "new", status=None),
    ]
    reports_df = make_dataframe(spark, schemas.REPORT, reports)
    outcomes_df = revisions.merge_revisions(reports_df, warehouse.raw)
    assert_rows_equal(
        outcomes_df, [("moved", "updated"), ("gone", "deleted"), ("new", "inserted")]
    )
    revisions.merge_revisions(reports_df, warehouse.raw)
    expected = [
        ("moved", 2, "A"),
        ("same second", 1, "A"),
        ("unsound", 1, "A"),
        ("new", 1, None),
    ]
    assert_rows_equal(
        warehouse.raw.read().select("event_id", "month", "country"), expected
    )


def test_revision_history_supports_point_in_time_queries(spark):
    versions = [(1, 10, 1.0), (2, 20, 1.0), (3, 30, 9.0), (4, 30, None)]
    reports = [
        make_report(report_id, "a", updated_time=updated_ms, magnitude=magnitude)
        for report_id, updated_ms, magnitude in versions
    ]
    history_df = revisions.revision_history(
        make_dataframe(spark, schemas.REPORT, reports * 2)
    )
    for as_of_ms, expected in {9: [], 29: [(1, 1.0)], 30: [(2, None)]}.items():
        assert_rows_equal(
            revisions.versions_as_of(history_df, as_of_ms).select(
                "version_no", "magnitude"
            ),
            expected,
        )
