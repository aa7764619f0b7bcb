from datetime import datetime, timedelta

from tests.compare import assert_rows_equal
from tests.samples import make_dataframe, noon_plus, response, stored
from tremorlake import schemas
from tremorlake.plans.windows import plan_windows
from tremorlake.queries import feed as queries

SECOND = timedelta(seconds=1)


def bisect_windows(
    times: list[datetime], start: datetime, end: datetime, limit: int
) -> list[tuple]:
    times = [time for time in times if start <= time < end]
    if len(times) <= limit or end - start == SECOND:
        return [(start, end, len(times), len(times) > limit)]
    midpoint = start + (end - start) // SECOND // 2 * SECOND
    return bisect_windows(times, start, midpoint, limit) + bisect_windows(
        times, midpoint, end, limit
    )


def test_window_plan_matches_reference_bisection(spark, data_dir, table):
    times = [row["event_time"] for row in table("stored_quakes")]
    assert_rows_equal(
        queries.request_window_plan(spark, data_dir),
        bisect_windows(times, min(times), max(times) + SECOND, 100),
    )


def test_window_plan_handles_over_limit_second_empty_windows_and_explicit_bounds(spark):
    def timestamp_at(second: float) -> datetime:
        return noon_plus(days=-20_000, seconds=second)

    events = make_dataframe(
        spark,
        schemas.RAW_EVENT,
        [stored("e", timestamp_at(second)) for second in (-1, 4, 4.5, 4.9, 6, 7)],
    )
    windows = [(0, 3, 0), (3, 4, 0), (4, 5, 3), (5, 7, 1)]
    assert_rows_equal(
        plan_windows(events, 2, timestamp_at(0), timestamp_at(7)),
        [
            (timestamp_at(start), timestamp_at(end), count, count > 2)
            for start, end, count in windows
        ],
    )
    assert_rows_equal(
        plan_windows(events, 6), [(timestamp_at(-1), timestamp_at(8), 6, False)]
    )
    assert_rows_equal(
        plan_windows(events, 2, timestamp_at(4), timestamp_at(5)),
        [(timestamp_at(4), timestamp_at(5), 3, True)],
    )
    assert_rows_equal(plan_windows(events.limit(0), 2), [])
