from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

from tests.compare import assert_rows_equal, rows
from tremorlake.analytics import sketches
from tremorlake.queries import reports as queries


def test_approx_distinct_events_are_within_five_percent(spark, data_dir, table):
    daily_event_ids = defaultdict(set)
    for row in table("quake_reports"):
        if row["event_id"] is not None:
            daily_event_ids[row["network"], row["received_at"].date()].add(
                row["event_id"]
            )
    estimates = rows(queries.approx_distinct_events(spark, data_dir))
    assert Counter(row[:2] for row in estimates) == Counter(daily_event_ids.keys())
    for network, day, estimate in estimates:
        exact = len(
            set().union(
                *(
                    daily_event_ids.get((network, day - timedelta(days=offset)), ())
                    for offset in range(7)
                )
            )
        )
        assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir, table):
    values = defaultdict(list)
    for row in table("stored_quakes"):
        for measure in ("depth", "magnitude"):
            if row[measure] is not None:
                values[row["country"], measure].append(row[measure])
    estimates = rows(queries.approx_depth_quantiles(spark, data_dir))
    assert len(estimates) == len(values)
    for country, measure, count, *quantiles in estimates:
        sorted_values = sorted(values[country, measure])
        tolerance = 0.005 * count + 1
        assert count == len(sorted_values) and quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in sorted_values
            assert (
                bisect_left(sorted_values, value) + 1 - tolerance
                <= probability * count
                <= bisect_right(sorted_values, value) + tolerance
            )


def test_approx_frequent_places_are_within_error_bounds(spark, data_dir, table):
    exact_counts = Counter(
        (row["place"] or "").split(" of ", 1)[-1] for row in table("quake_reports")
    )
    del exact_counts[""]
    estimates = dict(rows(queries.approx_frequent_places(spark, data_dir)))
    total = exact_counts.total()
    assert estimates.keys() >= {
        name for name, count in exact_counts.items() if count >= 0.002 * total
    }
    for name, estimate in estimates.items():
        assert exact_counts[name] >= 0.001 * total >= abs(estimate - exact_counts[name])


def test_frequent_places_when_cardinality_exceeds_sketch_capacity(spark):
    place_sql = "CASE WHEN id % 3 = 0 THEN '2 km N of Isle of X' WHEN id % 450 = 1 THEN 'Rare' ELSE string(id) END AS place"
    result = sketches.frequent_places(spark.range(450_000).selectExpr(place_sql))
    assert_rows_equal(
        result.selectExpr("place_name", "double(estimated_rows)"),
        [("Isle of X", 15e4), ("Rare", 1e3)],
        450,
    )


def test_frequent_places_ignores_null_and_empty_names(spark):
    unnamed = spark.range(4).selectExpr("if(id < 2, NULL, '2 km N of ') AS place")
    assert_rows_equal(sketches.frequent_places(unnamed), [])
