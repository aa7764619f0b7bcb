import numpy as np
from tests.compare import assert_rows_equal
from tests.samples import make_dataframe, noon_plus, stored
from tremorlake import schemas
from tremorlake.plans.catalogue import catalogue_table, preferred_ids, unify_catalogue


def test_id_and_proximity_matches_resolve_transitively_to_preferred_record(
    spark, warehouse
):
    events = [
        stored("a", noon_plus(days=1), ids=",gone,", status=None, nst=99),
        stored("gone", noon_plus(days=2), ids=",alone,", status="deleted"),
        stored("b", ids="gone"),
        stored("b twin", nst=-(2**31), updated_time=noon_plus(days=9)),
        stored("c", noon_plus(seconds=16), network="cc", nst=0),
        stored("d", noon_plus(seconds=32), network="dd", nst=0),
        stored("too late", noon_plus(seconds=49)),
        stored("alone", noon_plus(days=3)),
        stored("same network", noon_plus(days=3)),
        stored("y", network=None, ids="x"),
        stored("x", network=None),
    ]
    unify_catalogue(make_dataframe(spark, schemas.RAW_EVENT, events), warehouse)
    unmatched_ids = ["too late", "alone", "same network"]
    expected = (
        dict.fromkeys(["a", "b", "b twin", "c", "d"], "d")
        | {"x": "x", "y": "x"}
        | dict(zip(unmatched_ids, unmatched_ids))
    )
    assert_rows_equal(preferred_ids(warehouse).read(), expected.items())
    catalogue_df = (
        catalogue_table(warehouse)
        .read()
        .select("event_id", "record_count", "network_count")
    )
    assert_rows_equal(
        catalogue_df,
        [("d", 5, 3), ("x", 2, 0), *((event_id, 1, 1) for event_id in unmatched_ids)],
    )
