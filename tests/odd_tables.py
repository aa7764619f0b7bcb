"""Generate a small but complete edge-case dataset. All rows are synthetic, and some are deliberately corrupted."""

import random
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq

from tests import samples
from tests.samples import (
    DAY_MS,
    NOON_MS,
    noon_plus,
    manifest,
    make_message,
    record,
    make_report,
    response,
    stored,
)
from tremorlake.sources.dataset import TABLES, table_path

# The last two values sort in opposite orders in UTF-8 and UTF-16.
TEXTS = [None, "", "a", "A", "a ", "nan", "\uffee", "🌋"]
VALUES = {
    "magnitude": [
        None,
        -9.99,
        -0.01,
        -0.0,
        2.005,
        2.37,
        4.0,
        5.0,
        6.0,
        6.5,
        10.0,
        10.5,
    ],
    "place": [None, "", " of ", "x of y of z", "北\n" * 2000],
    "status": [
        "automatic",
        "automatic",
        "reviewed",
        "reviewed",
        "deleted",
        None,
        "",
        "Reviewed",
    ],
    "network": TEXTS,
    "code": TEXTS,
    "felt": [None, 0, 2**31 - 1],
    "mmi": [None, 1.0, 10.0],
    "nst": [None, 0, 2**31 - 1],
    "gap": [None, 180.0, 180.5],
    "ids": [None, "", ",a,,b", "🌋"],
    "types": [None, "", ",,", ", Origin ,origin,İ,\tx"],
    "magnitude_type": [None, "ML", "ml", "mb"],
    "event_type": [
        "earthquake",
        "earthquake",
        "earthquake",
        "explosion",
        "Earthquake",
        None,
    ],
    "longitude": [-180.0, 180.0, -0.0, 3.0, 5.0, 9.0, 10.0, -35.0, 33.5, 1e300],
    "latitude": [-90.0, 90.0, 0.0, 5.0, 5.0, 9.0, -0.25, 90.5],
    "depth": [-3.0, 0.0, 700.0],
}
LOCATIONS = [
    ("a-b", "c"),
    ("a", "b-c"),
    (None, None),
    (None, "c"),
    ("", ""),
    ("🌋", None),
    ("\uffee", "nan"),
]


def write(data_dir: Path) -> str:
    rng = random.Random(9)

    def sample_fields() -> dict:
        return {name: rng.choice(values) for name, values in VALUES.items()}

    def sample_timestamp():
        return noon_plus(
            days=rng.choice([-19_728, -400, 0, 0, 0, 2, 30]),
            seconds=rng.choice([0, 16, 3600, 43_200]),
        )

    times_ms = [
        None,
        -1500,
        -999,
        0,
        NOON_MS,
        NOON_MS + 999,
        NOON_MS + 1000,
        NOON_MS + 30 * DAY_MS,
    ]
    event_ids = [*TEXTS, "x" * 51, "🌋" * 50, *(f"a{i}" for i in range(30))]
    reports = [
        make_report(
            n,
            rng.choice(event_ids),
            sample_timestamp(),
            event_time=rng.choice(times_ms),
            updated_time=rng.choice(times_ms),
            **sample_fields(),
        )
        for n in (*range(-5, 500), 2**62, 2**62 + 1)
    ]
    events = [
        stored(
            f"{rng.choice(TEXTS)}{i}",
            sample_timestamp(),
            country=country,
            region=region,
            **sample_fields(),
        )
        for i, (country, region) in enumerate(rng.choices(LOCATIONS, k=500))
    ]
    payloads = [
        None,
        b"",
        b"\x00\xff\xff\xff\xfe",
        b"{}",
        record("a"),
        record("a"),
        record("b", **sample_fields()),
    ]
    batch_ranges = [
        {0: (0, 5)},
        {0: (0, 5)},
        {1: (2**40, 2**40 + 3), 0: (9, 2)},
        {},
        "[]",
        '{"0": {"start": 1}}',
    ]
    tables = {
        "quake_reports": reports + reports[:40],
        "stored_quakes": events,
        "feed_responses": [
            response(1, [record(event_id, **sample_fields()) for event_id in "abca"]),
            response(2, [record("d", depth=None), record("e")]),
            response(
                3,
                [record("f", event_time=NOON_MS + 30 * DAY_MS), record("g")],
                date(2024, 2, 4),
            ),
            response(4, body=""),
            response(5, body=None, http_status=503),
            response(-6),
        ],
        "quake_messages": [
            make_message(p, p * 2**40 + 2 * n, payload)
            for p in (0, 1)
            for n, payload in enumerate(payloads)
        ],
        "batch_manifests": [manifest(*batch) for batch in enumerate(batch_ranges)],
        "country_shapes": samples.COUNTRIES,
        "region_shapes": samples.REGIONS,
        "boundary_files": [
            {"file_name": name, "content": data}
            for name, data in samples.boundary_files().items()
        ],
    }
    for name, rows in tables.items():
        pq.write_table(
            samples.make_arrow_table(TABLES[name], rows),
            table_path(str(data_dir), name),
        )
    return str(data_dir)
