"""Test full queries against hand-computed results for zones 9 and 10, alongside edge-case data."""

from math import sqrt

import pytest

from tests import made_up
from tests.helpers import collect_sorted, utc
from tests.made_up import LATER, WRITTEN_AT, at, compact_date, day
from thermcast.queries import ingest, samples, streams, training

READINGS = {
    "actual_demand": {-4: 100.0, -3: 100.0, -2: 12.5, -1: None},
    "total_supply": {-1: 80.0},
    "linepack": {-3: 300.0},
}
REVISED_READINGS = [
    (str(day(-3)), 90),
    (str(day(-2)), "12.50"),
    (str(day(-1)), 7),
    (str(day(0)), 1),
]

# Each tuple is (run day offset, lead time in hours, temperature, wind speed).
OBSERVED_WEATHER = [
    (-4, 0, 5.5, 2.0),
    (-3, 0, 5.5, 2.0),
    (-2, 0, None, 2.0),
    (-1, 0, 5.5, None),
]
FORECAST_WEATHER = [(0, 24, 13.5, 3.0), (0, 48, None, 3.0), (0, 72, 5.5, 3.0)]

# With an intercept of 100: demand = 100 + 10 * hdd + 2 * (avg_wind_ms - 3).
RIDGE_TERMS = [
    {"feature": "hdd", "mean": 0.0, "scale": 2.0, "coef": 20.0},
    {"feature": "avg_wind_ms", "mean": 3.0, "scale": 1.0, "coef": 2.0},
]
STUMP_TREE = [
    {"feature": "hdd", "threshold": 5.0, "low": 1, "high": 2},
    {"leaf": 10.0},
    {"leaf": 40.0},
]
CONSTANT_TREE = [{"leaf": 10.0}]

FOLD_SCORES = {
    1: [1.0, 2.0, 3.0, 4.0, 5.0],
    2: 5 * [3.0],
    3: 4 * [0.1],
    4: [None] + 5 * [0.1],
}
SENT_AT = {
    901: utc(2025, 2, 14, 2),
    902: utc(2025, 2, 13, 22, 59),
    903: utc(2025, 2, 13, 22),
}

EXTRA_ROWS = {
    "zones": [(zone, None, None, None, None) for zone in (9, 10)],
    "gas_readings": [
        (9, at(offset), item, value, None, WRITTEN_AT)
        for item, values in READINGS.items()
        for offset, value in values.items()
    ],
    "gas_payloads": [
        (900, 9, day(-13), day(0), 200, LATER, made_up.make_gas_body(*REVISED_READINGS))
    ],
    "weather": [
        (9, compact_date(offset), "north", *measures, None, None, WRITTEN_AT)
        for offset, *measures in OBSERVED_WEATHER + FORECAST_WEATHER
    ],
    "model_files": [
        (9, "linear.pkl", WRITTEN_AT, 100.0, RIDGE_TERMS, None),
        (
            9,
            "rf.pkl",
            WRITTEN_AT,
            None,
            None,
            [STUMP_TREE, CONSTANT_TREE, CONSTANT_TREE],
        ),
        (9, "gbm.pkl", WRITTEN_AT, 1.0, None, [STUMP_TREE[:1]]),
        (10, "linear.pkl", WRITTEN_AT, 100.0, RIDGE_TERMS, None),
    ],
    "tuning_trials": [
        (900, 9, "rf", trial, fold, score, f'{{"max_depth": {trial}}}')
        for trial, scores in FOLD_SCORES.items()
        for fold, score in 2 * list(enumerate(scores, start=1))
    ],
    "queue_messages": [
        *[
            (message_id, 9, "/queue/gas.entsog", sent_at, None)
            for message_id, sent_at in 2 * list(SENT_AT.items())
        ],
        (904, 9, "/queue/other", WRITTEN_AT, None),
    ],
}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("by_hand")
    for spec, make_rows in made_up.TABLES:
        made_up.write_rows(
            data_dir / f"{spec.name}.parquet",
            spec,
            make_rows() + EXTRA_ROWS.get(spec.name, []),
        )
    return lambda query: query(spark, str(data_dir)).filter("zone_id in (9, 10)")


def test_revisions_include_only_changed_values_for_existing_keys(run):
    columns = "applicable_at", "old_value", "new_value", "change"
    assert collect_sorted(run(ingest.reading_revisions), *columns) == [
        (at(-3), 100, 90, -10),
        (at(-1), None, 7, None),
    ]


def test_training_readiness_counts_missing_data_by_type(run):
    assert sorted(run(samples.training_readiness).collect()) == [
        (9, 4, 1, 1, 1, 1, 1, day(-3), day(-3), False),
        (10, 0, 0, 0, 0, 0, 0, None, None, False),
    ]


def test_best_trials_breaks_ties_by_earliest_complete_trial(run):
    expected = 900, 9, "rf", 2, 1, '{"max_depth": 1}', 3, 1.4142
    assert run(training.best_trials).collect() == [expected]


def test_feed_status_counts_missed_clock_hours_between_messages(run):
    columns = "source", "messages", "hours_seen", "hours_missed"
    assert collect_sorted(run(streams.stream_feed_status), *columns) == [
        ("outages", 3, 2, 3)
    ]
