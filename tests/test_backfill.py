"""Test the backfill job and its service sources. No test opens a network connection."""

import json
import os
import urllib.error
from datetime import date

import pytest

from tests import made_up
from tests.helpers import collect_sorted, table
from thermcast.functions.dates import years_before
from thermcast.operators.requests import (
    build_backfill_ranges,
    build_location_requests,
    build_monthly_requests,
)
from thermcast.plans.backfill import FAILED_REQUEST_TABLES, backfill
from thermcast.queries.common import TODAY
from thermcast.sources import schemas
from thermcast.sources.service_source import ServiceReader

URL = "https://service.invalid/v1"
JANUARY = {"from_date": date(2025, 1, 1), "to_date": date(2025, 1, 31)}


def test_explicit_dates_override_zone_defaults_and_are_split_by_month(spark):
    zones = table(spark, schemas.ZONES, made_up.zones()[:1])
    ranges = build_backfill_ranges(zones, TODAY, date(2024, 1, 15), date(2024, 3, 10))
    assert collect_sorted(build_monthly_requests(ranges), "from_date", "to_date") == [
        (date(2024, 1, 1), date(2024, 1, 31)),
        (date(2024, 2, 1), date(2024, 2, 29)),
        (date(2024, 3, 1), date(2024, 3, 10)),
    ]
    assert collect_sorted(build_location_requests(ranges), "location", "lat") == [
        ("Süd ", 51.0),
        ("north", 50.0),
    ]


def test_years_before_handles_leap_day():
    assert years_before(date(2024, 2, 29), 3) == date(2021, 2, 28)


def test_requests_are_rate_limited_across_partitions():
    delays = []
    reader = ServiceReader(3 * [JANUARY], lambda _: iter(()), 100, delays.append)
    for partition in reader.partitions():
        list(reader.read(partition))
    assert delays == pytest.approx([0, 100, 200], abs=5)
