"""Tests for feed outage detection, using the outage in the sample tables and synthetic outages."""

from datetime import datetime, timedelta

import pytest

from tests.support import make_df, to_tuples, utc
from tillbook.audits.days import detect_outages
from tillbook.audits.queries import delivery_outages

START = datetime(2024, 1, 15)
END = datetime(2024, 1, 18)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_reports_january_outage_once_and_ignores_low_volume_hours(
    spark, data_dir, scale
):
    ((outage_start, resumed_at, *_),) = to_tuples(
        delivery_outages(spark, f"{data_dir}/{scale}")
    )
    assert abs(outage_start - START) < timedelta(hours=12)
    assert abs(resumed_at - END) < timedelta(hours=12)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_reports_ongoing_outage(spark, data_dir, scale):
    outages = delivery_outages(spark, f"{data_dir}/{scale}", as_of=utc("2024-01-17"))
    ((outage_start, resumed_at, duration_hours, *_, backlog),) = to_tuples(outages)
    assert (resumed_at, backlog) == (None, None)
    assert outage_start + timedelta(hours=duration_hours) == datetime(2024, 1, 17)
    assert abs(outage_start - START) < timedelta(hours=12)


def test_ignores_inactive_weekends_short_gaps_and_sporadic_records_during_outage(spark):
    hours = (utc("2024-01-01") + timedelta(hours=n) for n in range(4 * 168))
    volume = {hour: 20 for hour in hours if hour.weekday() < 5}
    volume |= {
        hour: 0
        for hour in volume
        if hour.day == 17 or (hour.day == 9 and hour.hour < 5)
    }
    volume |= {utc("2024-01-17T10:00"): 2, utc("2024-01-18"): 400}
    rows = [(hour,) for hour, count in volume.items() for _ in range(count)]
    outages = detect_outages(
        make_df(spark, rows, "received_at timestamp"), utc("2024-01-29")
    )
    # Expected volume is the mean of four Wednesdays: three with 24 * 20 records and one with 2.
    assert to_tuples(outages) == [
        (datetime(2024, 1, 17), datetime(2024, 1, 18), 24, 360.5, 2, 400)
    ]
