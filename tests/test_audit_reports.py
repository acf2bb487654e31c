"""The audits and the history of corrections at their boundaries, worked out by hand."""

import hashlib
from datetime import date, datetime, timedelta

from tests.support import make_correction, make_record, make_sale, utc


def test_charges_1_to_60_seconds_apart_are_double(expect):
    times = {
        "b": "12:59:30",
        "a": "12:59:30",
        "c": "13:00:30",
        "d": "13:01:31",
        "e": "13:01:32",
    }
    rows = [
        make_sale(f"01-10T{time}", transaction_id=name) for name, time in times.items()
    ] * 2
    rows += [
        make_sale("01-10T13:01:33", transaction_id="e"),
        make_sale("01-10T13:01:34", quantity=2),
    ]
    expected = [("c", "a", 60), ("e", "d", 1), ("e", "d", 2)]
    expect(
        "double_charges",
        rows,
        expected,
        "transaction_id original_transaction_id seconds_apart",
    )


def test_a_price_must_be_beyond_four_times_the_median_of_ten_rows(expect):
    rows = [
        make_record(unit_price=price)
        for price in (1.99, 2.0, 8.0, 8.0, 8.0, 9, 9, 9, 32.0, 32.01)
    ]
    rows += [
        make_record(product_id="rare", unit_price=price) for price in [1.0] * 8 + [99.0]
    ]
    expected = [(1.99, 8.0, "low"), (32.01, 8.0, "high")]
    expect("price_outliers", rows, expected, "unit_price median_price direction")


def test_late_means_over_48_hours_and_the_percentile_is_an_actual_delay(expect):
    delays = [-5] * 17 + [172_800, 172_801, 999_999]
    rows = [
        make_sale("01-10", received_at=utc("2024-01-10") + timedelta(0, delay))
        for delay in delays
    ]
    expected = [(date(2024, 1, 10), 20, 2, 200.0, 20.0, 172_801, 999_999)]
    expect("late_arrival_report", rows, expected)


def test_twice_and_half_the_last_four_weeks_are_anomalies(expect):
    weekly = {
        "twice": [5, 5, 5, 5, 10],
        "less": [5, 5, 5, 5, 9],
        "half": [3, 9, 6, 6, 3],
    }
    weekly |= {
        None: [5, 5, 5, 5, 0],
        "small": [4, 5, 5, 5, 20],
        "gap": [0, 9, 9, 9, 20],
    }
    rows = [
        make_sale(f"01-{1 + 7 * week:02}", country=country)
        for country, counts in weekly.items()
        for week, count in enumerate(counts)
        for _ in range(count)
    ]
    found = [
        ("twice", 10, 5.0, "spike"),
        ("half", 3, 6.0, "drop"),
        (None, 0, 5.0, "drop"),
    ]
    expect(
        "daily_volume_anomalies",
        rows,
        [(name, date(2024, 1, 29), *r) for name, *r in found],
    )


def test_a_sale_may_lead_its_delivery_by_an_hour_and_lag_by_a_year(expect):
    times = ["2024-01-10T14:00:00", "2024-01-10T14:00:01"]
    times += ["2023-01-10T13:00:00", "2023-01-10T12:59:59"]
    rows = [
        make_record(transaction_id=str(n), event_ts=time)
        for n, time in enumerate(times)
    ]
    expected = [("1", "after_delivery"), ("3", "too_old")]
    expect("implausible_event_times", rows, expected, "transaction_id problem")


def test_the_sample_can_be_redrawn_with_any_tool(expect):
    ids = [f"T{n}" for n in range(30)]
    rows = [make_record(transaction_id=name) for name in ids * 2] + [
        make_record(region=None)
    ]
    drawn = sorted(
        ids, key=lambda name: hashlib.sha256(f"audit-1:{name}".encode()).digest()
    )[:25]
    expected = [(name, n, 1.2) for n, name in enumerate(drawn, 1)] + [
        ("T0000000001", 1, 1.0)
    ]
    expect("audit_sample", rows, expected, "transaction_id draw_no weight")


CHANGES = [
    make_correction(7, "2024-01-09", quantity=2),
    make_correction(1, "2024-01-10T13:00", quantity=3),
    make_correction(2, "2024-01-11", "void"),
    *[make_correction(3, "2024-01-12", quantity=4, country=None)] * 2,
    make_correction(4, "2024-01-13", quantity=0),
    make_correction(5, "2024-01-13", "review"),
    make_correction(6, "2024-01-13", "void", transaction_id=None),
]


def test_a_void_ends_a_version_without_being_one(expect):
    ninth, eleventh, twelfth = (datetime(2024, 1, day) for day in (9, 11, 12))
    delivered = datetime(2024, 1, 10, 13)
    expected = [
        (1, 7, ninth, delivered, False, 20.0),
        (2, None, delivered, delivered, False, 10.0),
        (3, 1, delivered, eleventh, False, 30.0),
        (4, 3, twelfth, None, True, 40.0),
    ]
    columns = "version_no correction_id valid_from valid_to is_current net_amount"
    name = "transaction_version_history"
    expect(name, [make_record()], expected, columns, transaction_corrections=CHANGES)


def test_a_moved_transaction_restates_both_its_groups(expect):
    rows = [make_record(), make_record(transaction_id="untouched", country="CA")]
    expected = [("US", "removed", 1, 0, 10.0, 0.0), (None, "added", 0, 4, 0.0, 40.0)]
    columns = "country change_kind units_before units_after net_before net_after"
    expect(
        "summary_restatement", rows, expected, columns, transaction_corrections=CHANGES
    )


def test_each_correction_has_one_outcome(expect):
    changes = [*CHANGES, make_correction(8, "2024-01-09", transaction_id="b")]
    expected = [(n, "later_correction") for n in (1, 2, 7)] + [
        (3, "in_force"),
        (4, "bad_quantity"),
    ]
    expected += [(5, "unknown_type"), (6, "missing_required"), (8, "later_delivery")]
    rows = [make_record(), make_record(transaction_id="b")]
    columns = "correction_id outcome"
    expect(
        "correction_outcomes", rows, expected, columns, transaction_corrections=changes
    )


def test_an_old_summary_knows_nothing_from_its_moment_on(expect):
    rows = [
        make_record(),
        make_record(transaction_id="b", received_at=utc("2024-04-01")),
    ]
    changes = [make_correction(1, "2024-03-31T23:59:59", quantity=2)]
    changes.append(make_correction(2, "2024-04-01", "void"))
    columns = "transaction_count units_sold"
    expect("summary_as_of", rows, [(1, 2)], columns, transaction_corrections=changes)
