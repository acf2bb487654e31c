"""Edge cases for data quality reports, with hand-computed results and synthetic corrupt lines."""

import math
from datetime import date, datetime

from tests.support import archive, make_csv_line, make_record, make_sale, utc
from tillbook.schema import HEADER

REFERENCE_TABLES = {
    "markets": [("US", "NA")],
    "product_catalog": [("P1", "tools", 1.0)],
}


def lines(quantities):
    return [make_csv_line(quantity=n) for n in quantities]


def test_file_audit_accepts_exactly_90_percent_valid_records(expect):
    files = {
        "nine of ten": ["", HEADER, *lines(range(10))],
        "eight of nine": [HEADER, "a,b", *lines(range(1, 9))],
        "shouting": [HEADER.upper(), make_csv_line()],
        "bare": [HEADER],
    }
    expected = [
        ("nine of ten", True, 10, 0, 9, True),
        ("eight of nine", True, 9, 1, 8, False),
        ("shouting", False, 1, 0, 1, False),
        ("bare", True, 0, 0, 0, False),
    ]
    columns = "file_name header_ok records malformed_records valid_records accepted"
    expect("landing_file_audit", [], expected, columns, landing_lines=archive(files))


def test_overlap_threshold_is_half_of_smaller_file(expect):
    contents = {"a": [1, 2, 3, 4], "half": [3, 4, 5, 6, 7], "less": [0, 6, 7, 8, 9, 10]}
    contents |= {"x": [0, 20, 21], "y": [21, 20, 20], "z": [20]}
    files = {
        name: [HEADER, *lines(quantities)] for name, quantities in contents.items()
    }
    expected = [("a", "half", 4, 5, 2, "overlapping"), ("x", "y", 2, 2, 2, "identical")]
    expected += [(name, "z", 2, 1, 1, "contained") for name in "xy"]
    expect("resent_file_overlap", [], expected, landing_lines=archive(files))


def test_recovers_timestamps_with_utc_offsets_up_to_18_hours(expect):
    recovered = {
        "2024-01-10T12:00:00+18:00": datetime(2024, 1, 9, 18),
        "2024-01-10T12:00:00-18:00": datetime(2024, 1, 11, 6),
        " 2024-01-10 12:00:00.999999999Z ": datetime(2024, 1, 10, 12),
    }
    excluded = [
        f"2024-01-10T12:00:00{suffix}"
        for suffix in ("", "+18:01", "+0100", ".1234567890", "z")
    ]
    rows = [
        make_record(event_ts=text)
        for text in (*recovered, *excluded, "2023-02-29 12:00:00")
    ]
    expect(
        "recover_near_miss_timestamps",
        rows,
        list(recovered.items()),
        "event_ts event_time",
    )


def test_validation_rules_are_evaluated_independently(expect):
    rows = [
        make_record(unit_price=math.nan),
        make_record(discount_pct=math.nan),
        make_record(event_ts=None),
    ]
    rows.append(make_record(quantity=None, _corrupt_record="a,b"))
    failures = {"malformed": (1, 0), "missing_required": (1, 1), "bad_quantity": (1, 0)}
    failures |= {"bad_price": (0, 0), "bad_discount": (1, 1), "bad_timestamp": (0, 0)}
    expected = [
        (date(2024, 1, 10), rule, 4, *counts, counts[0] / 4)
        for rule, counts in failures.items()
    ]
    expect("validation_rule_report", rows, expected)


def test_column_profile_counts_code_points_and_non_finite_values(expect):
    countries = ["US", "us", " US", "😀😀😀😀", None, None]
    prices = [0.0, -0.0, math.nan, math.nan, -math.inf, 2.5]
    rows = [
        {"country": country, "unit_price": price}
        for country, price in zip(countries, prices)
    ]
    expected = [(6, 2, 4, 4, 1, None, None), (6, 0, 4, None, None, 2.5, 3)]
    expected += [(6, 6, 0, None, 0, None, None)] * 8 + [
        (6, 6, 0, None, None, None, 0)
    ] * 2
    columns = "row_count null_count distinct_count max_length padded_count max_value"
    expect("column_profile", rows, expected, f"{columns} non_finite_count")


def test_distinguishes_exact_duplicates_from_conflicts(expect):
    duplicate = make_record(transaction_id="a", unit_price=math.nan, region=None)
    rows = [
        duplicate,
        duplicate | {"received_at": utc("2024-02-01")},
        make_record(transaction_id="A"),
    ]
    rows += [make_record(transaction_id="b", quantity=n) for n in (0, 1, 1, 2)]
    first_seen = datetime(2024, 1, 10, 13)
    expected = [
        ("a", 2, 1, False, first_seen, datetime(2024, 2, 1)),
        ("b", 3, 2, True, first_seen, first_seen),
    ]
    expect("duplicate_id_report", rows, expected)


def test_gap_detection_ignores_malformed_ids_but_includes_invalid_records(expect):
    ids = [f"T{n:010}" for n in (1, 2, 2, 4, 9_999_999_999)] + [
        "t0000000003",
        "T3",
        None,
    ]
    rows = [
        make_record(transaction_id=transaction_id, quantity=0) for transaction_id in ids
    ]
    expect("transaction_id_gaps", rows, [(3, 3, 1), (5, 9_999_999_998, 9_999_999_994)])


def test_record_can_mismatch_both_reference_tables(expect):
    rows = [make_record(region=None), make_record(country=None, product_id="P1")] * 2
    rows.append(make_record(product_id="P1", product_category="tools"))
    expected = [
        ("wrong_region", "US", None, "NA", 2),
        ("unknown_product", "p1", "hardware", None, 2),
        ("unknown_country", None, "NA", None, 2),
        ("wrong_category", "P1", "hardware", "tools", 2),
    ]
    columns = "problem code found_label expected_label transaction_count"
    expect("reference_data_mismatches", rows, expected, columns, **REFERENCE_TABLES)


def test_conformed_summary_normalizes_labels_and_prefers_reference_data(expect):
    rows = [
        make_record(),
        make_record(country=" us", region="EMEA", status="COMPLETED "),
    ]
    rows.append(
        make_record(
            country="çh", region=" ", product_id="x", product_category=" ÉTOFFE"
        )
    )
    expected = [
        ("NA", "US", "tools", "completed", 2),
        (None, "çH", "Étoffe", "completed", 1),
    ]
    columns = "region country product_category status transaction_count"
    expect("conformed_summary", rows, expected, columns, **REFERENCE_TABLES)


def test_canonical_customer_id_is_most_frequent_variant(expect):
    rows = [
        make_record(customer_id=variant)
        for variant in ("c1", "c1", "C1 ", "d", "D", "é", "É")
    ]
    expect("customer_id_variants", rows, [("C1 ", 1, "c1", 2), ("d", 1, "D", 1)])


def test_label_drift_compares_only_consecutive_months(expect):
    rows = [make_sale("01-10", country=country) for country in ("US", "US", "US", None)]
    rows += [make_sale("02-10"), make_sale("02-10", country="CA"), make_sale("04-10")]
    stable_columns = (
        "region",
        "product_id",
        "product_category",
        "payment_method",
        "status",
    )
    expected = [(name, date(2024, 2, 1), 0.0, 0, 0) for name in stable_columns]
    expect(
        "monthly_label_drift",
        rows,
        [*expected, ("country", date(2024, 2, 1), 0.5, 1, 1)],
    )
