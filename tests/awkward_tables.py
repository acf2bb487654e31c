"""Small synthetic tables covering edge cases: ties, nulls, boundary values and malformed text."""

import math
import random
from datetime import timedelta

from tests.support import make_csv_line, make_record, utc, write_tables
from tillbook.schema import HEADER

# Maps each field to (typical values, edge-case values).
_VALUES = {
    "region": (["NA", "EMEA"], [None, " NA", "emea", "", "ß"]),
    "country": (["US", "US", "NA"], [None, "us ", "ZZ", " ", "Côte d'Ivoire"]),
    "product_id": ([f"P-{n}" for n in range(9)], [None, "p-1", " P-2", "P-unlisted"]),
    "product_category": (
        ["storage", "metered"],
        [None, "STORAGE", "é", "é", "😀", "～"],
    ),
    "quantity": ([1, 1, 2], [None, 0, -1, 333]),
    "unit_price": (
        [10.0, 10.0, 1.005],
        [None, 0.0, -0.0, -1.0, 40.0, 40.01, math.nan, math.inf],
    ),
    "discount_pct": ([0.0, 0.0, 0.1], [None, 0.25, 0.5, 1.0, 1.01, -0.01, math.nan]),
    "payment_method": (["credit", "voucher"], [None, "CREDIT", "null", "a\\"]),
    "status": (["completed", "completed", "refunded"], [None, "pending", "Completed "]),
}
_EDGE_CASE_TIMES = (
    None,
    "1970-01-01T00:00:00",
    "1969-12-31T23:59:59",
    "2037-01-01T00:00:00",
    "2024-03-10T02:30:00",
    "2024-02-30T00:00:00",
    "2024-03-01T24:00:00",
    "2024-03-01 00:10:00",
    " 2024-03-01T00:10:00.5+05:30 ",
    "2024-02-29T23:59:59.999999999-18:00",
    "2024-03-01T00:00:00+18:01",
    "2024-03-01T00:00:00Z",
    "2024-3-1T0:0:0",
)
_TIME_STEPS = (0, 0, 0, 0, 0, 0, 1, 1, 30, 59, 60, 61, 1800, 1801)
_DELAYS = (-1, 3600, 3600, 48 * 3600, 48 * 3600 + 0.5, 48 * 3600 + 1, 40 * 86400)


def write_edge_case_tables(folder, seed=1):
    rng = random.Random(seed)
    records = _generate_records(rng)
    return write_tables(
        folder,
        raw_transactions=records,
        transaction_corrections=_generate_corrections(rng, records),
        landing_lines=_generate_landing_lines(rng, records),
        product_catalog=[
            (f"P-{n}", ["storage", "metered", "training"][n % 3], price)
            for n, price in enumerate([10.0, 12.5, None, 0.0, math.nan, math.inf] * 2)
        ],
        markets=[("US", "NA"), ("NA", "EMEA"), ("IS", "EMEA"), ("JP", "APAC")],
    )


def _fields(rng):
    return {
        name: rng.choice(pools[rng.random() < 0.06]) for name, pools in _VALUES.items()
    }


def _delay_for_outage(arrival_time):
    start, end = utc("2024-04-08"), utc("2024-04-15")
    return end if start <= arrival_time < end else arrival_time


def _generate_records(rng):
    records = []
    for _ in range(260):
        customer = rng.choice(
            ["reseller", f"c{rng.randrange(60)}", f"c{rng.randrange(60)}", " "]
        )
        edge_case_customers = [None, "", f"{customer.upper()} "]
        day = utc("2024-01-29") + timedelta(
            weeks=rng.randrange(15), days=rng.choice([0, 0, 0, 2])
        )
        event_time = day + timedelta(seconds=rng.choice([0, 3570, 86370]))
        for _ in range(rng.choice([1, 3, 8, 25])):
            event_time += timedelta(seconds=rng.choice(_TIME_STEPS))
            txn_id = (
                f"T{rng.choice([0, 99_000, 9_999_998_000]) + rng.randrange(2000):010d}"
            )
            valid_ts = event_time.strftime("%Y-%m-%dT%H:%M:%S")
            sale = make_record(
                transaction_id=rng.choice(
                    [txn_id] * 12 + ["UNKNOWN"] * 6 + [None, txn_id.lower()]
                ),
                customer_id=(
                    customer if rng.random() < 0.98 else rng.choice(edge_case_customers)
                ),
                event_ts=(
                    valid_ts if rng.random() < 0.95 else rng.choice(_EDGE_CASE_TIMES)
                ),
                _corrupt_record=None if rng.random() < 0.98 else "a,b",
                received_at=_delay_for_outage(
                    event_time + timedelta(seconds=rng.choice(_DELAYS))
                ),
                **_fields(rng),
            )
            duplicates = [
                sale,
                sale | _fields(rng),
                sale | {"received_at": utc("2024-05-20")},
            ]
            records += [
                sale,
                *(duplicate for duplicate in duplicates if rng.random() < 0.04),
            ]
    return records


def _generate_corrections(rng, records):
    corrections = []
    targets = rng.sample(records, 200)
    for correction_id in rng.sample(range(10_000), 500):
        target = rng.choice(targets)
        delay = timedelta(days=rng.choice([-1, 0, 0, 1, 28, 29]))
        correction = (target | _fields(rng)) | {
            "correction_id": correction_id,
            "corrected_at": target["received_at"] + delay,
            "change_type": rng.choice(
                ["restate"] * 6 + ["void", "void", "review", "VOID"]
            ),
            "event_ts": rng.choice([target, target, rng.choice(records)])["event_ts"],
        }
        corrections += [correction] * rng.choice([1, 1, 1, 2])
    return corrections


def _generate_landing_lines(rng, records):
    lines = [
        make_csv_line(**sale).replace("nan", "NaN").replace("inf", "Inf")
        for sale in records[:600]
    ]
    edge_case_lines = [
        "",
        "   ",
        HEADER,
        "# end of export",
        make_csv_line() + ",extra",
        make_csv_line().rpartition(",")[0],
        make_csv_line(quantity=" 1"),
        make_csv_line(quantity="+2", unit_price=" 1e2", discount_pct=".5"),
        make_csv_line(quantity=2**31),
        make_csv_line(unit_price="free"),
        make_csv_line(country='"Korea, South"', region='""'),
    ]
    shared_line = make_csv_line(transaction_id="in every file")
    files = {
        "plain.csv": [HEADER, *lines[:200], *edge_case_lines, *lines[:5]],
        "again.csv": [
            "",
            " ",
            HEADER.upper(),
            *reversed(lines[:200]),
            *edge_case_lines,
        ],
        "part.csv": [HEADER, *lines[50:90]],
        "_mixed, with=odd/name é.csv": [HEADER, *lines[120:260]],
        "headless.csv": lines[260:],
        "semicolons.csv": [line.replace(",", ";") for line in [HEADER, *lines[:5]]],
        **{
            f"{n}.csv": [
                HEADER,
                make_csv_line(quantity=n),
                make_csv_line(quantity=n + 1),
            ]
            for n in range(40)
        },
    }
    files = {name: [*body, shared_line] for name, body in files.items()}
    files |= {
        "header only.csv": [HEADER],
        "blank.csv": ["", "  "],
        "": [HEADER, shared_line],
    }
    return [
        (
            name,
            line_idx * 3,
            text,
            utc("2024-02-27") + timedelta(days=file_idx % 6, hours=line_idx),
        )
        for file_idx, (name, body) in enumerate(files.items())
        for line_idx, text in enumerate(body)
    ]
