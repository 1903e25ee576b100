"""Small source tables with frequent nulls, ties, duplicates and boundary values.

All data is synthetic, including the deliberately malformed IDs, dates and strings.
"""

from __future__ import annotations

import random
from datetime import date, timedelta
from decimal import Decimal

from feedwright.sources import SCHEMAS
from tests.support import parse_timestamp

NIGHTLY_RUN_TIMES = [
    parse_timestamp(text)
    for text in (
        "2020-12-01 02:00:00",
        "2021-03-14 02:00:00",
        "2021-04-01 00:00:00",
        "2021-04-23 02:00:00",
        "2021-04-29 02:00:00",
        "2021-04-30 02:00:00",
        "2021-04-30 02:00:00.000001",
        "2021-04-30 11:30:00",
        "2021-05-01 02:00:00",
        "2021-05-03 02:00:00",
    )
]
TIMESTAMPS = [
    parse_timestamp(text)
    for text in (
        "2018-12-31 23:59:59.999999",
        "2019-01-01 00:00:00",
        "2020-11-01 23:59:59",
        "2020-11-02 00:00:00",
        "2021-02-01 00:00:00",
        "2021-03-01 00:00:00",
        "2021-03-14 02:30:00",
        "2021-03-14 09:30:00.123456",
        "2021-03-20 23:59:59",
        "2021-03-21 00:00:00",
        "2021-03-29 15:00:00.999999",
        "2021-03-29 15:00:01",
        "2021-03-31 23:59:59.999999",
        "2021-04-01 00:00:00",
        "2021-04-01 06:59:59",
        "2021-04-01 07:00:00",
        "2021-04-02 07:00:00",
        "2021-04-30 23:59:59.999999",
        "2021-05-01 00:00:00",
    )
]
DAYS = [
    date(2020, 12, 1),
    date(2020, 12, 31),
    date(2021, 1, 1),
    date(2021, 1, 30),
    date(2021, 1, 31),
]
DAYS += [
    date(2021, 3, 28) + timedelta(days=offset)
    for offset in (0, 1, 2, 3, 4, 5, 6, 7, 33, 34)
]
NAMES = [
    "Mr. Bo",
    "MRBO",
    "a b",
    "a  b",
    " rex ",
    "!!!",
    "",
    " ",
    "Straße",
    "Émé Lu",
    "ムギ",
    "Bo 🐾 x",
    'A "B"|C',
]
NAMES += ["Bella", "bela", "Bellaa", "Belal", "Della", "B-e-l-l-a", "Bell"]
TEXTS = [
    "",
    " ",
    "a  b",
    "a b",
    "a\x0b\tb",
    "a\xa0b",
    "X|Y",
    '"Q" r',
    'q "R"',
    "back\\slash\\",
    "one\r\ntwo\n",
    "TRÈS",
]
BIRTH_DATES = [
    "0001-01-01 00:00:00",
    "2016",
    "2016-02-29 00:00:00",
    "2019-04-31 00:00:00",
    "2019-5-3 00:00:00",
]
BIRTH_DATES += [
    "1899-05-01",
    "1900-05-01",
    "2020-04-30 00:00:00",
    "2021-04-30",
    "2018-05-29 1",
    "2018-05-30",
    "",
]
STATUSES = [
    "Completed",
    "COMPLETED",
    "completed",
    "Completed ",
    "Canceled",
    "canceled",
    "Cancelled",
    "Scheduled",
    "",
]
CHANNELS = [
    "Store",
    "in-store",
    "Online",
    "ONLINE MOBILE",
    "Online ",
    "src",
    "Kiosk",
    "",
]
PRICES = [
    Decimal(text)
    for text in (
        "0.005",
        "0.015",
        "0.025",
        "-0.004",
        "-1234.505",
        "999.995",
        "1234567.125",
        "0",
    )
]
AMOUNTS = [
    Decimal(text) for text in ("0.00", "0.01", "-0.01", "4.99", "-12.50", "1234.56")
]
CARDS = list(range(101, 131))


class _RandomDataGenerator(random.Random):
    def maybe(self, values, nulls=0.12):
        return None if self.random() < nulls else self.choice(values)

    def flag(self):
        return self.maybe([True, True, False])

    def link(self, prefix, count):
        """Return a foreign key that is usually valid but may be null, unmatched or in the wrong case."""
        return self.maybe(
            [f"{prefix}{n}" for n in range(count + 1)] + [f"{prefix.upper()}1"],
            nulls=0.05,
        )

    def several(self, factory):
        """Return a short list that may be null, be empty or contain nulls."""
        return self.maybe([[self.maybe([factory()]) for _ in range(self.randrange(4))]])

    def with_copies(self, rows):
        rows_with_duplicates = rows + self.choices(rows, k=len(rows) // 8)
        self.shuffle(rows_with_duplicates)
        return rows_with_duplicates


def _generate_customer_tables(rng):
    def make_account():
        card = rng.choice(CARDS)
        variants = [f"{card}"] * 6 + [
            f"{card:030d}",
            f" {card}",
            f"+{card}",
            f"{card}\n",
            f"{card}.0",
            "9" * 25,
            "",
        ]
        return {
            "member_account_id": rng.maybe(variants),
            "id_type_external_reference": rng.maybe(
                ["LoyaltyID"] * 4 + ["loyaltyid", "WebID"]
            ),
        }

    def make_ranking():
        return {
            "ranking_set": rng.maybe(["Spend", "Staff"]),
            "ranking_set_level": rng.maybe(["Low", "Mid", "Top"]),
            "ranking_set_level_join_date": rng.maybe(TIMESTAMPS[5:8], nulls=0.3),
            "ranking_member_descriptor_expiration_date": rng.maybe(TIMESTAMPS),
        }

    customers = [
        {
            "customer_eid": rng.randrange(90),
            "person_id": rng.maybe(
                [f"p{n}" for n in range(40)] + ["", " ", "P1", "101"], nulls=0.6
            ),
            "loyalty_nbr": rng.maybe(CARDS + [0, 0, -101, 999], nulls=0.4),
            "profile_complete_flag": rng.flag(),
            "enrollment_country": rng.maybe(["US", "us", " ", "", "\t"]),
            "registration_channel": rng.maybe(["Store", "Web"]),
            "member_descriptor": rng.maybe(
                ["Member", "member", "Premier", "Élite", "", " "]
            ),
            "update_dt_tm": rng.maybe(
                NIGHTLY_RUN_TIMES + [parse_timestamp("2021-04-30 02:00:00")] * 2
            ),
        }
        for _ in range(220)
    ]
    customers += [row | {"registration_channel": "Phone"} for row in customers[:40]]
    members = [
        {
            "internal_member_id": member_id,
            "enrollment_date": rng.maybe(TIMESTAMPS),
            "enrollment_location": rng.maybe(["0001", ""]),
            "standard_update_tstmp": updated_at,
            "accounts": rng.several(make_account),
            "rankings": rng.several(make_ranking),
        }
        for member_id in range(70)
        for updated_at in rng.sample(NIGHTLY_RUN_TIMES, 2)
    ]
    # Give one customer several cards in two consecutive nightly runs so that multiple rows match one target key.
    conflicting_rows = [
        {"customer_eid": 99, "loyalty_nbr": card, "update_dt_tm": t}
        for card in CARDS[3:6]
        for t in NIGHTLY_RUN_TIMES[4:6]
    ]
    return {
        "cdm_customer": rng.with_copies(customers) + conflicting_rows,
        "loyalty_member": rng.with_copies(members),
    }


def _generate_pet_tables(rng):
    values_by_type = {
        "boolean": [True, False],
        "string": TEXTS,
        "decimal(6,1)": [Decimal("0.0"), Decimal("99999.9")],
    }
    pets = [
        {
            name: rng.maybe(values_by_type[dtype])
            for name, dtype in SCHEMAS["cdm_pet"].items()
            if dtype in values_by_type
        }
        | {
            "pet_eid": pet_id,
            "pet_name": rng.maybe(NAMES),
            "species": rng.maybe(["Dog", "Dog", "dog", ""]),
            "breed_description": rng.maybe(["a b", "a \tb", ""]),
            "birth_date": rng.maybe(BIRTH_DATES),
            "active_flag": rng.flag(),
            "update_dt_tm": rng.maybe(NIGHTLY_RUN_TIMES[3:]),
        }
        for pet_id in range(160)
    ]
    pairs = [
        (rng.choice([1, 2, *rng.sample(range(95), 3)]), rng.randrange(165))
        for _ in range(260)
    ]
    links = [
        {
            "customer_eid": customer_id,
            "pet_eid": pet_id,
            "active_flag": rng.flag(),
            "update_dt_tm": rng.maybe(NIGHTLY_RUN_TIMES),
        }
        for customer_id, pet_id in rng.choices(pairs, k=450)
    ]
    return {"cdm_pet": pets, "cdm_customer_pet": rng.with_copies(links)}


def _generate_service_tables(rng):
    def make_appointment(number, updated_at):
        created_at = rng.choice(TIMESTAMPS)
        lead_time = timedelta(seconds=rng.choice([-60, 299, 299.5, 300, 3600, 86400]))
        return {
            "appointment_id": f"apt{number}" if number else "APT1",
            "account_id": rng.link("acc", 20),
            "work_order_id": rng.link("wrk", 120),
            "appointment_number": rng.maybe(["B1", "B2"]),
            "status": rng.maybe(STATUSES),
            "creation_channel": rng.maybe(CHANNELS),
            "due_date": rng.maybe(TIMESTAMPS),
            "sched_start_time": rng.maybe([created_at + lead_time]),
            "created_date": rng.maybe([created_at]),
            "last_modified_date": rng.maybe(TIMESTAMPS),
            "svcs_update_tstmp": updated_at,
        }

    def make_lookup_records(record_type, prefix, count, column, values):
        return [
            {
                "record_id": f"{prefix}{n}",
                "record_type": record_type,
                "created_date": rng.maybe(TIMESTAMPS),
            }
            | {column: rng.maybe(values)}
            for n in range(count)
        ]

    appointments = [
        make_appointment(n, updated_at)
        for n in range(260)
        for updated_at in rng.sample(TIMESTAMPS, rng.randint(1, 4))
    ]
    work_orders = [
        {
            "work_order_id": f"wrk{n}",
            "work_order_number": rng.maybe(["001"]),
            "order_id": rng.link("ord", 30),
            "asset_id": rng.link("ast", 80) if n else "acc1",
            "resource_id": rng.link("res", 2),
            "redemption_id": rng.maybe(["r1"], nulls=0.8),
            "cancellation_reason": rng.maybe(
                ["No-Show", "no-show", "No Show", "Ill"], nulls=0.5
            ),
            "staff_first_name": rng.maybe(["Al", ""]),
            "staff_last_name": rng.maybe(["Bo"]),
        }
        for n in range(120)
    ]
    orders = [
        {
            "order_id": f"ord{n}",
            "order_number": rng.maybe(["W1"]),
            "store_number": rng.maybe(["0012", "12", ""]),
            "invoice_id": rng.link("inv", 5),
            "void_reason": rng.maybe(TEXTS + ["🐾" * 20]),
            "void_date_time": rng.maybe(TIMESTAMPS),
        }
        for n in range(30)
    ]
    items = [
        {
            "order_item_id": f"itm{n}",
            "work_order_id": rng.link("wrk", 120),
            "service_product_id": rng.link("prd", 7),
            "quantity": rng.maybe([1, 3, -1]),
            "unit_price": rng.maybe(PRICES),
            "total_price": rng.maybe(PRICES, nulls=0.4),
            "hard_delete_flag": rng.maybe([False, False, True]),
            "created_date": rng.maybe(TIMESTAMPS[:3], nulls=0.25),
        }
        for n in range(420)
    ]
    products = [
        {"record_id": f"prd{n}", "record_type": "product", "stock_keeping_unit": sku}
        for n, sku in enumerate(["001", "001", "002", "003", "004", "999", None])
    ]
    lookup = (
        products
        + make_lookup_records(
            "account", "acc", 20, "person_id", [f"p{n}" for n in range(20)] + [""]
        )
        + make_lookup_records("asset", "ast", 80, "pet_eid", range(165))
        + make_lookup_records("resource", "res", 2, "resource_name", ["Cy"])
        + make_lookup_records("invoice", "inv", 5, "invoice_number", ["T1", "T2"])
    )
    return {
        "svcs_appointment": rng.with_copies(appointments),
        "svcs_work_order": work_orders,
        "svcs_order": orders,
        "svcs_order_item": rng.with_copies(items),
        "svcs_lookup": lookup,
    }


def _generate_sales_tables(rng):
    values_by_type = {"decimal(12,2)": AMOUNTS, "int": [0, 1, 2, -1]}

    def make_sales_line():
        updated_at = rng.choice(TIMESTAMPS[3:])
        measures = {
            name: rng.maybe(values_by_type[dtype])
            for name, dtype in SCHEMAS["sales_trans_sku"].items()
            if dtype in values_by_type
        }
        return measures | {
            "sales_instance_id": rng.maybe(range(90), nulls=0.03),
            "day_dt": rng.choice(DAYS),
            "customer_eid": rng.maybe([1, *rng.sample(range(95), 2)]),
            "product_id": rng.maybe(range(14), nulls=0.03),
            "location_id": rng.maybe(range(4), nulls=0.03),
            "loyalty_redemption_id": rng.maybe(range(40), nulls=0.9),
            "exch_rate_pct": rng.maybe(
                [Decimal("1"), Decimal("0.5"), Decimal("0.793651")]
            ),
            "load_tstmp": rng.choice([updated_at, TIMESTAMPS[3]]),
            "update_tstmp": updated_at,
        }

    lines = [make_sales_line() for _ in range(1500)]
    duplicate_key_lines = [row | {"pos_coupon_qty": 9} for row in lines[:120]]
    skus = [
        ("001", 812),
        ("002", 811),
        ("002", 813),
        ("003", 811),
        ("004", None),
        (None, 100),
        (" 005", 100),
        ("", 1),
    ]
    skus += [(f"1{n}", 100) for n in range(5)]
    return {
        "sales_trans_sku": rng.with_copies(lines + duplicate_key_lines),
        "sku_master": [
            {
                "product_id": n,
                "sku_nbr": sku,
                "sku_desc": rng.maybe(TEXTS),
                "class_id": class_id,
            }
            for n, (sku, class_id) in enumerate(skus)
        ],
        "site_master": [
            {"location_id": n, "site_nbr": site}
            for n, site in enumerate(["0001", "0002", None])
        ],
    }


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    rng = _RandomDataGenerator(seed)
    tables = (
        _generate_customer_tables(rng)
        | _generate_pet_tables(rng)
        | _generate_service_tables(rng)
        | _generate_sales_tables(rng)
    )
    request_times = [*NIGHTLY_RUN_TIMES, parse_timestamp("2021-05-02 00:00:00")]
    requests = [
        {
            "customer_eid": rng.maybe(range(95)),
            "requested_at": rng.choice(request_times),
        }
        for _ in range(30)
    ]
    return tables | {"erasure_request": rng.with_copies(requests)}
