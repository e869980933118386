"""A small synthetic retail dataset with many ties, nulls, duplicates and boundary values."""

import math
import random
from datetime import datetime, timedelta

from tests.support import write_part
from worthcast.sources.feed import FEED_SCHEMA
from worthcast.sources.schema import LINE_SCHEMA

CORRECTIONS_SCHEMA = (
    "correction_id bigint, invoice_no string, issued_at timestamp_ntz, is_void boolean, invoice_date timestamp_ntz, "
    "customer_id bigint, country string, "
    "new_lines array<struct<stock_code: string, description: string, quantity: int, unit_price: double>>"
)
ACTION_SCHEMA = (
    "segment string, segment_rank int, objective string, campaign_action string"
)

LATEST_INVOICE_DATE = datetime(2024, 5, 31, 2, 30)
RESELLER_ID = 7
_CODES = [
    "A",
    "a",
    "A ",
    "B",
    "C",
    "D",
    "É",
    "😀",
    "Ａ",
    "",
    "SHIP",
    "ship",
    None,
    *map(str, range(12)),
]
_COUNTRIES = [
    "Ixandria",
    "Ixandria",
    " IXANDRIA ",
    "Brévanie",
    "BRÉVANIE",
    "Brevanie",
    "all",
    "Unknown",
    "",
    " ",
    None,
]
_PRICES = [
    *[0.1, 0.2, 0.3, 2.5] * 5,
    1.00005,
    0.00005,
    0.00004,
    0.0,
    -0.0,
    -1.0,
    1e14,
    math.inf,
    math.nan,
    None,
]
_QUANTITIES = [*[1, 2, 3] * 5, 600, 0, -1, -(2**31), None]


def write_shop_tables(data_dir, seed: int = 5) -> str:
    """Write the retail tables to ``data_dir``. Feed rows are shuffled and split across three files."""
    rng = random.Random(seed)
    history = [
        row for _ in range(700) for row in _random_invoice(rng, range(-560, 1, 2))
    ]
    history += rng.sample(history, 100)
    # Add the latest invoice line, one exactly at the cutoff, and one in the DST gap of the test session's time zone.
    for customer_id, invoice_date in enumerate(
        [
            LATEST_INVOICE_DATE,
            datetime(2024, 2, 29, 2, 30),
            datetime(2024, 3, 10, 2, 30),
        ],
        start=1,
    ):
        history.append(("1", "A", None, 1, invoice_date, 2.5, customer_id, None))
    write_part(data_dir, "invoice_lines", history, LINE_SCHEMA)

    delays = [
        timedelta(hours=hours)
        for hours in (0, 0, 0, 1, -2, 168, 168.01, -168, -169, 900)
    ]
    incoming_rows = [
        row
        for _ in range(250)
        for row in _random_invoice(rng, [*range(-3, 20), 92, 93, -600])
    ]
    feed = [
        (i, (row[4] or LATEST_INVOICE_DATE) + rng.choice(delays), *row)
        for i, row in enumerate(incoming_rows + incoming_rows[:20])
    ]
    feed += rng.choices(feed, k=120)
    rng.shuffle(feed)
    for part in range(3):
        write_part(data_dir, "invoice_feed", feed[part::3], FEED_SCHEMA, part)

    corrections = [
        _random_correction(rng, correction_id)
        for correction_id in rng.sample(range(1000), 90)
    ]
    write_part(
        data_dir,
        "invoice_corrections",
        corrections + corrections[:15],
        CORRECTIONS_SCHEMA,
    )
    actions = [
        ("Low", 1, " Win back ", 'Send a "voucher", by post'),
        ("mid", 2, "-", "-"),
        ("VIP", 4, "Keep", "Call"),
    ]
    write_part(data_dir, "segment_actions", actions, ACTION_SCHEMA)
    return str(data_dir)


def _random_item(rng: random.Random) -> tuple:
    description = rng.choice(
        ["Mug", "Mug", "mug ", "", "  ", "\t", 'Tray, 8"\nblue 😀', None]
    )
    return rng.choice(_CODES), description, rng.choice(_QUANTITIES), rng.choice(_PRICES)


def _random_invoice(rng: random.Random, day_offsets) -> list[tuple]:
    customer_id = (
        RESELLER_ID
        if rng.random() < 1 / 3
        else rng.choice([None, -4, 2**62, *range(90)])
    )
    invoice_no = rng.choice([*[""] * 8, "C", "C", "C", "c", " C"]) + str(
        rng.randrange(150)
    )
    invoice_no = rng.choice([*[invoice_no] * 15, "", None])
    base_date = LATEST_INVOICE_DATE + timedelta(
        days=rng.choice(day_offsets), minutes=rng.choice([0, 0, -1, -210])
    )
    country, rows = rng.choice(_COUNTRIES), []
    for _ in range(rng.choice([1, 2, 3, 5, 14])):
        stock_code, description, quantity, price = _random_item(rng)
        invoice_date = rng.choice(
            [*[base_date] * 20, base_date - timedelta(microseconds=1), None]
        )
        rows.append(
            (
                invoice_no,
                stock_code,
                description,
                quantity,
                invoice_date,
                price,
                customer_id,
                country,
            )
        )
    return rows


def _random_correction(rng: random.Random, correction_id: int) -> tuple:
    items = [
        rng.choice([_random_item(rng), _random_item(rng), (None,) * 4, None])
        for _ in range(rng.randrange(4))
    ]
    return (
        correction_id,
        rng.choice(["", "C3", "unknown", *map(str, range(40))]),
        LATEST_INVOICE_DATE + timedelta(days=rng.randrange(3)),
        rng.random() < 0.2,
        rng.choice([LATEST_INVOICE_DATE - timedelta(days=rng.randrange(900)), None]),
        rng.choice([1, 2, None]),
        rng.choice(_COUNTRIES),
        rng.choice([items, items, items * 2, None]),
    )
