"""A small synthetic shop dataset with hot keys and deliberately corrupted values."""

from __future__ import annotations

import math
from datetime import datetime, timedelta
from random import Random

from cartmood.sources.schemas import HOLDOUT_TABLES, SHOP_TABLES

EDGE_CASE_STRINGS = [
    "",
    " ",
    " padded ",
    "pots, pans",
    'the "best"',
    '"',
    "back\\slash\\",
    "two\nlines",
    "windows\r\nline",
    "lone\rreturn",
    "tab\tand space",
    "#hash",
    "null",
    "other",
    "Zebra",
    "﻿marked",
    "～ wave",
    "\U0001f44d",
    "茶器",
]
_EDGE_CASE_TIMESTAMPS = [
    "",
    "soon",
    "2024-02-30 10:00:00",
    "2023-02-29 10:00:00",
    "2024-02-29 23:59:59",
    "2024-03-01 00:00:01",
    "2024-03-10 02:30:00",
    "2023-11-05 01:30:00",
    "2024-01-05 24:00:00",
    "2024-01-05 10:00:60",
    "2024-01-05",
    "2024-01-05 10:00",
    "2024-01-05T10:00:00",
    "2024-1-5 10:00:00",
    " 2024-01-05 10:00:00",
    "2024-01-05 10:00:00\n",
    "2024-01-05 10:00:00.5",
    "0000-00-00 00:00:00",
    "0000-01-01 00:00:00",
    "1500-03-01 00:00:00",
]
# (amounts, exact total) pairs where summing as doubles loses cent precision.
LARGE_AMOUNTS = [
    ([1e18, 1e12 + 0.25, -1e18], 1e12 + 0.25),
    ([2e12 + 0.01, -2e12], 0.01),
    ([1e30, 0.07, -1e30], 0.07),
    ([1e300, 5.0], 1e300),
]

_EDGE_CASE_AMOUNTS = [
    0.0,
    -0.0,
    -12.5,
    0.004,
    19.996,
    99999999999.0,
    math.nan,
    math.inf,
    -math.inf,
]
_EDGE_CASE_FIELDS = [
    *(
        "+7",
        "-0",
        "007",
        " 7",
        "7 ",
        "7.",
        ".5",
        "1e3",
        "2E-2",
        "1e999",
        "NaN",
        "12,50",
        "٣",
    ),
    *(
        "2147483647",
        "2147483648",
        "-2147483648",
        "9223372036854775807",
        "9223372036854775808",
    ),
    *_EDGE_CASE_TIMESTAMPS,
]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate all ten input tables with edge-case values."""
    rng = Random(seed)
    return {
        **dict(zip(SHOP_TABLES, _make_shop_tables(rng, "t", 900))),
        **dict(zip(HOLDOUT_TABLES, _make_shop_tables(rng, "h", 300))),
        "csv_uploads": _make_uploads(
            rng, dict(zip(SHOP_TABLES, _make_shop_tables(rng, "u", 300)))
        ),
    }


def make_skewed_tables() -> dict[str, list[dict]]:
    """Generate the edge-case tables, duplicating one order and one item to create hot keys."""
    tables = make_edge_case_tables()
    for prefix, orders_table, items_table in (
        ("t", "shop_orders", "order_items"),
        ("h", "holdout_orders", "holdout_order_items"),
    ):
        order = {
            "order_id": f"{prefix}o0",
            "customer_id": "c0",
            "order_status": "delivered",
            "order_purchase_timestamp": "2024-04-02 10:00:00",
        }
        item = {
            "order_id": f"{prefix}o0",
            "order_item_id": 1,
            "product_id": "p0",
            "price": 0.1,
        }
        tables[orders_table] += [order] * 4000
        tables[items_table] += [item] * 4000
    return tables


def _make_shop_tables(rng: Random, prefix: str, num_orders: int) -> list[list[dict]]:
    def maybe_corrupt(value, edge_cases=(), probability=0.1):
        draw = rng.random()
        if draw < 0.02:
            return None
        return rng.choice(edge_cases) if edge_cases and draw < probability else value

    def random_key(key_prefix: str, cardinality: int, hot_key_rate: float = 0.0):
        index = 0 if rng.random() < hot_key_rate else rng.randrange(cardinality)
        return maybe_corrupt(
            f"{key_prefix}{index}",
            ["", f"{key_prefix}{index} ", f"{key_prefix}{index}".upper()],
            0.04,
        )

    def random_order_id(hot_key_rate: float):
        return random_key(f"{prefix}o", num_orders, hot_key_rate)

    def random_timestamp() -> datetime:
        return datetime(2024, 3, 1) + timedelta(hours=rng.randrange(24 * 120))

    def random_int(upper_bound: int):
        return maybe_corrupt(rng.randrange(upper_bound), [0, -3, 5800], 0.05)

    def random_amount():
        return maybe_corrupt(
            rng.randrange(1, 400) / rng.choice([1, 4, 100]), _EDGE_CASE_AMOUNTS
        )

    def make_product() -> list:
        category = maybe_corrupt(
            rng.choice(["lamps", "rugs", "Rugs"]), EDGE_CASE_STRINGS, 0.3
        )
        return [random_key("p", 60), category, *(random_int(90) for _ in range(7))]

    def make_order() -> list:
        purchased_at = random_timestamp()
        due_at = (purchased_at + timedelta(days=12)).replace(hour=0)
        delivered_at = due_at + timedelta(hours=rng.randrange(-300, 200))
        ts_strings = [
            maybe_corrupt(str(ts), _EDGE_CASE_TIMESTAMPS)
            for ts in (purchased_at, delivered_at, due_at)
        ]
        status = maybe_corrupt(
            rng.choice(["delivered"] * 5 + ["canceled"]), EDGE_CASE_STRINGS, 0.05
        )
        timestamps = [
            maybe_corrupt(random_timestamp()),
            maybe_corrupt(random_timestamp()),
        ]
        return [
            random_order_id(0.02),
            random_key("c", num_orders, 1 / 3),
            status,
            ts_strings[0],
            *timestamps,
            *ts_strings[1:],
        ]

    def make_item() -> list:
        return [
            random_order_id(1 / 3),
            random_int(3),
            random_key("p", 66, 1 / 3),
            random_amount(),
            random_amount(),
        ]

    def make_payment() -> list:
        payment_type = maybe_corrupt(
            rng.choice(["card", "card", "wallet"]), EDGE_CASE_STRINGS, 0.05
        )
        return [
            random_order_id(1 / 3),
            random_int(3),
            payment_type,
            random_int(12),
            random_amount(),
        ]

    def make_review() -> list:
        score = maybe_corrupt(rng.randint(1, 5), [-1, 0, 10])
        phrase = "Very good" if (score or 0) > 3 else "Not good"
        text = maybe_corrupt(
            f"{phrase}, take {rng.randrange(50)}", EDGE_CASE_STRINGS, 0.3
        )
        answered_at = maybe_corrupt(
            random_timestamp(),
            [datetime(2024, 6, 1), datetime(2024, 3, 10, 2, 30)],
            0.5,
        )
        return [
            random_key("r", 40),
            random_order_id(1 / 3),
            score,
            text,
            maybe_corrupt(random_timestamp()),
            answered_at,
        ]

    tables = []
    row_counts = (150, num_orders, num_orders * 3, num_orders * 3, num_orders * 3)
    row_factories = (make_product, make_order, make_item, make_payment, make_review)
    for make_row, row_count, schema in zip(
        row_factories, row_counts, SHOP_TABLES.values()
    ):
        rows = [dict(zip(schema.names, make_row())) for _ in range(row_count)]
        rows += [*rng.sample(rows, row_count // 20), *[dict.fromkeys(schema.names)] * 2]
        rng.shuffle(rows)
        tables.append(rows)
    return tables


def _make_uploads(rng: Random, tables: dict[str, list[dict]]) -> list[dict]:
    files = [
        ("products", ""),
        ("products", "﻿"),
        ("order_items", "\n1,2"),
        ("depots", "a\n1"),
    ]
    files += [
        ("order_reviews", 'a"b,c\n1,2\n'),
        ("Products", "product_id\n"),
        ("", ",,\n,,\n"),
    ]
    for table_name, rows in tables.items():
        start = 0
        while start < len(rows):
            row_count = rng.choice([0, 1, 5, 20, 60])
            files.append(
                (
                    table_name,
                    _make_csv_text(
                        rng, SHOP_TABLES[table_name].names, rows[start:][:row_count]
                    ),
                )
            )
            start += row_count
    files += rng.sample(files, 5)
    return [
        {
            "upload_id": upload_id,
            "target_table": table_name,
            "received_at": datetime(2025, 1, 6)
            + timedelta(minutes=rng.randrange(5000)),
            "csv_text": text,
        }
        for upload_id, (table_name, text) in enumerate(files)
    ]


def _make_csv_text(rng: Random, columns: list[str], rows: list[dict]) -> str:
    columns = rng.sample(columns, len(columns))
    columns += rng.choice([[]] * 12 + [["note", "note"], [""], ["ÉXTRA"], columns[:1]])
    if rng.random() < 0.04:
        columns[0] += " "
    quote_all = rng.random() < 0.2

    def format_field(value) -> str:
        text = "" if value is None else str(value)
        needs_quotes = quote_all or any(char in text for char in ',"\n')
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    header = ",".join(
        format_field(rng.choice([name, name.upper()])) for name in columns
    )
    lines = [header]
    for row in rows:
        values = [row.get(name, "x") for name in columns]
        if rng.random() < 0.1:
            values[rng.randrange(len(values))] = rng.choice(_EDGE_CASE_FIELDS)
        line = ",".join(map(format_field, values))
        malformed_lines = [
            "",
            " ",
            header,
            line + ",",
            line + '"',
            line[1:],
            line + "\r",
            "﻿" + line,
        ]
        lines.append(rng.choice(malformed_lines) if rng.random() < 0.06 else line)
    line_ending = rng.choice(["\n", "\r\n"])
    return (
        rng.choice(["", "", "﻿"])
        + line_ending.join(lines)
        + rng.choice(["", line_ending])
    )
