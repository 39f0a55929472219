"""Generate small versions of all input tables, covering edge cases and data quality issues.

All names, IDs and malformed records are synthetic.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

from tallyard.sources.schemas import SALE_COLUMNS
from tests.support.rows import get_month_label

CLOSED_MONTHS = 27
OPEN_PERIOD_START = datetime(2026, 4, 1)

# U+FF5E sorts before U+1F9F1 (brick emoji) by code point, but after it in UTF-16.
_PRODUCT_IDS = [
    *(f"P{number}" for number in range(1, 13)),
    "p2",
    "P\uff5e",
    "P\U0001f9f1",
    "",
]
_CUSTOMER_IDS = [*(f"C{number}" for number in range(1, 17)), " C3", "Cé", ""]
_UNLISTED_PRODUCTS = ["p1", " P2 ", "P404", "P1\t", "pasted, text; " * 40, None]
_UNKNOWN_CUSTOMER_IDS = ["c1", "c3 ", "C404", "cÉ", None]
_CATEGORIES = ["Paint", "Paint", "PAINT", " Paint", "Tiles, wall", "टाइल", None]
_NAMES = [
    "Pipe",
    "Pipe",
    'Pipe 4" \\ long',
    "Two\nlines",
    "Ends\r\n",
    " padded ",
    "\\",
    "#1",
    None,
]
_INVALID_DATES = [
    "2024-02-30",
    "2024-3-7",
    "2024-17-03",
    "17/03/2024",
    "2024-03-07 ",
    "2024-03-07\n",
    "2024-03-07T10:00:00",
    "2024-03",
    "+2024-03-07",
    "२०२४-03-07",
    "0000-00-00",
    "pending",
    "",
    None,
]
_DISCOUNTS = [
    0.0,
    0.0,
    5.0,
    7.5,
    10.0,
    12.3,
    100.0,
    -5.0,
    150.0,
    -0.0,
    float("nan"),
    None,
]
_HEADER = ",".join(SALE_COLUMNS)
_DEPOT_FILES = {
    "north.csv": [
        "\ufeff" + _HEADER + "\r",
        "D1,2024-01-05,P1,C1,2,100,10,180.00,60,120\r",
        "D1,2024-01-05,P1,C1,2,100,10,180.00,60,120\r",
        '"D,2","pending","P""1"," C1 ","-3","007","-0.5","0.10","",',
        "\r",
        _HEADER,
        ",,,,,,,,,",
        "D3,2024-01-05,P1,C1,9223372036854775807,-9223372036854775808,0,1.25,1,1",
        "D4,2024-01-05,P1\\,C1,1,1,0,1,1,1",
    ],
    "south 100%+.csv": [
        "D5,2024-01-05,P1,C1,9223372036854775808,1,0,1,1,1",
        "D6,2024-01-05,P1,C1,1.0,1,0,1,1,1",
        "D7,2024-01-05,P1,C1, 1,1,0,1,1,1",
        "D8,2024-01-05,P1,C1,+1,1,0,1,1,1",
        "D9,2024-01-05,P1,C1,1,1,NaN,1,1,1",
        "D10,2024-01-05,P1,C1,1,1,0,1e3,1,1",
        "D11,2024-01-05,P1,C1,1,1,.5,1.,1,1",
        "D12,2024-01-05,P1,C1,1,1,0,1,1,1\r\r",
        'D13,2024-01-05,P"1,C1,1,1,0,1,1,1',
        'D14,2024-01-05,"P1"x,C1,1,1,0,1,1,1',
        'D15,2024-01-05,"P1,C1,1,1,0,1,1,1',
        "D16,2024-01-05,P1,C1,1,1,0,1,1",
        "D17,2024-01-05,P1,C1,x,1,0,1,1,1,1",
        _HEADER.upper(),
        " ",
        '"log ""line"" ' * 3000,
    ],
    "nothing.csv": [_HEADER, ""],
}


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for every input table, satisfying only its minimal data contract."""
    rng = random.Random(seed)
    raw_sales = _generate_raw_sales(rng)
    return {
        "sales_raw": raw_sales,
        "products": _generate_products(rng),
        "customers": _generate_customers(rng),
        "inventory": _generate_inventory(rng),
        "sales_feed": _generate_feed(rng, raw_sales),
        "sales_corrections": _generate_corrections(rng, raw_sales),
        "sales_csv_lines": _build_depot_lines(),
        "order_lines": _add_duplicates(
            rng,
            [
                _generate_sale_line(rng, "O", _random_date_near_open_period(rng))
                for _ in range(150)
            ],
        ),
        "product_updates": _generate_product_updates(rng),
        "stock_receipts": _generate_receipts(rng),
    }


def _maybe_edge_case(rng: random.Random, default, *edge_cases):
    return rng.choice(edge_cases or [None]) if rng.random() < 0.1 else default


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows)
    return rows


def _random_product_id(rng: random.Random) -> str | None:
    return _maybe_edge_case(
        rng, rng.choice(_PRODUCT_IDS + ["P1"] * 8), *_UNLISTED_PRODUCTS
    )


def _random_date_near_open_period(rng: random.Random) -> date:
    return OPEN_PERIOD_START.date() + timedelta(days=rng.randrange(-20, 75))


def _generate_sale_line(rng: random.Random, id_prefix: str, sale_date: date) -> dict:
    quantity = rng.randint(1, 9)
    price = rng.randint(1, 400)
    discount = rng.choice(_DISCOUNTS)
    applied_discount = (
        discount
        if discount is not None and discount == discount
        else rng.choice([0, 2.5, 8])
    )
    revenue = round(price * quantity * (1 - applied_discount / 100), 2)
    cost = price * 2 // 3
    return {
        "transaction_id": _maybe_edge_case(
            rng, f"{id_prefix}{rng.randrange(3000)}", "T1", "t1", "T1 ", ""
        ),
        "date": _maybe_edge_case(rng, sale_date.isoformat(), *_INVALID_DATES),
        "product_id": _random_product_id(rng),
        "customer_id": _maybe_edge_case(
            rng, rng.choice(_CUSTOMER_IDS + ["C1"] * 9), *_UNKNOWN_CUSTOMER_IDS
        ),
        "quantity": _maybe_edge_case(rng, quantity, 0, -quantity, 100 * quantity, None),
        "unit_price": _maybe_edge_case(rng, price, 0, -price, None),
        "discount_pct": discount,
        "net_revenue": _maybe_edge_case(
            rng,
            revenue,
            round(revenue + 0.01, 2),
            round(revenue - 0.02, 2),
            -revenue,
            0.0,
            0.5,
            None,
        ),
        "unit_cost": _maybe_edge_case(rng, cost),
        "total_cost": _maybe_edge_case(rng, cost * quantity, cost * quantity + 1, None),
    }


def _generate_raw_sales(rng: random.Random) -> list[dict]:
    active_months = [
        month for month in range(CLOSED_MONTHS) if month not in (7, 8, 9, 10)
    ]
    sale_dates = [
        date.fromisoformat(
            f"{get_month_label(rng.choice(active_months))}-{rng.randint(1, 28):02d}"
        )
        for _ in range(700)
    ]
    lines = [_generate_sale_line(rng, "T", sale_date) for sale_date in sale_dates]
    base_line = lines[0] | {
        "product_id": "P1",
        "customer_id": "C1",
        "quantity": 1,
        "total_cost": 0,
    }
    lines += [line | {"discount_pct": None} for line in rng.sample(lines, 60)]
    lines += [
        base_line | {"date": "2024-09-09", "net_revenue": None},
        base_line | {"date": "2025-02-28", "net_revenue": 4_000_000_000_000.07},
        base_line | {"date": "2025-02-28", "net_revenue": -4_000_000_000_000.02},
        base_line | {"date": "2026-03-31", "product_id": "NEW", "customer_id": "NEW"},
        base_line | {"date": "2024-02-29", "product_id": "FREE", "net_revenue": 0.0},
        base_line
        | {"product_id": "UNBILLED", "customer_id": "UNBILLED", "net_revenue": None},
    ]
    return _add_duplicates(rng, lines + [base_line] * 300)


def _generate_products(rng: random.Random) -> list[dict]:
    rows = [
        {
            "product_id": product_id,
            "product_name": rng.choice(_NAMES),
            "category": _CATEGORIES[index % len(_CATEGORIES)],
            "unit_cost": _maybe_edge_case(rng, rng.randint(1, 200)),
            "unit_price": _maybe_edge_case(rng, rng.randint(1, 400)),
        }
        for index, product_id in enumerate(_PRODUCT_IDS)
    ]
    edge_case_ids = ("NEW", "FREE", "UNBILLED", "UNSOLD")
    return rows + [
        {"product_id": name, "category": name.title()} for name in edge_case_ids
    ]


def _generate_customers(rng: random.Random) -> list[dict]:
    rows = [
        {
            "customer_id": customer_id,
            "customer_type": rng.choice(["Trade", "Trade", "trade", "Retail", None]),
            "city": rng.choice(
                ["Ashby", "Ashby", "ashby ", 'Port "A", East', "", None]
            ),
        }
        for customer_id in _CUSTOMER_IDS
    ]
    edge_case_rows = [
        (name, name.title(), name.title()) for name in ("NEW", "UNBILLED")
    ]
    return [
        *rows,
        *edge_case_rows,
        ("IDLE1", "Trade", "Nowhere"),
        ("IDLE2", "Trade", None),
    ]


def _generate_inventory(rng: random.Random) -> list[dict]:
    rows = []
    for product_id in [*_PRODUCT_IDS, "UNSOLD", "P404", "p1"]:
        stock = rng.randint(0, 90)
        reorder_level = rng.randint(20, 90)
        max_sold = rng.choice([1, 20, 40])
        first_month = rng.choice([0, 0, 0, 5, CLOSED_MONTHS - 1])
        for month in range(
            first_month, _maybe_edge_case(rng, CLOSED_MONTHS, CLOSED_MONTHS - 2)
        ):
            procured = rng.choice([0, 0, 15, 60])
            sold = rng.randint(0, max_sold)
            closing_stock = max(0, stock + procured - sold)
            row = {
                "product_id": product_id,
                "month": get_month_label(month),
                "opening_stock": _maybe_edge_case(rng, stock, stock + 3, None),
                "procured": _maybe_edge_case(rng, procured, -4, None),
                "sold": _maybe_edge_case(rng, sold, -2, 200, None),
                "closing_stock": _maybe_edge_case(
                    rng, closing_stock, -7, reorder_level, 5000, None
                ),
                "reorder_level": _maybe_edge_case(rng, reorder_level),
            }
            rows += _maybe_edge_case(rng, [row], [])
            stock = closing_stock
    return rows


def _generate_feed(rng: random.Random, raw_sales: list[dict]) -> list[dict]:
    deliveries = [
        (line, OPEN_PERIOD_START + timedelta(days=3))
        for line in rng.sample(raw_sales, 40)
    ]
    for _ in range(250):
        sale_date = _random_date_near_open_period(rng)
        line = _generate_sale_line(rng, "F", sale_date)
        versions = [line] * rng.choice([1, 1, 2, 3]) + _maybe_edge_case(
            rng, [], [line | {"quantity": 11}]
        )
        for version in versions:
            delay = timedelta(
                days=rng.choice([-1, 0, 1, 3, 3, 9]), seconds=rng.choice([-1, 0])
            )
            deliveries.append(
                (version, datetime.combine(sale_date, datetime.min.time()) + delay)
            )
    rng.shuffle(deliveries)
    return [
        line | {"delivery_id": delivery_id, "received_at": received_at}
        for delivery_id, (line, received_at) in enumerate(deliveries)
    ]


def _generate_corrections(rng: random.Random, raw_sales: list[dict]) -> list[dict]:
    transaction_ids = [line["transaction_id"] for line in rng.sample(raw_sales, 40)] + [
        "T1",
        "unknown",
    ]
    rows = []
    for correction_id in range(90):
        correction_type = _maybe_edge_case(
            rng, rng.choice(["replace", "replace", "void"]), "VOID", "note", None
        )
        payload = (
            {}
            if correction_type == "void"
            else _generate_sale_line(rng, "T", date(2025, rng.randint(1, 12), 5))
        )
        metadata = {
            "correction_id": correction_id,
            "issued_at": OPEN_PERIOD_START + timedelta(hours=rng.randrange(3)),
            "correction_type": correction_type,
            "transaction_id": rng.choice(transaction_ids),
        }
        rows.append(payload | metadata)
    return _add_duplicates(rng, rows)


def _build_depot_lines() -> list[tuple]:
    lines = [
        (file_name, line_no, text)
        for file_name, file_lines in _DEPOT_FILES.items()
        for line_no, text in enumerate(file_lines, start=1)
    ]
    return [(line_id, *line) for line_id, line in enumerate(reversed(lines))]


def _generate_product_updates(rng: random.Random) -> list[dict]:
    rows = [
        {
            "update_id": update_id,
            "effective_date": OPEN_PERIOD_START.date()
            + timedelta(days=rng.choice([-30, 0, 20, 20, 200])),
            "product_id": rng.choice([*_PRODUCT_IDS[:9], "P404", "P1"]),
            "product_name": _maybe_edge_case(rng, None, *_NAMES),
            "category": _maybe_edge_case(rng, None, *_CATEGORIES),
            "unit_cost": rng.choice([None, rng.randint(1, 200)]),
            "unit_price": rng.choice([None, rng.randint(1, 400)]),
        }
        for update_id in range(40)
    ]
    noop_updates = [
        (40, OPEN_PERIOD_START.date(), "P12"),
        (41, OPEN_PERIOD_START.date(), "BLANK"),
    ]
    return _add_duplicates(rng, rows + noop_updates)


def _generate_receipts(rng: random.Random) -> list[dict]:
    rows = [
        {
            "receipt_id": receipt_id,
            "received_at": OPEN_PERIOD_START
            + timedelta(days=rng.randrange(-5, 130), seconds=-1),
            "product_id": _random_product_id(rng),
            "quantity": _maybe_edge_case(rng, rng.randint(1, 20), -30, None),
        }
        for receipt_id in range(70)
    ]
    return _add_duplicates(rng, rows)
