"""Master data and row builders for tests with hand-calculated expected results."""

from __future__ import annotations

from itertools import count

from tests.support.rows import get_month_label, sale

MASTER_TABLES = {
    "products": [
        ("P1", "Pipe", "Plumbing", 60, 100),
        ("P2", "Paint", None, None, 200),
        ("P3", "Tap", "Plumbing", 10, 20),
    ],
    "customers": [("C1", "Shop", "Ashby"), ("C2", "Shop", None), ("C3", None, "Brook")],
}
_TRANSACTION_COUNTER = count()


def make_sale_line(
    date_or_offset: int | str, revenue=100.0, product="P1", customer="C1", **changes
) -> dict:
    """Build a sale line with a unique transaction ID. An integer date is months since January 2024."""
    date = (
        date_or_offset
        if isinstance(date_or_offset, str)
        else f"{get_month_label(date_or_offset)}-15"
    )
    fields = {"net_revenue": revenue, "product_id": product, "customer_id": customer}
    return sale(f"N{next(_TRANSACTION_COUNTER)}", date=date, **fields) | changes


def units(product: str, *quantities: int) -> list[dict]:
    """Build monthly sale lines for a product from January 2024, skipping zero quantities."""
    return [
        make_sale_line(month, product=product, quantity=quantity)
        for month, quantity in enumerate(quantities)
        if quantity
    ]
