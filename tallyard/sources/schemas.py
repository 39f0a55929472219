"""Explicit schemas for the input tables and report files.

Schemas are never inferred: inference costs a pass over the data, and it would read ``date`` and
``month`` as timestamps although both are strings that may be malformed.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
BOOLEAN = BooleanType()
BIGINT = LongType()
DOUBLE = DoubleType()
DATE = DateType()
LOCAL_TIME = TimestampNTZType()
TOTAL_CENTS = DecimalType(28, 0)


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SALE_TYPES = {
    "transaction_id": TEXT,
    "date": TEXT,
    "product_id": TEXT,
    "customer_id": TEXT,
    "quantity": BIGINT,
    "unit_price": BIGINT,
    "discount_pct": DOUBLE,
    "net_revenue": DOUBLE,
    "unit_cost": BIGINT,
    "total_cost": BIGINT,
}
SALE_COLUMNS = tuple(SALE_TYPES)
SALES = schema_of(**SALE_TYPES)

PRODUCT_ATTRIBUTES = {
    "product_name": TEXT,
    "category": TEXT,
    "unit_cost": BIGINT,
    "unit_price": BIGINT,
}
PRODUCTS = schema_of(product_id=TEXT, **PRODUCT_ATTRIBUTES)

STOCK_MEASURES = ("opening_stock", "procured", "sold", "closing_stock", "reorder_level")
INVENTORY = schema_of(
    product_id=TEXT, month=TEXT, **dict.fromkeys(STOCK_MEASURES, BIGINT)
)

TABLE_SCHEMAS = {
    "sales_raw": SALES,
    "products": PRODUCTS,
    "customers": schema_of(customer_id=TEXT, customer_type=TEXT, city=TEXT),
    "inventory": INVENTORY,
    "sales_feed": schema_of(delivery_id=BIGINT, received_at=LOCAL_TIME, **SALE_TYPES),
    "sales_corrections": schema_of(
        correction_id=BIGINT, issued_at=LOCAL_TIME, correction_type=TEXT, **SALE_TYPES
    ),
    "sales_csv_lines": schema_of(
        line_id=BIGINT, file_name=TEXT, line_no=BIGINT, line_text=TEXT
    ),
    "order_lines": schema_of(
        transaction_id=TEXT,
        date=TEXT,
        product_id=TEXT,
        customer_id=TEXT,
        quantity=BIGINT,
        discount_pct=DOUBLE,
    ),
    "product_updates": schema_of(
        update_id=BIGINT, effective_date=DATE, product_id=TEXT, **PRODUCT_ATTRIBUTES
    ),
    "stock_receipts": schema_of(
        receipt_id=BIGINT, received_at=LOCAL_TIME, product_id=TEXT, quantity=BIGINT
    ),
}

# The four exports used as inputs to the periodic analysis.
SOURCE_TABLES = ("sales_raw", "products", "customers", "inventory")

REPORT_SCHEMAS = {
    "revenue_by_category": schema_of(
        category=TEXT, total_revenue=DOUBLE, gross_margin=DOUBLE, margin_pct=DOUBLE
    ),
    "monthly_revenue_trend": schema_of(month=TEXT, revenue=DOUBLE),
    "top_ten_products": schema_of(
        product_name=TEXT, category=TEXT, units_sold=BIGINT, revenue=DOUBLE
    ),
    "customer_segment": schema_of(
        customer_type=TEXT,
        num_customers=BIGINT,
        revenue=DOUBLE,
        avg_revenue_per_customer=DOUBLE,
    ),
    "at_risk_inventory": schema_of(
        product_id=TEXT,
        product_name=TEXT,
        category=TEXT,
        month=TEXT,
        closing_stock=BIGINT,
        reorder_level=BIGINT,
    ),
    "city_performance": schema_of(city=TEXT, revenue=DOUBLE, transactions=BIGINT),
    "monthly_trend_with_ma": schema_of(
        month=TEXT,
        revenue=DOUBLE,
        month_dt=DATE,
        moving_avg_3m=DOUBLE,
        trend_line=DOUBLE,
    ),
    "revenue_forecast_next3": schema_of(month=TEXT, forecast_revenue=DOUBLE),
}
