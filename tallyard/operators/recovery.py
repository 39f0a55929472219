"""Repair invalid sales lines using values derived from their other columns or the master tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    struct,
    try_mod,
    try_multiply,
    when,
    zeroifnull,
)

from tallyard.functions.dates import is_iso_date
from tallyard.functions.missing import is_missing
from tallyard.functions.money import integer_divide
from tallyard.operators.audits import with_implied_discount
from tallyard.operators.cleaning import (
    filter_valid_lines,
    line_dedup_key,
    with_filled_discount,
)
from tallyard.operators.lines import get_master_ids
from tallyard.operators.repairs import with_suggested_id
from tallyard.plans.joins import skew_safe_lookup_join, union_by_name
from tallyard.plans.reuse import checkpointed
from tallyard.sources.schemas import SALE_COLUMNS

# A quantity inflated by this factor was entered without its decimal point.
_QUANTITY_TYPO_FACTOR = 100
_YEAR = "((?!0000)[0-9]{4})"
_TWO = "([0-9]{2})"
_ONE_OR_TWO = "([0-9]{1,2})"
# Date formats in priority order: (regex, replacement that yields year-month-day).
_DATE_PATTERNS = [
    (rf"\A{_YEAR}-{_ONE_OR_TWO}-{_ONE_OR_TWO}\z", "$1-$2-$3"),
    (rf"\A{_YEAR}/{_TWO}/{_TWO}\z", "$1-$2-$3"),
    (rf"\A{_TWO}/{_TWO}/{_YEAR}\z", "$3-$2-$1"),
    (rf"\A{_YEAR}-{_TWO}-{_TWO}\z", "$1-$3-$2"),
]


def deduplicate_raw_rows(raw_df: DataFrame) -> DataFrame:
    """Deduplicate raw rows. A missing discount is null unless a duplicate has an explicit 0."""
    filled_df = with_filled_discount(
        raw_df.withColumn("stated", ~is_missing(col("discount_pct")))
    )
    lines = filled_df.groupBy(line_dedup_key()).agg(bool_or("stated").alias("stated"))
    explicit_discount = when(col("stated"), col("discount_pct"))
    return (
        lines.select("line.*", "stated")
        .withColumn("discount_pct", explicit_discount)
        .drop("stated")
    )


def repair_lines(
    raw_df: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return each distinct invalid row before and after repair, as ``old`` and ``new`` structs.

    A missing, non-positive or 100x quantity is derived from total and unit cost. A missing
    discount is derived from revenue, unless a duplicate row has an explicit 0. An orphan id is
    replaced by the master id that differs only in case and padding, and dates in other known
    formats are converted to ISO. Amounts and unrepairable values are left unchanged.

    ``raw_df`` is read only through :func:`deduplicate_raw_rows`, so caching that result avoids
    any further scans.
    """
    lines = deduped_df = deduplicate_raw_rows(raw_df)
    needs_repair = _has_invalid_value()
    repair_exprs = {"quantity": _repair_quantity(), "date": _repair_date()}
    for key, master in (("product_id", products), ("customer_id", customers)):
        orphan_ids = (
            deduped_df.select(key)
            .distinct()
            .join(get_master_ids(master, key), key, "anti")
        )
        suggestions = checkpointed(with_suggested_id(orphan_ids, master, key).dropna())
        lines = skew_safe_lookup_join(lines, suggestions, deduped_df.select(key))
        lines = lines.withColumnRenamed("suggested_id", f"suggested_{key}")
        needs_repair |= isnotnull(f"suggested_{key}")
        repair_exprs[key] = coalesce(f"suggested_{key}", key)

    # Run the repairs in a separate stage, or the generated loop over all rows is too large to compile.
    lines = lines.filter(needs_repair).repartition(*SALE_COLUMNS)
    lines = with_implied_discount(
        lines.withColumn("old", line_dedup_key()).withColumns(repair_exprs)
    )
    lines = lines.withColumn(
        "discount_pct", coalesce("old.discount_pct", "implied_discount_pct")
    )
    return lines.select("old", struct(*SALE_COLUMNS).alias("new"))


def repaired_sales(repairs: DataFrame, deduped_df: DataFrame) -> DataFrame:
    """Apply the output of :func:`repair_lines` and return the resulting clean lines.

    ``repaired`` is true for lines that standard cleaning alone would not produce.

    ``deduped_df`` is the full output of :func:`deduplicate_raw_rows`, valid or not. Each repair
    decrements the row count of its old line and increments that of its new line. Lines whose
    count reaches zero are dropped.
    """

    def build_deltas(lines: DataFrame, delta: int, is_raw: bool) -> DataFrame:
        delta_columns = lit(delta).alias("change"), lit(is_raw).alias("is_raw")
        return filter_valid_lines(lines).select(line_dedup_key(), *delta_columns)

    deltas = [
        build_deltas(deduped_df, 1, is_raw=True),
        build_deltas(repairs.select("old.*"), -1, is_raw=True),
        build_deltas(repairs.select("new.*"), 1, is_raw=False),
    ]
    return (
        union_by_name(deltas)
        .groupBy("line")
        .agg(F.sum("change").alias("rows_left"), (~bool_or("is_raw")).alias("repaired"))
        .filter("rows_left > 0")
        .select("line.*", "repaired")
    )


def repair_log(repairs: DataFrame) -> DataFrame:
    """Return one row per changed value: transaction id, column, and old and new values as strings."""

    def build_change_struct(name: str) -> Column:
        old, new = col("old")[name], col("new")[name]
        values = old.cast("string").alias("old_value"), new.cast("string").alias(
            "new_value"
        )
        return when(
            ~old.eqNullSafe(new), struct(lit(name).alias("column_name"), *values)
        )

    changes = array_compact(array(*map(build_change_struct, SALE_COLUMNS)))
    return repairs.filter("old != new").select("old.transaction_id", inline(changes))


def beyond_repair(repairs: DataFrame) -> DataFrame:
    """Return the raw rows whose quantity is still null or non-positive after repair."""
    return repairs.filter(zeroifnull("new.quantity") <= 0).select("old.*")


def _has_invalid_value() -> Column:
    quantity = col("quantity")
    has_invalid_quantity = (zeroifnull(quantity) <= 0) | (
        quantity != _repair_quantity()
    )
    return isnull("discount_pct") | has_invalid_quantity | ~is_iso_date(col("date"))


def _repair_quantity() -> Column:
    cost = col("total_cost")
    unit_cost = col("unit_cost")
    quantity = col("quantity")
    implied = when(try_mod(cost, unit_cost) == 0, integer_divide(cost, unit_cost))
    is_invalid = (zeroifnull(quantity) <= 0) | (
        quantity == try_multiply(implied, lit(_QUANTITY_TYPO_FACTOR))
    )
    return when((implied > 0) & is_invalid, implied).otherwise(quantity)


def _repair_date() -> Column:
    date = col("date")
    candidates = [
        when(
            date.rlike(pattern),
            regexp_replace(date, pattern, replacement).try_cast("date"),
        )
        for pattern, replacement in _DATE_PATTERNS
    ]
    return coalesce(
        when(~is_iso_date(date), coalesce(*candidates).cast("string")), date
    )
