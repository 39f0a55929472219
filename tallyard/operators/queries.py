"""Query entry points that run each operator on a directory of input tables.

On raw input files, each query cleans the sales data independently. When running many queries, pass
the warehouse of an analysis run as ``data_dir`` so they reuse its materialized clean table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyard.operators import (
    audits,
    baskets,
    bridge,
    cleaning,
    customers,
    demand,
    drilldown,
    estimates,
    forecasts,
    ledger,
    pricing,
    promotions,
    quality,
    repairs,
    reports,
    stock,
    trends,
)
from tallyard.operators.cleaning import load_clean_sales
from tallyard.sources.dataset import Dataset


def data_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid quantities, missing discounts and duplicate ids in the raw export."""
    return quality.data_quality_counts(Dataset(spark, data_dir)["sales_raw"])


def duplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate transaction ids in the raw export."""
    return quality.duplicate_transactions(Dataset(spark, data_dir)["sales_raw"])


def sales_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the null count, distinct count and top value frequency of each raw sales column."""
    return quality.column_profile(Dataset(spark, data_dir)["sales_raw"])


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List ids missing from the master tables, with their revenue and a suggested match."""
    data = Dataset(spark, data_dir)
    return repairs.orphan_keys(
        load_clean_sales(data), data["products"], data["customers"]
    )


def master_label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List case and padding variants of categories, customer types and cities."""
    data = Dataset(spark, data_dir)
    return repairs.master_label_variants(data["products"], data["customers"])


def sale_date_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List malformed sale dates, with their revenue and a suggested correction."""
    return repairs.sale_date_repairs(load_clean_sales(Dataset(spark, data_dir)))


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw revenue to clean revenue by month."""
    data = Dataset(spark, data_dir)
    return quality.revenue_reconciliation(
        data["sales_raw"], data["products"], data["customers"]
    )


def conflicting_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions that still have multiple versions after cleaning."""
    return audits.conflicting_transactions(Dataset(spark, data_dir)["sales_raw"])


def line_amount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines whose revenue or cost is inconsistent with their other columns."""
    return audits.line_amount_audit(load_clean_sales(Dataset(spark, data_dir)))


def missing_discount_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer missing discounts from the billed amounts."""
    return audits.missing_discount_recovery(Dataset(spark, data_dir)["sales_raw"])


def quantity_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find quantities of more than twenty times the product's median."""
    return audits.quantity_outliers(load_clean_sales(Dataset(spark, data_dir)))


def sales_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 clean lines."""
    return cleaning.sales_sample(Dataset(spark, data_dir)["sales_raw"])


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue and gross margin per product category."""
    data = Dataset(spark, data_dir)
    return reports.revenue_by_category(load_clean_sales(data), data["products"])


def monthly_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue per calendar month."""
    return reports.monthly_revenue_trend(load_clean_sales(Dataset(spark, data_dir)))


def top_ten_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten products by revenue."""
    data = Dataset(spark, data_dir)
    return reports.top_products(load_clean_sales(data), data["products"], limit=10)


def customer_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report buyers and revenue per customer type."""
    data = Dataset(spark, data_dir)
    return reports.customer_segment(load_clean_sales(data), data["customers"])


def city_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue and transactions per city."""
    data = Dataset(spark, data_dir)
    return reports.city_performance(load_clean_sales(data), data["customers"])


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the four top-level KPIs."""
    data = Dataset(spark, data_dir)
    return reports.kpi_summary(
        load_clean_sales(data), data["products"], data["customers"]
    )


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by every combination of month, category, city and customer type."""
    data = Dataset(spark, data_dir)
    return drilldown.sales_cube(
        load_clean_sales(data), data["products"], data["customers"]
    )


def top_products_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten products per city and month."""
    data = Dataset(spark, data_dir)
    return drilldown.top_products_by_city(
        load_clean_sales(data), data["products"], data["customers"]
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by cumulative revenue."""
    data = Dataset(spark, data_dir)
    return drilldown.product_abc_classes(load_clean_sales(data), data["products"])


def segment_share_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly revenue by customer type."""
    data = Dataset(spark, data_dir)
    return customers.segment_share_by_month(load_clean_sales(data), data["customers"])


def active_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, new and lapsed customers per month."""
    data = Dataset(spark, data_dir)
    lines = cleaning.filter_valid_lines(data["sales_raw"])
    return customers.active_customers_by_month(lines, data["customers"])


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track customer retention by monthly acquisition cohort."""
    data = Dataset(spark, data_dir)
    return customers.customer_cohorts(load_clean_sales(data), data["customers"])


def customer_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score customers and rank them within each customer type."""
    data = Dataset(spark, data_dir)
    return customers.customer_scorecard(load_clean_sales(data), data["customers"])


def discount_margin_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report discount cost and gross margin per category and discount level."""
    data = Dataset(spark, data_dir)
    return promotions.discount_margin_profile(load_clean_sales(data), data["products"])


def discount_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the additional units per discount point for each category and customer type."""
    data = Dataset(spark, data_dir)
    return promotions.discount_response(
        load_clean_sales(data), data["products"], data["customers"]
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten products most often bought with each product."""
    data = Dataset(spark, data_dir)
    return baskets.products_bought_together(
        data["sales_raw"], data["products"], data["customers"]
    )


def promotion_targeting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend a promotion action per category, customer type and season."""
    data = Dataset(spark, data_dir)
    return promotions.promotion_targeting(
        load_clean_sales(data), data["products"], data["customers"], data["inventory"]
    )


def monthly_trend_with_ma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a moving average and a trend line to monthly revenue."""
    return trends.monthly_trend_with_ma(monthly_revenue_trend(spark, data_dir))


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average monthly revenue per trading season."""
    return trends.seasonal_profile(monthly_revenue_trend(spark, data_dir))


def product_trend_with_ma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a moving average and a trend line to each product's monthly revenue."""
    data = Dataset(spark, data_dir)
    return trends.product_trend_with_ma(load_clean_sales(data), data["products"])


def category_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-on-month and year-on-year growth per category."""
    data = Dataset(spark, data_dir)
    return trends.category_growth(load_clean_sales(data), data["products"])


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose yearly revenue change per category into volume, price, discount and range effects."""
    data = Dataset(spark, data_dir)
    return bridge.revenue_bridge(load_clean_sales(data), data["products"])


def category_seasonal_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seasonal index per category and calendar month."""
    data = Dataset(spark, data_dir)
    return trends.category_seasonal_index(load_clean_sales(data), data["products"])


def daily_city_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 7-day and 28-day moving averages of daily revenue per city."""
    data = Dataset(spark, data_dir)
    return trends.daily_city_moving_average(load_clean_sales(data), data["customers"])


def revenue_forecast_next3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast three months of total revenue from its trend line."""
    return forecasts.revenue_forecast(monthly_revenue_trend(spark, data_dir), horizon=3)


def revenue_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the three-month revenue forecast and report its errors."""
    return forecasts.revenue_forecast_backtest(monthly_revenue_trend(spark, data_dir))


def city_category_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast revenue per city and category, with standard errors."""
    data = Dataset(spark, data_dir)
    return forecasts.city_category_forecast(
        load_clean_sales(data), data["products"], data["customers"]
    )


def seasonal_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast revenue per category from its trend and seasonality."""
    data = Dataset(spark, data_dir)
    return forecasts.seasonal_revenue_forecast(load_clean_sales(data), data["products"])


def product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast three months of units per product from its trend line."""
    data = Dataset(spark, data_dir)
    return demand.product_demand_forecast(load_clean_sales(data), data["products"])


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest three forecasting methods on each product's last six months."""
    data = Dataset(spark, data_dir)
    return demand.forecast_backtest(load_clean_sales(data), data["products"])


def demand_smoothing_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit exponential smoothing to each product's demand."""
    data = Dataset(spark, data_dir)
    return demand.demand_smoothing_fit(load_clean_sales(data), data["products"])


def robust_demand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each product's demand trend by least absolute deviations."""
    data = Dataset(spark, data_dir)
    return demand.robust_demand_trend(load_clean_sales(data), data["products"])


def product_demand_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each product's demand as smooth, erratic, intermittent or lumpy."""
    data = Dataset(spark, data_dir)
    return demand.product_demand_patterns(load_clean_sales(data), data["products"])


def priced_lines_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price order lines using the prices effective on each order date."""
    data = Dataset(spark, data_dir)
    return pricing.priced_lines_as_of(
        data["order_lines"], data["products"], data["product_updates"]
    )


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each product's prices and costs with their effective date ranges."""
    data = Dataset(spark, data_dir)
    return pricing.product_price_history(data["products"], data["product_updates"])


def monthly_units_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the units in the raw export per product and month."""
    return ledger.monthly_units_sold(Dataset(spark, data_dir)["sales_raw"])


def inventory_ledger_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List data quality issues in the inventory ledger."""
    return ledger.inventory_ledger_audit(Dataset(spark, data_dir)["inventory"])


def inventory_sales_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile units dispatched with units sold for each product."""
    data = Dataset(spark, data_dir)
    return ledger.inventory_sales_reconciliation(
        data["inventory"], load_clean_sales(data)
    )


def at_risk_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List products currently below their reorder level."""
    data = Dataset(spark, data_dir)
    return stock.at_risk_inventory(data["inventory"], data["products"])


def slow_moving_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stock that would take over six months to sell."""
    data = Dataset(spark, data_dir)
    return stock.slow_moving_inventory(data["inventory"], data["products"])


def replenishment_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan stock replenishment for the next three months."""
    data = Dataset(spark, data_dir)
    return stock.replenishment_plan(data["inventory"], data["products"])


def reorder_level_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest reorder levels from the past year's sales."""
    return stock.reorder_level_review(Dataset(spark, data_dir)["inventory"])


def inventory_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stock value and turnover per category and month."""
    data = Dataset(spark, data_dir)
    return stock.inventory_turnover(data["inventory"], data["products"])


def low_stock_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each product's streaks of consecutive months below its reorder level."""
    return stock.low_stock_spells(Dataset(spark, data_dir)["inventory"])


def stock_ageing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down current stock by purchase month."""
    data = Dataset(spark, data_dir)
    return stock.stock_ageing(data["inventory"], data["products"])


def approx_line_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of line revenue per category and month."""
    data = Dataset(spark, data_dir)
    return estimates.approx_line_value_quantiles(
        load_clean_sales(data), data["products"]
    )


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products and customers that appear in at least 1% of raw rows."""
    return estimates.heavy_hitters(Dataset(spark, data_dir)["sales_raw"])


def stratified_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 100 clean lines per category for manual review."""
    data = Dataset(spark, data_dir)
    return estimates.stratified_audit_sample(load_clean_sales(data), data["products"])
