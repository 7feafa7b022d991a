"""Revenue reports over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.catalog.prices import build_price_versions
from tillbook.revenue import demand, products, restatement, totals, vendors
from tillbook.sources.inputs import Inputs


def daily_revenue_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily sales, returns and USD revenue per currency."""
    return totals.aggregate_by_day_and_currency(Inputs(spark, data_dir).warehouse)


def revenue_rollup_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue by vendor country, state and city, with subtotals and a grand total."""
    inputs = Inputs(spark, data_dir)
    return totals.aggregate_by_region(inputs.warehouse, inputs.vendors)


def top_products_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each month's top ten products by revenue, with their rank in the previous month."""
    return products.rank_monthly_top_products(Inputs(spark, data_dir).warehouse)


def product_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by revenue to show how concentrated it is in the top products."""
    return products.compute_revenue_concentration(Inputs(spark, data_dir).warehouse)


def price_volume_rate_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each product's monthly revenue change to volume, local price and exchange rate."""
    return products.decompose_growth(Inputs(spark, data_dir).warehouse)


def price_change_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare units sold (landing and warehouse) in the week before and after each price change."""
    inputs = Inputs(spark, data_dir)
    return demand.compare_demand_around_price_changes(
        demand.deduplicate_sales(inputs.landing, inputs.warehouse),
        build_price_versions(inputs.products, inputs.product_updates),
    )


def vendor_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vendor's daily, rolling seven-day and month-to-date revenue."""
    return vendors.compute_revenue_trend(Inputs(spark, data_dir).warehouse)


def vendor_silent_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of two weeks or more in a vendor's sales, which may indicate a broken feed."""
    return vendors.find_inactive_periods(Inputs(spark, data_dir).warehouse)


def convert_at_sale_date_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate each warehouse sale in USD at the exchange rate as of its sale date."""
    inputs = Inputs(spark, data_dir)
    return restatement.restate_at_sale_date_rates(inputs.warehouse, inputs.rate_history)


def revenue_at_current_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate monthly revenue at current exchange rates."""
    inputs = Inputs(spark, data_dir)
    return restatement.restate_at_current_rates(inputs.warehouse, inputs.rates)
