"""Data quality checks over a directory of input tables. Persisted results go to `out_dir`."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.quality import listings, outliers, profiles, repairs, repeats, returns
from tillbook.sources.inputs import Inputs
from tillbook.sources.scratch import output_path, temporary_tables
from tillbook.sources.tables import Table


def dropped_sales_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write out the valid sales that the pipeline drops for an unknown product or currency."""
    inputs = Inputs(spark, data_dir)
    rejects = Table(spark, output_path(spark, out_dir, "dropped_sales"))
    with temporary_tables():
        rejects.replace(
            listings.find_dropped_sales(
                inputs.landing, inputs.hold, inputs.products, inputs.rates
            )
        )
    return rejects.read()


def reference_data_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate or unusable keys in the product and rate tables, and count affected sales."""
    inputs = Inputs(spark, data_dir)
    return listings.find_invalid_keys(inputs.products, inputs.rates, inputs.landing)


def price_currency_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantify the error from converting a price as if it were listed in the sale's currency."""
    inputs = Inputs(spark, data_dir)
    return listings.find_currency_mismatches(
        inputs.landing, inputs.products, inputs.rates
    )


def stated_amount_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales whose stated amount, which the pipeline overwrites, disagrees with list price."""
    inputs = Inputs(spark, data_dir)
    return listings.find_amount_variances(inputs.landing, inputs.products)


def vendor_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which vendors send rows that are held, dropped or loaded without a date."""
    inputs = Inputs(spark, data_dir)
    return listings.build_vendor_scorecard(
        inputs.landing, inputs.products, inputs.rates, inputs.vendors
    )


def landing_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of every batch: nulls, null markers and distinct values."""
    return profiles.profile_columns(Inputs(spark, data_dir).verbatim("sales_landing"))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile arrival lag per batch to help determine when a day's data is complete."""
    return profiles.profile_lateness(Inputs(spark, data_dir).landing)


def dump_fault_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag batches where a required field's null rate is far above that of preceding batches."""
    return profiles.missing_field_alerts(Inputs(spark, data_dir).landing)


def double_counted_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales with more than one complete landing row."""
    return repeats.find_duplicate_sales(Inputs(spark, data_dir).landing)


def reconcile_landing_with_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each sale as new, unchanged, changed or present only in the warehouse."""
    inputs = Inputs(spark, data_dir)
    return repeats.reconcile(inputs.landing, inputs.warehouse)


def quantity_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find quantities that are implausibly large for their product."""
    return outliers.find_quantity_outliers(Inputs(spark, data_dir).landing)


def redelivered_rows_by_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each batch by when its rows were first seen, to detect redelivered files."""
    return repeats.find_redeliveries(Inputs(spark, data_dir).landing)


def overstated_revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantify the monthly revenue overstatement caused by loading sales more than once."""
    return repeats.compute_revenue_overstatement(Inputs(spark, data_dir).warehouse)


def match_returns_to_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each return in the landing table against the vendor's last sale of that product."""
    inputs = Inputs(spark, data_dir)
    return returns.match_returns(inputs.landing, inputs.warehouse)


def recover_garbled_sale_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest dates for sales that load as undated because their date format is unsupported."""
    return repairs.recover_dates(Inputs(spark, data_dir).landing)


def suggest_currency_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a known currency code for sales dropped because theirs is mistyped or missing."""
    inputs = Inputs(spark, data_dir)
    historical_codes = inputs.rate_history.select("currency_code")
    other_codes = historical_codes.union(
        inputs.products.select("product_price_currency")
    )
    return repairs.suggest_currencies(inputs.landing, inputs.rates, other_codes)
