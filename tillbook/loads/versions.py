"""Extract sale versions from loads and quarantine rows without a sale id."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import with_sale_timestamp
from tillbook.functions.missing import NULL_MARKERS, all_not_null, normalize_missing
from tillbook.functions.numbers import is_finite
from tillbook.operators.latest import max_row_per_key
from tillbook.sources.tables import Table, filter_new_pull_dates

# A version's value columns, in tie-breaking order for duplicates within one load.
VALUE_COLUMNS = (
    "sale_date",
    "sale_amount_usd",
    "quantity_sold",
    "vendor_id",
    "product_id",
    "sale_currency",
)


def get_sale_versions(loads: DataFrame) -> DataFrame:
    """Return one version per sale and `pull_date` from raw loads. Infinite values become null."""
    return _deduplicate_sales(loads, ["sale_id", "pull_date"], VALUE_COLUMNS)


def get_latest_versions(loads: DataFrame) -> DataFrame:
    """Return each sale's latest version (see `get_sale_versions`) using a single aggregation."""
    return _deduplicate_sales(loads, ["sale_id"], ["pull_date", *VALUE_COLUMNS])


def set_unidentified_aside(loads: DataFrame, table: Table) -> None:
    """Quarantine rows without a sale id in `table`, unchanged and only once per load."""
    is_unidentified = ~all_not_null("sale_id") | F.col("sale_id").isin(*NULL_MARKERS)
    unidentified, new_dates = filter_new_pull_dates(
        loads.filter(is_unidentified), table
    )
    if new_dates:
        table.append(unidentified, pull_dates=new_dates)


def _deduplicate_sales(
    loads: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    finite_columns = {
        name: F.when(is_finite(name), F.col(name))
        for name in ("quantity_sold", "sale_amount_usd")
    }
    sales = with_sale_timestamp(normalize_missing(loads)).withColumns(finite_columns)
    return max_row_per_key(sales.filter(all_not_null("sale_id")), keys, order_by)
