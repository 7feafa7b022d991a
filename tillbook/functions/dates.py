"""Date helpers. Strings parse as UTC in any session time zone, and invalid input yields null."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400

# Exactly yyyy-MM-dd or yyyy-MM-dd HH:mm:ss. A plain cast also accepts "2024-3" or "2024-03-01T".
_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d(?: (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"


def _to_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _pad_time(col: Column) -> Column:
    return F.rpad(col, len("yyyy-MM-dd HH:mm:ss"), " 00:00:00")


def parse_date(col: Column | str) -> Column:
    """Parse a string as a date, returning null if it is invalid."""
    col = _to_column(col)
    return F.when(col.rlike(_DATE_PATTERN), col.try_cast("date"))


def parse_month(col: Column | str) -> Column:
    """Parse a string as a date truncated to the month, returning null if it is invalid."""
    return F.trunc(parse_date(col), "month")


def parse_timestamp(col: Column | str) -> Column:
    """Parse a string as a timestamp, or null if invalid. Date-only values default to midnight."""
    col = _to_column(col)
    utc_string = F.concat(_pad_time(col), F.lit("Z"))
    return F.when(col.rlike(_DATE_PATTERN), utc_string.try_cast("timestamp"))


def parse_hour(col: Column | str) -> Column:
    """Parse a string as a timestamp truncated to the hour, returning null if it is invalid."""
    return F.timestamp_seconds(
        F.floor(F.unix_seconds(parse_timestamp(col)) / 3600) * 3600
    )


def normalize_timestamp_string(col: Column | str) -> Column:
    """Normalize a date string to yyyy-MM-dd HH:mm:ss, returning null if it is invalid.

    Normalized strings compare and sort in chronological order.
    """
    col = _to_column(col)
    return F.when(parse_date(col).isNotNull(), _pad_time(col))


def utc_midnight(date_col: Column | str) -> Column:
    """Return the timestamp of midnight UTC at the start of the given date."""
    return F.timestamp_seconds(F.unix_date(date_col).cast("long") * _SECONDS_PER_DAY)


def to_utc_date(timestamp_col: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp_col) / _SECONDS_PER_DAY).cast("int")
    )


def weeks_since_epoch(timestamp_col: Column | str) -> Column:
    """Return the number of whole weeks between the Unix epoch and the timestamp."""
    return F.floor(F.unix_seconds(timestamp_col) / (7 * _SECONDS_PER_DAY))


def batch_suffix(date_col: Column | str) -> Column:
    """Return the _ddMMyyyy suffix that identifies a daily batch."""
    return F.date_format(date_col, "_ddMMyyyy")


def parse_folder_date(file_path: Column | str) -> Column:
    """Parse the ddMMyyyy suffix of a file's parent directory, or null if missing or invalid."""
    digits = F.regexp_extract(file_path, r"(\d{8})/[^/]*\z", 1)
    return parse_date(F.regexp_replace(digits, r"(\d\d)(\d\d)(\d{4})", "$3-$2-$1"))


def with_sale_timestamp(sales: DataFrame) -> DataFrame:
    """Convert `sale_date` from a string to a timestamp."""
    return sales.withColumn("sale_date", parse_timestamp("sale_date"))


def with_normalized_sale_date(sales: DataFrame) -> DataFrame:
    """Normalize the `sale_date` string to yyyy-MM-dd HH:mm:ss."""
    return sales.withColumn("sale_date", normalize_timestamp_string("sale_date"))
