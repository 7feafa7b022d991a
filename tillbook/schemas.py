"""Explicit schemas for all input, intermediate and output data. Schema inference is never used."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

_TEXT = StringType()


def _build_schema(*base_fields: StructField, **columns: DataType) -> StructType:
    return StructType(
        [*base_fields, *(StructField(name, dtype) for name, dtype in columns.items())]
    )


SALE = _build_schema(
    sale_id=_TEXT,
    product_id=_TEXT,
    quantity_sold=FloatType(),
    vendor_id=_TEXT,
    sale_date=_TEXT,
    sale_amount=DoubleType(),
    sale_currency=_TEXT,
)
SALE_FIELDS = tuple(SALE.names)

LANDING = _build_schema(*SALE, pull_date=DateType())
HOLD = _build_schema(*SALE, reason_invalid=_TEXT)
ENRICHED = _build_schema(*SALE, product_name=_TEXT, product_price=IntegerType())
FINAL = _build_schema(*ENRICHED, exchange_rate=_TEXT, sale_amount_usd=DoubleType())
LOAD = _build_schema(*FINAL, pull_date=DateType())

PRODUCT = _build_schema(
    product_id=_TEXT,
    product_name=_TEXT,
    product_price=IntegerType(),
    product_price_currency=_TEXT,
    product_updated_date=_TEXT,
)

VENDOR = _build_schema(
    vendor_id=_TEXT,
    vendor_name=_TEXT,
    vendor_add_street=_TEXT,
    vendor_add_city=_TEXT,
    vendor_add_state=_TEXT,
    vendor_add_country=_TEXT,
    vendor_add_zip=_TEXT,
    vendor_updated_date=_TEXT,
)

RATE = _build_schema(
    currency=_TEXT,
    currency_code=_TEXT,
    exchange_rate=_TEXT,
    currency_updated_date=_TEXT,
)

FILE_LINE = _build_schema(file_path=_TEXT, line_no=LongType(), line_text=_TEXT)
FAULTY_LINE = _build_schema(*FILE_LINE, fault=_TEXT)

OVERDUE_ALERT = _build_schema(
    sale_id=_TEXT, pull_date=DateType(), missing_column=_TEXT, deadline=DateType()
)
