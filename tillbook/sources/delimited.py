"""Delimited text with a fixed schema. Fields are mapped by position, not by header name."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tillbook import schemas
from tillbook.functions.missing import NULL_MARKERS, normalize_missing
from tillbook.functions.numbers import parse_number

# Escape quotes by doubling, treat backslashes as literals and preserve surrounding whitespace.
CSV_WRITE_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    # Multiline CSV files are not splittable across tasks, so keep each file small.
    "maxRecordsPerFile": 1_000_000,
}
# The fastest level compresses nearly as well as the default.
GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


@dataclass(frozen=True)
class FileFormat:
    """Schema and parsing options for one type of input file."""

    schema: StructType
    separator: str
    header: bool = True
    missing: Sequence[str] = NULL_MARKERS


DUMP_FILES = FileFormat(schemas.SALE, "|")
HOLD_FILES = FileFormat(schemas.HOLD, ",")
PRODUCT_FILES = FileFormat(schemas.PRODUCT, "|")
VENDOR_FILES = FileFormat(schemas.VENDOR, "|", header=False)
RATE_FILES = FileFormat(schemas.RATE, "|")


def parse_lines(
    lines_df: DataFrame, file_format: FileFormat, allow_infinite: bool = False
) -> DataFrame:
    """Parse `line_text` into the schema's columns and add `fault`, which is null for valid lines.

    `fault` is the first of `broken_quoting`, `surplus_fields` and `bad_number` that applies.
    Lines with too few fields are padded with nulls.
    """
    # Use explode to split each line once; a filter on `fault` would duplicate a plain expression.
    fields = _split_fields(F.col("line_text"), file_format.separator)
    column_names = file_format.schema.names
    split_df = lines_df.withColumn("_fields", F.explode(F.array(fields))).selectExpr(
        "*",
        *(
            f"get(_fields, {position}) AS {name}"
            for position, name in enumerate(column_names)
        ),
    )
    numeric_columns, has_invalid_number = _parse_numeric_columns(
        file_format, allow_infinite
    )
    parsed_df = split_df.withColumns(
        {f"_{name}": expr for name, expr in numeric_columns.items()}
    )
    fault = (
        F.when(F.col("_fields").isNull(), "broken_quoting")
        .when(F.size("_fields") > len(column_names), "surplus_fields")
        .when(has_invalid_number, "bad_number")
    )
    validated_df = parsed_df.withColumns(
        {name: F.col(f"_{name}") for name in numeric_columns} | {"fault": fault}
    )
    validated_df = validated_df.drop(
        "_fields", *(f"_{name}" for name in numeric_columns)
    )
    string_columns = [name for name in column_names if name not in numeric_columns]
    return normalize_missing(validated_df, file_format.missing, string_columns)


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer for UTF-8 CSV with a header. Nulls and null markers become empty fields."""
    return (
        normalize_missing(df)
        .write.format("csv")
        .options(header=True, **CSV_WRITE_OPTIONS)
    )


def csv_reader(spark: SparkSession) -> DataFrameReader:
    """Return a reader that losslessly reads the output of `csv_writer`."""
    dialect = {key: CSV_WRITE_OPTIONS[key] for key in ("escape", "lineSep")}
    return spark.read.format("csv").options(
        header=True, multiLine=True, mode="FAILFAST", **dialect
    )


def _split_fields(line: Column, separator: str) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is malformed."""
    sep_regex = re.escape(separator)
    # Possessive quantifiers keep matching time linear and stack usage constant on very long lines.
    field_regex = f'(?:"(?:[^"]++|"")*+"|(?!")[^{sep_regex}\n]*+)'
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(separator)), F.lit(f"({field_regex}){sep_regex}")
    )
    return F.when(~line.contains('"'), F.split(line, sep_regex)).when(
        line.rlike(rf"^{field_regex}(?:{sep_regex}{field_regex})*+\z"),
        F.transform(raw_fields, _unquote),
    )


def _unquote(field: Column) -> Column:
    inner_text = field.substr(F.lit(2), F.length(field) - 2)
    unquoted = F.replace(inner_text, F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def _parse_numeric_columns(
    file_format: FileFormat, allow_infinite: bool
) -> tuple[dict[str, Column], Column]:
    """Return a parse expression per numeric column and a flag for present but unparseable values.

    The flag expects the parsed values in `_<name>` columns, so that nothing is parsed twice.
    """
    numeric_columns = {}
    has_invalid_number = F.lit(False)
    for field in file_format.schema:
        if not isinstance(field.dataType, StringType):
            raw_value = F.col(field.name)
            is_present = raw_value.isNotNull() & ~raw_value.isin(*file_format.missing)
            parsed_value = parse_number(raw_value, field.dataType, allow_infinite)
            numeric_columns[field.name] = F.when(is_present, parsed_value)
            has_invalid_number |= is_present & F.col(f"_{field.name}").isNull()
    return numeric_columns, has_invalid_number
