"""Line-based readers that can split even a single large input file across many tasks.

An unclosed quote can mean either a malformed line or the start of a multiline value, and only the
data producer knows which, so there are two read modes:

* `validate_files` treats each line as one record, so a malformed line does not affect any other;
* `read_records` supports multiline quoted values and fails on the first malformed record.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.operators.joins import fits_broadcast
from tillbook.operators.ordered import number_across_blocks
from tillbook.sources.delimited import FileFormat, parse_lines
from tillbook.sources.scratch import Scratch

# Longer records are treated as two stray quotes and fail the job before a task runs out of memory.
_MAX_RECORD_LINES = 100_000


class Delivery(NamedTuple):
    """Valid records and malformed lines from a set of files, excluding headers and empty lines."""

    records: DataFrame
    faulty_lines: DataFrame


def validate_lines(lines_df: DataFrame, file_format: FileFormat) -> Delivery:
    """Parse and validate a DataFrame of `file_path`, `line_no` and `line_text`."""
    return _split_valid_and_faulty(parse_lines(lines_df, file_format), file_format)


def validate_files(
    spark: SparkSession, path: str, file_format: FileFormat, scratch: Scratch
) -> Delivery:
    """Parse and validate the files at or under a path. Supports LF and CRLF line endings.

    Records and malformed lines include their `file_path` and `line_no`. The text is parsed once.
    """
    lines_df = _read_raw_lines(spark, path).withColumn(
        "line_text", _strip_carriage_return("value")
    )
    parsed_df = _clear_valid_line_text(parse_lines(lines_df.drop("value"), file_format))
    return _split_valid_and_faulty(_numbered(parsed_df, scratch), file_format)


def read_lines(spark: SparkSession, path: str, scratch: Scratch) -> DataFrame:
    """Return `file_path`, `line_no` and unparsed `line_text` for every line at or under a path."""
    lines_df = _read_raw_lines(spark, path).withColumn(
        "line_text", _strip_carriage_return("value")
    )
    return _numbered(lines_df.drop("value"), scratch).select(*schemas.FILE_LINE.names)


def read_records(
    spark: SparkSession, path: str, file_format: FileFormat, scratch: Scratch
) -> DataFrame:
    """Read well-formed files, in which every value containing a quote or line break is quoted.

    Short records are padded with nulls. Malformed quoting, extra fields or invalid numbers fail the
    job with an error that names the file, so nothing is silently dropped or set to null.
    """
    files_df = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    if fits_broadcast(files_df):
        return _parse_records(
            _split_files_into_records(files_df, file_format.header),
            file_format,
            scratch,
        )

    # Only files with multiline records need their text materialized for reassembly.
    unbalanced_df = spark.read.text(
        path, lineSep="\n", recursiveFileLookup=True
    ).filter(_has_unbalanced_quotes())
    multiline_files = [
        file
        for (file,) in unbalanced_df.select("_metadata.file_path").distinct().collect()
    ]
    if not multiline_files:
        return _parse_single_line_records(
            _read_raw_lines(spark, path), file_format, scratch
        )
    is_multiline_file = F.col("_metadata.file_path").isin(multiline_files)
    raw_df = _assemble_records_from_lines(
        _read_raw_lines(spark, path, is_multiline_file), file_format.header, scratch
    )
    single_line_df = _parse_single_line_records(
        _read_raw_lines(spark, path, ~is_multiline_file), file_format, scratch
    )
    return single_line_df.union(_parse_records(raw_df, file_format, scratch))


def _parse_records(
    raw_df: DataFrame, file_format: FileFormat, scratch: Scratch
) -> DataFrame:
    """Parse complete records into columns. The input must not contain headers."""
    records_df = raw_df.select(
        "file_path", _strip_carriage_return("value").alias("line_text")
    )
    parsed_df = parse_lines(
        records_df.filter(F.col("line_text") != ""), file_format, allow_infinite=True
    )
    is_valid = F.when(F.col("fault").isNull(), True).otherwise(
        _raise_parse_error("fault", "line_text")
    )
    return scratch.store(
        parsed_df.filter(is_valid).select(*file_format.schema.names), "zstd"
    )


def _parse_single_line_records(
    lines_df: DataFrame, file_format: FileFormat, scratch: Scratch
) -> DataFrame:
    """Parse files with one record per line. Headers are dropped after materialization."""
    # A path is often longer than its record, so keep the full path only for malformed lines.
    records_df = lines_df.select(
        F.xxhash64("file_path").alias("_file"),
        F.when(F.col("_block") == 0, F.col("_id")).alias("_id"),
        _strip_carriage_return("value").alias("line_text"),
    )
    parsed_df = _clear_valid_line_text(
        parse_lines(records_df, file_format, allow_infinite=True)
    )
    is_faulty = F.col("fault").isNotNull()
    with_path_df = parsed_df.withColumn(
        "file_path", F.when(is_faulty, F.input_file_name())
    )
    materialized_df = scratch.store(with_path_df, "zstd")
    if file_format.header:
        materialized_df = _drop_headers(materialized_df)
    materialized_df.filter(is_faulty).select(
        _raise_parse_error("fault", "line_text")
    ).collect()
    return materialized_df.filter(F.col("line_text").isNull()).select(
        *file_format.schema.names
    )


def _drop_headers(materialized_df: DataFrame) -> DataFrame:
    """Filter out each file's header by `_id`. A join would rebroadcast on every evaluation."""
    header_rows = materialized_df.groupBy("_file").agg(F.min("_id")).dropna().collect()
    ids = ", ".join(f"{header_id}L" for _, header_id in header_rows)
    return (
        materialized_df.filter(f"(_id IN ({ids})) IS NOT TRUE")
        if ids
        else materialized_df
    )


def _clear_valid_line_text(parsed_df: DataFrame) -> DataFrame:
    """Keep `line_text` only for malformed and empty lines."""
    is_valid_record = F.col("fault").isNull() & (F.col("line_text") != "")
    return parsed_df.withColumn(
        "line_text", F.when(~is_valid_record, F.col("line_text"))
    )


def _split_files_into_records(files_df: DataFrame, has_header: bool) -> DataFrame:
    """Split the full text of small files into records at unquoted line feeds."""
    raw_records = F.regexp_extract_all(
        "value", F.lit(r'(?:\A\uFEFF)?((?:[^"\n]++|"[^"]*+"?)*+)\n?')
    )
    records_df = files_df.select(
        "_metadata.file_path", F.posexplode(raw_records).alias("number", "value")
    )
    return records_df.filter(F.col("number") >= int(has_header))


def _assemble_records_from_lines(
    lines_df: DataFrame, has_header: bool, scratch: Scratch
) -> DataFrame:
    """Reassemble records from the lines of files read in splits, excluding headers."""
    lines_df = scratch.store(lines_df, "zstd")
    line_to_record_df = scratch.store(
        _find_header_and_multiline_rows(lines_df, has_header)
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "value")))["value"]
    multiline_df = (
        lines_df.join(
            line_to_record_df.filter(F.col("record") > int(has_header)), "_id"
        )
        .groupBy("file_path", "record")
        .agg(F.array_join(sorted_lines, "\n").alias("value"))
    )
    single_line_df = lines_df.join(line_to_record_df, "_id", "left_anti").select(
        "file_path", "value"
    )
    return single_line_df.union(multiline_df.drop("record"))


def _read_raw_lines(
    spark: SparkSession, path: str, file_filter: Column | None = None
) -> DataFrame:
    """Read each line as `value`, with a unique `_id` that increases within its file's `_block`."""
    lines_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    return (lines_df if file_filter is None else lines_df.filter(file_filter)).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
        "value",
    )


def _numbered(lines_df: DataFrame, scratch: Scratch) -> DataFrame:
    numbered_df = number_across_blocks(
        scratch.store(lines_df), ["file_path"], "_block", "_id", scratch
    )
    return numbered_df.withColumnRenamed("position", "line_no")


def _find_header_and_multiline_rows(lines_df: DataFrame, has_header: bool) -> DataFrame:
    """Return `_id`, `line_no` and `record` for headers and for lines of multiline records.

    `record` is the record's first line number. Lines with an odd number of quotes alternately open
    and close multiline records, so each block only needs the count of such lines in earlier blocks.
    """
    blocks_df = lines_df.groupBy("file_path", "_block").agg(
        F.count("*").alias("size"),
        F.max("_id").alias("last_id"),
        F.sort_array(
            F.collect_list(F.when(_has_unbalanced_quotes(), F.col("_id")))
        ).alias("odd"),
    )
    file_window = Window.partitionBy("file_path").orderBy("_block")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    numbered_df = blocks_df.withColumn(
        "last", F.sum("size").over(file_window)
    ).withColumn("odd", F.expr("transform(odd, id -> id - last_id + last)"))
    open_record_start = F.when(
        F.sum(F.size("odd")).over(preceding_window) % 2 == 1,
        F.max(F.array_max("odd")).over(preceding_window),
    )
    boundaries_df = numbered_df.withColumns(
        {
            "edges": F.array_compact(F.array_prepend("odd", open_record_start)),
            "ends_file": F.lead("_block").over(file_window).isNull(),
        }
    )
    spans_df = boundaries_df.select(
        "file_path",
        "ends_file",
        "last",
        F.expr("last - size + 1").alias("first"),
        F.expr("last_id - last").alias("shift"),
        F.inline(_record_spans(has_header)),
    )
    end_line = F.coalesce("end", "last")
    is_unclosed = F.col("end").isNull() & F.col("ends_file")
    line_numbers = F.when(
        is_unclosed | (end_line - F.col("record") >= _MAX_RECORD_LINES),
        _raise_parse_error(F.lit("broken_quoting"), F.concat(F.lit("line "), "record")),
    ).otherwise(F.sequence(F.greatest("record", "first"), end_line))
    record_lines_df = spans_df.select(
        "record", "shift", F.explode(line_numbers).alias("line_no")
    )
    return record_lines_df.selectExpr("line_no + shift AS _id", "line_no", "record")


def _has_unbalanced_quotes() -> Column:
    """Check whether a line has an odd number of quotes and so cannot be a complete record."""
    quote_count = F.octet_length("value") - F.octet_length(
        F.replace("value", F.lit('"'))
    )
    return F.col("value").contains('"') & (quote_count % 2 == 1)


def _record_spans(has_header: bool) -> Column:
    """Pair a block's `edges` into start/end spans, prepending a span for a single-line header."""
    edges = F.col("edges")
    is_first_block = F.col("last") == F.col("size")
    has_single_line_header = (
        F.lit(has_header) & is_first_block & ~F.array_contains(edges, 1)
    )
    edges = F.concat(
        F.array_repeat(F.lit(1), F.when(has_single_line_header, 2).otherwise(0)), edges
    )
    return F.arrays_zip(
        F.filter(edges, lambda _, index: index % 2 == 0).alias("record"),
        F.filter(edges, lambda _, index: index % 2 == 1).alias("end"),
    )


def _raise_parse_error(fault: Column | str, record: Column | str) -> Column:
    message = F.format_string(
        "damaged record in %s: %s: %.300s", "file_path", fault, record
    )
    return F.raise_error(message)


def _strip_carriage_return(column_name: str) -> Column:
    line = F.col(column_name)
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def _split_valid_and_faulty(parsed_df: DataFrame, file_format: FileFormat) -> Delivery:
    lines_df = parsed_df.filter(~F.col("line_text").eqNullSafe(""))
    if file_format.header:
        lines_df = lines_df.filter(F.col("line_no") != 1)
    is_valid = F.col("fault").isNull()
    return Delivery(
        records=lines_df.filter(is_valid).select(
            "file_path", "line_no", *file_format.schema.names
        ),
        faulty_lines=lines_df.filter(~is_valid).select(*schemas.FAULTY_LINE.names),
    )
