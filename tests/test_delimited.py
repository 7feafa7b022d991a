"""Tests for reading delimited input files. All malformed lines are synthetic test data."""

import gzip
import re
from collections import Counter

import pytest
from pyspark.errors import SparkRuntimeException

from tests.odd_rows import EDGE_CASE_TEXTS
from tests.support import bag, get_physical_plan, write_delimited
from tillbook.functions.dates import with_normalized_sale_date
from tillbook.operators.hold import backfill
from tillbook.sources.delimited import (
    DUMP_FILES,
    PRODUCT_FILES,
    VENDOR_FILES,
    parse_lines,
)
from tillbook.sources.lines import validate_files, read_records
from tillbook.sources.scratch import Scratch

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture(params=["whole", "split"])
def session(request, spark):
    """Return a session that either reads test files whole or splits them like large files."""
    session = spark.newSession()
    if request.param == "split":
        session.conf.set(BROADCAST_THRESHOLD_KEY, "-1")
        session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        session.conf.set("spark.sql.shuffle.partitions", "4")
        session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    return session


def test_malformed_lines_are_quarantined_with_error_reason(spark, tmp_path):
    lines = [
        "any|header|at|all",
        'S1|"a|b ""c"""|2|V1',
        'S2|"never closed|2|V1',
        "",
        "S3|P1|2|V1|2024-03-01||USD|surplus",
        "S4|P1|two|V1",
        'S5|back\\slash"| 1e1 |nan',
    ]
    (tmp_path / "dump.dat").write_bytes("\r\n".join(lines).encode())
    with Scratch(spark) as scratch:
        records_df, malformed_df = validate_files(
            spark, str(tmp_path), DUMP_FILES, scratch
        )
        assert bag(
            records_df, "line_no", "product_id", "quantity_sold", "vendor_id"
        ) == {
            (2, 'a|b "c"', 2.0, "V1"): 1,
            (7, 'back\\slash"', 10.0, None): 1,
        }
        assert bag(malformed_df, "line_no", "line_text", "fault") == {
            (3, lines[2], "broken_quoting"): 1,
            (5, lines[4], "surplus_fields"): 1,
            (6, lines[5], "bad_number"): 1,
        }


def test_line_numbers_are_preserved_in_split_and_compressed_files(spark, tmp_path):
    text = "header\n" + "".join(f"{line_no}|P1|1|V1\n" for line_no in range(2, 2_000))
    (tmp_path / "large.dat").write_text(text)
    (tmp_path / "packed.dat.gz").write_bytes(gzip.compress(text.encode()))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    with Scratch(session) as scratch:
        records_df = validate_files(session, str(tmp_path), DUMP_FILES, scratch).records
        assert bag(records_df, "line_no", "sale_id") == {
            (n, str(n)): 2 for n in range(2, 2_000)
        }


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_edge_case_strings_round_trip_regardless_of_file_splits(
    session, tmp_path, line_end
):
    texts = [*EDGE_CASE_TEXTS, "\n\nP2|looks whole|1\n" * 300, '"\n"'] * 3
    products = [{"product_id": text, "product_updated_date": text} for text in texts]
    write_delimited(f"{tmp_path}/list.dat", PRODUCT_FILES, products, line_end)
    records_df = read_records(session, str(tmp_path), PRODUCT_FILES, Scratch(session))
    assert bag(records_df, "product_id", "product_updated_date") == Counter(
        zip(texts, texts)
    )
    assert (len(records_df.inputFiles()) > 2) == (
        session.conf.get(BROADCAST_THRESHOLD_KEY) == "-1"
    )


def test_vendor_files_have_no_header_and_keep_leading_zeros(session, tmp_path):
    (tmp_path / "vendors.dat").write_text(
        "\ufeffV1|Shop|Lane|Ash|North|Aland|00123|2024-01-01\n"
    )
    records_df = read_records(session, str(tmp_path), VENDOR_FILES, Scratch(session))
    assert bag(records_df, "vendor_id", "vendor_add_zip") == {("V1", "00123"): 1}


@pytest.mark.parametrize(
    ("record", "fault"),
    [
        ("P1|Lamp|19.99|USD|", "bad_number"),
        ("P1|Lamp|19|USD|2024-01-01|surplus", "surplus_fields"),
        ("P1|Lamp|19|USD|2024-01-01||hidden", "surplus_fields"),
        ('P1|"Lamp|19', "broken_quoting"),
        ('P1|"Lamp|19\nP2|Rope|3\nP3|"Hook|1', "broken_quoting"),
        ('P1|5" nail|19\nP2|Rope|3\nP3|7" nail|1', "broken_quoting"),
    ],
)
def test_malformed_record_fails_job(session, tmp_path, record, fault):
    (tmp_path / "list.dat").write_text(f'header\n{record}\nP8|"Oil"|2\nP9|Wick|1\n')
    with pytest.raises(
        SparkRuntimeException, match=f"damaged record in .*list.dat: {fault}"
    ):
        read_records(session, str(tmp_path), PRODUCT_FILES, Scratch(session))


def test_dump_codegen_stays_under_jit_method_size_limit(spark, tmp_path, capsys):
    write_delimited(f"{tmp_path}/dump.dat", DUMP_FILES, [])
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    parsed_df = parse_lines(
        session.read.text(str(tmp_path)).toDF("line_text"), DUMP_FILES
    )
    dump_df = with_normalized_sale_date(Scratch(session).store(parsed_df))
    parsed_df.explain("codegen")
    backfill(dump_df, dump_df).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8_000


def test_each_numeric_column_is_cast_once(spark, tmp_path):
    (tmp_path / "dump.dat").write_text("S1|P1|2|V1||nan\nS2|P1|two|V1||1.5\n")
    parsed_df = parse_lines(
        spark.read.text(str(tmp_path)).toDF("line_text"), DUMP_FILES
    )
    actual = bag(parsed_df, "quantity_sold", "sale_amount", "fault")
    assert actual == {(2.0, None, None): 1, (None, 1.5, "bad_number"): 1}
    assert get_physical_plan(parsed_df).count("try_cast(") == 2


@pytest.mark.parametrize("session", ["split"], indirect=True)
def test_large_inputs_are_materialized_without_paths_and_read_without_join(
    session, tmp_path
):
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    for name in "abcdef":
        (tmp_path / f"{name}.dat").write_text(f"header\n{name}|Lamp|19\n")
    records_df = read_records(session, str(tmp_path), PRODUCT_FILES, Scratch(session))
    assert bag(records_df, "product_id") == {(name,): 1 for name in "abcdef"}
    assert "Join" not in get_physical_plan(records_df)
    assert (
        session.read.parquet(*records_df.inputFiles())
        .filter("file_path IS NOT NULL")
        .isEmpty()
    )
