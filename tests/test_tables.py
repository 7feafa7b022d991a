"""Tests for data lake tables and scratch storage."""

from collections import Counter
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import bag, make_df, get_physical_plan, sale
from tillbook import schemas
from tillbook.sources import folders
from tillbook.sources.scratch import Scratch, get_shared_folder
from tillbook.sources.tables import CsvTable, KeyedTable, PartitionedTable, Table


def ids(table):
    return sorted(row.id for row in table.read().collect())


def test_table_can_be_overwritten_from_its_own_data(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(3))
    original_locations = table.locations()
    table.replace(table.read().filter("id > 0"))
    assert ids(table) == [1, 2]
    assert table.superseded() == original_locations


def test_append_with_batch_id_is_idempotent(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    written = [
        table.append(spark.range(1), batch)
        for batch in ("monday", "monday", None, None)
    ]
    assert written == [True, False, True, True]
    assert ids(table) == [0, 0, 0]
    with pytest.raises(ValueError, match="may only have"):
        table.append(spark.range(1), "../elsewhere")


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(2))
    with pytest.raises((Py4JJavaError, PySparkException)):
        table.replace(
            spark.range(100).filter(F.assert_true(F.col("id") < 90).isNull()), "monday"
        )
    assert ids(table) == [0, 1]
    assert table.replace(spark.range(1), "monday")
    assert ids(table) == [0]


def test_unwritten_table_reads_as_empty_only_with_schema(spark, tmp_path):
    assert Table(spark, str(tmp_path), schemas.SALE).read().isEmpty()
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_partition_pruning_and_single_partition_overwrite(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), "part")
    df = spark.range(6).withColumn("part", F.nullif(F.col("id") % 3, F.lit(0)))
    table.replace(df)
    assert (
        "= 1)"
        in get_physical_plan(table.read().filter("part = 1")).partition(
            "PartitionFilters"
        )[2]
    )

    table.replace_partition(1, df.withColumn("id", F.col("id") * 10))
    table.replace_partition(2, df.limit(0))
    assert ids(table) == [0, 3, 10, 40]


@pytest.mark.parametrize("compact_after", [2, 16])
def test_upserts_and_appends_apply_in_order(spark, tmp_path, compact_after):
    table = KeyedTable(spark, str(tmp_path), ["sale_id"], schemas.SALE, compact_after)
    writes = [
        (table.append, ["a", "a", "b", None]),
        (table.upsert, ["a", "c"]),
        (table.append, ["a", "b"]),
        (table.upsert, ["b", "b", None]),
        (table.append, ["c"]),
    ]
    expected = []
    for index, (write, keys) in enumerate(writes):
        write(
            make_df(
                spark, schemas.SALE, [sale(key, float(index), "V1") for key in keys]
            )
        )
        if write == table.upsert:
            expected = [row for row in expected if row[0] not in keys]
        expected += [(key, index) for key in keys]
    assert bag(table.read(), "sale_id", "quantity_sold") == Counter(expected)
    assert len(table.locations()) == min(compact_after, len(writes))


def test_csv_has_header_doubled_quotes_and_empty_missing_values(spark, tmp_path):
    table = CsvTable(spark, str(tmp_path), schemas.SALE)
    table.replace(
        make_df(
            spark, schemas.SALE, [sale('a "b", c\\', float("nan"), "nan")]
        ).coalesce(1)
    )
    (csv_file,) = Path(*table.locations()).glob("*.csv")
    assert csv_file.read_text().splitlines() == [
        ",".join(schemas.SALE_FIELDS),
        '"a ""b"", c\\",P1,,,2024-03-01 00:00:00,,USD',
    ]


def test_marker_file_is_never_overwritten(spark, tmp_path):
    folders.write_marker(spark, f"{tmp_path}/done", "first")
    with pytest.raises(FileExistsError):
        folders.write_marker(spark, f"{tmp_path}/done", "second")
    assert folders.read_marker(spark, f"{tmp_path}/done") == "first"


def test_scratch_uses_checkpoint_dir_and_removes_only_its_own_files(spark):
    retained_df = Scratch(spark).store(spark.range(3))
    with Scratch(spark) as scratch:
        scratch_file = scratch.store(spark.range(3)).inputFiles()[0]
    assert not folders.exists(spark, scratch_file)
    assert retained_df.count() == 3

    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert urlparse(scratch_file).path.startswith(urlparse(checkpoint_dir).path)


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
