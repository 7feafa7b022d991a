"""Contract tests for the lake and JDBC warehouses. The JDBC tests use embedded Derby."""

from collections import Counter
from uuid import uuid4

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.odd_rows import EDGE_CASE_TEXTS, INF, MISSING_VALUES, NAN
from tests.support import Stop, bag, make_df, max_partition_fraction, march, sale
from tillbook import schemas
from tillbook.maintenance.corrections import merge_corrections, deduplicate_warehouse
from tillbook.sources import jdbc
from tillbook.sources.warehouse import open_lake_warehouse


@pytest.fixture
def database(spark):
    url = f"jdbc:derby:memory:{uuid4().hex};create=true"
    return jdbc.JdbcWarehouse(spark, url, "final_sales", connections=4)


@pytest.fixture(params=["lake", "database"])
def warehouse(request, spark, tmp_path, database):
    return (
        database
        if request.param == "database"
        else open_lake_warehouse(spark, str(tmp_path))
    )


def final(spark, *sales):
    return make_df(
        spark, schemas.FINAL, [sale(sale_id, units, "V1") for sale_id, units in sales]
    )


def read_quantities(warehouse):
    return bag(warehouse.read(), "sale_id", "quantity_sold")


def test_append_keeps_duplicates_and_is_idempotent_per_batch_id(spark, warehouse):
    assert warehouse.append(final(spark, ("S1", 1.0), ("S1", 1.0)), "2024-03-01")
    assert not warehouse.append(final(spark, ("S2", 1.0)), "2024-03-01")
    assert warehouse.append(final(spark, ("S1", 1.0)))
    assert read_quantities(warehouse) == {("S1", 1.0): 3}


def test_corrections_replace_all_versions_and_duplicates_can_be_removed(
    spark, warehouse
):
    warehouse.append(final(spark, ("S1", 1.0), ("S1", 2.0), (None, 3.0), (None, 3.0)))
    deliveries = [
        sale("S1", float(day), "V1", pull_date=march(day)) for day in (4, 5, 5)
    ]
    landing_df = make_df(spark, schemas.LANDING, deliveries)
    products_df = make_df(
        spark, schemas.PRODUCT, [{"product_id": "P1", "product_price": 2}] * 2
    )
    rates_df = make_df(
        spark, schemas.RATE, [{"currency_code": "USD", "exchange_rate": "1"}]
    )
    for _ in range(2):
        merge_corrections(warehouse, landing_df, products_df, rates_df)
        assert read_quantities(warehouse) == {("S1", 5.0): 1, (None, 3.0): 2}

    assert bag(deduplicate_warehouse(warehouse), "sale_id", "copies") == {
        ("S1", 1): 1,
        (None, 2): 1,
    }
    assert read_quantities(warehouse) == {("S1", 5.0): 1, (None, 3.0): 1}


def test_jdbc_round_trip_preserves_text_and_nulls_non_finite_numbers(spark, database):
    texts = [*EDGE_CASE_TEXTS, *MISSING_VALUES, "x" * 70_000]
    rows = [sale("S1", NAN, "V1", product_name=text, sale_amount=INF) for text in texts]
    database.append(make_df(spark, schemas.FINAL, rows))
    actual = bag(database.read(), "product_name", "quantity_sold", "sale_amount")
    assert actual == Counter((text, None, None) for text in texts)


def test_upsert_updates_only_exact_id_matches(spark, warehouse):
    long_prefix = "x" * 40_000
    unmatched = [("S1 ", 1.0), ("s1", 1.0), (f"{long_prefix}b", 1.0)]
    warehouse.append(final(spark, ("S1", 1.0), (f"{long_prefix}a", 1.0), *unmatched))
    warehouse.upsert(final(spark, ("S1", 2.0), (f"{long_prefix}a", 2.0)))
    assert read_quantities(warehouse) == Counter(
        [("S1", 2.0), (f"{long_prefix}a", 2.0), *unmatched]
    )


def test_identical_rows_with_null_amounts_are_read_in_balanced_partitions(
    spark, database
):
    database.append(final(spark, *[(None, None)] * 1_000))
    assert read_quantities(database) == {(None, None): 1_000}
    assert max_partition_fraction(database.read()) < 0.3


def test_jdbc_warehouse_is_built_from_session_config(spark, database):
    session = spark.newSession()
    assert jdbc.get_configured_warehouse(session) is None
    for name, value in {"url": database.url, "table": "sold", "fetchsize": "7"}.items():
        session.conf.set(f"spark.tillbook.warehouse.{name}", value)
    expected = jdbc.JdbcWarehouse(session, database.url, "sold", {"fetchsize": "7"})
    assert jdbc.get_configured_warehouse(session) == expected


def test_externally_created_table_has_balanced_reads_but_rejects_upsert(
    spark, database
):
    final(spark).write.jdbc(database.url, database.table)
    amount = F.when(F.col("id") > 5, F.pow(1.02, "id") - 2).alias("sale_amount_usd")
    df = spark.range(1_000).select(amount).to(schemas.FINAL)
    database.append(df)
    assert bag(database.read()) == bag(df)
    assert max_partition_fraction(database.read()) < 0.3
    with pytest.raises(ValueError, match="has no sale_key"):
        database.upsert(df)


def test_task_retry_after_commit_does_not_duplicate_rows(spark, database, monkeypatch):
    original_write = DataFrameWriter.jdbc

    def write_twice(writer, url, table, mode, properties):
        for _ in range(2 if mode == "append" else 1):
            original_write(writer, url, table, mode, properties)

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_twice)
    database.append(final(spark, *[("S1", 1.0)] * 9))
    assert read_quantities(database) == {("S1", 1.0): 9}


def test_upsert_rolls_back_on_crash_between_delete_and_insert(
    spark, database, monkeypatch
):
    database.append(final(spark, ("S1", 1.0)))
    original_execute = jdbc._execute

    def crash_on_insert(connection, sql, *parameters):
        if sql.startswith("INSERT INTO final_sales ("):
            raise Stop
        return original_execute(connection, sql, *parameters)

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(jdbc, "_execute", crash_on_insert)
        database.upsert(final(spark, ("S1", 2.0)), "correction")
    assert read_quantities(database) == {("S1", 1.0): 1}
    assert database.upsert(final(spark, ("S1", 2.0)), "correction")
    assert read_quantities(database) == {("S1", 2.0): 1}
