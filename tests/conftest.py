"""Shared fixtures: a single Spark context and the input scenarios every job must handle."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.odd_rows import (
    generate_edge_case_tables,
    generate_sparse_tables,
    with_hot_keys,
)
from tests.support import Scenario, data_folder, write_tables
from tillbook.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    tmp_dir = tmp_path_factory.mktemp("spark")
    java_options = (
        # Test jobs are too short to benefit from the optimizing JIT compiler.
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:MetaspaceSize=512m"
        f" -XX:+UseParallelGC -Xmn400m -Dderby.stream.error.file={tmp_dir}/derby.log"
    )
    session = build_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": java_options,
            "spark.default.parallelism": "2",
            "spark.sql.shuffle.partitions": "2",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def shuffling_spark(spark: SparkSession) -> SparkSession:
    """Return a non-UTC session with automatic broadcast joins disabled to mimic full scale."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    return session


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def scenarios(
    spark: SparkSession,
    shuffling_spark: SparkSession,
    odd_folder: str,
    tmp_path_factory: pytest.TempPathFactory,
) -> list[Scenario]:
    """Return the sample, edge-case, skewed (no broadcast joins), sparse and empty scenarios."""
    skewed_dir = write_tables(
        tmp_path_factory.mktemp("hot"),
        **with_hot_keys(generate_edge_case_tables(2, 600)),
    )
    return [
        Scenario(spark, data_folder("sf0.001")),
        Scenario(spark, odd_folder),
        Scenario(shuffling_spark, skewed_dir),
        Scenario(
            spark,
            write_tables(
                tmp_path_factory.mktemp("sparse"), **generate_sparse_tables(seed=3)
            ),
        ),
        Scenario(spark, write_tables(tmp_path_factory.mktemp("empty"))),
    ]
