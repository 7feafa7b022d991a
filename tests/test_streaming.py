"""Tests for streaming jobs, covering a restart for every dump and micro-batch replay."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.deliveries import PRODUCTS, EXCHANGE_RATES
from tests.support import Stop, bag, make_df, march, sale, write_tables
from tillbook import schemas
from tillbook.jobs import STREAMS
from tillbook.sources.inputs import Inputs
from tillbook.sources.tables import Table
from tillbook.streaming.job import read_landing_stream


class StreamHarness:
    """Writes landing dumps for one streaming job and restarts the job after each write."""

    def __init__(self, spark, base_dir, name, hold=()):
        data_dir = write_tables(
            base_dir, product_list=PRODUCTS, usd_rates=EXCHANGE_RATES, sales_hold=hold
        )
        self._spark = spark
        self._landing = str(base_dir / "landing")
        self.new_job = lambda: STREAMS[name](
            Inputs(spark, data_dir), str(base_dir / "job")
        )

    def land(self, dumps):
        rows = [
            row | {"pull_date": march(day)}
            for day, sales in dumps.items()
            for row in sales
        ]
        make_df(self._spark, schemas.LANDING, rows).write.parquet(
            self._landing, mode="append"
        )
        return self.drain()

    def drain(self):
        job = self.new_job()
        job.drain(read_landing_stream(self._spark, self._landing))
        return job.output.read()

    def repeat_last_batch(self):
        """Replay the last batch, simulating a crash between sink write and checkpoint commit."""
        commits_dir = Path(self.new_job().folder, "checkpoint", "commits")
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda file: int(file.name))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)
        return self.drain()


def test_sales_are_converted_or_quarantined_exactly_once(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "sales_to_usd")
    harness.land({1: [sale("S1", 1.0, "V1", sale_currency="JPY")]})
    harness.land({2: [sale("S2", 2.0, "V1")] * 2 + [sale("S3", 1.0, "nan")]})
    output_df = harness.repeat_last_batch()
    assert bag(output_df, "sale_id", "sale_amount_usd") == {
        ("S1", 1.01): 1,
        ("S2", 402.0): 2,
    }
    rejected_df = harness.new_job().quarantine.read()
    assert bag(rejected_df, "sale_id", "reason_invalid") == {
        ("S3", "Vendor ID Missing"): 1
    }


def test_hold_queue_recovers_from_crash_between_writes(spark, tmp_path, monkeypatch):
    def simulate_crash(*args):
        raise Stop

    harness = StreamHarness(
        spark, tmp_path, "hold_queue", hold=[sale("old", None, "V1")]
    )
    harness.land(
        {1: [sale("S1", 1.0, None), sale("S2", 2.0, None)], 2: [sale("S1", None, "V2")]}
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "replace", simulate_crash)
        harness.land({4: [sale("old", 3.0, None), sale("S3", 4.0, "V3")]})

    assert bag(
        harness.drain(), "sale_id", "quantity_sold", "vendor_id", "was_repaired"
    ) == {
        ("S1", 1.0, "V2", True): 1,
        ("old", 3.0, "V1", True): 1,
        ("S3", 4.0, "V3", False): 1,
    }
    assert harness.repeat_last_batch().count() == 3
    assert bag(harness.new_job().hold.read(), "sale_id") == {("S2",): 1}
    with pytest.raises(
        StreamingQueryException, match="came after the dump of 2024-03-04"
    ):
        harness.land({3: [sale("S2", None, "V1")]})


def test_deduplication_drops_late_duplicates(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "dedupe_deliveries")
    first_df = harness.land({30: [sale("S1", 1.0, "")] * 3})
    assert first_df.count() == 1
    harness.land(
        {1: [sale("S1", 1.0, "nan", sale_date="2024-03-01"), sale("S1", 1.0, "V1")]}
    )
    harness.repeat_last_batch()
    deduplicated_df = harness.land({2: [sale("S1", 1.0, "V1"), sale(None, 1.0, "V1")]})
    expected = {("S1", None): 1, ("S1", "V1"): 1, (None, "V1"): 1}
    assert bag(deduplicated_df, "sale_id", "vendor_id") == expected


def test_hourly_totals_include_late_rows(spark, tmp_path):
    def collect_totals(df):
        return bag(
            df.select(F.hour("hour_start"), "row_count", "incomplete_rows", "units")
        )

    harness = StreamHarness(spark, tmp_path, "hourly_sales_totals")
    hour_nine = {"sale_date": "2023-01-01 09:59:59"}
    bad_date = {"sale_date": "soon"}
    first_df = harness.land(
        {1: [sale("S1", 2.0, "V1", **hour_nine), sale("S2", 5.0, None, **bad_date)]}
    )
    assert collect_totals(first_df) == {(9, 1, 0, 2.0): 1, (None, 1, 1, 0.0): 1}
    harness.repeat_last_batch()
    second_df = harness.land(
        {9: [sale("S3", 3.0, "V1", **hour_nine), sale("S4", 1.0, "V1", **bad_date)]}
    )
    assert collect_totals(second_df) == {(9, 2, 0, 5.0): 1, (None, 2, 1, 1.0): 1}


def test_older_version_never_overwrites_newer_version(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "latest_sale_upsert")
    harness.land({5: [sale("S1", 5.0, "V1"), sale("S2", 5.0, "V1")]})
    harness.land(
        {4: [sale("S1", 9.0, "V1")], 6: [sale("S1", 6.0, None), sale("S2", 1.0, "V1")]}
    )
    latest_df = harness.repeat_last_batch()
    assert bag(latest_df, "sale_id", "quantity_sold") == {
        ("S1", 5.0): 1,
        ("S2", 1.0): 1,
    }


def test_alert_is_emitted_on_first_dump_after_deadline(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "overdue_repairs")
    incomplete = [
        sale(name, None, "V1") for name in ("known before", "just in time", "too late")
    ] * 2
    alerts_at_deadline_df = harness.land(
        {
            1: [sale("known before", 1.0, "V1")],
            4: incomplete,
            7: [sale("just in time", 1.0, "V1")],
        }
    )
    assert alerts_at_deadline_df.isEmpty()
    harness.land({8: [sale("too late", 1.0, "V1")]})
    assert bag(harness.repeat_last_batch()) == {
        ("too late", march(4), "quantity_sold", march(7)): 1
    }


def test_state_store_uses_rocksdb_regardless_of_session_config(spark, tmp_path):
    config_key = "spark.sql.streaming.stateStore.providerClass"
    session = spark.newSession()
    default_provider = session.conf.get(config_key)
    StreamHarness(session, tmp_path, "dedupe_deliveries").land(
        {1: [sale("S1", 1.0, "V1")]}
    )
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "job/checkpoint/offsets/0").read_text()
    )
    assert "HDFSBacked" in default_provider == session.conf.get(config_key)


def test_hold_queue_parses_timestamps_and_nulls_unparseable_dates(spark, tmp_path):
    dump = [
        sale("S1", 1.0, "V1", sale_date=text) for text in ("1970-01-02", "22/02/2024")
    ]
    output_df = StreamHarness(spark, tmp_path, "hold_queue").land({1: dump})
    assert bag(output_df.select(F.unix_seconds("sale_date"))) == {
        (86_400,): 1,
        (None,): 1,
    }
