"""The daily batch from delivered files to the warehouse, with stops, reruns and mistakes."""

import dataclasses
import gzip
from datetime import date
from pathlib import Path

import pytest

from tests.deliveries import DUMPS, EXPECTED_LOADED_ROWS, PRODUCTS, write_input_files
from tests.support import Stop, bag, read_file_contents, march, sale, write_delimited
from tillbook.plans import runs
from tillbook.plans.audit import run_audited
from tillbook.plans.expiry import expire_hold
from tillbook.plans.inspection import profile_stages, show_stage
from tillbook.plans.layout import Layout
from tillbook.plans.stages import DELIVERY_FORMATS, DailyBatch
from tillbook.sources import delimited, folders
from tillbook.sources.warehouse import open_lake_warehouse


@pytest.fixture
def batch(spark, tmp_path):
    return DailyBatch(spark, str(tmp_path / "base"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return open_lake_warehouse(spark, str(tmp_path / "warehouse"))


def read_usd_amounts(table):
    return bag(table.read(), "sale_id", "sale_amount_usd")


def test_a_first_run_needs_no_hold_and_survives_damaged_lines(batch, warehouse):
    write_input_files(
        batch,
        {
            march(1): [
                sale("S1", 2.0, "V1", sale_date="2024-02-29"),
                sale("S2", 1.0, ""),
            ]
        },
    )
    # This damaged line is made up for the test.
    Path(batch.path(batch.layout.dump, march(1)), "more.dat").write_text(
        'header\nS3|"P1|1|V1\n'
    )

    counts = runs.run_day(batch, march(1), warehouse)
    outputs = ["valid", "hold", "quarantined_dump", "enriched", "final", "loaded"]
    undamaged = {f"quarantined_{kind}": 0 for kind in ("hold", "products", "rates")}
    assert counts == dict.fromkeys(outputs, 1) | undamaged
    name = PRODUCTS[0]["product_name"]
    row = (
        "S1",
        "P1",
        2.0,
        "V1",
        "2024-02-29 00:00:00",
        402.0,
        "USD",
        name,
        201,
        "1",
        402.0,
    )
    assert bag(warehouse.read()) == bag(batch.export().read()) == {row: 1}
    assert bag(batch.hold(march(1)).read(), "reason_invalid") == {
        ("Vendor ID Missing",): 1
    }
    assert bag(batch.quarantine(march(1)).read(), "line_no", "fault") == {
        (2, "broken_quoting"): 1
    }


def test_a_backlog_carries_the_hold_over_gaps_and_resumes(batch, warehouse):
    write_input_files(batch, DUMPS)
    assert runs.catch_up(batch, warehouse, until=march(2)) == [march(1)]
    assert runs.catch_up(batch, warehouse) == [march(3), march(4)]
    assert runs.catch_up(batch, warehouse) == []
    assert read_usd_amounts(warehouse) == EXPECTED_LOADED_ROWS
    assert read_usd_amounts(batch.export()) == {("twice", 201.0): 2}
    assert bag(batch.hold(march(1)).read(), "sale_id") == {("halves",): 1}
    assert bag(batch.hold(march(4)).read(), "sale_id") == {("waiting",): 1}

    write_input_files(batch, {march(2): [sale("late", None, "V1")]})
    with pytest.raises(ValueError, match="the hold has moved on to 2024-03-04"):
        runs.catch_up(batch, warehouse)


def test_a_run_can_be_stopped_before_each_of_its_commits(batch, warehouse, monkeypatch):
    batch = write_input_files(
        dataclasses.replace(batch, multiline=DELIVERY_FORMATS),
        {march(3): DUMPS[march(3)]},
    )
    old_hold = batch.path(batch.layout.hold, march(1))
    write_delimited(
        f"{old_hold}/hold.csv", delimited.HOLD_FILES, [sale("halves", 1.0, None)] * 2
    )
    hold_files = read_file_contents(old_hold)
    stopped_at = set()

    def stop_the_first_time(commit, place_of):
        def stopping(spark, *arguments):
            if (place := place_of(*arguments)) not in stopped_at:
                stopped_at.add(place)
                raise Stop
            commit(spark, *arguments)

        monkeypatch.setattr(folders, commit.__name__, stopping)

    stop_the_first_time(
        folders.write_marker, lambda path, _: path.partition("/_finished/")[0]
    )
    stop_the_first_time(folders.rename, lambda _, path: path.partition("_replaced/")[0])
    while runs.get_pending_dates(batch):
        try:
            runs.run_day(batch, march(3), warehouse)
        except Stop:
            assert warehouse.read().count() in (0, 2)

    assert len(stopped_at) == 9
    assert (
        read_usd_amounts(warehouse)
        == read_usd_amounts(batch.export())
        == {("halves", 1.01): 2}
    )
    assert read_file_contents(old_hold) == hold_files
    finished = read_file_contents(batch.base)
    runs.run_day(batch, march(3), warehouse)
    assert read_file_contents(batch.base) == finished


def test_a_corrected_dump_replaces_its_own_date_only(batch, warehouse):
    write_input_files(batch, {day: DUMPS[day] for day in (march(1), march(4))})
    runs.catch_up(batch, warehouse)
    later = read_file_contents(batch.hold(march(4)).path) | read_file_contents(
        batch.final(march(4)).path
    )
    loaded = read_usd_amounts(warehouse)

    write_input_files(batch, {march(1): [sale("first", 5.0, "V1", product_id="P2")]})
    counts = runs.rerun_day(batch, march(1), warehouse)
    assert (counts["hold"], counts["loaded"]) == (0, 0)
    assert batch.hold(march(1)).read().isEmpty()
    assert read_usd_amounts(batch.final(march(1))) == {("first", 15.0): 1}
    assert read_usd_amounts(warehouse) == loaded
    assert later.items() <= read_file_contents(batch.base).items()

    assert runs.correct_warehouse(batch, march(1), warehouse) == 1
    assert read_usd_amounts(warehouse) == {("first", 15.0): 1, ("twice", 201.0): 2}


def test_a_hold_and_a_price_list_need_not_fit_a_broadcast(shuffling_spark, tmp_path):
    batch = write_input_files(
        DailyBatch(shuffling_spark, str(tmp_path)), {march(3): DUMPS[march(3)]}
    )
    hold = [sale("halves", 1.0, None), sale("unsent", 1.0, None), sale(None, 1.0, None)]
    write_delimited(batch.path(batch.layout.hold, march(1)), delimited.HOLD_FILES, hold)
    batch.ingest(march(3))
    batch.price(march(3))
    assert bag(batch.enriched(march(3)).read(), "sale_id", "sale_amount") == {
        ("halves", 201.0): 1
    }
    assert bag(batch.hold(march(3)).read(), "sale_id") == {
        ("waiting",): 1,
        ("unsent",): 1,
    }


def test_deliveries_may_be_single_files_under_any_names(spark, tmp_path):
    layout = Layout(dump="in/day{suffix}/all.dat", hold="out/rejects_{suffix}.csv")
    batch = DailyBatch(spark, str(tmp_path), layout, missing=["", "n/a"])
    dump = [sale("S1", 2.0, "n/a")]
    hold = [sale("S1", None, "V1")]
    write_delimited(f"{tmp_path}/in/day_01032024/all.dat", delimited.DUMP_FILES, dump)
    write_delimited(f"{tmp_path}/out/rejects__29022024.csv", delimited.HOLD_FILES, hold)
    batch.ingest(march(1))
    assert bag(batch.valid(march(1)).read(), "quantity_sold", "vendor_id") == {
        (2.0, "V1"): 1
    }


def test_dumps_are_found_in_date_order(batch):
    days = [date(2023, 12, 31), date(2024, 2, 29), march(1)]
    write_input_files(batch, dict.fromkeys(days, []))
    for stray in ("dump_30022024", "dump_1032024", "notes"):
        Path(batch.base, "landing", stray).mkdir()
    assert batch.dump_dates() == days


def test_nothing_runs_on_an_unfinished_input(batch, warehouse):
    with pytest.raises(FileNotFoundError, match="is not finished"):
        write_input_files(batch, DUMPS).price(march(1))
    with pytest.raises(ValueError, match="has not finished"):
        runs.correct_warehouse(batch, march(1), warehouse)


@pytest.mark.parametrize("run", [runs.run_day, runs.rerun_day])
@pytest.mark.parametrize(
    "paths", [{"valid": "landing/dump{suffix}"}, {"export": "out/../rates"}]
)
def test_an_output_over_an_input_is_refused_before_any_write(
    batch, warehouse, run, paths
):
    batch = write_input_files(dataclasses.replace(batch, layout=Layout(**paths)), DUMPS)
    delivered = read_file_contents(batch.base)
    with pytest.raises(ValueError, match="overlaps"):
        run(batch, march(1), warehouse)
    assert read_file_contents(batch.base) == delivered


def test_a_hold_without_a_date_in_its_path_is_refused():
    with pytest.raises(ValueError, match="needs a {suffix}"):
        Layout(hold="invalid")


def test_an_unclosed_quote_in_any_delivery_costs_one_line_and_every_line_has_a_fate(
    batch, warehouse
):
    # These damaged lines are made up for the test.
    files = {
        "landing/dump_01032024": {
            "header": None,
            'S0|"P1|1|V1': "quarantined",
            "halves|P1|2||||USD": "loaded",
            "unlisted|P9|1|V1|||USD": "dropped",
            "lacking|P1||V1|||USD": "held",
        },
        "invalid/invalid__29022024": {
            "header": None,
            'S0,"P1': "quarantined",
            "halves,P1,,V1": "released",
            "halves,P1,,V2": "released",
            "unsent,P1,,V1": "held",
            ",P1,,V1": "lost",
        },
        "products": {
            "header": None,
            'P0|"Oil': "quarantined",
            "": None,
            "P1|Lamp|5": "reference",
        },
        "rates": {
            "header": None,
            '"euro|EUR|1': "quarantined",
            "dollar|USD|4": "reference",
        },
        "vendors": {'V0|"Shop': "quarantined", "V1|Shop": "reference"},
    }
    expected = {}
    for name, lines in files.items():
        (path := Path(batch.base, name)).parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\n".join(lines))
        for line_no, fate in enumerate(lines.values(), start=1):
            yields = (2, 5.0) if fate == "loaded" else (0, 0.0)
            expected |= {(f"file:{path}", line_no, fate, *yields): 1} if fate else {}

    assert bag(run_audited(batch, march(1), warehouse).read()) == expected
    assert read_usd_amounts(warehouse) == {("halves", 2.5): 2}
    assert bag(batch.hold(march(1)).read(), "sale_id") == {
        ("lacking",): 1,
        ("unsent",): 1,
    }
    for kind in DELIVERY_FORMATS:
        assert bag(batch.quarantine(march(1), kind).read(), "fault") == {
            ("broken_quoting",): 1
        }


def test_any_csv_reader_finds_only_the_newest_export_at_one_path(
    spark, batch, warehouse
):
    write_input_files(
        batch, {march(1): DUMPS[march(1)], march(4): DUMPS[march(4)], march(5): []}
    )
    for day, exported in {1: {("first",): 1}, 4: {("twice",): 2}, 5: {}}.items():
        runs.run_day(batch, march(day), warehouse)
        for is_deep in (False, True):
            plain = spark.read.csv(
                f"{batch.base}/export", header=True, recursiveFileLookup=is_deep
            )
            assert bag(plain, "sale_id") == exported


def test_the_next_run_reads_the_hold_that_expiry_trimmed(batch):
    old = sale("old", 1.0, None, sale_date="2023-01-01")
    write_input_files(batch, {march(1): [sale("young", None, "V1")], march(2): []})
    write_delimited(
        batch.path(batch.layout.hold, date(2024, 2, 29)), delimited.HOLD_FILES, [old]
    )
    batch.ingest(march(1))
    assert [expire_hold(batch)["expired"] for _ in range(2)] == [1, 0]
    batch.ingest(march(2))
    assert bag(batch.hold(march(2)).read(), "sale_id") == {("young",): 1}
    assert bag(batch.hold_archive().read(), "sale_id") == {("old",): 1}


def test_inspecting_shows_what_is_stored_and_alters_nothing(batch, warehouse, capsys):
    runs.run_day(write_input_files(batch, DUMPS), march(1), warehouse)
    stored = read_file_contents(batch.base)
    vendors = profile_stages(batch, march(1)).filter("column_name = 'vendor_id'")
    assert set(bag(vendors, "stage", "row_count", "missing_rows")) == {
        *[("dump", 2, 1), ("hold", 0, 0), ("valid", 1, 0)],
        *[("invalid", 1, 1), ("enriched", 1, 0), ("final", 1, 0)],
    }
    show_stage(batch, march(1), "enriched", rows=1)
    shown = capsys.readouterr().out
    assert "product_price: integer" in shown and "Rope" in shown
    assert read_file_contents(batch.base) == stored


def test_a_backlog_parses_its_product_list_once(batch, warehouse, monkeypatch):
    kinds, read = [], DailyBatch.read

    def noting(self, kind, *others):
        kinds.append(kind)
        return read(self, kind, *others)

    monkeypatch.setattr(DailyBatch, "read", noting)
    runs.catch_up(write_input_files(batch, DUMPS), warehouse)
    assert read_usd_amounts(warehouse) == EXPECTED_LOADED_ROWS
    assert kinds.count("products") == 1


def test_a_resumed_run_converts_and_exports_again_only_if_the_rates_changed(
    batch, warehouse
):
    class Unreachable:
        def append(self, rows, batch):
            raise Stop

    def stopped_run():
        with pytest.raises(Stop):
            runs.run_day(batch, march(4), Unreachable())
        return read_file_contents(batch.final(march(4)).path) | read_file_contents(
            batch.export().path
        )

    write_input_files(batch, {march(4): DUMPS[march(4)]})
    assert stopped_run() == stopped_run()

    halved = [{"currency_code": "USD", "exchange_rate": "2"}]
    write_delimited(
        f"{batch.path(batch.layout.rates)}/rates.dat", delimited.RATE_FILES, halved
    )
    assert runs.run_day(batch, march(4), warehouse)["loaded"] == 2
    assert (
        read_usd_amounts(warehouse)
        == read_usd_amounts(batch.export())
        == {("twice", 100.5): 2}
    )


def test_stages_hand_on_gzipped_csv_and_still_read_a_plain_hold(batch, warehouse):
    write_input_files(dataclasses.replace(batch, compress=False), DUMPS).ingest(
        march(1)
    )
    runs.run_day(batch, march(3), warehouse)
    assert read_usd_amounts(warehouse) == {("halves", 1.01): 1}
    for table in (batch.valid, batch.hold, batch.enriched):
        file = min(Path(*table(march(3)).locations()).glob("*.csv.gz"))
        assert gzip.decompress(file.read_bytes()).startswith(b"sale_id,product_id,")
    for folder in (*batch.hold(march(1)).locations(), batch.export().path):
        assert (
            min(Path(folder).glob("*.csv"))
            .read_text()
            .startswith("sale_id,product_id,")
        )
