"""Tests for the CLI, from loading settings to writing reports."""

import json

import pytest

from tests.deliveries import DUMPS, EXPECTED_LOADED_ROWS, write_input_files
from tests.support import bag, march
from tillbook.cli import main
from tillbook.jobs import JOBS
from tillbook.plans.settings import load_settings


def test_batch_report_and_stream_commands_end_to_end(spark, tmp_path, capsys):
    def run_cli(*args):
        main([str(arg) for arg in args])
        return json.loads(capsys.readouterr().out.splitlines()[-1])

    settings = tmp_path / "shop.toml"
    tables = tmp_path / "tables"
    out = tmp_path / "out"
    settings.write_text(f"""
        base = "{tmp_path}/base"
        layout = {{ dump = "in/day{{suffix}}" }}
        warehouse = {{ url = "jdbc:derby:memory:shop;create=true", table = "final_sales" }}
        """)
    batch, warehouse = load_settings(spark, settings)
    write_input_files(batch, DUMPS)

    ingest_counts = run_cli("stage", settings, "ingest", "--date", "2024-03-01")
    assert ingest_counts == {
        "valid": 1,
        "hold": 1,
        "quarantined_dump": 0,
        "quarantined_hold": 0,
    }
    status = run_cli("status", settings)
    assert status == {
        "2024-03-01": {"ingest": ingest_counts},
        "2024-03-03": {},
        "2024-03-04": {},
    }
    assert run_cli("run", settings, "--date", "2024-03-01")["loaded"] == 1
    assert run_cli("catch-up", settings) == {"finished": ["2024-03-03", "2024-03-04"]}
    assert bag(warehouse.read(), "sale_id", "sale_amount_usd") == EXPECTED_LOADED_ROWS

    assert run_cli("audit", settings, "--date", "2024-03-03")["lines"] == {
        "loaded": 1,
        "held": 1,
        "reference": 4,
    }
    invalid_profile = run_cli(
        "inspect", settings, "invalid", "--date", "2024-03-04", "--rows", 5
    )
    assert (invalid_profile["rows"], invalid_profile["missing"]["quantity_sold"]) == (
        1,
        1,
    )
    assert run_cli("expire", settings) == {"expired": 0, "kept": 1}

    run_cli("snapshot", settings, tables, "--since", "2024-03-02")
    dropped_df = spark.read.parquet(
        *run_cli("job", "dropped_sales_report", tables, out)["result"]
    )
    assert bag(dropped_df, "sale_id", "drop_reason") == {
        ("unlisted", "unknown_product"): 1
    }
    released_df = spark.read.parquet(
        *run_cli("job", "released_sale_ids", tables, out)["result"]
    )
    assert bag(released_df, "sale_id") == {("halves",): 1}
    rates_df = spark.read.parquet(
        *run_cli("job", "read_rate_files", tables, out)["result"]
    )
    assert bag(rates_df, "line_no", "currency_code") == {(2, "USD"): 1, (3, "JPY"): 1}
    dumps_df = spark.read.parquet(
        *run_cli("job", "read_sales_dump_files", tables, out)["result"]
    )
    assert bag(dumps_df, "pull_date") == {(march(3),): 2, (march(4),): 3}
    landing_path = tables / "sales_landing.parquet"
    assert (
        run_cli("stream", "sales_to_usd", landing_path, tables, out / "stream")[
            "batches"
        ]
        == 1
    )


def test_password_is_read_from_environment_and_hidden_in_repr(
    spark, tmp_path, monkeypatch
):
    # The URL and credentials are dummy test values.
    monkeypatch.setenv("SHOP_PASSWORD", "open sesame")
    settings = tmp_path / "shop.toml"
    settings.write_text("""
        base = "/sales"
        [warehouse]
        url = "jdbc:mysql://db.example.com/sales"
        table = "final_sales"
        properties = { user = "loader" }
        password_variable = "SHOP_PASSWORD"
        """)
    _, warehouse = load_settings(spark, settings)
    assert warehouse.properties == {"user": "loader", "password": "open sesame"}
    assert "sesame" not in repr(warehouse)


def test_rejects_unknown_setting(spark, tmp_path):
    settings = tmp_path / "shop.toml"
    settings.write_text(
        'base = "/sales"\n[warehouse]\nuri = "jdbc:derby:memory:sales"\n'
    )
    with pytest.raises(TypeError, match="uri"):
        load_settings(spark, settings)


def test_help_and_jobs_md_document_every_job(capsys, pytestconfig):
    with pytest.raises(SystemExit):
        main(["job", "--help"])
    for text in (
        capsys.readouterr().out,
        (pytestconfig.rootpath / "JOBS.md").read_text(),
    ):
        assert all(name in text and job.__doc__ in text for name, job in JOBS.items())
