"""End-to-end CLI tests, from argument parsing to output tables."""

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from orderlake.assistant.client import NAME_SETTING, URL_SETTING
from orderlake.cli import main
from orderlake.errors import ForbiddenStatement
from orderlake.jobs import JOBS
from orderlake.session import with_settings
from orderlake.sources.warehouse import CATALOG_SETTING, ROOT_SETTING
from tests.awkward import chat_body
from tests.support import order, collect_sorted_rows, utc, write_data
from tests.texts import land_files, line_rows, order_file


@pytest.fixture
def cli(spark, tmp_path, capsys):
    def run_cli(*args):
        main([*args, "--warehouse", str(tmp_path / "warehouse")])
        return capsys.readouterr().out

    # CLI commands modify these settings on the shared session; with_settings restores them on teardown.
    settings = {
        "spark.sql.session.timeZone": "UTC",
        ROOT_SETTING: "",
        URL_SETTING: "",
        NAME_SETTING: "",
    }
    with with_settings(spark, settings):
        yield run_cli


def test_every_job_is_listed_and_documented(capsys):
    main(["jobs"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"`{name}`" not in readme] == []


def test_refresh_then_ask(spark, cli, tmp_path):
    assert "gold.brand_performance" in cli(
        "refresh", land_files(tmp_path, {1: order_file("Vexa", "Orla")})
    )

    # Stub the LLM endpoint with a local file containing a canned response.
    response_path = tmp_path / "response.json"
    ask_args = (
        "ask",
        "How many?",
        "--model-url",
        response_path.as_uri(),
        "--model-name",
        "any-model",
    )
    response_path.write_text(
        chat_body("```sql\nSELECT count(*) AS n FROM silver.car_orders_clean;\n```")
    )
    assert "SELECT count(*)" in cli(*ask_args, "--output", str(tmp_path / "answer"))
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "answer"))) == [(2,)]
    response_path.write_text(chat_body("I cannot help with that."))
    with pytest.raises(ForbiddenStatement, match="no_sql"):
        cli(*ask_args)


def test_run_writes_table_to_specified_warehouse(cli, tmp_path):
    assert "Vexa" in cli(
        "run", "brand_performance", write_data(tmp_path, car_orders=[order(1)])
    )
    assert list(tmp_path.glob("warehouse/gold/brand_performance/*.parquet"))


def test_using_target_warehouse_as_source_fails_without_data_loss(spark, cli, tmp_path):
    cli("run", "silver_sql_scan", write_data(tmp_path, car_orders=[order(1)]))
    with pytest.raises(AnalysisException, match="car_orders.parquet"):
        cli("run", "silver_sql_scan", str(tmp_path / "warehouse"))
    assert collect_sorted_rows(
        spark.table("silver.car_orders_clean").select("order_key")
    ) == [(1,)]


def test_run_accepts_cutoff_only_for_jobs_that_support_it(cli, tmp_path):
    data_dir = write_data(tmp_path, car_orders=[order(1)])
    assert "2024-02-01" in cli(
        "run", "brand_demand_forecast", data_dir, "--cutoff", "2024-02-01"
    )
    with pytest.raises(SystemExit, match="takes no --cutoff"):
        cli("run", "dim_date", data_dir, "--cutoff", "2024-02-01")


def test_load_commands_populate_tables_and_skip_applied_loads(spark, cli, tmp_path):
    feed = {
        "feed_files": [(1, "a.txt", utc(2024, 1, 1))],
        "feed_lines": line_rows({1: order_file("Vexa")}),
    }
    data_dir = write_data(tmp_path, car_orders=[order(1)], **feed)
    assert "load 1" in cli("load-files", data_dir, "--resent", "replace")
    assert "before" not in cli("load-orders", data_dir, "--load-no", "1")
    assert (
        cli("load-orders", data_dir, "--load-no", "1").count("was applied before") == 2
    )
    tables = ("silver.car_orders_clean", "silver.fact_orders", "gold.monthly_kpis")
    assert [spark.table(name).count() for name in tables] == [1, 1, 1]


def test_stream_ingests_non_empty_lines_into_bronze(spark, cli, tmp_path):
    cli("stream", "bronze", land_files(tmp_path, {1: ["a", "", "b"]}))
    assert collect_sorted_rows(
        spark.table("bronze.car_orders_raw").select("value")
    ) == [("a",), ("b",)]


def test_update_then_report_and_ask(spark, cli, tmp_path):
    cli("update", land_files(tmp_path, {1: order_file("Vexa", "Orla")}))
    cli(
        "run",
        "star_quarterly_report",
        str(tmp_path / "warehouse"),
        "--output",
        str(tmp_path / "report"),
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "report"))) == [
        (2024, 1, "NORLAND", "Air Cargo", 2, 100, 4, 0)
    ]
    spark.sql("DROP TABLE silver.car_orders_clean")

    # Stub the LLM endpoint with a local file containing a canned response.
    response_path = tmp_path / "response.json"
    response_path.write_text(
        chat_body("SELECT max(vehicle_brand) FROM silver.car_orders_clean")
    )
    assert "Vexa" in cli(
        "ask",
        "Last brand?",
        "--model-url",
        response_path.as_uri(),
        "--model-name",
        "any-model",
    )


def test_orders_are_held_until_dimension_members_are_accepted(spark, cli, tmp_path):
    write_data(tmp_path, car_orders=[order(1)])
    cli("stream", "facts", f"{tmp_path}/car_orders.*")
    assert "Released 0" in cli("release-held", "--accept", "vehicle", "transport")
    assert "Released 1" in cli("release-held", "--accept", "location")
    assert [
        spark.table(name).count()
        for name in ("silver.fact_orders", "silver.held_orders")
    ] == [1, 0]


def test_deliver_and_compact_with_explicit_catalog(spark, cli, tmp_path):
    data_dir = write_data(tmp_path, car_orders=[order(1), order(2)])
    spark.range(2, 3).toDF("order_key").write.parquet(f"{tmp_path}/withdrawn")
    with with_settings(spark, {CATALOG_SETTING: ""}):
        cli(
            "deliver",
            data_dir,
            "--load-no",
            "1",
            "--withdrawn",
            f"{tmp_path}/withdrawn",
            "--catalog",
            "spark_catalog",
        )
        assert (
            cli("compact", "silver.fact_orders", "--below", "2")
            .strip()
            .endswith("fact_orders/load_no=1")
        )
    assert collect_sorted_rows(
        spark.sql("SELECT order_key, load_no FROM spark_catalog.silver.fact_orders")
    ) == [(1, 1)]
