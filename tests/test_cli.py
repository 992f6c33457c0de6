"""End-to-end CLI tests covering the monthly workflow."""

import pytest

from tallyhouse.cli import main
from tallyhouse.plans.dashboard import DATASETS
from tallyhouse.queries.index import QUERIES
from tests.builders import (
    make_extract_text,
    make_bronze_row,
    make_resend_row,
    write_files,
    write_inputs,
)
from tests.comparison import collect_sorted_rows


def test_pipeline_from_ingestion_to_dashboard_registration(spark, tmp_path, capsys):
    def run_cli(*args: str) -> str:
        main([*args, "--warehouse", str(tmp_path / "warehouse")])
        return capsys.readouterr().out

    march_csv = make_extract_text(make_bronze_row(), make_bronze_row())
    april_csv = make_extract_text(make_bronze_row(report_month="Apr-26"))
    landing_dir = write_files(
        tmp_path / "in", {"March/oslo.csv": march_csv, "April/oslo.csv": april_csv}
    )
    resends_path = (
        write_inputs(tmp_path, exec_resends=[make_resend_row(1, 1, user_exec_count=40)])
        + "/exec_resends.parquet"
    )

    assert (
        run_cli("refresh", "March", "--landing", landing_dir)
        == "bronze: 2 rows\nsilver: 2 rows\ngold: 1 rows\n"
    )
    assert (
        run_cli("load-months", "April", "--landing", landing_dir)
        == "rebuilt: 2026-04\n"
    )
    assert run_cli("apply-resends", resends_path) == "rebuilt: 2026-03\n"
    assert run_cli("validate") == "accepted: 1 rows\nquarantined: 1 rows\n"
    assert run_cli("compact", "gold") == "gold: 2 rows\n"
    assert "|42 " in run_cli(
        "sql", "SELECT sum(UserExecCount) AS executions FROM silver", "--header-names"
    )
    assert "|40 " in run_cli(
        "dataset",
        "kpi_headline",
        "--lab",
        "OSLO",
        "--lab",
        "ROME",
        "--month",
        "2026-03",
    )
    assert run_cli("publish").count("|kpi_") == len(DATASETS)
    assert "monthly.load_report" in run_cli("register", "monthly")
    assert collect_sorted_rows(spark.table("monthly.kpi_headline")) == [(42, 1, 1, 1)]


def test_streams_landing_files_through_bronze_to_gold(warehouse, tmp_path):
    for folder in ("March", "04"):
        landing_dir = write_files(
            tmp_path / "in",
            {f"{folder}/oslo.csv": make_extract_text(make_bronze_row())},
        )
        main(
            [
                "watch",
                "March",
                "04",
                "--landing",
                landing_dir,
                "--warehouse",
                warehouse.root.path,
            ]
        )
        main(
            [
                "stream",
                "gold",
                warehouse.bronze.location.path,
                "--warehouse",
                warehouse.root.path,
            ]
        )
    assert collect_sorted_rows(warehouse.gold.read()["entity", "total_executions"]) == [
        ("OSLO", 4)
    ]


def test_query_writes_result_to_new_output_directory(spark, tmp_path):
    data_dir = write_inputs(tmp_path, exec_stats=[make_bronze_row()])
    main(["query", "kpi_headline", "--data", data_dir, "--output", f"{tmp_path}/out"])
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out")) == [(2, 1, 1, 1)]


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and query.__doc__ in help_text
        for name, query in QUERIES.items()
    )
