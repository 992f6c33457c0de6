"""Tests for the batch jobs: which data they overwrite or preserve, and how they recover from simulated failures."""

import pytest

from tallyhouse.operators.gold import compute_changes, summarise
from tallyhouse.operators.silver import clean
from tallyhouse.plans import incremental, refresh, validation
from tallyhouse.plans.refresh import full_refresh, refresh_from_rows
from tallyhouse.schema import RESENDS
from tests.builders import (
    list_data_files,
    make_extract_text,
    make_df,
    make_bronze_row,
    make_resend_row,
    write_files,
)
from tests.comparison import collect_sorted_rows


def fail(*_arguments):
    raise OSError("made-up outage")


def get_skipped_layers(results) -> list[str]:
    return [layer for layer, result in results.items() if result.was_skipped]


def assert_layers_match(warehouse, bronze_rows):
    bronze = make_df(warehouse.spark, bronze_rows)
    assert collect_sorted_rows(warehouse.bronze.read()) == collect_sorted_rows(bronze)
    assert collect_sorted_rows(warehouse.silver.read()) == collect_sorted_rows(
        clean(bronze)
    )
    assert collect_sorted_rows(warehouse.gold.read()) == collect_sorted_rows(
        summarise(clean(bronze))
    )


def test_full_refresh_is_idempotent(spark, warehouse, tmp_path):
    rows = [make_bronze_row(), make_bronze_row(report_month="Mar-26")]
    files = {
        "March/oslo.csv": make_extract_text(rows[0]),
        "March/oslo.xlsx": make_extract_text(rows[1]),
    }
    for _ in range(2):
        results = full_refresh(
            spark, write_files(tmp_path / "in", files), ["March"], warehouse.root.path
        )
        assert results == {
            "bronze": (2, False),
            "silver": (2, False),
            "gold": (1, False),
        }
    assert_layers_match(warehouse, rows)


def test_failure_stops_downstream_tasks_and_restart_skips_completed_tasks(
    spark, warehouse, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(OSError, match="outage"):
        patch.setattr(refresh, "clean", fail)
        refresh_from_rows(
            warehouse, make_df(spark, [make_bronze_row()]), run_id="march"
        )
    assert not warehouse.gold.location.exists()
    assert get_skipped_layers(
        refresh_from_rows(
            warehouse, make_df(spark, [make_bronze_row()]), run_id="march"
        )
    ) == ["bronze"]
    assert_layers_match(warehouse, [make_bronze_row()])


def test_restart_rebuilds_table_without_success_marker(spark, warehouse, tmp_path):
    bronze = make_df(spark, [make_bronze_row()])
    refresh_from_rows(warehouse, bronze, run_id="march")
    assert get_skipped_layers(refresh_from_rows(warehouse, bronze, run_id="march")) == [
        "bronze",
        "silver",
        "gold",
    ]
    (tmp_path / "warehouse/silver/_SUCCESS").unlink()
    assert get_skipped_layers(refresh_from_rows(warehouse, bronze, run_id="march")) == [
        "bronze"
    ]


def test_restart_rebuilds_layers_overwritten_by_another_run(spark, warehouse):
    refresh_from_rows(
        warehouse,
        make_df(spark, [make_bronze_row()]),
        run_id="march",
        stop_after="silver",
    )
    warehouse.bronze.overwrite(make_df(spark, [make_bronze_row(entity="OTHER")]))
    assert (
        get_skipped_layers(
            refresh_from_rows(
                warehouse, make_df(spark, [make_bronze_row()]), run_id="march"
            )
        )
        == []
    )


def test_run_id_with_path_traversal_is_rejected(spark, warehouse):
    with pytest.raises(ValueError, match="run id"):
        refresh_from_rows(warehouse, make_df(spark, []), run_id="../elsewhere")


def test_reloading_folder_rebuilds_only_affected_months(spark, warehouse, tmp_path):
    unchanged_rows = [
        make_bronze_row(report_month="Feb-26", source_month="February"),
        make_bronze_row(),
    ]
    old_rows = [
        make_bronze_row(report_month=month, source_month="April")
        for month in ("Apr-26", "Jan-26")
    ]
    new_rows = [
        make_bronze_row(report_month=month, source_month="April", user_exec_count=7)
        for month in ("Apr-26", "Mar-26", None)
    ]
    refresh_from_rows(warehouse, make_df(spark, unchanged_rows + old_rows))
    february_files = {
        name
        for name in list_data_files(tmp_path / "warehouse")
        if "=2026-02" in name or "=February" in name
    }

    base = write_files(
        tmp_path / "in", {"April/oslo.csv": make_extract_text(*new_rows)}
    )
    assert incremental.load_months(warehouse, base, ["April"]) == {
        "2026-01",
        "2026-03",
        "2026-04",
        "undated",
    }
    assert_layers_match(warehouse, unchanged_rows + new_rows)
    assert len(february_files) == 3 and february_files <= list_data_files(
        tmp_path / "warehouse"
    )


def test_undated_rows_do_not_trigger_scans_of_other_folders(spark, warehouse, tmp_path):
    unchanged_rows = [
        make_bronze_row(report_month=month, source_month="January")
        for month in ("Jan-26", None)
    ]
    refresh_from_rows(
        warehouse,
        make_df(spark, [*unchanged_rows, make_bronze_row(report_month=None)]).coalesce(
            1
        ),
    )
    january_files = [
        *tmp_path.glob("*/bronze/*=January/*/*.parquet"),
        *tmp_path.glob("*/*/period=2026-01/**/*.parquet"),
    ]
    original_contents = {path: path.read_bytes() for path in january_files}
    for path in january_files:
        path.write_bytes(b"made-up damage, which would fail any scan")
    incremental.replace_folders(
        warehouse,
        make_df(spark, [make_bronze_row(report_month=None, user_exec_count=7)]),
    )
    for path, content in original_contents.items():
        path.write_bytes(content)
    assert len(january_files) == 3
    assert_layers_match(
        warehouse,
        [*unchanged_rows, make_bronze_row(report_month=None, user_exec_count=7)],
    )


def test_header_only_folder_is_cleared_and_unloadable_folders_are_preserved(
    spark, warehouse, tmp_path
):
    unchanged_rows = [
        make_bronze_row(source_month="April"),
        make_bronze_row(source_month="May"),
    ]
    refresh_from_rows(
        warehouse,
        make_df(spark, [*unchanged_rows, make_bronze_row(report_month="Jan-26")]),
    )
    base = write_files(
        tmp_path / "in",
        {"March/oslo.csv": make_extract_text(), "April/oslo.csv": "x;y\n"},
    )
    for _ in range(2):
        incremental.load_months(warehouse, base, ["March", "April", "May"])
        assert_layers_match(warehouse, unchanged_rows)


def test_resend_does_not_rewrite_other_lab_buckets(spark, warehouse, tmp_path):
    other_lab_rows = [
        make_bronze_row(entity=lab, source_lab=lab)
        for lab in (f"LAB{i}" for i in range(30))
    ]
    refresh_from_rows(
        warehouse, make_df(spark, [*other_lab_rows, make_bronze_row()]).coalesce(1)
    )
    files_before = {
        layer: list_data_files(tmp_path / "warehouse" / layer)
        for layer in warehouse.layers
    }
    incremental.apply_resends(
        warehouse, make_df(spark, [make_resend_row(1, 1, user_exec_count=7)], RESENDS)
    )
    assert_layers_match(
        warehouse, [*other_lab_rows, make_bronze_row(user_exec_count=7)]
    )
    for layer, files in files_before.items():
        assert (
            len(files & list_data_files(tmp_path / "warehouse" / layer))
            == warehouse.lab_buckets - 1
        )


def test_retry_after_failure_downstream_of_bronze_clears_replaced_months(
    spark, warehouse, monkeypatch
):
    incremental.replace_folders(
        warehouse, make_df(spark, [make_bronze_row(report_month="Jan-26")])
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="outage"):
        patch.setattr(incremental, "summarise", fail)
        incremental.replace_folders(warehouse, make_df(spark, [make_bronze_row()]))
    incremental.replace_folders(warehouse, make_df(spark, [make_bronze_row()]))
    assert_layers_match(warehouse, [make_bronze_row()])


def test_latest_resend_replaces_original_file_in_all_layers(spark, warehouse):
    unchanged_rows = [
        make_bronze_row(source_lab="ROME", entity="ROME"),
        make_bronze_row(source_month="April"),
    ]
    refresh_from_rows(
        warehouse,
        make_df(spark, [*unchanged_rows, make_bronze_row(report_month="Jan-26")]),
    )
    latest_resend_rows = [
        make_resend_row(2, line_no, hours=5, user_exec_count=7) for line_no in (1, 2, 2)
    ]
    resends_df = make_df(
        spark,
        [make_resend_row(9, 1), make_resend_row(1, 1, hours=5), *latest_resend_rows],
        RESENDS,
    )
    assert incremental.apply_resends(warehouse, resends_df) == {"2026-01", "2026-03"}
    assert_layers_match(
        warehouse,
        [
            *unchanged_rows,
            make_bronze_row(user_exec_count=7),
            make_bronze_row(user_exec_count=7),
        ],
    )


def test_merge_changes_updates_gold_idempotently(spark, warehouse):
    old_gold = summarise(
        clean(
            make_df(
                spark,
                [
                    make_bronze_row(),
                    make_bronze_row(entity=None),
                    make_bronze_row(report_month="Jan-26"),
                ],
            )
        )
    )
    new_gold = summarise(
        clean(
            make_df(
                spark,
                [
                    make_bronze_row(),
                    make_bronze_row(entity=None, user_exec_count=5),
                    make_bronze_row(report_month=None),
                ],
            )
        )
    )
    warehouse.gold.overwrite(old_gold)
    for _ in range(2):
        incremental.merge_changes(warehouse.gold, compute_changes(old_gold, new_gold))
        assert collect_sorted_rows(warehouse.gold.read()) == collect_sorted_rows(
            new_gold
        )


def test_every_silver_row_is_accepted_or_quarantined(spark, warehouse):
    silver = clean(
        make_df(
            spark,
            [
                make_bronze_row(),
                make_bronze_row(),
                make_bronze_row(entity=None),
                make_bronze_row(report_month="Sept 2025"),
                make_bronze_row(entity=""),
            ],
        )
    )
    assert validation.validate_silver(warehouse, silver) == {
        "accepted": 2,
        "quarantined": 3,
    }
    quarantined_df = validation.quarantine_table(warehouse).read().drop("reasons")
    assert collect_sorted_rows(
        validation.accepted_table(warehouse).read().union(quarantined_df)
    ) == collect_sorted_rows(silver)
