"""Tests for the data quality checks against hand-computed results on small synthetic inputs."""

from datetime import date, timedelta

from tests.builders import HEADERS, BASE_DELIVERY_TIME, make_bronze_row

FOLDERS = [("January", date(2026, 1, 1)), ("March", date(2026, 3, 1))]


def make_delivered_files(*contents: str | None) -> list[tuple]:
    """Build records for files 0, 1, ... in one folder, each delivered an hour earlier than the previous one."""
    return [
        (
            file_id,
            "March",
            f"{file_id}.csv",
            BASE_DELIVERY_TIME - timedelta(hours=file_id),
            text,
        )
        for file_id, text in enumerate(contents)
    ]


def test_counts_rows_by_layer_folder_lab_and_account_type(answer):
    rows = [
        make_bronze_row(),
        make_bronze_row(),
        make_bronze_row(
            entity=None, source_lab="R", user_name="nt service\\x", user_exec_count=None
        ),
    ]
    rows.append(make_bronze_row(source_month="April", user_name=None))
    assert answer("stage_counts", rows) == [
        ("bronze", 4, 17, 6),
        ("gold", 3, 17, 6),
        ("silver", 4, 19, 6),
    ]
    assert answer("bronze_sanity_counts", rows) == [
        *[("April", None, 1), ("April", "OSLO", 1)],
        *[("March", None, 3), ("March", "OSLO", 2), ("March", "R", 1)],
    ]
    assert answer("silver_sanity_counts", rows) == [
        *[("account", None, False, 3), ("account", None, True, 1)],
        *[("entity", None, None, 1), ("entity", "OSLO", None, 3)],
        *[("entity_account", None, True, 1), ("entity_account", "OSLO", False, 3)],
    ]
    domains = answer("domain_usage", rows)
    assert domains == [
        ("NORTH", 2, 1, 1, 4),
        ("NT SERVICE", 1, 1, 0, None),
        ("UNKNOWN", 1, 0, 1, 2),
    ]


def test_month_audit_lists_every_raw_value(answer):
    rows = [
        make_bronze_row(report_month=month)
        for month in (" mar-26", "2025-28-07", "Sept 2025", None)
    ]
    assert answer(
        "month_spelling_audit",
        [*rows, make_bronze_row(report_month=" mar-26", entity=None)],
    ) == [
        (None, None, False, 1, 1),
        (" mar-26", "2026-03", True, 2, 1),
        ("2025-28-07", "2025-28", False, 1, 1),
        ("Sept 2025", "Sept 2025", False, 1, 1),
    ]


def test_reconciles_user_executions_with_reported_total(answer):
    counts = [
        ("a", 4, 10),
        ("a", 6, None),
        ("b", 6, 10),
        ("b", 6, 10),
        ("c", 9, 10),
        ("d", 5, 10),
        ("d", 5, 9),
    ]
    rows = [
        make_bronze_row(
            item_path=path, user_exec_count=user_executions, nb_executions=total
        )
        for path, user_executions, total in counts
    ]
    assert [
        row[2:]
        for row in answer(
            "reconcile_executions",
            [*rows, make_bronze_row(item_path=None, nb_executions=None)],
        )
    ] == [
        (None, 1, 2, None, None, "unknown"),
        ("a", 2, 10, 10, 0, "ok"),
        ("b", 2, 12, 10, 2, "over"),
        ("c", 1, 9, 10, -1, "under"),
        ("d", 2, 10, 10, 0, "conflict"),
    ]


def test_source_lab_audit_classifies_matches_aliases_and_mismatches(answer):
    rows = [
        make_bronze_row(),
        make_bronze_row(source_month="April"),
        make_bronze_row(source_lab="O"),
        make_bronze_row(source_lab="oslo"),
        make_bronze_row(entity=None),
    ]
    assert answer("source_lab_audit", rows, lab_roster=[("OSLO", "O", None)]) == [
        ("O", "OSLO", "alias", 1, 1),
        ("OSLO", None, "unknown_entity", 1, 1),
        ("OSLO", "OSLO", "same", 2, 2),
        ("oslo", "OSLO", "mismatch", 1, 1),
    ]


def test_monthly_submissions_are_expected_from_lab_start_month(answer):
    rows = [
        make_bronze_row(report_month="Jan-26"),
        make_bronze_row(),
        make_bronze_row(source_month="January"),
        make_bronze_row(entity="ROME", source_month="x"),
    ]
    roster = [("OSLO", None, None), ("ROME", None, date(2026, 3, 31))]
    assert answer(
        "lab_submission_status", rows, lab_roster=roster, month_folders=FOLDERS
    ) == [
        ("OSLO", "2026-01", "late", 2, 1),
        ("OSLO", "2026-03", "on_time", 0, 2),
        ("ROME", "2026-03", "missing", None, 0),
    ]


def test_profiles_numeric_columns_by_value_and_strings_by_length(answer):
    values = [("", -1), ("a😀", 7), (None, 7)]
    rows = [
        make_bronze_row(entity=lab, user_exec_count=count, avg_row_count=None)
        for lab, count in values
    ]
    profile = {row[1]: row[2:] for row in answer("column_profile", rows)}
    assert len(profile) == 15
    assert profile["entity"] == (3, 1, 2, 0, 2)
    assert profile["user_exec_count"] == (3, 0, 2, -1, 7)
    assert profile["avg_row_count"] == (3, 3, 0, None, None)


def test_restatement_lists_only_changed_lab_months(answer):
    original_rows = [
        make_bronze_row(),
        make_bronze_row(source_month="April"),
        make_bronze_row(entity="GONE"),
        make_bronze_row(entity="SAME"),
    ]
    reloaded_rows = [
        make_bronze_row(user_name="bo"),
        make_bronze_row(entity="SAME"),
        make_bronze_row(entity=None, user_exec_count=None),
    ]
    assert answer("reload_restatement", original_rows, exec_reload=reloaded_rows) == [
        (None, "2026-03", "added", 0, 1, 0, 0, 0, 1),
        ("GONE", "2026-03", "removed", 1, 0, 2, 0, 1, 0),
        ("OSLO", "2026-03", "restated", 2, 2, 4, 4, 1, 2),
    ]


def test_keeps_only_latest_folder_per_lab_month(answer):
    rows = [
        make_bronze_row(source_month=folder)
        for folder in ("January", "March", "March", "unlisted")
    ]
    rows += [make_bronze_row(entity="ROME", source_month=folder) for folder in "ab"]
    rows += [make_bronze_row(report_month=None, source_month=folder) for folder in "ab"]
    latest_rows = [
        (row[0], row[1], row[-1])
        for row in answer("silver_latest_folder", rows, month_folders=FOLDERS)
    ]
    assert latest_rows == [
        ("OSLO", None, "a"),
        ("OSLO", None, "b"),
        ("OSLO", "2026-03", "March"),
        ("ROME", "2026-03", "b"),
    ]


def test_header_drift_detects_missing_extra_duplicate_and_reordered_columns(answer):
    files = make_delivered_files(
        ",".join(HEADERS),
        ",".join([*HEADERS[1:], "Z", "", "z", "a"]),
        ",".join(HEADERS[::-1]),
        " \n",
    )
    assert answer("file_header_drift", extract_files=files) == [
        (0, [], [], False, False),
        (1, ["entity"], ["a", "z"], True, False),
        (2, [], [], False, True),
    ]


def test_reports_malformed_cells_and_null_filled_columns_in_loadable_files(answer):
    files = make_delivered_files(
        '\nAvg_RowCount,Avg_Rendering_Sec\n3.5,3.5\n\n"1,204", \n17.0\n',
        "Avg_RowCount,Note\n",
        "x\nn/a",
    )
    assert answer("file_bad_cells", extract_files=files, month_folders=FOLDERS) == [
        (0, 3, "avg_row_count", "3.5"),
        (0, 5, "avg_rendering_sec", " "),
        (0, 5, "avg_row_count", "1,204"),
    ]
    assert answer(
        "bronze_union_columns", extract_files=files, month_folders=FOLDERS
    ) == [
        ("avg_rendering_sec", True, 1, 2, 1),
        ("avg_rowcount", True, 2, 3, 0),
        ("note", False, 1, 0, 3),
    ]


def test_detects_duplicate_files_by_parsed_values(answer):
    header = "UserExecCount,NbExecutions\n"
    swapped_header = "NbExecutions,UserExecCount\n"
    files = make_delivered_files(
        header + "1,\n3,\n",
        swapped_header + "1,\n3,\n",
        swapped_header + '"","3.0"\n"","1"\n',
    )
    duplicates = answer("file_duplicates", extract_files=files, month_folders=FOLDERS)
    assert duplicates == [
        (0, "March", "0.csv", 2, 2, 2),
        (2, "March", "2.csv", 2, 2, 2),
    ]
