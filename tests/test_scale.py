"""Tests for shuffle volume, task size and Arrow batch size. All rows and files are synthetic."""

import re
import uuid
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit

from tallyhouse.operators import matching
from tallyhouse.operators.gold import summarise
from tallyhouse.operators.matching import split_by_keys
from tallyhouse.operators.silver import clean
from tallyhouse.plans import incremental
from tallyhouse.plans.dashboard import publish_dashboard
from tallyhouse.plans.ingest import load_bronze
from tallyhouse.plans.refresh import build_gold, refresh_from_rows
from tallyhouse.queries.index import QUERIES
from tallyhouse.schema import BRONZE, RESENDS
from tallyhouse.sources import sizing, table
from tallyhouse.sources.filesystem import Location
from tallyhouse.sources.landing import list_files
from tallyhouse.sources.scratch import Scratch
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.sources.workbooks import convert_sheets_to_csv
from tallyhouse.streaming import layers, monitors
from tallyhouse.streaming.jobs import read_parquet_stream
from tests.builders import (
    make_arrow_table,
    list_data_files,
    make_extract_text,
    make_df,
    make_bronze_row,
    make_resend_row,
    write_files,
    write_inputs,
)
from tests.comparison import get_physical_plan, collect_sorted_rows
from tests.test_workbooks import make_text_rows_xml, make_workbook


def make_account_rows(count: int, **overrides: object) -> list[dict]:
    return [make_bronze_row(user_name=f"u{i}", **overrides) for i in range(count)]


@pytest.fixture
def session(spark):
    """Return a Spark session with scan and shuffle parallelism of one and a 2 KB broadcast join threshold."""
    session = spark.newSession()
    settings = {
        "files.minPartitionNum": "1",
        "shuffle.partitions": "1",
        "autoBroadcastJoinThreshold": "2k",
    }
    for name, value in settings.items():
        session.conf.set(f"spark.sql.{name}", value)
    return session


@pytest.fixture
def warehouse(session, tmp_path):
    return Warehouse(session, str(tmp_path / "warehouse"))


@pytest.fixture
def shuffled(monkeypatch):
    """Record the number of rows shuffled by each table's latest write, keyed by table name."""
    counts = Counter()
    original_write = DataFrameWriter.parquet

    def count_and_write(writer, path, **options):
        if table_match := re.search(r"_replaced/(\w+)", path):
            writer._df.collect()
            stage_row_counts = re.findall(
                r"ShuffleQueryStage .*rowCount=([\d.E+]+)",
                get_physical_plan(writer._df),
            )
            counts[table_match[1]] = sum(map(float, stage_row_counts))
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", count_and_write)
    return counts


def test_micro_batch_upsert_shuffles_only_incoming_and_matched_rows(
    session, warehouse, shuffled, tmp_path
):
    batches = [make_account_rows(300), make_account_rows(5)]
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    for batch_id, rows in enumerate(batches):
        pq.write_table(make_arrow_table(rows), feed_dir / f"{batch_id}.parquet")
        layers.upsert_gold(
            warehouse, read_parquet_stream(session, str(feed_dir), BRONZE)
        ).awaitTermination()
    assert shuffled["gold"] == 10
    assert collect_sorted_rows(warehouse.gold.read()) == collect_sorted_rows(
        summarise(clean(make_df(session, batches[0] + batches[1])))
    )


def test_split_by_keys_is_exact_despite_filter_false_positives(session):
    rows = [(key,) for key in [None, *range(400), 3, 4]]
    keys = [(key,) for key in [None, *range(0, 900, 3), 3]]
    with Scratch(session) as scratch:
        input_dfs = (
            make_df(session, records, {"key": "bigint"}) for records in (rows, keys)
        )
        matched_df, false_positives_df, filtered_out_df = split_by_keys(
            *input_dfs, scratch, filter_words=2
        )
        assert collect_sorted_rows(matched_df) == collect_sorted_rows(
            row for row in rows if row in keys
        )
        assert collect_sorted_rows(
            false_positives_df.union(filtered_out_df)
        ) == collect_sorted_rows(row for row in rows if row not in keys)
        assert not false_positives_df.isEmpty() and not filtered_out_df.isEmpty()


def test_skewed_lab_month_is_pre_aggregated_before_shuffle(
    session, warehouse, shuffled, monkeypatch
):
    monkeypatch.setattr(table, "PIECE_ROWS", 50)
    silver = clean(
        make_df(session, [make_bronze_row(entity=None)] * 900 + make_account_rows(20))
    )
    build_gold(warehouse, silver)
    assert 20 < shuffled["gold"] < 30
    assert collect_sorted_rows(warehouse.gold.read()) == collect_sorted_rows(
        summarise(silver)
    )


@pytest.mark.parametrize(
    "chosen, expected",
    [("1m", "1m"), ("4096", "4096"), ("1GB", str(sizing.SPLIT_BYTES))],
)
def test_tuning_never_increases_max_partition_bytes(session, chosen, expected):
    session.conf.set("spark.sql.files.maxPartitionBytes", chosen)
    sizing.tune_task_sizes(session, 0)
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == expected


def assert_python_gets_small_batches(session):
    files_df = session.range(0, 200, 1, 1).selectExpr(
        "rpad(string(id), 100000, 'x') AS content"
    )
    batch_sizes_df = files_df.mapInArrow(
        lambda batches: (
            pa.record_batch({"size": [batch.nbytes]}) for batch in batches
        ),
        "size long",
    )
    assert max(size for (size,) in batch_sizes_df.collect()) < 3 << 20


def test_load_months_limits_arrow_batch_size(session, warehouse, tmp_path):
    base = write_files(
        tmp_path / "in", {"March/oslo.csv": make_extract_text(make_bronze_row())}
    )
    assert incremental.load_months(warehouse, base, ["March"]) == {"2026-03"}
    assert_python_gets_small_batches(session)


def test_merge_does_not_shuffle_unchanged_lab_months(session, warehouse, shuffled):
    other_lab_rows = [
        row for i in range(20) for row in make_account_rows(200, entity=f"LAB{i}")
    ]
    build_gold(
        warehouse, clean(make_df(session, other_lab_rows + make_account_rows(101)))
    )
    updated_rows = make_account_rows(100, user_exec_count=7)
    changes_df = summarise(clean(make_df(session, updated_rows))).withColumn(
        "change_type", lit("update")
    )
    with Scratch(session) as scratch:
        incremental.merge_changes(warehouse.gold, scratch.keep(changes_df))
    assert 0 < shuffled["gold"] <= 3 * 101
    expected_df = make_df(
        session, [*other_lab_rows, *updated_rows, make_bronze_row(user_name="u100")]
    )
    assert collect_sorted_rows(warehouse.gold.read()) == collect_sorted_rows(
        summarise(clean(expected_df))
    )


def test_dashboard_pre_aggregates_months_per_lab_before_shuffle(
    session, warehouse, shuffled
):
    months = [f"2026-{i:02}" for i in range(1, 13)]
    group_keys = [
        {"report_month": month, "report_name": f"r{i}"}
        for month in months
        for i in range(30)
    ]
    rows = [
        row for group_key in group_keys for row in make_account_rows(2, **group_key)
    ]
    build_gold(warehouse, clean(make_df(session, rows)))
    session.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    publish_dashboard(warehouse)
    assert 0 < shuffled["kpi_heaviest"] <= 2 * 30
    assert 0 < shuffled["kpi_top_reports"] <= 3 * 10


def test_resent_rows_are_shuffled_once_when_writing_gold(session, warehouse, shuffled):
    refresh_from_rows(warehouse, make_df(session, make_account_rows(5)))
    resends = [make_resend_row(1, i, user_name=f"u{i}") for i in range(100)]
    incremental.apply_resends(warehouse, make_df(session, resends, RESENDS))
    assert shuffled["gold"] == warehouse.gold.read().count() == 100


def test_full_and_incremental_loads_each_shuffle_their_rows_once(
    session, warehouse, shuffled
):
    refresh_from_rows(warehouse, make_df(session, make_account_rows(200)))
    assert shuffled == {"bronze": 0, "silver": 0, "gold": 200}
    incremental.replace_folders(
        warehouse,
        make_df(
            session, make_account_rows(100, report_month="Apr-26", source_month="April")
        ),
    )
    assert [shuffled[layer] for layer in warehouse.layers] == [0, 0, 100]


def test_late_arriving_folder_does_not_shuffle_other_labs_with_auto_broadcast_disabled(
    session, warehouse, shuffled
):
    existing_rows = [
        row for i in range(20) for row in make_account_rows(20, entity=f"LAB{i}")
    ] + make_account_rows(3)
    late_rows = make_account_rows(5, source_month="April")
    refresh_from_rows(warehouse, make_df(session, existing_rows))
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    incremental.replace_folders(warehouse, make_df(session, late_rows))
    assert shuffled["gold"] == 3 + 5
    assert collect_sorted_rows(warehouse.gold.read()) == collect_sorted_rows(
        summarise(clean(make_df(session, existing_rows + late_rows)))
    )


@pytest.mark.parametrize("filter_words", [2, matching.FILTER_WORDS])
def test_split_by_groups_is_exact_despite_filter_false_positives(session, filter_words):
    rows = [
        (None, None),
        (None, 1),
        (1, None),
        *((i % 20, i // 20) for i in range(400)),
    ] * 2
    groups = [(None, None), (None, 1), (None, 1), (99, 99), *rows[3:400:7]]
    with Scratch(session) as scratch:
        input_dfs = (
            make_df(session, records, {"lab": "bigint", "month": "bigint"})
            for records in (rows, groups)
        )
        matched_df, unmatched_df = matching.split_by_groups(
            *input_dfs, scratch, filter_words
        )
        assert collect_sorted_rows(matched_df) == collect_sorted_rows(
            row for row in rows if row in groups
        )
        assert collect_sorted_rows(unmatched_df) == collect_sorted_rows(
            row for row in rows if row not in groups
        )


def test_lab_month_is_written_to_single_gold_file(session, tmp_path):
    session.conf.set("spark.sql.shuffle.partitions", 8)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    warehouse = Warehouse(session, str(tmp_path), lab_buckets=1)
    assert build_gold(warehouse, clean(make_df(session, make_account_rows(200)))) == 200
    assert len(list_data_files(tmp_path / "gold")) == 1


@pytest.fixture
def large_table(session, tmp_path, monkeypatch):
    """Return an input directory whose exec_stats table is eight times the target split size."""
    data_dir = write_inputs(tmp_path)
    path = tmp_path / "exec_stats.parquet"
    rows = [
        make_bronze_row(
            user_name=f"u{i}", item_path=f"/{i}", avg_row_count=i, avg_byte_count=i
        )
        for i in range(8000)
    ]
    pq.write_table(make_arrow_table(rows), path, row_group_size=250)
    monkeypatch.setattr(sizing, "SPLIT_BYTES", path.stat().st_size // 8)
    monkeypatch.setattr(sizing, "BYTES_PER_PARTITION", path.stat().st_size // 32)
    session.conf.set(
        "spark.sql.adaptive.coalescePartitions.minPartitionSize",
        sizing.SPLIT_BYTES // 16,
    )
    return data_dir


def get_stage_task_counts(session, job_group: str) -> list[int]:
    """Return the completed task count of each stage in the job group, in descending order."""
    session.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = session.sparkContext.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sorted(
        (
            stage.numCompletedTasks
            for stage in map(tracker.getStageInfo, stage_ids)
            if stage
        ),
        reverse=True,
    )


def count_parallel_stages(session, query_name: str, data_dir: str) -> int:
    """Run the query and count the stages that completed at least eight tasks."""
    session.sparkContext.setLocalProperty(
        "spark.jobGroup.id", job_group := uuid.uuid4().hex
    )
    try:
        QUERIES[query_name](session, data_dir).write.save(format="noop", mode="append")
    finally:
        session.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return sum(
        task_count >= 8 for task_count in get_stage_task_counts(session, job_group)
    )


def test_execution_detail_scan_aggregation_and_sort_are_parallelised(
    session, large_table
):
    assert count_parallel_stages(session, "kpi_execution_detail", large_table) >= 3


def test_workbook_conversion_limits_arrow_batch_size(session, tmp_path):
    base = Location(
        session,
        write_files(
            tmp_path,
            {
                "March/rome.xlsx": make_workbook(
                    {"Use": make_text_rows_xml("Entity", "ROME")}
                )
            },
        ),
    )
    assert collect_sorted_rows(
        convert_sheets_to_csv(list_files(base), base).select("content")
    ) == [("Entity\r\nROME\r\n",)]
    assert_python_gets_small_batches(session)


def test_silver_write_is_parallelised(session, large_table):
    assert count_parallel_stages(session, "silver_build", large_table) >= 1


def test_loading_extra_columns_limits_arrow_batch_size(session, warehouse, tmp_path):
    load_bronze(
        warehouse,
        write_files(tmp_path / "in", {"March/oslo.csv": "Entity,Shift\nOSLO,late\n"}),
        ["March"],
    )
    assert collect_sorted_rows(
        warehouse.bronze.read(extra_columns=True).select("shift")
    ) == [("late",)]
    assert_python_gets_small_batches(session)


def test_deduplication_is_parallelised_before_and_after_shuffle(session, large_table):
    assert count_parallel_stages(session, "silver_distinct_rows", large_table) >= 2


def test_latest_folder_selection_is_parallelised(session, large_table):
    assert count_parallel_stages(session, "silver_latest_folder", large_table) >= 3


def test_accepted_and_quarantine_writes_are_parallelised(session, large_table):
    assert count_parallel_stages(session, "silver_quarantine", large_table) >= 2


def test_large_micro_batch_read_is_parallelised(
    session, warehouse, large_table, tmp_path
):
    (feed_dir := tmp_path / "feed").mkdir()
    (feed_dir / "0.parquet").write_bytes((tmp_path / "exec_stats.parquet").read_bytes())
    query = monitors.track_lab_months(
        warehouse, read_parquet_stream(session, str(feed_dir), BRONZE)
    )
    query.awaitTermination()
    assert get_stage_task_counts(session, str(query.runId))[0] >= 8
    assert collect_sorted_rows(monitors.lab_months(warehouse).read()) == [
        ("OSLO", "2026-03", 16000, 1, 8000)
    ]


def test_column_profiling_is_parallelised_before_and_after_shuffle(
    session, large_table
):
    assert count_parallel_stages(session, "column_profile", large_table) >= 2
