"""Tests for streaming jobs across restarts, replaying batches to simulate a crash before the checkpoint commit."""

import uuid
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse.operators.gold import summarise
from tallyhouse.operators.silver import clean
from tallyhouse.schema import BRONZE, RESENDS
from tallyhouse.sources import sizing
from tallyhouse.sources.table import StreamSourceRewriteError
from tallyhouse.sources.warehouse import Warehouse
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
)
from tests.comparison import collect_sorted_rows


def delete_last_commit(tmp_path: Path) -> None:
    max(
        tmp_path.glob("warehouse/streams/*/progress/commits/[0-9]*"),
        key=lambda path: int(path.name),
    ).unlink()


@pytest.fixture
def feed(spark, warehouse, tmp_path):
    """Return a function that appends rows to the stream source, runs a job to completion and returns its query.

    With `replay`, it also deletes the last checkpoint commit and reruns the job to replay that batch.
    """
    source_dir = tmp_path / "feed"
    source_dir.mkdir()

    def append_and_run(job, rows, *, replay=False):
        schema = RESENDS if "delivery_id" in rows[0] else BRONZE
        pq.write_table(
            make_arrow_table(rows, schema), source_dir / f"{uuid.uuid4().hex}.parquet"
        )
        query = job(warehouse, read_parquet_stream(spark, str(source_dir), schema))
        query.awaitTermination()
        if replay:
            delete_last_commit(tmp_path)
            job(
                warehouse, read_parquet_stream(spark, str(source_dir), schema)
            ).awaitTermination()
        return query

    return append_and_run


def test_each_file_is_ingested_exactly_once(warehouse, tmp_path):
    def ingest(files):
        layers.land_files(
            warehouse, write_files(tmp_path / "in", files), ["March", "April"]
        ).awaitTermination()

    csv_text = make_extract_text(make_bronze_row())
    ingest(
        {
            "March/oslo.csv": csv_text,
            "March/bad.csv": "x;y\n",
            "Drafts/lima.csv": csv_text,
        }
    )
    ingest({"March/rome.csv": csv_text, "April/oslo.csv": csv_text})
    delete_last_commit(tmp_path)
    ingest({"April/bern.csv": csv_text})
    bronze_df = warehouse.bronze.read()["source_month", "source_lab"]
    assert collect_sorted_rows(bronze_df) == [
        ("April", "BERN"),
        ("April", "OSLO"),
        ("March", "OSLO"),
        ("March", "ROME"),
    ]
    assert collect_sorted_rows(
        warehouse.load_report.read().groupBy("status").count()
    ) == [("bad_header", 1), ("loaded", 4)]


def test_ingests_hidden_files_and_retries_unreadable_files(warehouse, tmp_path):
    def ingest(files):
        layers.land_files(
            warehouse, write_files(tmp_path / "in", files), ["March"]
        ).awaitTermination()

    ingest({"March/oslo.csv": b"\xff"})
    ingest(
        {"March/_x-rome.csv": f"Entity,{','.join(f'h{i}' for i in range(201))}\nROME\n"}
    )
    ingest({"March/oslo.csv": make_extract_text(make_bronze_row())})
    assert collect_sorted_rows(warehouse.bronze.read().select("source_lab")) == [
        ("OSLO",),
        ("ROME",),
    ]
    assert len(warehouse.bronze.read(extra_columns=True).columns) == 17 + 201
    report_df = warehouse.load_report.read()["source_lab", "status", "reason"]
    assert collect_sorted_rows(report_df) == [
        ("OSLO", "loaded", None),
        ("OSLO", "unreadable", "unreadable"),
        ("ROME", "loaded", None),
    ]


def test_rewriting_stream_source_table_raises(spark, warehouse):
    warehouse.bronze.overwrite(make_df(spark, [make_bronze_row()]))
    for _ in range(2):
        layers.upsert_gold(
            warehouse,
            read_parquet_stream(spark, warehouse.bronze.location.path, BRONZE),
        ).awaitTermination()
        with pytest.raises(StreamSourceRewriteError):
            warehouse.bronze.compact()
    assert collect_sorted_rows(warehouse.gold.read().select("total_executions")) == [
        (2,)
    ]


def test_resent_lines_are_deduplicated_regardless_of_lateness(warehouse, feed):
    feed(
        layers.append_resent_lines,
        [
            make_resend_row(1, 1),
            make_resend_row(1, 1),
            make_resend_row(2, 1, hours=9000),
        ],
    )
    feed(
        layers.append_resent_lines,
        [make_resend_row(1, 1), make_resend_row(1, 2)],
        replay=True,
    )
    lines_df = layers.resent_lines_table(warehouse).read()[
        "delivery_id", "line_no", "report_month"
    ]
    assert collect_sorted_rows(lines_df) == [
        (1, 1, "2026-03"),
        (1, 2, "2026-03"),
        (2, 1, "2026-03"),
    ]


def test_partial_aggregation_drops_duplicates_before_shuffle(warehouse, feed, capsys):
    query = feed(
        layers.append_resent_lines,
        [make_resend_row(1, 1)] * 5000 + [make_resend_row(1, 2)],
    )
    query.explain()
    pre_shuffle_plan = capsys.readouterr().out.rpartition("Exchange")[2]
    assert "partial_min" in pre_shuffle_plan and "Arrow" not in pre_shuffle_plan
    assert query.lastProgress.stateOperators[0].numRowsUpdated == 2
    assert layers.resent_lines_table(warehouse).read().count() == 2


def test_late_rows_update_gold_and_means_are_rounded_once(
    spark, warehouse, feed, tmp_path
):
    initial_rows = [
        make_bronze_row(avg_total_duration_sec=1.004),
        make_bronze_row(entity=None, report_month=None),
        make_bronze_row(report_month="Jan-26"),
    ]
    late_rows = [
        make_bronze_row(avg_total_duration_sec=1.005),
        make_bronze_row(entity=None, report_month=None),
        make_bronze_row(entity="ROME"),
    ]
    feed(layers.upsert_gold, initial_rows)
    january_files = list_data_files(tmp_path / "warehouse/gold/period=2026-01")
    feed(layers.upsert_gold, late_rows, replay=True)
    assert collect_sorted_rows(warehouse.gold.read()) == collect_sorted_rows(
        summarise(clean(make_df(spark, initial_rows + late_rows)))
    )
    assert list_data_files(tmp_path / "warehouse/gold/period=2026-01") == january_files


def test_gold_upsert_is_stateless_and_rewrites_only_affected_buckets(
    warehouse, feed, tmp_path
):
    feed(layers.upsert_gold, [make_bronze_row(entity=f"LAB{i}") for i in range(30)])
    files_before = list_data_files(tmp_path / "warehouse/gold")
    assert (
        feed(
            layers.upsert_gold, [make_bronze_row(entity="LAB0")]
        ).lastProgress.stateOperators
        == []
    )
    assert (
        len(files_before & list_data_files(tmp_path / "warehouse/gold"))
        == warehouse.lab_buckets - 1
    )
    warehouse.gold.compact()
    feed(layers.upsert_gold, [make_bronze_row(entity="LAB0")])
    assert collect_sorted_rows(
        warehouse.gold.read().groupBy("total_executions").count()
    ) == [(2, 29), (6, 1)]


def test_distinct_counts_deduplicate_names_across_batches(warehouse, feed):
    null_row = make_bronze_row(
        entity=None,
        report_month=None,
        report_name=None,
        user_name=None,
        user_exec_count=None,
    )
    feed(monitors.track_lab_months, [make_bronze_row(), make_bronze_row(), null_row])
    assert collect_sorted_rows(monitors.lab_months(warehouse).read()) == [
        (None, None, None, 0, 0),
        ("OSLO", "2026-03", 4, 1, 1),
    ]
    second_batch = [
        make_bronze_row(user_name="SOUTH\\ada"),
        make_bronze_row(user_name="NT Service\\host", report_name="Scrap"),
        make_bronze_row(user_name=""),
    ]
    feed(monitors.track_lab_months, second_batch, replay=True)
    assert collect_sorted_rows(monitors.lab_months(warehouse).read()) == [
        (None, None, None, 0, 0),
        ("OSLO", "2026-03", 10, 2, 2),
    ]


def test_late_arriving_older_delivery_does_not_replace_current(warehouse, feed):
    feed(
        monitors.track_current_deliveries,
        [make_resend_row(2, 1, hours=5), make_resend_row(1, 1, hours=5)],
    )
    feed(
        monitors.track_current_deliveries,
        [
            make_resend_row(9, 1),
            make_resend_row(2, 1, hours=5),
            make_resend_row(2, 2, hours=5),
        ],
        replay=True,
    )
    current_df = (
        monitors.current_deliveries_table(warehouse).read().drop("delivered_at")
    )
    assert collect_sorted_rows(current_df) == [("March", "OSLO", 2, 2, 4, 3)]


def test_daily_arrivals_are_grouped_by_delivery_date(warehouse, feed):
    feed(
        monitors.track_daily_arrivals,
        [make_resend_row(1, 1), make_resend_row(3, 1, hours=12)],
    )
    feed(
        monitors.track_daily_arrivals,
        [
            make_resend_row(1, 1),
            make_resend_row(1, 2),
            make_resend_row(2, 1, source_lab="ROME"),
        ],
        replay=True,
    )
    daily_df = monitors.daily_arrivals(warehouse).read().drop("delivery_year")
    assert collect_sorted_rows(daily_df) == [
        (date(2026, 4, 1), 4, 3, 2, 2),
        (date(2026, 4, 2), 1, 1, 1, 1),
    ]


def test_large_source_uses_rocksdb_and_keeps_state_partition_count_on_restart(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    source_dir = tmp_path / "feed"
    session.conf.set("spark.sql.shuffle.partitions", 1)
    session.conf.unset("spark.sql.streaming.stateStore.providerClass")
    warehouse = Warehouse(session, str(tmp_path / "warehouse"))
    source_dir.mkdir()
    for batch in (1, 2):
        rows = [make_bronze_row(user_name=f"u{i}") for i in range(500 * batch)]
        pq.write_table(make_arrow_table(rows), source_dir / f"{batch}.parquet")
        for limit_name in ("SPLIT_BYTES", "BYTES_PER_PARTITION"):
            monkeypatch.setattr(
                sizing, limit_name, (source_dir / "1.parquet").stat().st_size // 4
            )
        query = monitors.track_lab_months(
            warehouse, read_parquet_stream(session, str(source_dir), BRONZE)
        )
        query.awaitTermination()
        (state_operator,) = query.lastProgress.stateOperators
        assert state_operator.numShufflePartitions == 4
        assert "rocksdbPutCount" in state_operator.customMetrics
    assert collect_sorted_rows(monitors.lab_months(warehouse).read()) == [
        ("OSLO", "2026-03", 3000, 1, 1000)
    ]
