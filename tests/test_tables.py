"""Tests for table storage, the warehouse, the shared scratch directory and session configuration."""

from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.functions import col, raise_error

from tallyhouse.plans.catalog import register_tables
from tallyhouse.plans.refresh import refresh_from_rows
from tallyhouse.schema import BRONZE, MissingColumnsError
from tallyhouse.session import clone_session_with_defaults
from tallyhouse.sources.filesystem import Location
from tallyhouse.sources.scratch import Scratch
from tallyhouse.sources.warehouse import Warehouse
from tests.builders import list_data_files, make_df, make_bronze_row, write_files
from tests.comparison import collect_sorted_rows

BRONZE_WITH_NOTE = BRONZE | {"note": "string"}


def test_replace_partitions_leaves_other_partitions_untouched(
    spark, warehouse, tmp_path
):
    warehouse.bronze.overwrite(
        make_df(
            spark,
            [make_bronze_row(), make_bronze_row(source_month="April", entity="GONE")],
        )
    )
    march_files = list_data_files(tmp_path / "warehouse/bronze/source_month=March")
    warehouse.bronze.replace_partitions(
        make_df(
            spark,
            [make_bronze_row(source_month="April"), make_bronze_row(source_month="05")],
        )
    )
    stored_df = warehouse.bronze.read()["source_month", "entity"]
    assert collect_sorted_rows(stored_df) == [
        ("05", "OSLO"),
        ("April", "OSLO"),
        ("March", "OSLO"),
    ]
    assert (
        list_data_files(tmp_path / "warehouse/bronze/source_month=March") == march_files
    )


def test_upsert_matches_null_keys_preserves_extra_columns_and_is_idempotent(
    spark, warehouse
):
    warehouse.bronze.overwrite(
        make_df(
            spark,
            [
                make_bronze_row(note="kept"),
                make_bronze_row(entity=None),
                make_bronze_row(entity=None),
            ],
            BRONZE_WITH_NOTE,
        )
    )
    for _ in range(2):
        warehouse.bronze.upsert(
            make_df(spark, [make_bronze_row(entity=None, user_exec_count=9)]),
            ["entity", "source_month"],
        )
    stored_df = warehouse.bronze.read(extra_columns=True)[
        "entity", "user_exec_count", "note"
    ]
    assert collect_sorted_rows(stored_df) == [(None, 9, None), ("OSLO", 2, "kept")]


def test_interrupted_append_completes_on_retry(spark, warehouse, monkeypatch):
    df = make_df(spark, [make_bronze_row(source_month="April"), make_bronze_row()])
    original_move = Location.move_to

    def move_april_only(source: Location, target: Location) -> None:
        if "=April" not in source.path:
            raise OSError("made-up outage")
        original_move(source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="outage"):
        patch.setattr(Location, "move_to", move_april_only)
        warehouse.bronze.append_once(df, warehouse.root / "staging")
    for _ in range(2):
        warehouse.bronze.append_once(df, warehouse.root / "staging")
    assert collect_sorted_rows(warehouse.bronze.read()) == collect_sorted_rows(df)


@pytest.mark.parametrize("write", ["overwrite", "replace_partitions"])
def test_failed_write_leaves_table_unchanged(spark, warehouse, write):
    warehouse.bronze.overwrite(make_df(spark, [make_bronze_row()]))
    failing_df = (
        make_df(spark, [make_bronze_row(), make_bronze_row()])
        .repartition(2)
        .withColumn("entity", raise_error("made-up outage"))
    )
    with pytest.raises(Exception, match="made-up outage"):
        getattr(warehouse.bronze, write)(
            failing_df.withColumn("entity", col("entity").cast("string"))
        )
    assert collect_sorted_rows(warehouse.bronze.read()) == collect_sorted_rows(
        make_df(spark, [make_bronze_row()])
    )


@pytest.mark.parametrize("moves_before_the_outage", range(6))
def test_upsert_interrupted_during_partition_swap_completes_on_retry(
    spark, warehouse, monkeypatch, moves_before_the_outage
):
    unchanged_rows = [
        make_bronze_row(entity="KEPT"),
        make_bronze_row(entity="KEPT", source_month="April"),
    ]
    upsert_rows = [
        make_bronze_row(user_exec_count=9),
        make_bronze_row(user_exec_count=9, source_month="April"),
    ]
    warehouse.bronze.overwrite(make_df(spark, [*unchanged_rows, make_bronze_row()]))
    remaining_moves = iter(range(moves_before_the_outage))
    original_move = Location.move_to

    def move_until_outage(source: Location, target: Location) -> None:
        if next(remaining_moves, None) is None:
            raise OSError("made-up outage")
        original_move(source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="outage"):
        patch.setattr(Location, "move_to", move_until_outage)
        warehouse.bronze.upsert(make_df(spark, upsert_rows), ["entity", "source_month"])
    warehouse.bronze.upsert(make_df(spark, upsert_rows), ["entity", "source_month"])
    assert collect_sorted_rows(warehouse.bronze.read()) == collect_sorted_rows(
        make_df(spark, unchanged_rows + upsert_rows)
    )


def test_warehouse_persists_initial_bucket_count(spark, tmp_path):
    Warehouse(spark, str(tmp_path), lab_buckets=7)
    assert Warehouse(spark, str(tmp_path)).lab_buckets == 7


def test_compaction_preserves_rows_and_reduces_file_count(spark, warehouse, tmp_path):
    df = make_df(
        spark, [make_bronze_row(note=str(i)) for i in range(20)], BRONZE_WITH_NOTE
    )
    warehouse.bronze.overwrite(df.repartition(4))
    assert warehouse.bronze.compact() == 20
    assert len(list_data_files(tmp_path / "warehouse/bronze")) == 1
    assert collect_sorted_rows(
        warehouse.bronze.read(extra_columns=True)
    ) == collect_sorted_rows(df)


def test_overwrite_with_missing_column_raises_and_leaves_table_unchanged(
    spark, warehouse
):
    warehouse.bronze.overwrite(make_df(spark, [make_bronze_row()]))
    with pytest.raises(MissingColumnsError, match="entity"):
        warehouse.bronze.overwrite(make_df(spark, []).drop("entity"))
    assert warehouse.bronze.read().count() == 1


def test_warehouse_rejects_directory_with_unrelated_files(spark, tmp_path):
    with pytest.raises(ValueError, match="neither empty nor a warehouse"):
        Warehouse(spark, write_files(tmp_path, {"gold/prices.txt": "1"}))


def test_views_can_use_extract_headers_as_column_names(spark, warehouse):
    refresh_from_rows(
        warehouse,
        make_df(
            spark, [make_bronze_row(), make_bronze_row(user_name="NT Service\\host")]
        ),
    )
    warehouse.create_views(header_names=True)
    non_system_query = "SELECT Month, ReportName, Domain, Avg_Row_Count, Total_Executions FROM gold WHERE NOT IsSystemAccount"
    assert collect_sorted_rows(spark.sql(non_system_query)) == [
        ("2026-03", "Yield", "NORTH", 100.0, 2)
    ]
    assert collect_sorted_rows(
        spark.sql("SELECT DISTINCT _source_month, Avg_RowCount FROM bronze")
    ) == [("March", 100)]


def test_register_tables_syncs_partitions_and_creates_external_tables(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "the lab's tables"))
    for months in (["2026-03", "2026-04"], ["2026-04", "2026-05"]):
        refresh_from_rows(
            warehouse,
            make_df(spark, [make_bronze_row(report_month=month) for month in months]),
        )
        assert register_tables(warehouse, "usage") == [
            "usage.bronze",
            "usage.silver",
            "usage.gold",
        ]
        assert collect_sorted_rows(
            spark.table("usage.gold").select("report_month")
        ) == [(month,) for month in months]
    spark.sql("DROP TABLE usage.gold")
    assert warehouse.gold.read().count() == 2


def test_register_reflects_schema_evolution_in_catalog(spark, warehouse):
    for extra_columns in ({}, {"shift note": "string"}, {"site.id": "string"}):
        warehouse.bronze.overwrite(
            make_df(
                spark,
                [make_bronze_row(**dict.fromkeys(extra_columns, "x"))],
                BRONZE | extra_columns,
            )
        )
        warehouse.bronze.register("evolving")
        (row,) = spark.table("evolving").drop(*warehouse.bronze.stored_schema).collect()
        assert row.asDict() == dict.fromkeys(extra_columns, "x")


def test_register_does_not_replace_unrelated_table(spark, warehouse):
    spark.range(1).write.saveAsTable("taken")
    warehouse.bronze.overwrite(make_df(spark, [make_bronze_row()]))
    with pytest.raises(ValueError, match="another table"):
        warehouse.bronze.register("taken")
    assert spark.table("taken").count() == 1


def test_clone_session_prefers_caller_config_and_leaves_original_unchanged(spark):
    explicit_key = "spark.sql.files.maxPartitionBytes"
    unset_key = "spark.sql.files.minPartitionNum"
    caller_session = spark.newSession()
    caller_session.conf.set(explicit_key, "1m")
    cloned_session = clone_session_with_defaults(
        caller_session, {explicit_key: "2m", unset_key: "7"}
    )
    assert (
        cloned_session.conf.get(explicit_key),
        cloned_session.conf.get(unset_key),
        caller_session.conf.get(unset_key, None),
    ) == ("1m", "7", None)


def test_clone_session_tolerates_application_config_set_after_startup(spark):
    session = SparkSession.builder.config("spark.executor.memory", "3g").getOrCreate()
    assert clone_session_with_defaults(session, {}).sparkContext is spark.sparkContext


def test_scratch_uses_checkpoint_dir_and_deletes_only_its_own_subdirectory(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    with Scratch(spark) as outer:
        with Scratch(spark) as inner:
            assert inner.keep(spark.range(3)).count() == 3
            assert list_data_files(checkpoint_dir / inner.name)
        assert not (checkpoint_dir / inner.name).exists()
        assert (checkpoint_dir / outer.name).exists()
