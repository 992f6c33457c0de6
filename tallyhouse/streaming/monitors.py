"""Small monitoring tables of running aggregates, updated after every batch."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit, year
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.accounts import human_login
from tallyhouse.functions.expressions import named_columns
from tallyhouse.functions.months import utc_date
from tallyhouse.operators.redelivery import LINE_KEY, DELIVERY_TARGET_KEY
from tallyhouse.operators.silver import clean
from tallyhouse.schema import Schema
from tallyhouse.sources.table import PERIOD, Table
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.figures import RunningAggregates
from tallyhouse.streaming.jobs import (
    BATCH_ID,
    merge_batch_sums,
    apply_batches,
    deduplicate_stream,
    start_job,
)

_DELIVERY_TOTALS: Schema = {
    "source_month": "string",
    "source_lab": "string",
    "delivery_id": "bigint",
    "delivered_at": "timestamp",
    "line_count": "bigint",
    "total_executions": "bigint",
}


def lab_months(warehouse: Warehouse) -> RunningAggregates:
    """Return the running counts of executions, distinct reports and active human users per lab and month."""
    return RunningAggregates(
        warehouse,
        "lab_months",
        keys={"entity": "string", "report_month": "string"},
        partition_by=PERIOD,
        sums={"total_executions": col("user_exec_count")},
        distinct={"unique_reports": col("report_name"), "active_users": human_login()},
    )


def track_lab_months(
    warehouse: Warehouse, bronze: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Update `lab_months` from a stream of bronze rows."""
    return lab_months(warehouse).track(clean(bronze), interval)


def daily_arrivals(warehouse: Warehouse) -> RunningAggregates:
    """Return the running counts of rows and of distinct lines, deliveries and labs per UTC day for re-sent files."""
    return RunningAggregates(
        warehouse,
        "daily_arrivals",
        keys={"delivery_date": "date", "delivery_year": "string"},
        partition_by="delivery_year",
        sums={"received_rows": lit(1)},
        distinct={
            "distinct_lines": concat_ws(":", *LINE_KEY),
            "delivery_count": col("delivery_id"),
            "lab_count": col("source_lab"),
        },
    )


def track_daily_arrivals(
    warehouse: Warehouse, resends: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Update `daily_arrivals`, counting rows by event time (`delivered_at`) however late they arrive."""
    dated_df = resends.withColumn("delivery_date", utc_date("delivered_at"))
    dated_df = dated_df.withColumn(
        "delivery_year", year("delivery_date").cast("string")
    )
    return daily_arrivals(warehouse).track(dated_df, interval)


def current_deliveries_table(warehouse: Warehouse) -> Table:
    """Return the table of the latest delivery per source month and lab, with its totals and the delivery count."""
    return warehouse.table(
        "current_deliveries",
        {**_DELIVERY_TOTALS, "delivery_count": "bigint"},
        "source_month",
    )


def track_current_deliveries(
    warehouse: Warehouse, resends: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain the latest delivery per source month and lab in `current_deliveries_table`, regardless of arrival order.

    Totals for all deliveries are stored in the `deliveries` table. Each batch recomputes the latest deliveries from
    that table for the affected source months.
    """
    current_table = current_deliveries_table(warehouse)
    deliveries = warehouse.table(
        "deliveries", _DELIVERY_TOTALS | BATCH_ID, "source_month"
    )
    keys = [*DELIVERY_TARGET_KEY, "delivery_id", "delivered_at"]
    lines = deduplicate_stream(resends.select(*keys, "line_no", "user_exec_count"))
    lines = lines.select(
        *keys, *named_columns(line_count="1L", total_executions="user_exec_count")
    )

    def aggregate_totals(df: DataFrame, *extra_keys: str) -> DataFrame:
        totals = named_columns(
            line_count="sum(line_count)", total_executions="sum(total_executions)"
        )
        return df.groupBy(*keys, *extra_keys).agg(*totals)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_batch_sums(
            deliveries, batch_df, keys, DELIVERY_TARGET_KEY, aggregate_totals, batch_id
        )
        grouped = deliveries.read(deliveries.partitions_of(batch_df)).groupBy(
            *DELIVERY_TARGET_KEY
        )
        latest_expr = (
            "max(struct(delivered_at, delivery_id, line_count, total_executions))"
        )
        latest_df = grouped.agg(
            *named_columns(
                latest=latest_expr, delivery_count="count(DISTINCT delivery_id)"
            )
        )
        current_table.replace_partitions(
            latest_df.select(*DELIVERY_TARGET_KEY, "latest.*", "delivery_count")
        )

    return start_job(
        apply_batches(lines, merge_batch, prepare=aggregate_totals),
        warehouse,
        current_table,
        interval,
    )
