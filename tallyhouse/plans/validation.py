"""Validate silver rows and split them into accepted and quarantine tables."""

from pyspark.sql import DataFrame

from tallyhouse.operators.silver import with_rejection_reasons
from tallyhouse.schema import SILVER
from tallyhouse.sources.table import PERIOD, Table
from tallyhouse.sources.warehouse import Warehouse


def accepted_table(warehouse: Warehouse) -> Table:
    return warehouse.table("silver_accepted", SILVER, PERIOD)


def quarantine_table(warehouse: Warehouse) -> Table:
    return warehouse.table("silver_quarantine", {**SILVER, "reasons": "string"})


def validate_silver(warehouse: Warehouse, silver_df: DataFrame) -> dict[str, int]:
    """Route every silver row to the accepted or quarantine table, overwriting both, and return their row counts."""
    validated_df = with_rejection_reasons(silver_df)
    return {
        "accepted": accepted_table(warehouse).overwrite(
            validated_df.where("reasons = ''").drop("reasons")
        ),
        "quarantined": quarantine_table(warehouse).overwrite(
            validated_df.where("reasons != ''")
        ),
    }
