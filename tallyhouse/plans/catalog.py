"""Register warehouse tables in a catalog so dashboard tools and SQL users can query them by name."""

from tallyhouse.plans.dashboard import list_published_tables
from tallyhouse.plans.validation import accepted_table, quarantine_table
from tallyhouse.sources.warehouse import Warehouse


def register_tables(warehouse: Warehouse, database: str) -> list[str]:
    """Register every table written by the batch jobs as `<database>.<table>` and return the qualified names.

    The tables are external, so dropping one from the catalog does not delete its files. Rerun after a load
    to make new months and columns visible.
    """
    warehouse.spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:database)",
        args={"database": database},
    )
    tables = [
        *warehouse.layers.values(),
        warehouse.load_report,
        accepted_table(warehouse),
        quarantine_table(warehouse),
        *list_published_tables(warehouse),
    ]
    existing_tables = {
        f"{database}.{table.location.name}": table
        for table in tables
        if table.location.exists()
    }
    for name, table in existing_tables.items():
        table.register(name)
    return list(existing_tables)
