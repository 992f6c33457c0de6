"""The warehouse: a root directory containing all tables and the checkpoints of the jobs that write them."""

import json

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, expr

from tallyhouse.schema import (
    BRONZE,
    GOLD,
    HEADER_STYLE_NAMES,
    LOAD_REPORT,
    SILVER,
    Schema,
)
from tallyhouse.sources.filesystem import Location
from tallyhouse.sources.scratch import Scratch
from tallyhouse.sources.table import PERIOD, Table

LAB_BUCKETS = 4
"""Number of lab hash buckets per monthly partition. Aim for roughly 1 GB per bucket."""

BUCKET = "_lab_bucket"

_OWNER_MARKER = "_tallyhouse"


class Warehouse:
    """The tables stored under `root`.

    Jobs overwrite tables, so `root` must be new, empty or an existing warehouse. This prevents a mistyped path
    from destroying unrelated data. `lab_buckets` only applies when creating a new warehouse.
    """

    def __init__(self, spark: SparkSession, root: str, lab_buckets: int = LAB_BUCKETS):
        self.spark = spark
        self.root = Location(spark, root)
        self.lab_buckets = self._claim_root(lab_buckets)
        by_source_lab = self._bucket_of("source_lab")
        by_source_month = {"source_month": col("source_month")}
        self.bronze = Table(self.root / "bronze", BRONZE, "source_month", by_source_lab)
        self.silver = Table(
            self.root / "silver", SILVER, PERIOD, by_source_month | by_source_lab
        )
        self.gold = Table(self.root / "gold", GOLD, PERIOD, self._bucket_of("entity"))
        self.load_report = self.table("load_report", LOAD_REPORT)

    @classmethod
    def temporary(cls, spark: SparkSession, lab_buckets: int = 1) -> "Warehouse":
        """Create an empty warehouse in the shared scratch directory, kept for the lifetime of the application.

        Multiple `lab_buckets` are only needed for incremental per-lab updates.
        """
        return cls(spark, Scratch(spark).path, lab_buckets)

    @classmethod
    def bronze_at(cls, location: Location) -> Table | None:
        """Return the warehouse bronze table at `location`, or None if there isn't one."""
        is_bronze = (
            location.name == "bronze" and (location.parent / _OWNER_MARKER).exists()
        )
        return cls(location.spark, location.parent.path).bronze if is_bronze else None

    @property
    def layers(self) -> dict[str, Table]:
        """The bronze, silver and gold tables, keyed by name."""
        return {"bronze": self.bronze, "silver": self.silver, "gold": self.gold}

    def table(
        self, name: str, schema: Schema, partition_by: str | None = None
    ) -> Table:
        """Return the table in the subdirectory `name`, which may not exist yet."""
        return Table(self.root / name, schema, partition_by)

    def create_views(self, *, header_names: bool = False) -> None:
        """Register the existing layers as the temporary views `bronze`, `silver` and `gold` for `spark.sql`.

        With `header_names`, columns are renamed to `Month`, `ReportName`, `UserName_Clean` and so on.
        """
        for name, table in self.layers.items():
            if not table.location.exists():
                continue
            df = table.read(extra_columns=table is self.bronze)
            if header_names:
                # In gold, these two columns are computed averages, not the extract fields of the same name.
                excluded = (
                    ("avg_row_count", "avg_byte_count") if table is self.gold else ()
                )
                df = df.withColumnsRenamed(
                    {
                        old: new
                        for old, new in HEADER_STYLE_NAMES.items()
                        if old not in excluded
                    }
                )
            df.createOrReplaceTempView(name)

    def _bucket_of(self, lab_col: str) -> dict[str, Column]:
        return (
            {BUCKET: expr(f"string(pmod(xxhash64({lab_col}), {self.lab_buckets}))")}
            if self.lab_buckets > 1
            else {}
        )

    def _claim_root(self, lab_buckets: int) -> int:
        """Write the warehouse marker file if missing, and return the bucket count the warehouse was created with."""
        marker = self.root / _OWNER_MARKER
        if not marker.exists():
            if self.root.names():
                raise ValueError(f"{self.root.path} is neither empty nor a warehouse")
            marker.write_text(json.dumps({"lab_buckets": lab_buckets}))
        if not (settings := marker.read_text()):
            raise ValueError(
                f"{self.root.path} has the folder layout of version 0.1; refresh into a new folder"
            )
        return json.loads(settings)["lab_buckets"]
