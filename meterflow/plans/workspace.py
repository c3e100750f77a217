"""Where jobs keep the tables and intermediate results they write.

Everything goes under the shared folder the cluster names in
`spark.checkpoint.dir`, never a machine-local temporary folder, so results and
checkpoints survive the loss of any executor.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from meterflow.sources import tables


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared root."""
    return f"{shared_root(spark)}/meterflow/{name}-{uuid.uuid4().hex}"


def staged(rows: DataFrame, name: str) -> DataFrame:
    """The rows, computed once and read back from a fresh folder.

    Like a checkpoint it survives the loss of any executor, but it is stored by column,
    which takes less room, and a reader loads only the columns it needs.
    """
    path = fresh_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@dataclass(frozen=True)
class Warehouse:
    """One database holding the job's tables."""

    database: str
    location: str

    @property
    def property_table(self) -> str:
        return f"{self.database}.property"

    @property
    def fact_table(self) -> str:
        return f"{self.database}.property_energy"

    @property
    def rejected_responses_table(self) -> str:
        return f"{self.database}.rejected_responses"

    @property
    def rejected_records_table(self) -> str:
        return f"{self.database}.rejected_records"

    @property
    def quarantine_table(self) -> str:
        return f"{self.database}.quarantined_properties"

    @property
    def load_runs_table(self) -> str:
        return f"{self.database}.load_runs"

    @property
    def fingerprints_table(self) -> str:
        return f"{self.database}.day_fingerprints"

    @property
    def fact_by_property_table(self) -> str:
        return f"{self.database}.energy_by_property"

    @property
    def histories_table(self) -> str:
        return f"{self.database}.property_histories"

    @property
    def sketches_table(self) -> str:
        return f"{self.database}.value_sketches"

    @property
    def versions_table(self) -> str:
        return f"{self.database}.reading_versions"

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def create(self, spark: SparkSession) -> "Warehouse":
        """Create the database and every table that does not exist yet."""
        tables.create_database(spark, self.database, self.location)
        tables.create_property_table(spark, self.property_table)
        tables.create_fact_table(spark, self.fact_table)
        tables.create_table(spark, self.rejected_responses_table, tables.REJECTED_RESPONSES_DDL, ["runId"])
        tables.create_table(spark, self.rejected_records_table, tables.REJECTED_RECORDS_DDL, ["runId"])
        tables.create_table(spark, self.quarantine_table, tables.QUARANTINE_DDL)
        tables.create_table(spark, self.load_runs_table, tables.LOAD_RUNS_DDL)
        return self


def new_warehouse(spark: SparkSession, name: str = "energy") -> Warehouse:
    """A warehouse in a fresh folder under the shared root, with its tables created."""
    suffix = uuid.uuid4().hex[:12]
    return Warehouse(f"{name}_{suffix}", fresh_path(spark, name)).create(spark)
