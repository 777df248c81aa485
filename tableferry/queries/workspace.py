"""Input table helpers and an isolated workspace for each run's output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tableferry import storage
from tableferry.functions.sql import literal, quote
from tableferry.sinks.publish import publish, build_target_definition
from tableferry.sources.catalog import TableDefinition, columns_from_schema


def table_path(data_dir: str, table_name: str) -> str:
    """Return the Parquet path of an input table."""
    return storage.join(data_dir, f"{table_name}.parquet")


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from Parquet."""
    return spark.read.parquet(table_path(data_dir, table_name))


class Workspace:
    """A per-run database with its own subfolder under the shared folder."""

    def __init__(self, spark: SparkSession, label: str = "run"):
        self.spark = spark
        self.database = storage.unique_name(label)
        self.folder = storage.join(storage.get_shared_folder(spark), self.database)
        self.destination = storage.join(self.folder, "migrated")
        spark.sql(
            f"CREATE DATABASE {quote(self.database)} LOCATION {literal(self.folder)}"
        )

    def register(self, data_dir: str, table_name: str) -> TableDefinition:
        """Register an input table in the catalog at its existing location."""
        columns = columns_from_schema(load(self.spark, data_dir, table_name).schema)
        table = TableDefinition(
            self.database, table_name, columns, table_path(data_dir, table_name)
        )
        return publish(self.spark, table)

    def target_for(
        self, table_name: str, df: DataFrame, keys: Sequence[str] = ()
    ) -> TableDefinition:
        """Build the ``<table_name>_snappy`` definition from ``df``, partitioned by ``keys``."""
        source = TableDefinition(
            self.database, table_name, columns_from_schema(df.schema)
        )
        return build_target_definition(source.partitioned_by(keys), self.destination)
