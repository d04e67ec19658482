"""Warehouse tables stored in the Spark catalog, which supports bucketing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from binderlake.schemas import WAREHOUSE_TABLES
from binderlake.session import run_concurrently
from binderlake.sources.tables import Tables


class CatalogTables:
    """The tables in one namespace of the session's catalog."""

    def __init__(self, spark: SparkSession, name: str):
        self._spark = spark
        self._name = name

    def __contains__(self, table: str) -> bool:
        return self._spark.catalog.tableExists(f"{self._name}.{table}")

    def __getitem__(self, table: str) -> DataFrame:
        return self._spark.table(f"{self._name}.{table}")

    def add_bucketed(self, warehouse: Tables, num_buckets: int) -> None:
        """Copy the four warehouse tables here, bucketed by ``card_id``. Existing tables are not overwritten.

        After this one shuffle, joins, windows and aggregations by card are shuffle-free. This pays off when several
        analyses read the same warehouse, and suits one written by the load job, which has no ``card_id`` skew.
        """

        def save_table(table: str) -> None:
            writer = (
                warehouse[table]
                .repartition(num_buckets, "card_id")
                .write.bucketBy(num_buckets, "card_id")
            )
            writer.sortBy("card_id").saveAsTable(
                f"{self._name}.{table}", format="parquet"
            )

        self._spark.sql("CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(?)", [self._name])
        run_concurrently(self._spark, save_table, WAREHOUSE_TABLES)
