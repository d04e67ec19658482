"""Small tables inlined in the query plan, such as a list of rules or fitted coefficients."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from binderlake.functions.core import nested_literal


def literal_table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Like ``createDataFrame``, but it starts no Python workers and the optimizer knows its row count."""
    fields = inline(nested_literal(rows, f"array<struct<{schema}>>"))
    return spark.range(1, numPartitions=1).select(fields).limit(len(rows))
