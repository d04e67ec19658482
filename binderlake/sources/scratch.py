"""Scratch space in the cluster's shared checkpoint folder, which survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable
from contextlib import AbstractContextManager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from binderlake.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_PREFIX = "binderlake"

# A function that stores a DataFrame under a name and reads it back, like :func:`materialize`.
Materializer = Callable[[DataFrame, str], DataFrame]


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a session on one machine may go without."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    return Path(tempfile.gettempdir()).as_uri()


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return an unused path inside a new folder that is deleted when the application exits."""
    return f"{Folder(spark, shared_folder(spark)).create_temporary(_PREFIX)}/{purpose}"


def scratch_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Provide a temporary folder scoped to a ``with`` block, for large copies that no result depends on."""
    return Folder(spark, shared_folder(spark)).temporary(_PREFIX)


def materialize(rows: DataFrame, purpose: str, folder: str | None = None) -> DataFrame:
    """Write ``rows`` as Parquet under ``folder`` (default: a new scratch folder) and read them back.

    This truncates the lineage in a way that survives executor loss. Downstream steps also benefit from
    column pruning, and Spark picks join strategies from the table's actual size.
    """
    spark = rows.sparkSession
    path = f"{folder}/{purpose}" if folder else scratch_path(spark, purpose)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
