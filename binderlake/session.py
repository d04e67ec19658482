"""Create and configure a Spark session, and run independent jobs on it concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings only affect performance and memory usage. Results are the same with Spark's defaults.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_DEFAULT_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A dump can contain millions of small files, so each task should read hundreds of them rather than 32.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``spark-submit`` supplies ``master`` if omitted, and its config overrides the defaults."""
    builder = SparkSession.builder.appName("binderlake").config(
        map=_STARTUP_SETTINGS | dict(settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for name, value in _DEFAULT_SETTINGS.items():
        spark.conf.set(name, spark_conf.get(name, value))
    return spark


def require_settings(**settings: object) -> None:
    """Fail fast with a ``ValueError`` listing any missing or empty settings."""
    if missing := [name for name, value in settings.items() if not value]:
        raise ValueError(f"Missing settings: {', '.join(missing)}")


@contextmanager
def tuned(spark: SparkSession, settings: Mapping[str, int | str]) -> Iterator[None]:
    """Override session settings for the duration of a ``with`` block."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run ``job`` on all items concurrently, so that one job's straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(job), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}
