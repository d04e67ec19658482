"""Split a published dump into line-delimited records once, so downstream jobs read it in parallel at no extra cost."""

from __future__ import annotations

import logging
import posixpath
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, count_if, explode, lit

from binderlake.functions.core import sum_columns
from binderlake.functions.documents import (
    ANY_OBJECT_SCHEMA,
    MALFORMED,
    MISSING,
    NO_DATA,
    OK,
    document_status,
    parse_typed_entries,
)
from binderlake.functions.text import fill_default
from binderlake.operators.prices import PATHS, STORES, payload_type, quote_count
from binderlake.operators.selection import union_tagged
from binderlake.plans.warehouse.maintenance import get_latest_dump_date
from binderlake.session import require_settings
from binderlake.sources.dumps import read_documents
from binderlake.sources.folders import Folder
from binderlake.sources.records import (
    RECORDS_MARKER,
    as_records,
    write_records_marker,
    record_payload,
)

logger = logging.getLogger(__name__)

# Gzip is not splittable, but each output file holds only one task's input.
COMPRESSIONS = ("none", "gzip", "bzip2")

_STATES = (OK, MISSING, MALFORMED, NO_DATA)


class UnreadableDumpError(ValueError):
    """Raised when a document is empty, truncated or otherwise malformed, or has no data."""


@dataclass(frozen=True)
class SplitReport:
    """Document counts by status and the number of records extracted from readable documents."""

    documents: dict[str, int]
    records: int


def split_dump(
    spark: SparkSession,
    dump: str,
    output: str,
    *,
    skip_unreadable: bool = False,
    compression: str = "none",
) -> SplitReport:
    """Split a dump, usually one JSON file of any size, into line-delimited records in the new folder ``output``.

    The folder is published atomically. A document that is unreadable at any point raises :class:`UnreadableDumpError`;
    with ``skip_unreadable`` it is counted and skipped instead. None of its records are stored in either case.
    """
    require_settings(dump=dump, output=output)
    parent_path, name = posixpath.split(Folder(spark, output).qualified_path)
    parent = Folder(spark, parent_path)
    if parent.has(name):
        raise FileExistsError(output)
    if Folder(spark, dump).has(RECORDS_MARKER):
        raise ValueError(f"{dump} is already split.")

    documents = read_documents(spark, dump)
    status_metrics = Observation()
    record_metrics = Observation()
    counts = (
        count_if(col("opens_file") & (col("status") == status)).alias(status)
        for status in _STATES
    )
    readable = (
        _with_status(documents)
        .observe(status_metrics, *counts)
        .filter(col("status") == OK)
    )
    records = as_records(readable, get_latest_dump_date(documents)).observe(
        record_metrics, F.count("*").alias("records")
    )
    with parent.temporary("_draft") as staging_dir:
        records.write.text(f"{staging_dir}/{name}", compression)
        report = SplitReport(
            {status: count for status, count in status_metrics.get.items() if count},
            record_metrics.get["records"],
        )
        if set(report.documents) - {OK} and not skip_unreadable:
            raise UnreadableDumpError(
                f"Nothing was stored, since the documents of {dump} are {report.documents}."
            )
        write_records_marker(Folder(spark, f"{staging_dir}/{name}"), **asdict(report))
        Folder(spark, staging_dir).move(name, parent)
    logger.info("Split %s into %s: %s", dump, output, report)
    return report


def list_records(catalog: DataFrame, prices: DataFrame) -> DataFrame:
    """Return ``dump, entry_key, entry_pos, payload, items`` for both dumps. ``items`` counts a record's cards or quotes."""

    def summarize_records(
        records: DataFrame, value_type: str, item_count: Column
    ) -> DataFrame:
        return records.select(
            "*",
            explode(parse_typed_entries("body", value_type)).alias(
                "entry_key", "value"
            ),
        ).select(
            "entry_key",
            col("split.entries_before").cast("long").alias("entry_pos"),
            record_payload().alias("payload"),
            item_count.cast("long").alias("items"),
        )

    total_cards = fill_default(array_size("value.cards"), 0)
    total_quotes = sum_columns(
        quote_count(col(f"value.paper.{store}.{path}"))
        for store in STORES
        for path in PATHS
    )
    sets = summarize_records(
        catalog, f"struct<cards:array<{ANY_OBJECT_SCHEMA}>>", total_cards
    )
    return union_tagged(
        {
            "catalog": sets,
            "prices": summarize_records(prices, payload_type(), total_quotes),
        },
        "dump",
    )


def _with_status(documents: DataFrame) -> DataFrame:
    """Add the ``status`` of each row's file and an ``opens_file`` flag marking the file's first chunk."""
    status = document_status(
        "body", parse_typed_entries("body", ANY_OBJECT_SCHEMA).isNotNull()
    )
    chunk_number = lit(1)
    if "split" in documents.columns:
        status = coalesce("split.status", status)
        chunk_number = coalesce("split.piece", chunk_number)
    return documents.withColumns({"status": status, "opens_file": chunk_number == 1})
