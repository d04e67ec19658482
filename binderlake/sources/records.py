"""JSON Lines format for dumps, with one record per set or price payload.

Each record is a standalone document that includes its position in the source file::

    {"file_id":1,"entry_pos":17,"meta":{"date":"2026-04-14"},"data":{"KEY":VALUE}}

The key and value keep their original bytes, with line breaks between tokens replaced by spaces. Spark splits these
files natively, so a converted dump is read like any text file: in the JVM, with no intermediate copy.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from datetime import date
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    make_valid_utf8,
    nullif,
    regexp_extract,
    struct,
    substring_index,
)

from binderlake.sources.folders import Folder
from binderlake.sources.splitting import DEPTH_DELTAS, entries_before, scan_punctuation

# Marker file that identifies a folder of records and stores their total size in bytes.
RECORDS_MARKER = "_RECORDS"

_JSON_KEY_PATTERN = r'"(?:[^"\\]++|\\.)*+"'


class IncompleteRecordsError(OSError):
    """Raised when a file in a records folder is missing or truncated."""


def as_records(documents: DataFrame, dump_date: date | None = None) -> DataFrame:
    """Convert parseable documents or chunks to JSON Lines in a ``value`` column, each tagged with ``dump_date``."""
    meta = json.dumps(
        {"date": dump_date and dump_date.isoformat()}, separators=",:"
    ).encode()

    def split_into_records(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = [
                b'{"file_id":%d,"entry_pos":%d,"meta":%b,"data":{%b}}'
                % (document["file_id"], pos, meta, entry)
                for document in batch.to_pylist()
                for pos, entry in enumerate(
                    _extract_entries(document["body"]), document["first_place"]
                )
            ]
            yield pa.record_batch({"line": pa.array(lines, pa.binary())})

    bodies = documents.select(
        "file_id",
        entries_before(documents).alias("first_place"),
        col("body").cast("binary"),
    )
    return bodies.mapInArrow(split_into_records, "line binary").select(
        make_valid_utf8(col("line").cast("string")).alias("value")
    )


def from_records(lines: DataFrame) -> DataFrame:
    """Replace ``value`` with ``file_id, body, split``, treating each line as a chunk of its source document."""
    tokens = F.split(substring_index("value", ",", 2), "[:,]")
    split = struct(tokens[3].cast("int").alias("entries_before"))
    return lines.withColumns(
        {"file_id": tokens[1].cast("long"), "body": col("value"), "split": split}
    ).drop("value")


def write_records_marker(folder: Folder, **notes: object) -> None:
    """Write the marker file that flags a records folder as complete."""
    folder.add_text(RECORDS_MARKER, json.dumps({"bytes": folder.size(), **notes}))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read a records folder into the standard dump columns.

    Lines parse independently, so a partial copy would look like a smaller dump. A size check raises
    :class:`IncompleteRecordsError` in that case; it needs a file listing but no scan.
    """
    folder = Folder(spark, path)
    marker = folder.read_text(RECORDS_MARKER)
    if (
        missing_bytes := json.loads(marker).get("bytes", 0)
        + len(marker)
        - folder.size()
    ) > 0:
        raise IncompleteRecordsError(
            f"{path} lacks {missing_bytes} bytes of the records that were written."
        )
    return _as_documents(spark.read.text(path, lineSep="\n"))


def stream_records(spark: SparkSession, inbox: str, **options: object) -> DataFrame:
    """Stream records from all folders that arrive under ``inbox``. Each folder must appear atomically.

    Each record stores its position, so a large document may span many micro-batches in any order. Number the
    documents before splitting them, e.g. ``prices_17.json``, because the number determines which is more recent.
    """
    return _as_documents(
        spark.readStream.options(recursiveFileLookup=True, **options).text(
            str(inbox), lineSep="\n"
        )
    )


def record_payload() -> Column:
    """Extract the value from a record's ``body`` as raw JSON text. A JSON null becomes a SQL null."""
    return nullif(
        regexp_extract(
            "body", rf'(?s)"data":\{{{_JSON_KEY_PATTERN}\s*+:\s*+(.*)\}}\}}', 1
        ),
        lit("null"),
    )


def _as_documents(lines: DataFrame) -> DataFrame:
    timestamped = lines.withColumn(
        "received_at", col("_metadata.file_modification_time")
    )
    return from_records(timestamped).select("file_id", "received_at", "body", "split")


def _extract_entries(document: bytes) -> list[bytes]:
    members = _split_object_members(document.translate(bytes.maketrans(b"\r\n", b"  ")))
    data = [
        text
        for text in members
        if json.loads(re.match(_JSON_KEY_PATTERN.encode(), text)[0].decode("latin-1"))
        == "data"
    ]
    return _split_object_members(data[-1]) if data else []


def _split_object_members(text: bytes) -> list[bytes]:
    """Split a well-formed JSON object into ``"key": value`` members. Return an empty list for an array or scalar."""
    offsets, tokens, quoted, _ = scan_punctuation(text)
    offsets, tokens = offsets[~quoted], tokens[~quoted]
    if tokens[:1].tobytes() != b"{":
        return []
    commas = offsets[(tokens == ord(",")) & (DEPTH_DELTAS[tokens].cumsum() == 1)]
    members = (
        text[start + 1 : end].strip()
        for start, end in pairwise([offsets[0], *commas, offsets[-1]])
    )
    return [member for member in members if member]
