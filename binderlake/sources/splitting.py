"""Read a very large dump document in parallel chunks, with the same result as reading it whole.

Spark reads a JSON document in a single task. This module splits the file at commas between the members of
its top-level object, or between the entries of such a member, and adds brackets to make each chunk a
standalone document. The file is parseable if and only if all its chunks are.

A task cannot tell from its own byte range whether a comma is inside a string, or how deeply it is nested.
The first pass therefore scans each range for every possible initial parser state. Running totals then
determine the actual states, and a second pass reads the chunks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    explode,
    get,
    json_object_keys,
    lead,
    least,
    left,
    length,
    lit,
    map_keys,
    row_number,
    sequence,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from binderlake.functions.documents import (
    ANY_OBJECT_SCHEMA,
    MALFORMED,
    NO_DATA,
    OK,
    document_status,
    has_mistyped_data,
    parse_typed_entries,
)
from binderlake.functions.text import fill_default
from binderlake.sources.folders import arrow_uri
from binderlake.sources.scratch import Materializer, materialize

CHUNK_BYTES = 16 * 2**20

# Nesting depth between the members of the top-level object, and between the entries of a member.
_MEMBER_DEPTH, _ENTRY_DEPTH = 1, 2
# Bytes read per step when scanning backwards for backslashes before a range.
_LOOKBACK_BYTES = 1_024

# Lookup tables by byte value: whether it is a bracket or comma, and how it changes the nesting depth.
_IS_PUNCTUATION = np.isin(np.arange(256), list(b"{}[],"))
DEPTH_DELTAS = np.isin(np.arange(256), list(b"{[")).astype(np.int64) - np.isin(
    np.arange(256), list(b"}]")
)

# A member's header starts after the comma preceding its key and ends at the bracket that opens its value.
_HEADER_SCHEMA = "struct<after: long, bracket: long>"
_PARSE_STATE_SCHEMA = f"in_string boolean, depth long, cut long, in_member boolean, at_cut {_HEADER_SCHEMA}, at_end {_HEADER_SCHEMA}"
_RANGE_SCAN_SCHEMA = (
    f"flips boolean, deeper array<long>, readings array<struct<{_PARSE_STATE_SCHEMA}>>"
)


def split_documents(
    files: DataFrame,
    num_partitions: int,
    chunk_bytes: int,
    materializer: Materializer = materialize,
) -> DataFrame:
    """Split the files in a Spark listing into ``path, modificationTime, body, split`` chunks, keeping entries intact.

    ``split`` holds the chunk number (``piece``), the count of ``entries_before`` it, and the ``path``, ``bytes``
    and ``status`` of the whole file. An unreadable file yields one row with a null body. Extra columns of
    ``files`` are passed through to the chunks.
    """
    starts = explode(sequence(lit(0), col("length") - 1, lit(chunk_bytes))).alias(
        "start"
    )
    ranges = files.select("path", "length", starts).withColumn(
        "end", least(col("start") + chunk_bytes, "length")
    )
    scanned = _map_with_file(ranges, num_partitions, _scan_range, _RANGE_SCAN_SCHEMA)
    chunks = _map_with_file(
        _compute_chunk_bounds(scanned), num_partitions, _read_chunk, "body binary"
    )
    validated = materializer(_validate_chunks(chunks), "pieces")

    file_window = Window.partitionBy("path")
    ordered_window = Window.partitionBy("path").orderBy("start")
    last_data_start = F.max(when(col("opens_data"), col("start")).otherwise(0)).over(
        file_window
    )
    # Drop the bodies first, or the windows would shuffle an entire file into one task.
    metadata = validated.drop("body").withColumn(
        "is_superseded", col("start") < last_data_start
    )
    metadata = metadata.withColumn(
        "entries", when(~col("is_superseded"), col("entries"))
    )
    is_malformed = bool_or(~col("status").isin(OK, NO_DATA)).over(file_window)
    has_data = (count("entries").over(file_window) > 0) & ~bool_or("is_mistyped").over(
        file_window
    )
    split = struct(
        row_number().over(ordered_window).alias("piece"),
        _sum_preceding(col("entries")).cast("int").alias("entries_before"),
        "path",
        col("length").alias("bytes"),
        when(is_malformed, MALFORMED)
        .when(has_data, OK)
        .otherwise(NO_DATA)
        .alias("status"),
    )
    is_readable = col("split.status") == OK
    statuses = metadata.select("path", "start", "is_superseded", split.alias("split"))
    statuses = statuses.filter(is_readable | (col("split.piece") == 1))
    file_metadata = files.drop("length")
    enriched_statuses = materializer(
        statuses.join(file_metadata, "path"), "piece-verdicts"
    )
    # The last duplicate key wins, so appending a null "data" discards a chunk's entries but keeps its other members.
    body_with_null_data = concat(left("body", length("body") - 1), lit(',"data":null}'))
    body = when(
        is_readable,
        when(col("is_superseded"), body_with_null_data).otherwise(col("body")),
    ).alias("body")
    return validated.join(enriched_statuses, ["path", "start"]).select(
        *file_metadata.columns, body, "split"
    )


def entries_before(documents: DataFrame) -> Column:
    """Return the number of entries in earlier chunks of the same file, or 0 for an unsplit document."""
    return (
        fill_default("split.entries_before", 0)
        if "split" in documents.columns
        else lit(0)
    )


def scan_punctuation(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, bool]:
    """Return the offsets and byte values of all brackets and commas, whether each follows an odd
    number of unescaped quotes, and whether the total number of unescaped quotes is odd.
    """
    codes = np.frombuffer(text.replace(b"\\\\", b"  ").replace(b'\\"', b"  "), np.uint8)
    quotes = np.flatnonzero(codes == ord('"'))
    offsets = np.flatnonzero(_IS_PUNCTUATION[codes])
    return (
        offsets,
        codes[offsets],
        np.searchsorted(quotes, offsets) % 2 == 1,
        len(quotes) % 2 == 1,
    )


def _validate_chunks(chunks: DataFrame) -> DataFrame:
    """Compute each chunk's ``entries`` count and ``status``, and whether ``data`` starts in it or is mistyped."""
    continues_member = col("before.heading").isNotNull()
    new_keys = F.filter(
        json_object_keys("body"), lambda _, i: (i > 0) | ~continues_member
    )
    return (
        chunks.withColumn("body", col("body").cast("string"))
        .select(
            "path",
            "length",
            "start",
            "body",
            array_contains(new_keys, "data").alias("opens_data"),
        )
        .withColumn(
            "entries",
            array_size(map_keys(parse_typed_entries("body", ANY_OBJECT_SCHEMA))),
        )
        .withColumn("status", document_status("body", col("entries").isNotNull()))
        .withColumn(
            "is_mistyped", (col("status") == NO_DATA) & has_mistyped_data("body")
        )
    )


def _preceding_ranges_window() -> WindowSpec:
    return (
        Window.partitionBy("path")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _sum_preceding(value: Column) -> Column:
    return fill_default(F.sum(value).over(_preceding_ranges_window()), 0)


def _compute_chunk_bounds(scanned: DataFrame) -> DataFrame:
    """Compute the split points ``before`` and ``after`` each chunk, which are null at the ends of the file.

    ``closed`` indicates whether the file's quotes and brackets are balanced.
    """
    quote_parity = col("flips").cast("int")
    depth_delta = col("deeper")[col("in_string").cast("int")]
    file_window = Window.partitionBy("path")
    state = col("reading")

    def matches_actual_state(candidate: Column) -> Column:
        return (candidate["in_string"] == col("in_string")) & (
            candidate["depth"] == col("depth")
        )

    header_fields = (
        coalesce(
            state["at_cut"][field],
            F.max(state["at_end"][field]).over(_preceding_ranges_window()),
        ).alias(field)
        for field in ("after", "bracket")
    )
    split_point = struct(
        state["cut"].alias("at"),
        when(state["in_member"], struct(*header_fields)).alias("heading"),
    )
    is_first = col("start") == 0
    return (
        scanned.withColumn("in_string", _sum_preceding(quote_parity) % 2 == 1)
        .withColumn("depth", _sum_preceding(depth_delta))
        .withColumn(
            "closed",
            (F.sum(quote_parity).over(file_window) % 2 == 0)
            & (F.sum(depth_delta).over(file_window) == 0),
        )
        .withColumn("reading", get(F.filter("readings", matches_actual_state), 0))
        .withColumn("before", when(~is_first, split_point))
        .filter(is_first | col("closed") & col("before.at").isNotNull())
        .select("path", "length", "start", "closed", "before")
        .withColumn("after", lead("before").over(file_window.orderBy("start")))
    )


def _map_with_file(
    df: DataFrame,
    num_partitions: int,
    func: Callable[[pa.NativeFile, dict], dict],
    result_ddl: str,
) -> DataFrame:
    """Apply ``func`` to each row and the file at its ``path``, appending the result as new columns."""
    schema = StructType([*df.schema, *StructType.fromDDL(result_ddl)]).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            fs, path = FileSystem.from_uri(arrow_uri(row["path"]))
            with fs.open_input_file(path) as file:
                yield pa.RecordBatch.from_pylist([row | func(file, row)], arrow_schema)

    return df.repartition(num_partitions).mapInArrow(process_batches, schema)


def _scan_range(file: pa.NativeFile, span: dict) -> dict:
    """Scan a byte range for its quote parity, net depth changes and candidate parser states.

    The range may start outside or inside a string, so both cases are computed. Depth is never negative,
    so only three initial depths can put a split point in the range.
    """
    text = _read(file, span["start"], span["end"])
    offsets, tokens, quoted, quote_parity = scan_punctuation(
        b" " + text[1:] if _is_escaped(file, span["start"]) else text
    )
    offsets += span["start"]
    net_deltas, states = [], []
    for in_string in (False, True):
        unquoted_offsets = offsets[quoted == in_string]
        deltas = DEPTH_DELTAS[tokens[quoted == in_string]]
        relative_depths = deltas.cumsum()
        net_deltas.append(deltas.sum())
        for depth in np.arange(_ENTRY_DEPTH + 1) - relative_depths.min(initial=0):
            states.append(
                {"in_string": in_string, "depth": depth}
                | _find_boundaries(unquoted_offsets, deltas, depth + relative_depths)
            )
    return {"flips": quote_parity, "deeper": net_deltas, "readings": states}


def _find_boundaries(
    offsets: np.ndarray, deltas: np.ndarray, depths: np.ndarray
) -> dict:
    """Find a range's first split point, and the last header offsets before that point and in the whole range."""
    header_offsets = {
        "after": offsets[(deltas >= 0) & (depths == _MEMBER_DEPTH)],
        "bracket": offsets[(deltas > 0) & (depths == _ENTRY_DEPTH)],
    }

    def find_header_before(limit: float) -> dict:
        return {
            field: found[found < limit][-1]
            for field, found in header_offsets.items()
            if (found < limit).any()
        }

    boundaries = {"at_end": find_header_before(np.inf)}
    for i in np.flatnonzero(
        (deltas == 0) & (depths >= _MEMBER_DEPTH) & (depths <= _ENTRY_DEPTH)
    )[:1]:
        split_offset = offsets[i]
        boundaries |= {
            "cut": split_offset,
            "in_member": bool(depths[i] == _ENTRY_DEPTH),
            "at_cut": find_header_before(split_offset),
        }
    return boundaries


def _read_chunk(file: pa.NativeFile, piece: dict) -> dict:
    if not piece["closed"]:
        return {"body": None}
    before, after = piece["before"], piece["after"]
    body = _read(
        file,
        before["at"] + 1 if before else 0,
        after["at"] if after else piece["length"],
    )
    # A leading or trailing comma is a syntax error that splitting at that comma would hide.
    content = body.strip()
    if before and content[:1] in b"]}" or after and content[-1:] in b"[{":
        return {"body": None}
    if before:
        body = b"{" + _read_header(file, before) + body
    if after:
        body += (
            _read_header(file, after)[-1:].translate(bytes.maketrans(b"[{", b"]}"))
            + b"}"
        )
    return {"body": body}


def _read_header(file: pa.NativeFile, split_point: dict) -> bytes:
    return (
        _read(
            file,
            split_point["heading"]["after"] + 1,
            split_point["heading"]["bracket"] + 1,
        )
        if split_point["heading"]
        else b""
    )


def _is_escaped(file: pa.NativeFile, offset: int) -> bool:
    """Return whether the byte at ``offset`` directly follows an odd number of backslashes."""
    run_start = offset
    while True:
        lookback = _read(file, max(run_start - _LOOKBACK_BYTES, 0), run_start)
        backslash_count = len(lookback) - len(lookback.rstrip(b"\\"))
        run_start -= backslash_count
        if backslash_count < _LOOKBACK_BYTES:
            return (offset - run_start) % 2 == 1


def _read(file: pa.NativeFile, start: int, end: int) -> bytes:
    return file.read_at(end - start, start)
