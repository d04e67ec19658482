"""Read a dump as ``file_id, received_at, body``, with one row per JSON document.

A dump is a folder of UTF-8 ``*.json`` files, a folder of ``records``, or an archive: a Parquet table that stores the
documents in those three columns. ``file_id`` is a document's position in the dump.

A very large file, or the records made from it, is read as several rows with the same id. Such a dump has an extra
``split`` column (see ``splitting``), which :func:`with_entries` uses to compute each entry's position in the file.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    lit,
    posexplode,
    raise_error,
    regexp_extract,
    spark_partition_id,
)

from binderlake.operators.quantiles import rank_in_blocks
from binderlake.schemas import schema_of
from binderlake.session import run_concurrently
from binderlake.sources.folders import Folder, arrow_uri, listed_paths
from binderlake.sources.records import RECORDS_MARKER, read_records
from binderlake.sources.scratch import Materializer, materialize, scratch_folder
from binderlake.sources.splitting import CHUNK_BYTES, entries_before, split_documents

logger = logging.getLogger(__name__)

CHUNK_BYTES_SETTING = "spark.binderlake.pieceBytes"
ARCHIVE_SUFFIX = ".parquet"

# A numbered file has its id in its name, e.g. 17.json or prices_17.json.
_FILE_NUMBER_PATTERN = r"[/_.](-?[0-9]+)\.json$"
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_JSON_FILES = "*.json"


def read_documents(
    spark: SparkSession,
    path: str,
    chunk_bytes: int | None = None,
    *,
    with_empty_files: bool = True,
) -> DataFrame:
    """Read documents from an archive, a folder of JSON files or records, or a single JSON file.

    A numbered file uses its number as its id. Files with no number, or one already taken by an earlier path,
    get sequential ids in path order, starting after the highest number (or at 1 if there is none).

    A file larger than twice ``chunk_bytes`` (default: ``spark.binderlake.pieceBytes``, or 16 MiB) is read
    in chunks so that no task has to hold it all in memory. Chunking does not affect the results.
    """
    path = str(path).rstrip("/")
    if path.endswith(ARCHIVE_SUFFIX):
        return spark.read.schema(schema_of("catalog_files")).parquet(path)
    folder = Folder(spark, path)
    if folder.has(RECORDS_MARKER):
        return read_records(spark, path)
    chunk_bytes = chunk_bytes or _get_chunk_bytes(spark)
    glob_filter = "*" if folder.is_file() else _JSON_FILES
    files = (
        spark.read.format("binaryFile")
        .schema(_FILE_SCHEMA)
        .load(path, pathGlobFilter=glob_filter)
    )
    paths = listed_paths(files)
    is_large = col("length") > 2 * chunk_bytes
    large_df = files.filter(is_large).drop("content")
    file_count, distinct_number_count, max_number, large_bytes = (
        paths.unionByName(large_df.select("length"), allowMissingColumns=True)
        .agg(
            count("path"),
            count_distinct(_file_number()),
            F.max(_file_number()),
            F.sum("length"),
        )
        .first()
    )

    documents = _with_body(files.filter(~is_large))
    if with_empty_files:
        # Spark lists zero-byte files but never reads them.
        empty_df = paths.join(files.select("path"), "path", "left_anti").withColumn(
            "body", lit("")
        )
        documents = documents.unionByName(empty_df, allowMissingColumns=True)
    file_id = _file_number()
    if distinct_number_count < file_count:
        # Assign ids before splitting, since a join on path would shuffle all of a file's chunks into one task.
        fallback_ids = _assign_fallback_ids(paths, (max_number or 0) + 1)
        documents = documents.join(fallback_ids, "path", "left")
        large_df = large_df.join(fallback_ids, "path", "left")
        file_id = coalesce("stray_id", file_id)
    if large_bytes:
        chunks = split_documents(large_df, large_bytes // chunk_bytes, chunk_bytes)
        documents = documents.unionByName(chunks, allowMissingColumns=True)
    return _as_documents(documents, file_id)


def read_dumps(spark: SparkSession, *paths: str) -> list[DataFrame]:
    """Read several dumps for loading with :func:`read_documents`, listing their files concurrently."""
    documents = run_concurrently(
        spark, lambda path: read_documents(spark, path, with_empty_files=False), paths
    )
    return [documents[path] for path in paths]


def with_entries(
    documents: DataFrame, entries: Column, pos_col: str, key_col: str, value_col: str
) -> DataFrame:
    """Explode the parsed ``entries`` into ``file_id`` and the named position, key and value columns."""
    exploded = documents.select(
        "*", posexplode(entries).alias(pos_col, key_col, value_col)
    )
    return exploded.select(
        "file_id",
        (col(pos_col) + entries_before(documents)).alias(pos_col),
        key_col,
        value_col,
    )


def stream_documents(spark: SparkSession, folder: str, **options: object) -> DataFrame:
    """Stream the numbered JSON files that arrive in a folder. Each file must appear atomically.

    The stream does not open files that :func:`read_documents` would read in chunks. Their rows have a null body,
    plus the ``length`` and ``path`` that :func:`split_large_files` uses to read them within the micro-batch.
    """
    reader = spark.readStream.format("binaryFile").schema(_FILE_SCHEMA)
    files = reader.load(str(folder), pathGlobFilter=_JSON_FILES, **options)
    missing_number_error = raise_error(
        concat(lit("A streamed file needs a number: "), col("path"))
    )
    is_large = col("length") > 2 * _get_chunk_bytes(spark)
    small_df = _with_body(files.filter(~is_large))
    large_df = files.filter(is_large).drop("content")
    stream_df = small_df.unionByName(large_df, allowMissingColumns=True)
    return _as_documents(
        stream_df, coalesce(_file_number(), missing_number_error), "path", "length"
    )


def split_large_files(
    batch_df: DataFrame, materializer: Materializer = materialize
) -> DataFrame:
    """Return the documents in a :func:`stream_documents` batch, with large files chunked. Reads the batch twice."""
    is_large = col("length").isNotNull()
    chunk_bytes = _get_chunk_bytes(batch_df.sparkSession)
    documents = batch_df.filter(~is_large).drop("path", "length")
    (large_bytes,) = batch_df.agg(F.sum("length")).first()
    if not large_bytes:
        return documents
    large_df = batch_df.filter(is_large).select(
        "path", col("received_at").alias("modificationTime"), "length"
    )
    chunks = split_documents(
        large_df, large_bytes // chunk_bytes, chunk_bytes, materializer
    )
    return documents.unionByName(
        _as_documents(chunks, _file_number()), allowMissingColumns=True
    )


def unpack_documents(documents: DataFrame, folder: str) -> None:
    """Write each document to ``folder/<file_id>.json`` from the executors.

    Writes are atomic and idempotent, so task retries and zombie executors are harmless.
    A document with a null body was never delivered and is skipped.
    """
    destination = Folder(documents.sparkSession, folder)
    destination.create()
    uri = arrow_uri(destination.qualified_path)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(uri)
        temp_path = f"{path}/_draft-{uuid4().hex}"
        for batch in batches:
            for file_id, body in zip(batch["file_id"], batch["body"]):
                with fs.open_output_stream(temp_path) as file:
                    file.write(body.as_buffer())
                fs.move(temp_path, f"{path}/{file_id}.json")
            yield pa.record_batch({"files": [batch.num_rows]})

    delivered = documents.select("file_id", "body").dropna()
    delivered.mapInArrow(write_files, "files bigint").write.format("noop").mode(
        "append"
    ).save()


@contextmanager
def json_folders(
    spark: SparkSession, data_dir: str, *dumps: str
) -> Iterator[list[str]]:
    """Yield the JSON folders of the named dumps, valid for the duration of a ``with`` block.

    A dump that exists only as an archive is unpacked into scratch space. If Arrow cannot access that space,
    a warning is logged and the archive path is used instead; it contains the same documents.
    """
    with scratch_folder(spark) as scratch:

        def prepare_dump(dump: str) -> str:
            if Folder(spark, data_dir).has(dump):
                return f"{data_dir}/{dump}"
            archive = f"{data_dir}/{dump}{ARCHIVE_SUFFIX}"
            if not Folder(spark, scratch).is_open_to_arrow():
                logger.warning(
                    "Tasks cannot write files to %s, so %s is read without unpacking.",
                    scratch,
                    archive,
                )
                return archive
            unpack_documents(read_documents(spark, archive), f"{scratch}/{dump}")
            return f"{scratch}/{dump}"

        yield list(run_concurrently(spark, prepare_dump, dumps).values())


def _assign_fallback_ids(paths: DataFrame, first_id: int) -> DataFrame:
    """Return ``path, stray_id`` for files whose number is missing or already taken."""
    numbered = (
        paths.groupBy(_file_number().alias("number"))
        .agg(F.min("path").alias("path"))
        .dropna()
    )
    sorted_df = paths.join(numbered, "path", "left_anti").orderBy("path")
    ranges = materialize(
        sorted_df.withColumns({"weight": lit(1), "range": spark_partition_id()}),
        "file-order",
    )
    ranked = rank_in_blocks(ranges, [], "path", col("range"))
    return materialize(
        ranked.select("path", (col("below") + first_id).alias("stray_id")), "file-ids"
    )


def _get_chunk_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(CHUNK_BYTES_SETTING, str(CHUNK_BYTES)))


def _file_number() -> Column:
    return regexp_extract("path", _FILE_NUMBER_PATTERN, 1).try_cast("bigint")


def _with_body(files: DataFrame) -> DataFrame:
    return files.selectExpr("path", "modificationTime", "string(content) AS body")


def _as_documents(files: DataFrame, file_id: Column, *extra_cols: str) -> DataFrame:
    split = {"split"}.intersection(files.columns)
    return files.select(
        file_id.alias("file_id"),
        col("modificationTime").alias("received_at"),
        "body",
        *split,
        *extra_cols,
    )
