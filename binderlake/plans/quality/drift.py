"""Detect schema drift in the dumps: added, renamed or retyped keys, which a load silently ignores or reads as null."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    explode,
    flatten,
    inline,
    map_entries,
    map_values,
    struct,
    transform,
    try_variant_get,
    when,
)

from binderlake.functions.core import nested_literal
from binderlake.functions.documents import json_type, parse_raw_entries
from binderlake.operators.catalog import CARD_FIELDS, NUMERIC_MANA_COLUMNS
from binderlake.operators.prices import PATHS, STORES
from binderlake.operators.selection import union_tagged
from binderlake.sources.tables import Source, open_tables

# Traversal of a price payload stops at the series level, since the keys below it are dates.
PRICE_KEY_DEPTH = 4

_ANY_TYPE = "any"
_JSON_TYPES = {
    "string": "string",
    "boolean": "boolean",
    "array<string>": "list",
    "variant": _ANY_TYPE,
}

# Expected JSON type for each path that a load reads.
CARD_PATHS = {
    key: "number" if name in NUMERIC_MANA_COLUMNS else _JSON_TYPES[dtype]
    for name, (key, dtype) in CARD_FIELDS.items()
}
PRICE_PATHS = {
    prefix: "object"
    for store in STORES
    for path in PATHS
    for prefix in accumulate(["paper", store, *path.split(".")], "{}.{}".format)
}


def audit_dump_schema(spark: SparkSession, source: Source) -> DataFrame:
    """Report each key path and JSON type in the card and price payloads, with its frequency and first file.

    ``status`` is ``unread`` for a path that the load ignores, ``ok`` for a null or the expected type, and
    ``mistyped`` otherwise. All readable files are counted, including duplicates and superseded payloads.
    """
    tables = open_tables(spark, source)
    exploded_cards = explode(try_variant_get("value", "$.cards", "array<variant>"))
    cards = _explode_entry_values(tables["catalog_files"]).withColumn(
        "value", exploded_cards
    )
    audits = {
        "catalog": _audit_json_paths(cards, 1, CARD_PATHS),
        "prices": _audit_json_paths(
            _explode_entry_values(tables["price_files"]), PRICE_KEY_DEPTH, PRICE_PATHS
        ),
    }
    return union_tagged(audits, "dump")


def _explode_entry_values(documents: DataFrame) -> DataFrame:
    return documents.select(
        "file_id", explode(map_values(parse_raw_entries("body"))).alias("value")
    )


def _audit_json_paths(
    df: DataFrame, depth: int, expected_types: dict[str, str]
) -> DataFrame:
    expected = nested_literal(expected_types, "map<string,string>")[col("path")]
    actual = col("json_type")
    is_valid_type = (actual == "null") | expected.isin(actual, _ANY_TYPE)
    return (
        df.select("file_id", inline(_nested_key_types(col("value"), [], depth)))
        .groupBy("path", "json_type")
        .agg(
            count("*").alias("occurrences"),
            count_distinct("file_id").alias("files"),
            F.min("file_id").alias("first_file_id"),
        )
        .withColumn(
            "status",
            when(expected.isNull(), "unread")
            .when(is_valid_type, "ok")
            .otherwise("mistyped"),
        )
    )


def _nested_key_types(value: Column, path: list[Column], depth: int) -> Column:
    """Return ``path, json_type`` for each key of a variant, recursing into objects up to ``depth`` levels."""

    def visit(entry: Column) -> Column:
        key_path = [*path, entry["key"]]
        node = struct(
            concat_ws(".", *key_path).alias("path"),
            json_type(entry["value"]).alias("json_type"),
        )
        return (
            array(node)
            if depth == 1
            else concat(
                array(node), _nested_key_types(entry["value"], key_path, depth - 1)
            )
        )

    entries = map_entries(try_variant_get(value, "$", "map<string,variant>"))
    return coalesce(flatten(transform(entries, visit)), array())
