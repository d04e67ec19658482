"""Parsing the JSON documents of a dump: ``{"meta": {...}, "data": {KEY: VALUE, ...}}``."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    expr,
    lower,
    schema_of_variant,
    try_variant_get,
    when,
)

from binderlake.functions.core import ColumnOrName, evaluate_once

# Matches any JSON object and lets the parser skip its contents.
ANY_OBJECT_SCHEMA = "struct<_unread:string>"

# Parse statuses of an input file.
OK = "ok"
MISSING = "missing"
MALFORMED = "malformed"
NO_DATA = "no_data"

# Randomized so that an input document cannot spoof the wrapper.
_WRAPPER_KEY = f"frame_{uuid4().hex}"


def parse_document(body_col: str, data_type: str) -> Column:
    """Parse a JSON column as a ``data_type`` struct. Return null unless it is exactly one object of that type."""
    return expr(_document_sql(body_col, data_type))


def parse_raw_entries(body_col: str) -> Column:
    """Parse ``data`` as a map of variants in document order. Return null if the document is unparseable."""
    return expr(_raw_entries_sql(body_col))


def parse_typed_entries(
    body_col: str, value_type: str, conversion_sql: str | None = None
) -> Column:
    """Like :func:`parse_raw_entries`, with values of ``value_type``. A type mismatch nulls only the affected part.

    A document that matches the schema is parsed in one pass that skips undeclared keys. Others fall back to
    slower variant parsing. ``conversion_sql`` overrides the SQL that converts each variant ``value`` in that case.
    """
    value_sql = conversion_sql or f"try_variant_get(value, '$', '{value_type}')"
    return expr(f"""coalesce(
            {_entries_sql(body_col, value_type)},
            transform_values({_raw_entries_sql(body_col)}, (key, value) -> {value_sql})
        )""")


def document_status(body_col: str, has_entries: Column) -> Column:
    """Return a document's parse status. It is only reparsed if its entries could not be read."""
    return (
        when(has_entries, OK)
        .when(col(body_col).isNull() | (col(body_col) == ""), MISSING)
        .when(parse_document(body_col, ANY_OBJECT_SCHEMA).isNull(), MALFORMED)
        .otherwise(NO_DATA)
    )


def has_mistyped_data(body_col: str) -> Column:
    """Check whether ``data`` in a well-formed document is neither an object nor null."""
    return parse_document(body_col, "struct<data:map<string,string>>").isNull()


def json_type_of(value: ColumnOrName) -> Column:
    """Classify a variant's JSON type as ``absent``, ``string``, ``object``, ``list`` or ``other``."""

    def get_type_name(schema: Column) -> Column:
        return (
            when(schema.isNull() | (schema == "VOID"), "absent")
            .when(schema == "STRING", "string")
            .when(schema.startswith("OBJECT"), "object")
            .when(schema.startswith("ARRAY"), "list")
            .otherwise("other")
        )

    return evaluate_once(schema_of_variant(value), get_type_name)


def json_type(value: Column) -> Column:
    """Return a variant's JSON type name, using ``list`` for arrays. Schema inference is skipped for objects."""

    def get_type_name(schema: Column) -> Column:
        return (
            when(schema.isNull() | (schema == "VOID"), "null")
            .when(schema.isin("STRING", "BOOLEAN"), lower(schema))
            .when(schema.startswith("ARRAY"), "list")
            .otherwise("number")
        )

    is_object = try_variant_get(value, "$", ANY_OBJECT_SCHEMA).isNotNull()
    return when(is_object, "object").otherwise(
        evaluate_once(schema_of_variant(value), get_type_name)
    )


def _document_sql(body_col: str, data_type: str) -> str:
    # from_json alone ignores trailing content and returns partial results for truncated documents. Wrapping
    # the text in an array detects both: the sentinel is the second element only after exactly one value.
    item_type = f"struct<{_WRAPPER_KEY}:boolean,{data_type.removeprefix('struct<')}"
    items_sql = f"frame.{_WRAPPER_KEY}"
    return f"""transform(
        array(from_json(
            concat('{{"{_WRAPPER_KEY}":[', `{body_col}`, ',{{"{_WRAPPER_KEY}":true}}]}}'),
            '{_WRAPPER_KEY} array<{item_type}>, damaged string',
            map('columnNameOfCorruptRecord', 'damaged', 'allowSingleQuotes', 'false')
        )),
        frame -> IF(frame.damaged IS NULL AND get({items_sql}, 1).{_WRAPPER_KEY}, {items_sql}[0], NULL)
    )[0]"""


def _entries_sql(body_col: str, value_type: str) -> str:
    return f"{_document_sql(body_col, f'struct<data:map<string,{value_type}>>')}.data"


def _raw_entries_sql(body_col: str) -> str:
    # A variant cannot hold an object with duplicate keys. Keep such a value as a string, so that the
    # rest of the document still parses.
    return f"""coalesce(
        {_entries_sql(body_col, "variant")},
        transform_values({_entries_sql(body_col, "string")}, (key, text) -> coalesce(try_parse_json(text), text::variant))
    )"""
