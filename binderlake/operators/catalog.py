"""Flatten catalog documents into printings and deduplicate them by card name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, posexplode, struct

from binderlake.functions.documents import parse_typed_entries
from binderlake.functions.text import try_parse_number
from binderlake.sources.dumps import with_entries

# Maps each printing column to its JSON key in the dump and the data type it is parsed as.
CARD_FIELDS = {
    "name": ("name", "string"),
    "color_id": ("colorIdentity", "array<string>"),
    "colors": ("colors", "array<string>"),
    "converted_mana_cost": ("convertedManaCost", "string"),
    "is_funny": ("isFunny", "boolean"),
    "layout": ("layout", "string"),
    "mana_cost": ("manaCost", "string"),
    "mana_value": ("manaValue", "string"),
    "printings": ("printings", "array<string>"),
    "sub_types": ("subtypes", "array<string>"),
    "super_types": ("supertypes", "array<string>"),
    "text": ("text", "string"),
    "types": ("types", "array<string>"),
    "card_id": ("uuid", "string"),
    "power": ("power", "string"),
    "toughness": ("toughness", "string"),
    "print_date": ("originalReleaseDate", "variant"),
}
CARD_COLUMNS = tuple(CARD_FIELDS)

# Sort keys that give the order of printings in the dump.
CATALOG_ORDER = ("file_id", "set_pos", "card_pos")

# These arrive as numbers or strings, so they are parsed as strings and then cast.
NUMERIC_MANA_COLUMNS = ("converted_mana_cost", "mana_value")


def parse_catalog_sets(
    documents: DataFrame,
    columns: Sequence[str] = CARD_COLUMNS,
    *,
    dates_as_text: bool = False,
) -> DataFrame:
    """Return one row per set in each parseable document: ``file_id, set_pos, set_code, cards``.

    Only the card fields needed for ``columns`` are parsed. The release date may be any JSON value. It is
    parsed as a variant, which preserves its JSON type, or as the raw text if ``dates_as_text`` is set. A single
    value in an array field is wrapped in a one-element string array.
    """
    fields = dict(CARD_FIELDS[column] for column in columns)
    if dates_as_text:
        fields = {
            key: "string" if dtype == "variant" else dtype
            for key, dtype in fields.items()
        }
    sets = parse_typed_entries(
        "body", f"struct<cards:{_cards_type(fields)}>", _lenient_set_sql(fields)
    )
    return (
        with_entries(documents, sets, "set_pos", "set_code", "set")
        .select("*", "set.cards")
        .drop("set")
    )


def flatten_catalog(
    documents: DataFrame,
    columns: Sequence[str] = CARD_COLUMNS,
    *,
    dates_as_text: bool = False,
) -> DataFrame:
    """Return one row per printing with its position in the dump, ``set_code`` and ``columns``."""

    def extract_field(column: str) -> Column:
        key, _ = CARD_FIELDS[column]
        value = col("card")[key]
        return (
            try_parse_number(value) if column in NUMERIC_MANA_COLUMNS else value
        ).alias(column)

    return (
        parse_catalog_sets(documents, columns, dates_as_text=dates_as_text)
        .select(
            "file_id",
            "set_pos",
            "set_code",
            posexplode("cards").alias("card_pos", "card"),
        )
        .select(*CATALOG_ORDER, "set_code", *map(extract_field, columns))
    )


def catalog_position() -> Column:
    """Return a printing's position in the dump as a sortable struct."""
    return struct(*CATALOG_ORDER)


def first_per_name(printings: DataFrame) -> DataFrame:
    """Deduplicate by name, keeping the first printing in the dump and adding a ``printing_rows`` count.

    Null names form one group. Using an aggregation reduces heavily reprinted names map-side
    before the shuffle, and also works on streaming DataFrames.
    """
    payload = struct(*(column for column in printings.columns if column != "name"))
    return (
        printings.groupBy("name")
        .agg(
            min_by(payload, catalog_position()).alias("first"),
            count("*").alias("printing_rows"),
        )
        .select("name", "first.*", "printing_rows")
    )


def build_name_index(documents: DataFrame) -> DataFrame:
    """Return the id, set and position of each name's first printing, along with its printing count."""
    first_printings = first_per_name(flatten_catalog(documents, ["name", "card_id"]))
    return first_printings.select(
        "name", "card_id", "set_code", *CATALOG_ORDER, "printing_rows"
    )


def ids_per_name(documents: DataFrame) -> DataFrame:
    """Return distinct ``name, card_id`` pairs, with the position of their first occurrence as ``place``."""
    printings = flatten_catalog(documents, ["name", "card_id"])
    return printings.groupBy("name", "card_id").agg(
        F.min(catalog_position()).alias("place")
    )


def _cards_type(fields: dict[str, str]) -> str:
    return (
        f"array<struct<{','.join(f'{key}:{dtype}' for key, dtype in fields.items())}>>"
    )


def _lenient_set_sql(fields: dict[str, str]) -> str | None:
    """Build SQL that parses a set from the variant ``value``, wrapping single values where arrays are expected."""
    array_keys = [key for key, dtype in fields.items() if dtype.startswith("array")]
    if not array_keys:
        return None

    def build_field_sql(key: str) -> str:
        string_sql, array_sql = (
            f"try_variant_get(card.{key}, '$', '{dtype}')"
            for dtype in ("string", fields[key])
        )
        return (
            f"coalesce({array_sql}, nvl2({string_sql}, array({string_sql}), NULL))"
            if key in array_keys
            else f"card.{key}"
        )

    cards_sql = f"try_variant_get(value, '$.cards', '{_cards_type(fields | dict.fromkeys(array_keys, 'variant'))}')"
    fields_sql = ", ".join(f"'{key}', {build_field_sql(key)}" for key in fields)
    return f"named_struct('cards', transform({cards_sql}, card -> named_struct({fields_sql})))"
