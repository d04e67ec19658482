"""Explicit schemas for the input and warehouse tables. The library never uses schema inference."""

from __future__ import annotations

STORED_PRICE = "decimal(8,2)"
# Staged prices use a higher precision than stored ones, so out-of-range values can be detected and rejected.
STAGED_PRICE = "decimal(18,2)"

_DOCUMENT_SCHEMA = {"file_id": "bigint", "received_at": "timestamp", "body": "string"}

TABLES: dict[str, dict[str, str]] = {
    "catalog_files": _DOCUMENT_SCHEMA,
    "price_files": _DOCUMENT_SCHEMA,
    "quote_feed": {
        "quote_id": "bigint",
        "uuid": "string",
        "store": "string",
        "path": "string",
        "quote_date": "string",
        "price": "double",
        "quoted_at": "timestamp",
        "received_at": "timestamp",
    },
    "card": {
        "card_id": "string",
        "name": "string",
        "is_funny": "boolean",
        "layout": "string",
        "text": "string",
        "print_date": "date",
        "power": "string",
        "toughness": "string",
    },
    "card_types": {
        "card_id": "string",
        "sub_types": "string",
        "types": "string",
        "super_types": "string",
    },
    "card_mana": {
        "card_id": "string",
        "color_id": "string",
        "colors": "string",
        "cmc": "int",
        "mana_cost": "string",
        "mana_value": "int",
    },
    "card_price": {
        "card_id": "string",
        "price": STORED_PRICE,
        "date": "date",
        "printings": "string",
    },
    "card_requests": {"request_id": "bigint", "name": "string", "uuid": "string"},
    "keyword_terms": {"term": "string", "kind": "string"},
}

DUMP_TABLES = ("catalog_files", "price_files")
CARD_TABLES = ("card", "card_types", "card_mana")
WAREHOUSE_TABLES = (*CARD_TABLES, "card_price")

# Maximum length, in characters, of each bounded string column in the warehouse.
MAX_LENGTHS = {
    "card_id": 50,
    "name": 150,
    "layout": 50,
    "power": 3,
    "toughness": 3,
    "sub_types": 50,
    "types": 100,
    "super_types": 50,
    "color_id": 10,
    "colors": 20,
    "mana_cost": 20,
    "printings": 100,
}

# Non-nullable warehouse columns.
REQUIRED_COLUMNS = (
    "card_id",
    "name",
    "is_funny",
    "cmc",
    "mana_cost",
    "mana_value",
    "price",
    "date",
)


def columns_of(table: str) -> list[str]:
    """Return a table's column names in schema order."""
    return list(TABLES[table])


def schema_of(table: str) -> str:
    """Return a table's schema as a Spark DDL string."""
    return ", ".join(f"{column} {dtype}" for column, dtype in TABLES[table].items())
