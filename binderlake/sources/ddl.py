"""Generate the DDL for the warehouse tables."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from binderlake.schemas import CARD_TABLES, MAX_LENGTHS, REQUIRED_COLUMNS, TABLES

# Maximum length of a string that Derby can compare.
_DERBY_MAX_VARCHAR = 32_672


def quoted(columns: Iterable[str]) -> str:
    """Format column names as a comma-separated list of quoted SQL identifiers."""
    return ", ".join(f'"{column}"' for column in columns)


@dataclass(frozen=True)
class TableDefinitions:
    """Column and key definitions for the database at a JDBC ``url``.

    Derby needs three workarounds to store and compare strings like PostgreSQL. It measures length in UTF-16 code units,
    so length limits are doubled. It ignores trailing spaces in comparisons, so keys include the ID's length.
    Finally, Spark can only write null strings to Derby's CLOB type, so nullable string columns use it.
    """

    url: str

    def warehouse_columns(self, table: str) -> str:
        """Return a warehouse table's column definitions, with length limits and NOT NULL constraints."""
        column_defs = []
        for column, dtype in TABLES[table].items():
            is_required = column in REQUIRED_COLUMNS
            if column in MAX_LENGTHS and (is_required or not self._is_derby):
                dtype = f"varchar({MAX_LENGTHS[column] * (2 if self._is_derby else 1)})"
            column_defs.append(self._column(column, dtype) + " NOT NULL" * is_required)
        if self._is_derby and table in CARD_TABLES:
            column_defs.append(
                '"id_length" INT NOT NULL GENERATED ALWAYS AS (LENGTH("card_id"))'
            )
        return ", ".join(column_defs)

    def plain_columns(self, df: DataFrame) -> str:
        """Return unconstrained column definitions for ``df``. IDs keep a comparable type for range-partitioned reads."""
        dtypes = dict(df.dtypes)
        if self._is_derby and "card_id" in dtypes:
            dtypes["card_id"] = f"varchar({_DERBY_MAX_VARCHAR})"
        return ", ".join(
            self._column(column, dtype) for column, dtype in dtypes.items()
        )

    def primary_key(self, table: str, current_name: str) -> list[str]:
        """Return the statement, if any, that adds a warehouse table's primary key."""
        return (
            [f"ALTER TABLE {current_name} ADD PRIMARY KEY ({self._key})"]
            if table in CARD_TABLES
            else []
        )

    def foreign_key(self, table: str) -> list[str]:
        """Return the statement, if any, that adds a warehouse table's foreign key to ``card``."""
        has_fk = table in CARD_TABLES and table != "card"
        return (
            [
                f"ALTER TABLE {table} ADD FOREIGN KEY ({self._key}) REFERENCES card ({self._key})"
            ]
            if has_fk
            else []
        )

    def rename(self, table: str, new_name: str) -> str:
        """Return the statement that renames a table."""
        return (
            f"RENAME TABLE {table} TO {new_name}"
            if self._is_derby
            else f"ALTER TABLE {table} RENAME TO {new_name}"
        )

    @property
    def _is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    @property
    def _key(self) -> str:
        return quoted(["card_id", "id_length"] if self._is_derby else ["card_id"])

    def _column(self, column: str, dtype: str) -> str:
        text_type = "TEXT" if self.url.startswith("jdbc:postgresql:") else "CLOB"
        return f'"{column}" {text_type if dtype == "string" else dtype.upper()}'
