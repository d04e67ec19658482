"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from binderlake.schemas import TABLES
from binderlake.specs import spec_sql

MONDAY = date(2026, 1, 5)
MIDNIGHT = datetime(2026, 1, 5, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(8,2)": pa.decimal128(8, 2),
}


def arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named table's declared schema. Missing columns are null."""
    schema = pa.schema(
        [(column, _ARROW_TYPES[dtype]) for column, dtype in TABLES[name].items()]
    )
    return pa.Table.from_pylist(rows, schema)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write each table as a Parquet file in ``data_dir`` and return the directory path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(arrow_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def make_dataframes(spark: SparkSession, **tables: list[dict]) -> dict[str, DataFrame]:
    """Build in-memory DataFrames keyed by table name, usable as the source of any plan."""
    return {
        name: spark.createDataFrame(arrow_table(name, rows))
        for name, rows in tables.items()
    }


def document(file_id: int, data: object, minute: int = 0) -> dict:
    """Build a dump row whose JSON body contains ``data``."""
    body = json.dumps({"meta": {"date": "2026-04-14"}, "data": data})
    return {
        "file_id": file_id,
        "received_at": MIDNIGHT + timedelta(minutes=minute),
        "body": body,
    }


def normal_prices(series: dict, store: str = "cardmarket") -> dict:
    """Build a price payload with a single normal (non-foil) retail series."""
    return {"paper": {store: {"retail": {"normal": series}}}}


def price_row(
    card_id: str, day_offset: int, price: object, printings: str | None = None
) -> dict:
    """Build a ``card_price`` row dated ``day_offset`` days after :data:`MONDAY`."""
    return {
        "card_id": card_id,
        "price": Decimal(str(price)),
        "date": MONDAY + timedelta(day_offset),
        "printings": printings,
    }


def quote_row(
    quote_id: int, minute: float, price: float | None = 1.0, **overrides: object
) -> dict:
    """Build a ``quote_feed`` row quoted and received ``minute`` minutes after :data:`MIDNIGHT`."""
    timestamp = MIDNIGHT + timedelta(minutes=minute)
    defaults = {
        "uuid": "u",
        "store": "cardmarket",
        "path": "retail.normal",
        "quote_date": "2026-01-05",
    }
    return (
        {
            "quote_id": quote_id,
            "price": price,
            "quoted_at": timestamp,
            "received_at": timestamp,
        }
        | defaults
        | overrides
    )


def query_folder(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in TABLES:
                connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def run_spec_sql(data_dir: str, plan: str) -> pa.Table:
    """Run a plan's reference SQL against the tables in ``data_dir``."""
    return query_folder(data_dir, spec_sql(plan))


def rows_of(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect a result as sorted tuples, optionally selecting only ``columns``."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_rows(
        zip(*(table[column].to_pylist() for column in columns or table.column_names))
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort by non-float values first, so that floating-point error cannot reorder rows."""

    def sort_key(row: tuple) -> tuple:
        non_floats = [
            (1, _sortable(value)) if value is not None else (0,)
            for value in row
            if not isinstance(value, float)
        ]
        floats = [
            (index, f"{value:.8e}")
            for index, value in enumerate(row)
            if isinstance(value, float)
        ]
        return [index for index, _ in floats], non_floats, floats

    return sorted(rows, key=sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list[tuple]
) -> None:
    """Assert that rows match, ignoring order. Floats are compared with a tolerance, other values exactly."""
    actual_rows = rows_of(actual)
    expected_rows = (
        sort_rows(expected) if isinstance(expected, list) else rows_of(expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if len(actual_row) != len(expected_row) or not all(
            map(_same_value, actual_row, expected_row)
        ):
            raise AssertionError(f"found {actual_row}, expected {expected_row}")
    if len(actual_rows) != len(expected_rows):
        raise AssertionError(
            f"found {len(actual_rows)} rows, expected {len(expected_rows)}"
        )


def _sortable(value: object) -> object:
    return repr(value) if isinstance(value, list) else value


def _same_value(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted
