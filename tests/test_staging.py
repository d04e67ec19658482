"""Test the four staging tables, the denormalized price history and the quarantine using a handwritten dump."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from binderlake.plans.warehouse import staging
from tests.support import (
    MONDAY,
    document,
    make_dataframes,
    normal_prices,
    rows_of,
    write_tables,
)

DAY = str(MONDAY)
FULL_PRINTING = {
    "name": "Full",
    "uuid": "full",
    "isFunny": True,
    "layout": "split",
    "text": "Flying\n",
    "originalReleaseDate": {"value": " 2020-02-29 "},
    "power": "*",
    "toughness": "1+*",
    "subtypes": ["Elf", None],
    "types": "Creature",
    "supertypes": [],
    "colorIdentity": list("WUBRGC"),
    "colors": ["W", "U"],
    "convertedManaCost": 2.5,
    "manaValue": "3.5",
    "manaCost": "{W/U}" * 4 + "{G}",
    "printings": ["A", "B"],
}
PRINTINGS = [
    FULL_PRINTING,
    FULL_PRINTING | {"uuid": "reprint"},
    {
        "name": "Twin one",
        "uuid": "twin",
        "originalReleaseDate": "2021-02-29",
        "printings": ["FIRST"],
        "power": "1000",
    },
    {"name": None, "uuid": "twin", "printings": ["LAST"]},
    {"name": "Unpriced", "uuid": "unpriced"},
]
PAYLOADS = {
    "full": normal_prices(
        {DAY: 2.675, "2026-02-30": 1, "2026-01-06": None, "2026-01-07": 999_999.996}
    ),
    "twin": {
        "paper": {
            "manapool": {"foil": {"normal": {DAY: 4}}},
            "tcgplayer": {"retail": {"foil": {DAY: 1}}},
        }
    },
    "reprint": normal_prices({DAY: 9}),
}


@pytest.fixture(scope="module")
def dumps(tmp_path_factory) -> str:
    files = {
        "catalog_files": [document(1, {"A": {"cards": PRINTINGS}})],
        "price_files": [document(1, PAYLOADS)],
    }
    return write_tables(tmp_path_factory.mktemp("dumps"), **files)


def test_card_table(spark, dumps):
    assert rows_of(staging.card_table(spark, dumps)) == [
        ("full", "Full", True, "split", "Flying\n", date(2020, 2, 29), "*", "1+*"),
        ("twin", None, False, None, None, None, None, None),
        ("twin", "Twin one", False, None, None, None, "1000", None),
    ]


def test_card_types_table(spark, dumps):
    expected = [
        ("full", "Elf, None", "Creature", ""),
        *[("twin", None, None, None)] * 2,
    ]
    assert rows_of(staging.card_types_table(spark, dumps)) == expected


def test_card_mana_table(spark, dumps):
    expected = [
        ("full", "W,U,B,R,G,", "W,U", 2, "{W/U}" * 4, 4),
        *[("twin", None, None, 0, "", 0)] * 2,
    ]
    assert rows_of(staging.card_mana_table(spark, dumps)) == expected


def test_card_price_table(spark, dumps):
    assert rows_of(staging.card_price_table(spark, dumps)) == [
        ("full", Decimal("2.67"), MONDAY, "A,B"),
        ("full", 1_000_000, date(2026, 1, 7), "A,B"),
        ("twin", Decimal("2.50"), MONDAY, "LAST"),
    ]


def test_history_preserves_duplicate_ids_invalid_dates_and_null_prices(spark, dumps):
    history = staging.card_price_history(spark, dumps)
    assert rows_of(
        history, "name", "print_date", "uuid", "date", "is_foil_price", "price"
    ) == [
        (None, None, "twin", DAY, True, Decimal("2.50")),
        ("Full", "2020-02-29T00:00:00Z", "full", DAY, False, Decimal("2.67")),
        ("Full", "2020-02-29T00:00:00Z", "full", "2026-01-06", False, None),
        ("Full", "2020-02-29T00:00:00Z", "full", "2026-01-07", False, 1_000_000),
        ("Full", "2020-02-29T00:00:00Z", "full", "2026-02-30", False, 1),
        ("Twin one", None, "twin", DAY, True, Decimal("2.50")),
    ]


def test_violations_are_reported_per_row_for_duplicate_ids(spark, dumps):
    assert rows_of(staging.rejected_rows(spark, dumps)) == [
        (
            "card",
            "twin",
            None,
            None,
            None,
            ["card.card_id.primary_key", "card.name.not_null"],
        ),
        (
            "card",
            "twin",
            "Twin one",
            None,
            None,
            ["card.card_id.primary_key", "card.power.max_length"],
        ),
        (
            "price",
            "full",
            None,
            date(2026, 1, 7),
            1_000_000,
            ["card_price.price.range"],
        ),
        ("price", "twin", None, MONDAY, Decimal("2.50"), ["card_rejected"]),
    ]


def test_long_id_violates_max_length_in_every_table(spark):
    long_id = "x" * 51
    tables = make_dataframes(
        spark,
        catalog_files=[
            document(1, {"A": {"cards": [{"name": "Long", "uuid": long_id}]}})
        ],
        price_files=[document(1, {long_id: normal_prices({DAY: -2e6})})],
    )
    assert rows_of(staging.rejected_rows(spark, tables), "card_id", "rules") == [
        (
            long_id,
            [
                f"{table}.card_id.max_length"
                for table in ("card", "card_mana", "card_types")
            ],
        ),
        (
            long_id,
            [
                "card_price.card_id.max_length",
                "card_price.price.range",
                "card_rejected",
            ],
        ),
    ]
