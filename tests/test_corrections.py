"""Tests for warehouse repair, feed merges and change tracking across dumps, with hand-computed expected results."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

import pytest

from binderlake.cli import main
from binderlake.operators.quotes import compute_daily_feed_prices
from binderlake.plans.market.restatements import price_restatements
from binderlake.plans.market.stores import store_mix_effect
from binderlake.plans.quality.drift import audit_dump_schema
from binderlake.plans.warehouse.feed import price_history_from_feed
from binderlake.plans.warehouse.repair import repair_warehouse
from binderlake.sources.store import TableStore
from tests.support import (
    MONDAY,
    assert_same_rows,
    document,
    make_dataframes,
    normal_prices,
    price_row,
    quote_row,
    rows_of,
    run_spec_sql,
)


def day(offset: int) -> date:
    return MONDAY + timedelta(offset)


def stop(*_, **__):
    raise InterruptedError


@pytest.fixture
def appended(spark) -> dict:
    prices = [price_row("a", 0, 2, "X")] * 3 + [
        price_row("a", 0, 2),
        price_row("a", 0, 1, "Z"),
    ] * 2
    prices += [price_row("a", 1, 0), price_row("a", 40, 5), *[price_row("A", 0, 9)] * 2]
    cards = [
        {"card_id": card_id, "types": card_id} for card_id in ("a", "unpriced", "a ")
    ]
    return make_dataframes(
        spark, card=cards[:2], card_types=cards, card_mana=cards[:1], card_price=prices
    )


def test_repair_quarantines_invalid_rows_and_is_idempotent(spark, appended, tmp_path):
    expected = [
        ("card_price", "A", day(0), 9, None, "orphan", 2, None),
        ("card_price", "a", day(0), 1, "Z", "conflict", 2, 2),
        ("card_price", "a", day(0), 2, None, "conflict", 2, 2),
        ("card_price", "a", day(0), 2, "X", "repeat", 2, 2),
        ("card_types", "a ", None, None, None, "orphan", 1, None),
    ]
    assert rows_of(repair_warehouse(spark, appended, tmp_path)) == expected
    store = TableStore(spark, tmp_path)
    assert rows_of(store["card_price"]) == [
        ("a", 0, day(1), None),
        ("a", 2, day(0), "X"),
        ("a", 5, day(40), None),
    ]
    assert rows_of(store["removed_card_types"], "types", "reason") == [("a ", "orphan")]
    main(["repair", "--warehouse", str(tmp_path)])
    assert TableStore(spark, tmp_path).version == store.version


def test_feed_fills_only_dates_missing_from_dumps(spark, tmp_path, monkeypatch):
    quote_data = [("old", 0, 7), ("old", 1, 8), ("old", 2, 9), ("old", 3, 10**6)]
    quote_data += [("new", 5, 3), ("bare", 0, 4), ("Old", 0, 1)]
    quotes = [
        quote_row(price, 0, price, uuid=uuid, quote_date=str(day(offset)))
        for uuid, offset, price in quote_data
    ]
    printings = [
        {"name": name, "uuid": name, "printings": ["NEW"]} for name in ("old", "new")
    ]
    tables = make_dataframes(
        spark,
        quote_feed=quotes * 2,
        card=[{"card_id": "old"}, {"card_id": "bare"}],
        card_price=[
            price_row("old", -60, 6, "OLDER"),
            price_row("old", 0, 0, "OLD"),
            price_row("old", 1, 1, "OLD"),
        ],
        catalog_files=[document(1, {"S": {"cards": printings}})],
        price_files=[
            document(
                1,
                {
                    "old": normal_prices({str(day(1)): 2}),
                    "new": normal_prices({"undated": 1}),
                },
            )
        ],
    )
    expected = [
        ("bare", day(0), 4, None, "feed", 4),
        ("new", day(5), 3, None, "feed", 3),
        ("old", day(-60), 6, "OLDER", "stored", None),
        ("old", day(0), 0, "OLD", "stored", 7),
        ("old", day(1), 2, "NEW", "dump", 8),
        ("old", day(2), 9, "NEW", "feed", 9),
    ]
    for _ in range(2):
        assert rows_of(price_history_from_feed(spark, tables, tmp_path)) == expected
    merged_store = TableStore(spark, tmp_path)
    expected_rejected = [("Old", ["unknown_card"]), ("old", ["price_range"])]
    assert (
        rows_of(merged_store["rejected_feed_prices"], "card_id", "reasons")
        == expected_rejected
    )

    corrected_tables = tables | make_dataframes(
        spark, quote_feed=[quote_row(9, 5, 0.5, uuid="bare")]
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(TableStore, "publish", stop)
        price_history_from_feed(spark, corrected_tables, tmp_path)
    assert TableStore(spark, tmp_path).tables == merged_store.tables
    expected[0] = ("bare", day(0), Decimal("0.5"), None, "feed", Decimal("0.5"))
    assert (
        rows_of(price_history_from_feed(spark, corrected_tables, tmp_path)) == expected
    )


def test_daily_feed_prices_match_streaming_spec(spark, awkward_dir):
    daily_prices_df = compute_daily_feed_prices(
        spark.read.parquet(f"{awkward_dir}/quote_feed.parquet")
    )
    assert_same_rows(daily_prices_df, run_spec_sql(awkward_dir, "stream_daily_prices"))


def test_restatements_compare_each_file_with_previous_file(spark):
    payloads = {
        1: normal_prices({"same": 5, "moved": 1, "gone": 0, "filled": None}),
        4_095: normal_prices({"same": 5.0, "moved": 2, "gone": None, "filled": 3}),
        4_096: normal_prices({"same": 5, "moved": 2, "filled": 3}) | {"online": 1},
        9_000: "blank",
        9_001: normal_prices({"same": 5}, "manapool"),
    }
    files = [
        document(file_id, {"u": payload, str(file_id): payloads[1]}, minute=-file_id)
        for file_id, payload in payloads.items()
    ]
    changes_df = price_restatements(spark, make_dataframes(spark, price_files=files))
    assert rows_of(
        changes_df,
        "file_id",
        "previous_file_id",
        "store",
        "date",
        "change",
        "old_quote",
        "new_quote",
    ) == [
        (4_095, 1, "cardmarket", "gone", "withdrawn", 0, None),
        (9_000, 4_096, "cardmarket", "filled", "withdrawn", 3, None),
        (9_000, 4_096, "cardmarket", "moved", "withdrawn", 2, None),
        (9_000, 4_096, "cardmarket", "same", "withdrawn", 5, None),
        (4_095, 1, "cardmarket", "moved", "changed", 1, 2),
        (4_095, 1, "cardmarket", "filled", "added", None, 3),
        (9_001, 9_000, "manapool", "same", "added", None, 5),
    ]


def test_store_entry_and_exit_are_attributed_to_mix_effect(spark):
    low_prices = {
        "retail": {
            "normal": {
                str(day(0)): 1,
                str(day(1)): 2,
                str(day(3)): 1,
                str(day(5)): 9,
                "never": 4,
            }
        }
    }
    high_prices = {"retail": {"normal": {str(day(1)): 6, str(day(2)): 6}}}
    single_store_payload = normal_prices(
        {str(day(0)): 0, str(day(1)): 0.5, str(day(2)): None, str(day(3)): 7}
    )
    payloads = {
        "mixed": {"paper": {"cardmarket": low_prices, "manapool": high_prices}},
        "steady": single_store_payload,
        "none": None,
    }
    assert rows_of(
        store_mix_effect(
            spark, make_dataframes(spark, price_files=[document(1, payloads)])
        )
    ) == [
        ("mixed", 3, 3, 3 + 2 + 5, 1, 2 + 2 + 5),
        ("steady", 1, 0, Decimal("0.5"), Decimal("0.5"), 0),
    ]


def test_schema_audit_flags_unknown_keys_and_type_mismatches(spark):
    cards = [
        {"manaValue": 1.5, "Name": {"deep": 1}},
        {"manaValue": "2", "originalReleaseDate": True},
        "no card",
    ]
    catalogs = [
        document(7, {"S": {"cards": cards, "tokens": cards}}),
        document(3, {"S": {"cards": cards[:1] * 2}}),
    ]
    payload = {
        "paper": {
            "manapool": {"retail": {"normal": {"day": 1}, "foil": []}, "foil": None},
            "other": 5,
        }
    }
    tables = make_dataframes(
        spark,
        catalog_files=catalogs,
        price_files=[document(1, {"u": payload, "v": [payload]})],
    )
    assert rows_of(audit_dump_schema(spark, tables)) == [
        ("catalog", "Name", "object", 3, 2, 3, "unread"),
        ("catalog", "manaValue", "number", 3, 2, 3, "ok"),
        ("catalog", "manaValue", "string", 1, 1, 7, "mistyped"),
        ("catalog", "originalReleaseDate", "boolean", 1, 1, 7, "ok"),
        ("prices", "paper", "object", 1, 1, 1, "ok"),
        ("prices", "paper.manapool", "object", 1, 1, 1, "ok"),
        ("prices", "paper.manapool.foil", "null", 1, 1, 1, "ok"),
        ("prices", "paper.manapool.retail", "object", 1, 1, 1, "ok"),
        ("prices", "paper.manapool.retail.foil", "list", 1, 1, 1, "mistyped"),
        ("prices", "paper.manapool.retail.normal", "object", 1, 1, 1, "ok"),
        ("prices", "paper.other", "number", 1, 1, 1, "unread"),
    ]
