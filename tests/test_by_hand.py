"""Edge case tests for analyses and audits, with hand-computed expected results."""

from __future__ import annotations

import math
import statistics
from datetime import date, timedelta
from decimal import Decimal

import pytest

from binderlake.plans.creep.complexity import keyword_use_by_year
from binderlake.plans.creep.power import power_creep_by_year
from binderlake.plans.market import colors, feed, history, stores
from binderlake.plans.quality import audits
from binderlake.plans.valuation import characteristics, printings
from binderlake.plans.warehouse import maintenance
from tests.support import (
    MONDAY,
    assert_same_rows,
    document,
    make_dataframes,
    normal_prices,
    price_row,
    quote_row,
)


def day(offset: int) -> date:
    return MONDAY + timedelta(offset)


def series(card_id: str, *prices: float | None) -> list[dict]:
    """Build daily price rows starting on Monday, skipping days whose price is None."""
    return [
        price_row(card_id, offset, price)
        for offset, price in enumerate(prices)
        if price is not None
    ]


def make_catalog(**sets: list[dict]) -> list[dict]:
    return [document(1, {code: {"cards": cards} for code, cards in sets.items()})]


def test_spike_requires_over_twofold_change_from_median_and_seven_days_of_history(
    spark,
):
    prices = [
        *series("exactly twice", *[2] * 7, 4),
        *series("above", *[2] * 7, 4.01),
        *series("exactly half", *[2] * 7, 1),
        *series("six days", *[2] * 6, 9),
        *series("even count", 1, 1, 1, 1, 1.01, 1.01, 1.01, 1.01, 0.5),
        *series("fourteenth day", 2, *[None] * 7, *[2] * 6, 9),
        *series("fifteenth day", 2, *[None] * 8, *[2] * 6, 9),
        *series("free", *[0] * 7, 5),
    ]
    assert_same_rows(
        history.price_spikes(spark, make_dataframes(spark, card_price=prices * 2)),
        [
            ("above", day(7), Decimal("4.01"), 2, 7, "up"),
            ("even count", day(8), Decimal("0.5"), Decimal("1.005"), 8, "down"),
            ("fourteenth day", day(14), 9, 2, 7, "up"),
        ],
    )


def test_price_calendar_forward_fills_to_global_max_date(spark):
    prices = [
        *series("a", 1, None, 0),
        price_row("a", 0, 3),
        *series("b", None, None, None, 5),
    ]
    assert_same_rows(
        history.fill_price_calendar(spark, make_dataframes(spark, card_price=prices)),
        [
            ("a", day(0), 3, 0),
            ("a", day(1), 3, 1),
            ("a", day(2), 0, 0),
            ("a", day(3), 0, 1),
            ("b", day(3), 5, 0),
        ],
    )


def test_week_requires_three_rows_and_ends_on_sunday(spark):
    prices = [
        price_row("a", *row) for row in ((0, 1), (0, 2), (6, 6), (7, 9), (8, 9))
    ] + series("b", 4) * 3
    assert_same_rows(
        history.weekly_card_prices(spark, make_dataframes(spark, card_price=prices)),
        [
            ("a", MONDAY, 3, 3.0, math.sqrt(7), 1, 6, 2, 6),
            ("b", MONDAY, 3, 4.0, 0.0, 4, 4, 4, 4),
        ],
    )


def test_price_index_and_returns_use_only_consecutive_days(spark):
    source = make_dataframes(
        spark,
        card_price=[
            *series("a", 1, 2, 2, 0),
            *series("b", 3, None, 6, 3),
            *series("unknown", 1, 9),
        ],
        card_mana=[{"card_id": "a", "color_id": " "}, {"card_id": "b"}],
    )
    chain_links = [(0, 1.0, 100.0), (1, 2.0, 200.0), (1, 1.0, 200.0), (2, 3 / 8, 75.0)]
    expected_index = [
        ("Colorless", day(offset), *link) for offset, link in enumerate(chain_links)
    ]
    assert_same_rows(colors.color_price_index(spark, source), expected_index)
    assert_same_rows(
        colors.return_volatility_by_color(spark, source),
        [(MONDAY, "Colorless", 3, 0.0, math.log(2))],
    )


def test_store_gaps_and_foil_premium_require_valid_date_and_two_positive_quotes(spark):
    dates = [*(str(day(offset)) for offset in range(5)), "2026-02-30"]
    first_series, second_series = (
        dict(zip(dates, quotes)) for quotes in ((1, 4, 2, 2, 0, 1), (2, 1, 2, 8, 5, 7))
    )
    paper = {
        "cardmarket": {"retail": {"normal": first_series, "foil": second_series}},
        "manapool": {"retail": {"normal": second_series}},
    }
    source = make_dataframes(spark, price_files=[document(1, {"u": {"paper": paper}})])
    expected_gaps = [(MONDAY, "cardmarket", "manapool", 4, 2, 1, 0.5**0.25, 6.0)]
    assert_same_rows(stores.store_price_gaps(spark, source), expected_gaps)
    assert_same_rows(
        stores.foil_premium(spark, source), [("cardmarket", MONDAY, 4, 1, 1.5, 1)]
    )


def test_quotes_join_latest_stored_price_as_of_quote_date(spark):
    quotes = [quote_row(i, 0, 6.0, quote_date=str(day(i))) for i in range(4)]
    stored_prices = [*series("u", None, 2, None, 0), price_row("u", 1, 3)]
    source = make_dataframes(
        spark,
        quote_feed=[*quotes, quotes[1], quote_row(9, 0, -1.0)],
        card_price=stored_prices,
    )
    expected_matches = [
        (None, None, None),
        (day(1), 3, 2.0),
        (day(1), 3, 2.0),
        (day(3), 0, None),
    ]
    expected = [
        (i, "u", day(i), 6.0, *match) for i, match in enumerate(expected_matches)
    ]
    assert_same_rows(feed.quotes_against_stored_price(spark, source), expected)


@pytest.fixture(scope="module")
def four_cards(spark) -> dict:
    cards = {
        "a": (2000, "FLYING, flying", "Elf, Elf", "G", 1),
        "b": (2000, None, " Elf ,Orc", "G", 2),
        "c": (2001, "Flashback", "Orc,,elf", "G", 2),
        "d": (2003, "flash flying", None, None, 7),
    }
    stats = {"power": "1", "toughness": "1"}
    return make_dataframes(
        spark,
        card=[
            {"card_id": card_id, "print_date": date(row[0], 1, 1), "text": row[1]}
            | stats
            for card_id, row in cards.items()
        ],
        card_types=[
            {"card_id": card_id, "types": "Creature", "sub_types": row[2]}
            for card_id, row in cards.items()
        ],
        card_mana=[
            {"card_id": card_id, "cmc": 2, "colors": row[3]}
            for card_id, row in cards.items()
        ],
        card_price=[
            price
            for card_id, row in cards.items()
            for price in series(card_id, 99, row[4])
        ],
        keyword_terms=[{"term": term} for term in ("Flying", "Flash", "Ward")],
    )


def test_price_cube_includes_all_subtotals(spark, four_cards):
    metrics_by_color = {
        "G": (3, 5, 5 / 3, 2.0),
        "Colorless": (1, 7, 7.0, 7.0),
        None: (4, 12, 3.0, 2.0),
    }
    expected = [
        (color, bucket, card_type, *metrics)
        for color, metrics in metrics_by_color.items()
        for bucket in ("0-2", None)
        for card_type in ("Creature", None)
    ]
    assert_same_rows(characteristics.price_cube(spark, four_cards), expected)


def test_subtypes_with_equal_medians_share_a_rank(spark, four_cards):
    expected = [
        ("Elf", 2, Decimal("1.5"), 2, "b", 3),
        ("Orc", 2, 2, 2, "b", 1),
        ("elf", 1, 2, 2, "c", 1),
    ]
    assert_same_rows(characteristics.price_by_subtype(spark, four_cards), expected)


def test_keyword_price_premium_and_usage_by_year(spark, four_cards):
    expected_premiums = [
        ("Flying", 2, 4.0, 4.0, 2.0, 2.0),
        ("Flash", 2, 4.5, 4.5, 1.5, 3.0),
        ("Ward", 0, None, None, 3.0, None),
    ]
    assert_same_rows(
        characteristics.keyword_price_premium(spark, four_cards), expected_premiums
    )
    assert_same_rows(
        keyword_use_by_year(spark, four_cards),
        [
            ("Flying", 2000, 1, 0.5, 2000),
            ("Flying", 2003, 1, 1.0, 2000),
            ("Flash", 2001, 1, 1.0, 2001),
            ("Flash", 2003, 1, 1.0, 2001),
        ],
    )


def test_rank_correlation_uses_average_ranks_for_ties(spark, four_cards):
    expected = statistics.correlation([1.5, 1.5, 3, 4], [1, 2.5, 2.5, 4])
    assert_same_rows(
        characteristics.print_date_price_correlation(spark, four_cards),
        [(2, 4, expected)],
    )


def test_power_creep_does_not_count_tie_as_new_maximum(spark, four_cards):
    expected = [
        (2, 2000, 2, 2.5, 3, None, 0),
        (2, 2001, 1, 3.0, 3, 2.5, 0),
        (2, 2003, 1, 4.0, 4, 8 / 3, 1),
    ]
    assert_same_rows(power_creep_by_year(spark, four_cards), expected)


@pytest.fixture(scope="module")
def reprints(spark) -> dict:
    set_a = [
        ("One", "a"),
        ("Two", "absent"),
        ("Three", None),
        ("Four", "blank"),
        ("Twin", "a"),
    ]
    set_b = [("One", "c"), ("One", "b"), ("Two", "d"), ("Two", "d")]
    sets = {
        code: [{"name": name, "uuid": uuid} for name, uuid in cards]
        for code, cards in (("A", set_a), ("B", set_b))
    }
    payloads = {
        "a": normal_prices(
            {"2026-01-05": 9, "2026-01-06": 5, "2026-01-07": None, "soon": 1}
        ),
        "b": normal_prices({"2026-01-05": 2}),
        "c": normal_prices({"2026-01-05": 2}),
        "d": normal_prices({"never": 1}),
        "blank": normal_prices({}),
    }
    catalog = make_catalog(**sets, C=[{"uuid": "absent"}])
    return make_dataframes(
        spark, catalog_files=catalog, price_files=[document(1, payloads)]
    )


def test_set_values_and_cheapest_printing(spark, reprints):
    expected_values = [
        ("A", 3, 1, 5, 5, "a"),
        ("B", 3, 2, 4, 2, "b"),
        ("C", 1, 0, None, None, None),
    ]
    assert_same_rows(printings.set_values(spark, reprints), expected_values)
    expected_cheapest = [("One", 3, 2, 5, "b", 5), ("Twin", 1, 5, 5, "a", 5)]
    assert_same_rows(printings.cheapest_printing(spark, reprints), expected_cheapest)


def test_audits_report_dump_overlap_and_dropped_names(spark, reprints):
    assert_same_rows(audits.overlap_counts(spark, reprints), [(1, 2, 4, 4, 3)])
    assert_same_rows(
        audits.dropped_names(spark, reprints),
        [
            ("Two", "absent", "no_payload", 1, "d"),
            ("Three", None, "no_id", 0, None),
            ("Four", "blank", "no_series", 0, None),
            (None, "absent", "no_payload", 0, None),
        ],
    )


def test_reprint_conflicts_distinguish_nulls_empty_strings_and_list_order(spark):
    cards = [
        {"name": "One", "types": ["A", "B"], "convertedManaCost": 2},
        {"name": "One", "types": ["B", "A"], "convertedManaCost": "2.0", "text": ""},
        {"name": "One", "types": ["A", "B"], "convertedManaCost": 2, "text": "New"},
        {"name": "one", "text": "Other"},
    ]
    conflicts_df = audits.reprint_conflicts(
        spark, make_dataframes(spark, catalog_files=make_catalog(A=cards))
    )
    assert_same_rows(
        conflicts_df, [("One", "text", 3, 3, 2), ("One", "types", 2, 3, 1)]
    )


def test_release_date_audit_groups_by_json_type_and_validity(spark):
    dates = [
        None,
        " 2001-02-03 ",
        "2004-01-01",
        "2001-2-3",
        " ",
        {"date": "", "text": "2002-01-01"},
        [1, "x"],
        [],
        7,
    ]
    cards = [{"name": "One", "originalReleaseDate": value} for value in dates]
    undated_groups = [
        ("absent", "none"),
        ("string", "invalid"),
        ("string", "none"),
        ("list", "invalid"),
        ("list", "none"),
    ]
    assert_same_rows(
        audits.audit_release_dates(
            spark, make_dataframes(spark, catalog_files=make_catalog(A=cards))
        ),
        [
            ("string", "dated", 2, 1, date(2001, 2, 3), date(2004, 1, 1)),
            ("object", "dated", 1, 1, date(2002, 1, 1), date(2002, 1, 1)),
            *(
                (*group, 1, 1, None, None)
                for group in [*undated_groups, ("other", "invalid")]
            ),
        ],
    )


def test_upserts_report_action_per_row(spark):
    incoming_ids = ("new", "same", "changed")
    existing_ids = ("same", "changed", "old")
    source = make_dataframes(
        spark,
        catalog_files=make_catalog(
            A=[{"name": card_id, "uuid": card_id} for card_id in incoming_ids]
        ),
        price_files=[
            document(
                1,
                {card_id: normal_prices({str(MONDAY): 2}) for card_id in incoming_ids},
            )
        ],
        card=[
            {
                "card_id": card_id,
                "name": card_id,
                "is_funny": False,
                "text": None if card_id == "same" else "x",
            }
            for card_id in existing_ids
        ],
        card_types=[],
        card_mana=[
            {"card_id": card_id, "cmc": 0, "mana_cost": "", "mana_value": 0}
            for card_id in existing_ids
        ],
        card_price=[
            *series("same", 1),
            *series("same", 2),
            price_row("changed", 0, 2, "A"),
            *series("old", 3),
        ],
    )
    assert_same_rows(
        maintenance.upsert_cards(spark, source).select(
            "card_id", "action", "changed_columns"
        ),
        [
            ("new", "inserted", []),
            ("same", "unchanged", []),
            ("changed", "updated", ["text"]),
            ("old", "kept", []),
        ],
    )
    assert_same_rows(
        maintenance.upsert_card_prices(spark, source).select(
            "card_id", "price", "old_price", "action"
        ),
        [
            ("new", 2, None, "inserted"),
            ("same", 2, 2, "unchanged"),
            ("changed", 2, 2, "updated"),
            ("old", 3, 3, "kept"),
        ],
    )
