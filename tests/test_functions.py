"""Test column expressions on edge cases and against Python reference implementations on generated inputs."""

from __future__ import annotations

import math
import re
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_EVEN, Decimal
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, parse_json, struct
from pyspark.sql.types import DataType

from binderlake.functions import cards, dates, money, text
from binderlake.functions.documents import json_type_of, parse_typed_entries
from binderlake.operators.keywords import DEFAULT_TERMS

hypothesis_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module")
def evaluate(spark):
    """Return a helper that evaluates an expression on a list of inputs loaded into the ``value`` column."""

    def evaluate_expression(expression, data_type, values):
        df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
        return [result for (result,) in df.coalesce(1).select(expression).collect()]

    return evaluate_expression


@pytest.fixture(scope="module")
def check(evaluate):
    def assert_cases(expression, data_type, cases):
        values, expected = zip(*(cases.items() if isinstance(cases, dict) else cases))
        assert evaluate(expression, data_type, values) == list(expected)

    return assert_cases


def test_extract_release_date_text_returns_first_non_blank_string(check):
    cases = {
        '" 2020-01-02\\t"': "2020-01-02",
        '{"date": " ", "value": "2020-01-02"}': "2020-01-02",
        '{"original": "b", "text": "a"}': "a",
        '{"value": "2020-01-02", "date": "soon"}': "soon",
        '[3, "", ["nested"], "2020-01-02"]': "2020-01-02",
        '"[]"': "[]",
        '{"date": 5}': None,
        "[]": None,
        '""': None,
        "null": None,
        None: None,
        "2020": "2020",
    }
    check(dates.extract_release_date_text(parse_json("value")), "string", cases)


def test_json_type_of_treats_quoted_json_as_string(check):
    cases = {
        '"{}"': "string",
        "{}": "object",
        "[]": "list",
        "true": "other",
        "null": "absent",
        None: "absent",
    }
    check(json_type_of(parse_json("value")), "string", cases)


def test_lenient_date_matches_strict_parser_on_fuzzed_dates(evaluate):
    def parse_strict_date(value):
        try:
            return (
                date.fromisoformat(value)
                if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value)
                else None
            )
        except ValueError:
            return None

    rng = Random(0)
    values = ["0000-01-01", "0001-01-01", "9999-12-31", "2020-02-29", "2021-02-29", ""]
    for _ in range(20_000):
        characters = list("2020-01-12")
        for _ in range(rng.randint(1, 3)):
            characters[rng.randrange(10)] = rng.choice([*"0123-+ T\t\n/:٣é", "", "11"])
        values.append("".join(characters))
    assert evaluate(dates.lenient_date("value"), "string", values) == list(
        map(parse_strict_date, values)
    )


def test_lenient_date_accepts_custom_format(check):
    check(
        dates.lenient_date("value", "dd.MM.yyyy"),
        "string",
        {"14.03.2026": date(2026, 3, 14), "n/a": None},
    )


def test_weeks_start_on_monday(check):
    sunday = date(2026, 6, 21)
    monday = date(2026, 6, 22)
    check(
        dates.week_start("value"), "date", {sunday: date(2026, 6, 15), monday: monday}
    )


def test_dates_use_utc_regardless_of_session_time_zone(check):
    timestamps = [
        datetime(2026, 1, 1, 23, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 1, tzinfo=UTC),
    ]
    cases = {timestamp: timestamp.date() for timestamp in timestamps}
    check(dates.to_utc_date("value"), "timestamp", cases)
    check(
        dates.format_iso_timestamp("value"),
        "date",
        {date(2020, 1, 2): "2020-01-02T00:00:00Z", None: None},
    )


def test_fill_default_truncates_even_inside_mana_symbol(check):
    check(
        text.fill_default("value", "", 20),
        "string",
        {None: "", "{1}{W/U}{W/U}{W/U}{W/U}": "{1}{W/U}{W/U}{W/U}{W"},
    )


def test_join_list_distinguishes_null_from_empty(check):
    cases = [
        ([], ""),
        (None, None),
        (["B", None], "B,None"),
        (["\U0001f600"] * 5, "\U0001f600," * 3),
    ]
    check(text.join_list("value", ",", 6), "array<string>", cases)


def test_coerce_int_rounds_half_to_even(check):
    check(
        text.coerce_int("value"),
        "string",
        {"0.5": 0, "2.5": 2, "3.5": 4, "-1.5": -2, None: 0, "x": 0, "NaN": 0},
    )


def test_try_parse_number_rejects_java_specific_literals(check):
    cases = {
        " 3\t": 3.0,
        "-.5e1": -5.0,
        "1d": None,
        "0x1p3": None,
        "inf": None,
        "NaN": None,
        "": None,
    }
    check(text.try_parse_number("value"), "string", cases)


@pytest.mark.parametrize(
    ("data_type", "cases"),
    [
        (
            "double",
            {7.0: "7.0", 2.5: "2.5", 1e7: "10000000.0", 1e-5: "0.00001", None: "None"},
        ),
        ("boolean", {True: "True", False: "False", None: "None"}),
        (
            "array<string>",
            [([], "[]"), (["B", None, "it's"], "['B', None, 'it's']"), (None, "None")],
        ),
    ],
)
def test_format_for_display(check, data_type, cases):
    check(
        text.format_for_display("value", DataType.fromDDL(data_type)), data_type, cases
    )


def test_mean_across_skips_missing_quotes_but_not_zero(check):
    mean = money.mean_across([col("value")[index] for index in range(3)])
    check(
        mean,
        "array<double>",
        [([0.0, None, 3.0], 1.5), ([math.nan, 2.0, None], 2.0), ([None] * 3, None)],
    )


def nearest_cent(amount: float) -> Decimal:
    return Decimal(amount).quantize(Decimal("0.01"), ROUND_HALF_EVEN)


def test_round_cents_is_exact_on_means_of_quotes(evaluate):
    rng = Random(0)
    means = [
        0.125,
        2.675,
        0.025,
        1.005,
        -2.675,
        0.375,
        999999.995,
        2.0**46 + 0.125,
        2.0**52 + 1,
    ]
    for _ in range(50_000):
        quotes = [
            rng.randrange(10 ** rng.randint(1, 9)) / 100
            for _ in range(rng.choice([2, 4]))
        ]
        means.append(sum(quotes) / len(quotes))
    assert evaluate(money.round_cents("value"), "double", means) == list(
        map(nearest_cent, means)
    )


@hypothesis_settings
@given(st.lists(st.floats(-9e15, 9e15), min_size=50, max_size=200))
def test_round_cents_is_exact_on_any_double(evaluate, amounts):
    assert evaluate(money.round_cents("value"), "double", amounts) == list(
        map(nearest_cent, amounts)
    )


def test_round_cents_returns_null_for_invalid_or_out_of_range_values(evaluate):
    assert (
        evaluate(
            money.round_cents("value"),
            "double",
            [None, math.nan, math.inf, 1e16, 1e308],
        )
        == [None] * 5
    )


def test_to_money_and_round_for_report(check):
    check(
        money.to_money("value"),
        "double",
        {2.675: Decimal("2.68"), math.nan: None, 1e6: None},
    )
    check(
        money.round_for_report("value"),
        "double",
        {0.125: Decimal("0.12"), 0.135: Decimal("0.14")},
    )


def test_parse_integer_stat(check):
    valid_cases = {
        " 4 ": 4,
        "+2": 2,
        "+ 2": 2,
        "2.0": 2,
        "001": 1,
        "1e1": 10,
        "3\t": 3,
        "2e9": 2_000_000_000,
    }
    invalid_values = [
        "*",
        "1+*",
        "-1",
        "-0",
        "1.5",
        "?",
        "1d",
        "inf",
        "++1",
        "3e9",
        "",
        None,
    ]
    check(
        cards.parse_integer_stat("value"),
        "string",
        valid_cases | dict.fromkeys(invalid_values),
    )


def test_keyword_points_counts_overlapping_terms_once_each(check):
    cases = {
        "Flashback {2}": 2,
        "Flying, flying": 1,
        "As an additional cost": 1,
        "Destroy target enchantment. Draw a card.": 3,
        " " * 50_000 + "ward": 1,
        None: 0,
    }
    assert len(set(DEFAULT_TERMS)) == 123
    check(cards.keyword_points("value", DEFAULT_TERMS), "string", cases)


@hypothesis_settings
@given(
    st.lists(st.text("abAé ", max_size=30), min_size=20, max_size=40),
    st.sets(st.text("abAÉ ", max_size=6)),
)
def test_find_matching_terms_equals_naive_substring_search(evaluate, texts, terms):
    actual = evaluate(
        cards.find_matching_terms("value", sorted(terms)), "string", texts
    )
    assert list(map(sorted, actual)) == [
        sorted(term for term in terms if term.lower() in value.lower())
        for value in texts
    ]


def test_cmc_bucket(check):
    check(
        cards.cmc_bucket("value"),
        "int",
        {-1: "0-2", 2: "0-2", 3: "3-4", 4: "3-4", 6: "5-6", 7: "7+"},
    )
    check(cards.cmc_bucket("value", [3]), "int", {3: "0-3", 4: "4+"})


def test_has_type_matches_whole_words_and_card_class_matches_substrings(check):
    expression = struct(cards.has_type("value", "creature"), cards.card_class("value"))
    cases = {
        "Relic, CREATURE": (True, "Creature"),
        "Noncreature": (False, "Creature"),
        None: (None, "Non-Creature"),
    }
    check(expression, "string", cases)


def test_colors(check):
    labels = {
        None: "Colorless",
        " ": "Colorless",
        "W": "Mono-colored",
        "B, G,R,U": "4 colors",
    }
    check(cards.color_label(cards.color_count("value")), "string", labels)
    check(
        cards.colors_or_colorless("value"),
        "string",
        {None: "Colorless", "": "Colorless", " ": " "},
    )
    check(
        cards.count_color_pips("value"),
        "string",
        {"{2}{W}{W/U}{g}": [2, 1, 0, 0, 0], "": [0] * 5},
    )


def test_print_era(check):
    cases = {
        date(1999, 12, 31): "pre-2000",
        date(2000, 1, 1): "2000s",
        date(2019, 12, 31): "2010s",
    }
    check(
        cards.print_era("value"),
        "date",
        cases | {date(2020, 1, 1): "2020+", None: None},
    )


def test_parse_typed_entries_isolates_malformed_entries(check):
    # Synthetic documents, deliberately malformed for this test.
    cases = {
        '{"data": {"b": {"x": 1}, "a": null}}': {"b": (1,), "a": None},
        '{"data": {"a": "{\\"x\\": 1}", "b": {"x": 2}, "c": {"x": []}}}': {
            "a": None,
            "b": (2,),
            "c": (None,),
        },
        '{"data": {"a": {"y": 1, "y": 2}, "b": [], "c": {"x": 3}}}': {
            "a": None,
            "b": None,
            "c": (3,),
        },
        ' {"data": {}}\n': {},
        '{"data": {"a": {"x": 1}}': None,
        '{"data": {}}}': None,
        '{"data": {}}, {"data": {}}': None,
    }
    check(parse_typed_entries("value", "struct<x:int>"), "string", cases)
