"""Test fuzzy matching of requested names against a reference Levenshtein implementation. All names are synthetic."""

from __future__ import annotations

from datetime import date
from random import Random

import pyarrow as pa

from binderlake.operators.spelling import fuzzy_match_names
from binderlake.plans.dumps.requests import resolve_card_requests
from tests.support import document, make_dataframes, normal_prices, rows_of


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for source_char in source:
        prev_row, row = row, [row[0] + 1]
        for pos, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[pos] + (source_char != target_char),
                    prev_row[pos + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def test_fuzzy_match_finds_all_closest_names(spark):
    rng, alphabet = Random(0), "ab é😀"

    def add_typos(name: str) -> str:
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(name) + 1)
            name = (
                name[:pos]
                + rng.choice(["", *alphabet])
                + name[pos + rng.randrange(2) :]
            )
        return name

    known = sorted(
        {"".join(rng.choices(alphabet, k=length)) for length in [*range(1, 34)] * 3}
    )
    known = sorted({*known, *map(add_typos, known)} - {""})
    queries, expected = sorted({add_typos(name) for name in known * 5} - {""}), []
    for query in queries:
        distances = {
            name: edit_distance(query, name)
            for name in known
            if abs(len(name) - len(query)) <= 2
        }
        min_distance = min([2, *distances.values()])
        expected += [
            (query, name, distance)
            for name, distance in distances.items()
            if distance == min_distance
        ]
    input_dfs = (
        spark.createDataFrame(pa.table(column))
        for column in ({"wanted": queries}, {"known": known})
    )
    assert {distance for *_, distance in expected} == {0, 1, 2}
    assert rows_of(fuzzy_match_names(*input_dfs)) == expected


def test_requests_prefer_exact_match_then_lexicographic_order(spark):
    cards = [
        {"name": name, "uuid": f"id {name}"}
        for name in ("Storm", "storm", "Stork", "Élan", "  ", None)
    ]
    payloads = {
        "id Storm": normal_prices(
            {"2026-01-05": 1, "2026-01-06": 2, "2026-01-07": None, "later": 3}
        )
    }
    requested_names = [
        "storm",
        " STORM ",
        "storn",
        "élan",
        "Stormier",
        " ",
        None,
        "x",
        "storn",
    ]
    tables = make_dataframes(
        spark,
        catalog_files=[document(1, {"S": {"cards": cards}})],
        price_files=[document(1, payloads)],
        card_requests=[
            {"request_id": i, "name": name, "uuid": "id Stork"}
            for i, name in enumerate(requested_names)
        ],
    )
    assert rows_of(resolve_card_requests(spark, tables)) == [
        (0, "storm", "id storm", 0, 2, None, None),
        (1, "Storm", "id Storm", 0, 2, date(2026, 1, 6), 2),
        (2, "Stork", "id Stork", 1, 3, None, None),
        (3, "Élan", "id Élan", 1, 1, None, None),
        *((request_id, None, None, None, 0, None, None) for request_id in (4, 5, 6, 7)),
        (8, "Stork", "id Stork", 1, 3, None, None),
    ]
