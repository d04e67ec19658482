"""Small edge-case tables covering ties, boundary values, skewed keys and malformed records.

All data is synthetic, including the deliberately corrupted documents.
"""

from __future__ import annotations

import json
import math
from datetime import date, timedelta
from random import Random

from binderlake.operators.prices import PATHS, STORES
from tests.support import MIDNIGHT, price_row, quote_row

IDS = [f"id{i:02}" for i in range(60)] + [
    "",
    " id01",
    "ID01",
    "x" * 51,
    "￮",
    "\U0001f600",
]
NAMES = [f"Name {i}" for i in range(45)] + [
    None,
    "",
    "name 1",
    "Café",
    "Café",
    "n" * 151,
]
TERMS = [
    "Ember",
    "Embercall",
    "mend",
    "Dusk rite",
    "Gale-sworn",
    "Élan",
    "a.b",
    "unused",
]
TEXTS = [
    None,
    "",
    " ",
    "EMBERCALL",
    "ember, Ember",
    "amend\ndusk  rite",
    "Dusk rite élan \U0001f600",
    "axb gale-sworn",
]
STATS = [
    "0",
    "1",
    "1",
    "2",
    "2",
    "3",
    "3",
    "4",
    "+ 2",
    "2.0",
    "001",
    "1e1",
    "3\t",
    None,
    "",
    "1+*",
    "-0",
    "1.5",
    "1d",
]
DATE_TEXTS = [f"2026-01-{day:02}" for day in (3, 4, 5, 6, 12, 31)] + [
    "2026-02-01",
    "2026-02-30",
    "2026-1-5",
    "",
    "n/a",
]
QUOTES = [
    0.12,
    0.13,
    2.67,
    2.68,
    0.02,
    0.03,
    1,
    1.01,
    1,
    0,
    None,
    999999.995,
    2500000.0,
]
RELEASE_DATES = [
    None,
    "",
    " ",
    "2019-12-31",
    " 2020-01-01\t",
    " 2021-05-06",
    "2020-02-30",
    "2020-1-2",
    "2020-01-02T00:00:00",
    "0000-01-01",
    "2020",
    "[]",
    '{"date": "2020-01-02"}',
    2020,
    True,
    [],
    {},
    [3, "", ["2001-01-01"], "2002-02-02"],
    {"date": 5, "original": " 2003-03-03"},
    {"value": "2004-04-04", "date": "soon"},
    {"text": "2005-05-05", "date": " "},
]
UNREADABLE_BODIES = [
    None,
    "",
    " ",
    "null",
    "<html>busy</html>",
    '{"meta": {"date": "2030-01-01"}}',
    '{"data": null}',
    '{"data": []}',
    '{"data": "{}"}',
    '[{"data": {"id01": {}}}]',
    '{"data": {"id01": {"cards": [{"name": "Lost"}]}}',
    '{"data": {"id01": {"cards": [{"name": "Lost"}]}}} trailing',
    '{"data": {"id01": {}}}{"data": {}}',
    "{'data': {'id01': {}}}",
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for all input tables, deterministically for a given seed."""
    rng = Random(seed)
    return {
        "catalog_files": _random_dump(rng, [_random_sets(rng) for _ in range(14)]),
        "price_files": _random_dump(
            rng,
            [
                {uuid: _random_payload(rng) for uuid in rng.sample(IDS, 25)}
                for _ in range(7)
            ],
        ),
        "quote_feed": _random_quotes(rng),
        "card_price": _random_stored_prices(rng),
        "card_requests": [
            {
                "request_id": request_id,
                "name": rng.choice(NAMES),
                "uuid": rng.choice([*IDS, None, "unknown"]),
            }
            for request_id in range(80)
        ],
        "keyword_terms": [{"term": term, "kind": "ability"} for term in TERMS],
    } | _random_stored_cards(rng)


def _random_dump(rng: Random, payloads: list[dict]) -> list[dict]:
    bodies = [
        json.dumps(
            {
                "data": data,
                "meta": rng.choice(
                    [{"date": "2026-04-10"}, {"date": "2026-13-01"}, None, "none"]
                ),
            },
            indent=rng.choice([None, 1]),
            ensure_ascii=rng.random() < 0.5,
        )
        for data in [*payloads, {}]
    ]
    bodies += [
        bodies[0],
        bodies[0],
        *UNREADABLE_BODIES,
        '{"meta": {"date": "2026-04-09"}, "data": {}}',
    ]
    file_ids = rng.sample([*range(-2, 98), 2**40], len(bodies))
    return [
        {
            "file_id": file_id,
            "received_at": MIDNIGHT + timedelta(hours=rng.randrange(9)),
            "body": body,
        }
        for file_id, body in zip(file_ids, bodies)
    ]


def _random_sets(rng: Random) -> dict:
    def make_set() -> object:
        if rng.random() < 0.2:
            return rng.choice(
                [None, {}, {"cards": None}, {"cards": []}, {"cards": [None]}]
            )
        return {
            "tokens": [{"name": "Token"}],
            "cards": [_random_printing(rng) for _ in range(rng.randint(1, 4))],
        }

    return {f"S{i:02}": make_set() for i in rng.sample(range(45), 3)}


def _random_printing(rng: Random) -> dict:
    colors = [
        None,
        [],
        ["W"],
        ["G", "B"],
        ["B", None],
        ["B", "G", "R", "U"],
        ["B", "G", "R", "U", "W", "Purple"],
    ]
    mana_values = [None, 0, 0.5, 2.5, 3.5, 7.0, "3", " 4.5 ", "x", "1d", "NaN"]
    field_choices = {
        "uuid": [*IDS, None],
        "name": NAMES + ["Hot"] * 20,
        "layout": ["normal"] * 20 + [None, "l" * 51],
        "text": TEXTS,
        "manaCost": [None, "", "{1}{W}", "{1}{W/U}{W/U}{W/U}{W/U}"],
        "power": [*STATS, "2d6+1"],
        "toughness": STATS,
        "isFunny": [None, True, False],
        "convertedManaCost": mana_values,
        "manaValue": mana_values,
        "colorIdentity": colors,
        "colors": colors,
        "types": [
            None,
            [],
            ["Creature"],
            ["Relic", "Creature"],
            ["Creature", "Relic"],
            [None],
        ],
        "subtypes": [None, [], ["Elf", "Elf"], ["It's", None], ["\U0001f600" * 50]] * 4
        + [["s" * 51]],
        "supertypes": [None, [], [], ["Basic"], [None, "Basic"], [None], ["basic"]],
        "printings": [None, [], ["A", None], [f"SET{i}" for i in range(30)]],
        "originalReleaseDate": RELEASE_DATES,
    }
    return {
        key: rng.choice(values)
        for key, values in field_choices.items()
        if rng.random() < 0.97
    }


def _random_payload(rng: Random) -> object:
    def maybe_corrupt(value: object) -> object:
        return (
            value
            if rng.random() < 0.88
            else rng.choice([None, {}, [], "closed", '{"paper": {}}'])
        )

    def make_price_series() -> object:
        return maybe_corrupt(
            {
                day: rng.choice(QUOTES)
                for day in rng.sample(DATE_TEXTS, rng.randint(1, 8))
            }
        )

    def make_store_prices(with_normal: bool) -> object:
        retail = {"foil": make_price_series()} | (
            {"normal": make_price_series()} if with_normal else {}
        )
        foil = (
            {"foil": maybe_corrupt({"normal": make_price_series()})}
            if rng.random() < 0.5
            else {}
        )
        return maybe_corrupt(
            {"currency": "EUR", "retail": maybe_corrupt(retail)} | foil
        )

    has_normal = rng.random() < 0.7
    stores = rng.sample([*STORES, "elsewhere", "TCGPLAYER"], rng.randint(1, 5))
    return maybe_corrupt(
        {
            "paper": maybe_corrupt(
                {
                    name: make_store_prices(has_normal or name not in STORES)
                    for name in stores
                }
            )
        }
    )


def _random_stored_cards(rng: Random) -> dict[str, list[dict]]:
    card_ids = IDS[10:] + [f"old{i}" for i in range(260)]
    boundary_dates = [
        date(year, 1, 1) - timedelta(days_before)
        for year in (2000, 2010, 2020)
        for days_before in (0, 1)
    ]
    print_dates = [
        None,
        *boundary_dates,
        *(date(year, 6, 1) for year in range(1995, 2025, 4)),
    ]
    types = ["Creature"] * 6 + [
        "Relic, CREATURE",
        "Noncreature",
        "Creatures",
        "creatureé",
        "Ritual",
        "",
        None,
    ]
    color_identities = [
        None,
        "",
        " ",
        "\t",
        "W",
        "W",
        ",",
        "B, G",
        "B,G,R,U",
        "B, G,R,U",
        ",,,",
    ]
    return {
        "card": [
            {
                "card_id": card_id,
                "name": rng.choice(NAMES[:45]),
                "is_funny": rng.random() < 0.2,
                "layout": rng.choice(["normal", "split", None]),
                "text": rng.choice([*TEXTS, "long " * rng.randrange(300)]),
                "print_date": rng.choice(print_dates),
                "power": rng.choice(STATS),
                "toughness": rng.choice(STATS[:13]),
            }
            for card_id in card_ids[3:]
        ],
        "card_types": [
            {
                "card_id": card_id,
                "sub_types": rng.choice(
                    [
                        None,
                        "",
                        " , ",
                        "Elf",
                        "Elf, Elf",
                        "elf ,Orc",
                        "Orc,\tImp",
                        card_id,
                    ]
                ),
                "types": rng.choice(types),
                "super_types": rng.choice([None, ""]),
            }
            for card_id in rng.sample(card_ids, len(card_ids) - 12)
        ],
        "card_mana": [
            {
                "card_id": card_id,
                "color_id": rng.choice(color_identities),
                "colors": rng.choice([None, "", "", " ", "G,W", "W,G"]),
                "cmc": rng.choice([-1, 0, 2, 3, 3, 3, 3, 4, 6, 7, 5000]),
                "mana_cost": rng.choice(["", "{1}{W}{W}", "{W/U}{G", "{B}{R}{g}"]),
                "mana_value": 3,
            }
            for card_id in rng.sample(card_ids, len(card_ids) - 12)
        ],
    }


def _random_stored_prices(rng: Random) -> list[dict]:
    rows = [
        price_row("id20", rng.randrange(-40, 40), rng.randrange(400) / 100)
        for _ in range(1500)
    ]
    for card_id in IDS + [f"old{i}" for i in range(90)]:
        base_price = rng.choice([0, 0.01, 1, 1, 2.5, 40])
        start_day = rng.randrange(-45, 20)
        for day in range(start_day, start_day + rng.choice([1, 3, 12, 30])):
            for _ in range(rng.choice([0, 1, 1, 1, 1, 2])):
                price = base_price * rng.choice([1] * 9 + [0, 2, 2, 3, 50])
                rows.append(
                    price_row(
                        card_id, day, price, rng.choice([None, "", "A,B", "A,None"])
                    )
                )
    return rows + [
        price_row("id21", 2, "999999.99"),
        price_row("id22", 2, "-3.50"),
        *rng.sample(rows, 50),
    ]


def _random_quotes(rng: Random) -> list[dict]:
    rows = []
    for quote_id in rng.sample(range(100_000), 2_500):
        uuid = rng.choice(["id20"] * 20 + IDS[:40] + [None])
        foil_only = uuid in IDS[:20] and rng.random() < 0.98
        minute = rng.randrange(-40, 200) * 15 + rng.choice([0, 0, 0, 1 / 60_000_000])
        row = quote_row(
            quote_id,
            minute,
            rng.choice(
                [0.12, 0.13, 0.24, 0.26, 2.67, 2.68] * 6
                + [0.0, -1.0, math.nan, math.inf, None]
            ),
            uuid=uuid,
            store=rng.choice([*STORES * 5, "cardmarket ", None]),
            path=rng.choice(
                [*PATHS[foil_only:] * 6, "retail.foil", "buylist.normal", None]
            ),
            quote_date=rng.choice([*DATE_TEXTS[:7] * 4, *DATE_TEXTS, None]),
        )
        row["received_at"] += timedelta(
            seconds=rng.choice([-5, 0, 0, 600, 601, 200_000])
        )
        rows.append(row if rng.random() < 0.99 else row | {"quoted_at": None})
    return rows + rng.choices(rows, k=100) + [rows[0]] * 50
