"""Adversarial and corrupted JSON files for testing chunked reads."""

from __future__ import annotations

from pathlib import Path
from random import Random

from tests.support import document, normal_prices


def make_adversarial_document(rng: Random) -> dict:
    """Build a synthetic document whose strings contain the delimiters and escapes that the splitter scans for."""

    def make_string() -> str:
        return "".join(
            rng.choices(
                ['"', "\\", "{", "}", "[", "]", ",", "é", '"data":{', "\\" * 9], k=6
            )
        )

    nested_data = {"data": {"a": 1, "b": make_string()}}
    data = {
        f"{i}{make_string()}": rng.choice(
            [None, make_string(), [make_string(), nested_data]]
        )
        for i in range(25)
    }
    return {
        "meta": nested_data,
        'x"data': {"a": 1, "b": 2},
        "data": data | {"z": "\\" * 700},
        "y": [1, 2],
    }


def write_corrupted_dumps(root: Path) -> Path:
    """Write synthetic catalog and price dumps containing valid, duplicate and deliberately corrupted JSON files."""
    mutations = [
        lambda body: body,
        lambda body: body[:-70],
        lambda body: body[:-200] + body[-200:].replace(": {", ": oops{", 1),
        lambda body: body.replace('"data"', '"other"'),
        lambda body: body.replace('"data"', '"other"').replace("}, ", "} ", 3),
        lambda body: body[:-2] + " " * 300 + "," + body[-2:],
        lambda body: f"[{body}, {body}]",
        lambda body: f'{body[:-1]}, "pad": {list(range(200))}, "meta": {{"date": "2026-05-01"}}}}',
        lambda _: '{"data": {"tiny": null}}',
        lambda _: "",
    ]
    entry_factories = {
        "catalog_files": lambda name: {"cards": [{"name": name, "uuid": name}]},
        "price_files": lambda name: normal_prices({"2026-01-05": len(name)}),
    }
    for dump, make_entry in entry_factories.items():
        (root / dump).mkdir()
        for file_id, mutate in enumerate(mutations, start=1):
            names = ["shared", *(f"card {file_id}.{i}" for i in range(12))]
            (root / dump / f"{file_id}.json").write_text(
                mutate(document(0, {name: make_entry(name) for name in names})["body"])
            )
        (root / dump / "20.json").write_text((root / dump / "1.json").read_text())
    return root
