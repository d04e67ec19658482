"""Tests for parsing JSON dumps into printings and daily prices, using hand-computed expected results."""

from __future__ import annotations

import json
from collections import Counter
from datetime import date
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from binderlake.operators import prices as price_steps
from binderlake.plans.dumps import catalog, prices
from binderlake.plans.quality.audits import audit_dump_files
from binderlake.plans.warehouse.maintenance import get_latest_dump_date
from binderlake.sources.dumps import json_folders, read_documents, unpack_documents
from binderlake.sources.folders import Folder
from binderlake.sources.store import TableStore
from tests.damaged_files import make_adversarial_document
from tests.support import (
    assert_same_rows,
    document,
    make_dataframes,
    normal_prices,
    rows_of,
    run_spec_sql,
    write_tables,
)

A, B = "cardmarket", "tcgplayer"

# Each case pairs a payload's "paper" object with the expected (date, is_foil_price, price) rows.
PRICE_CASES = {
    "stores are averaged by date": (
        {
            A: {"retail": {"normal": {"d1": 1, "d2": 2}}},
            B: {"retail": {"normal": {"d2": 4}}},
        },
        [("d1", False, "1.00"), ("d2", False, "3.00")],
    ),
    "one normal price rules out all foils": (
        {
            A: {"retail": {"normal": {"d1": 1}}},
            B: {"retail": {"foil": {"d1": 9, "d2": 9}}},
        },
        [("d1", False, "1.00")],
    ),
    "an empty normal series does not": (
        {A: {"retail": {"normal": {}, "foil": {"d1": 5}}}},
        [("d1", True, "5.00")],
    ),
    "a null normal quote does": (
        {A: {"retail": {"normal": {"d1": None}, "foil": {"d1": 5}}}},
        [("d1", False, None)],
    ),
    "the preferred foil wins": (
        {A: {"foil": {"normal": {"d1": 7}}, "retail": {"foil": {"d1": 5}}}},
        [("d1", True, "7.00")],
    ),
    "even when it is empty": (
        {A: {"foil": {"normal": {}}, "retail": {"foil": {"d1": 5}}}},
        [],
    ),
    "each store chooses its own foil": (
        {A: {"foil": {"normal": {"d1": 7}}}, B: {"retail": {"foil": {"d1": 5}}}},
        [("d1", True, "6.00")],
    ),
    "other stores never count": (
        {
            "elsewhere": {"retail": {"normal": {"d1": 1}}},
            A: {"retail": {"foil": {"d1": 5}}},
        },
        [("d1", True, "5.00")],
    ),
    "a mistyped store harms no other": (
        {A: "closed", B: {"retail": {"normal": {"d1": 2}}}},
        [("d1", False, "2.00")],
    ),
    "half a cent goes by the binary value": (
        {
            A: {"retail": {"normal": {"d1": 2.67, "d2": 0.02}}},
            B: {"retail": {"normal": {"d1": 2.68, "d2": 0.03}}},
        },
        [("d1", False, "2.67"), ("d2", False, "0.03")],
    ),
}


def test_daily_prices_selects_expected_series(spark):
    payloads = {name: {"paper": paper} for name, (paper, _) in PRICE_CASES.items()} | {
        "text": "unavailable"
    }
    result = prices.daily_prices(
        spark, make_dataframes(spark, price_files=[document(1, payloads)])
    )
    expected = [
        (name, day, is_foil, price and Decimal(price))
        for name, (_, daily_rows) in PRICE_CASES.items()
        for day, is_foil, price in daily_rows
    ]
    assert_same_rows(result.select("uuid", "date", "is_foil_price", "price"), expected)


def test_later_file_overwrites_entire_payload_even_with_null(spark):
    files = [
        document(2, {"blanked": None, "restated": normal_prices({"d2": 2})}),
        document(
            1,
            {"blanked": normal_prices({"d1": 1}), "restated": normal_prices({"d1": 1})},
            minute=5,
        ),
    ]
    assert rows_of(
        prices.daily_prices(spark, make_dataframes(spark, price_files=files)),
        "uuid",
        "date",
    ) == [("restated", "d2")]


@pytest.mark.parametrize(
    ("stores", "price"), [(["elsewhere"], 6), ([A, "elsewhere", B], 3)]
)
def test_daily_prices_averages_custom_stores(spark, stores, price):
    paper = {
        store: {"retail": {"normal": {"d1": quote}}}
        for store, quote in {A: 1, B: 2, "elsewhere": 6}.items()
    }
    documents = make_dataframes(
        spark, price_files=[document(1, {"u": {"paper": paper}})]
    )["price_files"]
    result = price_steps.daily_prices(
        price_steps.get_current_series(documents, stores), stores
    )
    assert rows_of(result, "price") == [(price,)]


def test_first_printing_uses_file_order_not_alphabetical_order(spark):
    sets = {
        "ZZZ": {"cards": [{"name": "One", "uuid": "z"}]},
        "AAA": {"cards": [{"name": "One", "uuid": "a"}, {}, {}]},
    }
    result = catalog.first_per_name(
        spark,
        make_dataframes(spark, catalog_files=[document(2, sets), document(1, sets)]),
    )
    assert_same_rows(
        result, [("One", "z", "ZZZ", 1, 0, 0, 4), (None, None, "AAA", 1, 1, 1, 4)]
    )


def test_export_writes_each_record_contiguously(spark, sample_dir, tmp_path):
    lines = rows_of(
        catalog.export_records(spark, sample_dir, str(tmp_path / "out")),
        "name",
        "field_pos",
        "line",
    )
    output = "".join(
        file.read_bytes().decode() for file in (tmp_path / "out").glob("part-*")
    )
    records = [
        "".join(f"{line}\n" for _, _, line in lines[start : start + 17])
        for start in range(0, len(lines), 17)
    ]
    assert records and all(record in output for record in records)
    assert len(output) == sum(map(len, records))


def test_payload_lookup_returns_one_row_per_request(spark, folder, tmp_path):
    spec_rows = rows_of(
        run_spec_sql(folder, "current_payloads"), "uuid", "file_id", "payload"
    )
    payloads = {
        uuid: (True, file_id, json.loads(payload))
        for uuid, file_id, payload in spec_rows
    }
    quote_counts = Counter(
        run_spec_sql(folder, "flatten_quotes").drop_null()["uuid"].to_pylist()
    )
    requests = rows_of(
        pq.read_table(f"{folder}/card_requests.parquet"), "request_id", "uuid"
    )

    actual = rows_of(prices.lookup_price_payloads(spark, folder, str(tmp_path)))
    assert [(*row[:4], row[4] and json.loads(row[4]), row[5]) for row in actual] == [
        (request_id, uuid, *payloads.get(uuid, (False, None, None)), quote_counts[uuid])
        for request_id, uuid in requests
    ]
    assert "null" not in {row[4] for row in actual}
    assert TableStore(spark, tmp_path)["payloads"].count() == len(
        {uuid for _, uuid in requests} & set(payloads)
    )


def test_unpacking_archive_preserves_documents(spark, awkward_dir, tmp_path):
    archive = read_documents(spark, f"{awkward_dir}/catalog_files.parquet")
    unpack_documents(archive, str(tmp_path / "with space"))
    unpacked = read_documents(spark, tmp_path / "with space")
    assert_same_rows(
        unpacked.select("file_id", "body"), archive.select("file_id", "body").dropna()
    )


def test_json_folders_cleans_up_only_unpacked_copies(spark, tmp_path):
    write_tables(tmp_path, catalog_files=[document(1, {})])
    (tmp_path / "price_files").mkdir()
    (tmp_path / "price_files" / "7.json").write_text('{"data": {"u": null}}')
    with json_folders(spark, str(tmp_path), "catalog_files", "price_files") as (
        unpacked_dir,
        source_dir,
    ):
        assert Path(unpacked_dir.removeprefix("file:"), "1.json").exists()
    assert not Path(unpacked_dir.removeprefix("file:")).exists()
    assert Path(source_dir) == tmp_path / "price_files"
    assert rows_of(prices.read_prices(spark, tmp_path)) == [
        ("u", 7, 1, "not_object", [])
    ]


@pytest.mark.parametrize(
    ("names", "ids"),
    [
        (["prices_10.json", "9.json"], [10, 9]),
        (["M21.json", "10E.json"], [2, 1]),
        (["b_1.json", "a_1.json"], [2, 1]),
        (["10.json", "9.json", "a 100%+b.json"], [10, 9, 11]),
    ],
)
def test_files_are_ordered_by_number_with_fallback_to_name(spark, tmp_path, names, ids):
    for name in [*names, "notes.txt"]:
        (tmp_path / name).write_text(name)
    assert_same_rows(
        read_documents(spark, tmp_path).select("body", "file_id"), list(zip(names, ids))
    )


def test_unnumbered_files_do_not_reorder_numbered_files(spark, tmp_path):
    (tmp_path / "price_files").mkdir()
    bodies = {
        file_id: document(file_id, {"u": normal_prices({"d": file_id})})["body"]
        for file_id in (9, 10)
    }
    for name, body in (bodies | {"notes": "junk", "empty": ""}).items():
        (tmp_path / "price_files" / f"{name}.json").write_text(body)
    assert rows_of(prices.daily_prices(spark, tmp_path), "price") == [(10,)]


def test_json_folders_warns_and_falls_back_to_archive_when_unable_to_unpack(
    spark, small_dir, monkeypatch, caplog
):
    monkeypatch.setattr(Folder, "is_open_to_arrow", lambda _: False)
    with json_folders(spark, small_dir, "price_files") as (folder,):
        assert folder.endswith(".parquet") and "without unpacking" in caplog.text


def test_json_with_trailing_content_is_malformed(spark):
    # Synthetic documents, deliberately malformed for this test.
    suffixes = ("", '],"x":[1', ',null],"x":[1', '],"closed":true}', ",{}", "]}", " 1")
    files = [
        {"file_id": file_id, "body": '{"data":{"A":{}}}' + suffix}
        for file_id, suffix in enumerate(suffixes)
    ]
    audit = audit_dump_files(
        spark, make_dataframes(spark, catalog_files=files, price_files=[])
    )
    assert rows_of(audit, "file_id", "status") == list(
        enumerate(["ok"] + ["malformed"] * 6)
    )


def test_scalar_in_array_field_is_coerced_to_string_array(spark):
    mistyped_card = {
        "name": "One",
        "types": "Creature",
        "subtypes": 7,
        "supertypes": None,
    }
    cards = [mistyped_card, {"name": "Two", "types": ["Land"]}]
    printings = catalog.flatten_catalog(
        spark,
        make_dataframes(spark, catalog_files=[document(1, {"A": {"cards": cards}})]),
    )
    assert rows_of(printings, "name", "types", "sub_types", "super_types") == [
        ("One", ["Creature"], ["7"], None),
        ("Two", ["Land"], None, None),
    ]


@pytest.mark.parametrize(
    ("piece_bytes", "indent"), [(173, None), (250, 1), (1_000, None)]
)
def test_large_file_is_split_without_data_loss(spark, tmp_path, piece_bytes, indent):
    original = make_adversarial_document(Random(piece_bytes))
    (tmp_path / "all.json").write_text(
        json.dumps(original, indent=indent, ensure_ascii=False), encoding="utf-8"
    )
    documents = read_documents(spark, tmp_path / "all.json", piece_bytes)
    splits = [
        json.loads(body) for _, body in rows_of(documents.select("split.piece", "body"))
    ]
    assert len(splits) > 1
    assert [
        entry for split in splits for entry in split.get("data", {}).items()
    ] == list(original["data"].items())
    assert {key for split in splits for key in split} == set(original)


def test_large_unnumbered_file_stays_distributed_across_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 16)
    large_body = json.dumps(
        {"data": {f"key {index}": "x" * 100 for index in range(50)}}
    )
    for name, body in {
        "7.json": "{}",
        "all.json": large_body,
        "empty.json": "",
        "small.json": "{}",
    }.items():
        (tmp_path / name).write_text(body)
    file_partitions = rows_of(
        read_documents(session, tmp_path, 250).selectExpr(
            "file_id", "spark_partition_id() AS task"
        )
    )
    assert Counter(file_id for file_id, _ in file_partitions) == {
        7: 1,
        8: 23,
        9: 1,
        10: 1,
    }
    assert max(Counter(file_partitions).values()) < len(file_partitions) / 2


@pytest.mark.parametrize(
    ("plan", "rows"),
    [(catalog.read_catalog, 40), (prices.read_prices, 26), (audit_dump_files, 22)],
)
def test_split_and_unsplit_reads_match(
    spark, splitting_session, damaged_dumps, plan, rows
):
    expected = plan(spark, str(damaged_dumps)).toArrow()
    assert len(expected) == rows
    assert_same_rows(plan(splitting_session, str(damaged_dumps)), expected)


def test_split_and_unsplit_reads_match_with_duplicate_data_keys(
    spark, splitting_session, tmp_path
):
    old, new = (
        {f"{prefix} {index}": {"cards": []} for index in range(30)}
        for prefix in ("old", "new")
    )
    # Each tuple defines a synthetic document that repeats the "data" key once per value.
    cases = [
        (old, new),
        (old, {"tiny": None}),
        ({"tiny": None}, new),
        (old, None, new),
        (old, {}),
    ]
    cases += [(old, None), (old, 5), (5, new), (list(old) * 3, new), (old, "")]
    for dump in ("catalog_files", "price_files"):
        (tmp_path / dump).mkdir()
    for file_id, values in enumerate(cases):
        members = ", ".join(f'"data": {json.dumps(value)}' for value in values)
        (tmp_path / "catalog_files" / f"{file_id}.json").write_text(
            f'{{"meta": {{"date": "2026-05-01"}}, {members}}}'
        )
    (tmp_path / "price_files" / "1.json").write_text("{}")

    sets = catalog.read_catalog(splitting_session, str(tmp_path))
    assert dict(rows_of(sets.groupBy("file_id").count())) == {0: 30, 1: 1, 2: 30, 3: 30}
    assert_same_rows(sets, catalog.read_catalog(spark, str(tmp_path)).toArrow())
    unsplit_audit = audit_dump_files(spark, str(tmp_path)).toArrow()
    assert_same_rows(audit_dump_files(splitting_session, str(tmp_path)), unsplit_audit)
    assert get_latest_dump_date(
        read_documents(splitting_session, tmp_path / "catalog_files" / "0.json")
    ) == date(2026, 5, 1)


def test_splitting_preserves_file_id_and_dump_date(splitting_session, damaged_dumps):
    documents = read_documents(splitting_session, damaged_dumps / "price_files")
    split_counts = dict(rows_of(documents.groupBy("file_id").count()))
    assert [file_id for file_id, count in split_counts.items() if count > 1] == [
        1,
        8,
        20,
    ]
    assert get_latest_dump_date(documents) == date(2026, 5, 1)
