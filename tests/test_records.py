"""Test splitting dumps into JSON Lines records and streaming large files. All corrupt data is synthetic."""

from __future__ import annotations

import json
import shutil
from datetime import date
from pathlib import Path
from random import Random

import pytest

from binderlake.cli import main
from binderlake.operators.catalog import flatten_catalog
from binderlake.operators.prices import current_prices
from binderlake.plans.dumps import catalog, prices
from binderlake.plans.dumps.records import (
    SplitReport,
    UnreadableDumpError,
    list_records,
    split_dump,
)
from binderlake.plans.quality.audits import audit_dump_files
from binderlake.plans.warehouse.maintenance import get_latest_dump_date
from binderlake.schemas import DUMP_TABLES
from binderlake.sources.dumps import (
    CHUNK_BYTES_SETTING,
    read_documents,
    stream_documents,
)
from binderlake.sources.records import IncompleteRecordsError, stream_records
from binderlake.sources.store import TableStore
from binderlake.streaming import dumps
from tests.damaged_files import make_adversarial_document
from tests.support import (
    assert_same_rows,
    document,
    normal_prices,
    rows_of,
    run_spec_sql,
)


def lines_in(folder: Path) -> list[dict]:
    lines = (
        line
        for part in folder.glob("part-*")
        for line in part.read_bytes().splitlines()
    )
    return sorted(
        map(json.loads, lines),
        key=lambda record: (record["file_id"], record["entry_pos"]),
    )


@pytest.mark.parametrize(
    ("session", "indent"),
    [("spark", 2), ("splitting_session", None), ("splitting_session", 1)],
)
def test_split_preserves_keys_positions_and_values(request, tmp_path, session, indent):
    source_doc = make_adversarial_document(Random(indent))
    (tmp_path / "published").write_text(
        json.dumps(source_doc, indent=indent, ensure_ascii=False), newline="\r\n"
    )
    report = split_dump(
        request.getfixturevalue(session), tmp_path / "published", tmp_path / "records"
    )
    assert report == SplitReport({"ok": 1}, 26)
    written = [
        (record["entry_pos"], *record["data"].items())
        for record in lines_in(tmp_path / "records")
    ]
    assert written == list(enumerate(source_doc["data"].items()))


def test_list_records_preserves_raw_json_values(spark, tmp_path):
    prices_json = json.dumps(
        normal_prices({"a": 1, "b": None, "c": 0}) | {"online": {"x": 1}}
    )
    values = {
        "catalog": [
            '{"cards": [{"uuid": 1}, null, 7], "size": 1e999}',
            "null",
            '"null"',
        ],
        "prices": [
            prices_json,
            '{"a": 0.10000000000000000000000000000000000000001, "a": "}}"}',
            "[]",
        ],
    }
    for dump, texts in values.items():
        entries = ",\n".join(
            f'"k\\"{pos}" :  {text} ' for pos, text in enumerate(texts)
        )
        (tmp_path / f"{dump}.json").write_text(
            f'{{"d\\u0061ta": {{{entries}}}, "meta": {{"date": "2026-05-01"}}}}'
        )
        split_dump(spark, tmp_path / f"{dump}.json", tmp_path / dump)
    records = [read_documents(spark, tmp_path / dump) for dump in values]
    assert rows_of(list_records(*records)) == [
        (
            dump,
            f'k"{pos}',
            pos,
            None if text == "null" else text,
            item_count if pos == 0 else 0,
        )
        for (dump, texts), item_count in zip(values.items(), (3, 2))
        for pos, text in enumerate(texts)
    ]
    assert get_latest_dump_date(records[0]) == date(2026, 5, 1)


@pytest.mark.parametrize("session", ["spark", "splitting_session"])
@pytest.mark.parametrize(
    ("file_id", "state"),
    [(2, "malformed"), (3, "malformed"), (4, "no_data"), (10, "missing")],
)
def test_unreadable_dump_raises_and_leaves_no_output(
    request, damaged_dumps, tmp_path, session, file_id, state
):
    with pytest.raises(UnreadableDumpError, match=state):
        split_dump(
            request.getfixturevalue(session),
            damaged_dumps / f"price_files/{file_id}.json",
            tmp_path / "out",
        )
    assert not list(tmp_path.iterdir())


def test_split_raises_if_output_exists(spark, damaged_dumps, tmp_path):
    with pytest.raises(FileExistsError):
        split_dump(spark, damaged_dumps / "price_files/1.json", tmp_path)


def test_quarantine_stores_path_of_large_file(
    splitting_session, damaged_dumps, tmp_path
):
    audit_dump_files(splitting_session, str(damaged_dumps), str(tmp_path))
    quarantine = TableStore(splitting_session, tmp_path)["quarantined_files"].filter(
        "dump = 'prices'"
    )
    assert rows_of(
        quarantine.filter("file_id IN (2, 10)"), "file_id", "body", "path"
    ) == [
        (2, None, f"file:{damaged_dumps}/price_files/2.json"),
        (10, "", None),
    ]


def batch_results(spark, folder: Path) -> list:
    priced_cards = current_prices(read_documents(spark, folder / "price_files")).filter(
        "priced_days > 0"
    )
    columns = ("uuid", "price_date", "price", "is_foil_price", "priced_days")
    return [
        catalog.first_per_name(spark, str(folder)).toArrow(),
        priced_cards.select(*columns).toArrow(),
    ]


def test_replays_match_batch_on_split_and_empty_files(
    spark, splitting_session, damaged_dumps
):
    replays = (dumps.stream_catalog_files, dumps.stream_price_files)
    for replay, expected in zip(replays, batch_results(spark, damaged_dumps)):
        assert_same_rows(replay(splitting_session, str(damaged_dumps)), expected)


def test_stream_reads_large_files_in_chunks(spark, damaged_dumps, tmp_path):
    session = spark.newSession()
    session.conf.set(CHUNK_BYTES_SETTING, 250)
    session.conf.set("spark.sql.sources.binaryFile.maxLength", 500)
    jobs = (
        (dumps.keep_first_printings, dumps.FIRST_PRINTINGS),
        (dumps.keep_current_prices, dumps.CURRENT_PRICES),
    )
    for dump, (job, _) in zip(DUMP_TABLES, jobs):
        (tmp_path / dump).mkdir()
        small_payload = {
            "S": {"cards": [{"name": "shared"}, {"uuid": "nameless"}]}
        } | normal_prices({})
        for batch_index, file_ids in enumerate([(20, 2, 10), (9,), (1, 3, 8)]):
            for file_id in file_ids:
                shutil.copy(damaged_dumps / dump / f"{file_id}.json", tmp_path / dump)
            (tmp_path / dump / f"{30 - batch_index}.json").write_text(
                document(0, small_payload)["body"]
            )
            job(
                stream_documents(session, tmp_path / dump),
                str(tmp_path / f"{dump}-target"),
            ).awaitTermination()
    for dump, (_, table), expected in zip(
        DUMP_TABLES, jobs, batch_results(spark, tmp_path)
    ):
        assert_same_rows(
            table.read(TableStore(spark, tmp_path / f"{dump}-target")), expected
        )


@pytest.mark.parametrize("compression", ["gzip", "bzip2"])
def test_compressed_records_match_source_dump(spark, small_dir, tmp_path, compression):
    archive = f"{small_dir}/price_files.parquet"
    records_dir = tmp_path / "price_files"
    main(
        f"split --dump {archive} --target {records_dir} --skip-unreadable --compression {compression}".split()
    )
    assert {part.suffix for part in records_dir.glob("part-*")} <= {".gz", ".bz2"}
    assert_same_rows(
        prices.read_prices(spark, str(tmp_path)), run_spec_sql(small_dir, "read_prices")
    )


def test_truncated_records_are_rejected(spark, damaged_dumps, tmp_path):
    report = split_dump(
        spark, damaged_dumps / "price_files/1.json", tmp_path / "records"
    )
    copy_dir = shutil.copytree(
        tmp_path / "records", tmp_path / "copy", ignore=shutil.ignore_patterns(".*")
    )
    assert read_documents(spark, copy_dir).count() == report.records
    part = max(copy_dir.glob("part-*"), key=lambda file: file.stat().st_size)
    part.write_bytes(part.read_bytes()[:-7])
    with pytest.raises(IncompleteRecordsError, match="lacks 7 bytes"):
        read_documents(spark, copy_dir)


def test_record_streams_match_batch(spark, splitting_session, damaged_dumps, tmp_path):
    for dump in DUMP_TABLES:
        (tmp_path / dump).mkdir()
    for file_id in (20, 1):
        for dump in DUMP_TABLES:
            dump_path = shutil.copy(
                damaged_dumps / dump / f"{file_id}.json", tmp_path / dump
            )
            split_dump(
                splitting_session,
                dump_path,
                tmp_path / "inbox" / dump / str(file_id),
                skip_unreadable=True,
            )
        catalog_stream = stream_records(
            spark, tmp_path / "inbox/catalog_files", maxFilesPerTrigger=3
        )
        dumps.keep_first_printings(
            catalog_stream, str(tmp_path / "names")
        ).awaitTermination()
        main(
            f"stream current_prices --records --inbox {tmp_path}/inbox/price_files --target {tmp_path}/prices".split()
        )
    expected_printings, expected_prices = batch_results(spark, tmp_path)
    assert len(expected_printings) and len(expected_prices)
    assert_same_rows(
        dumps.FIRST_PRINTINGS.read(TableStore(spark, tmp_path / "names")),
        expected_printings,
    )
    assert_same_rows(
        dumps.CURRENT_PRICES.read(TableStore(spark, tmp_path / "prices")),
        expected_prices,
    )
