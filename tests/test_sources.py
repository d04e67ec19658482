"""Test table stores, scratch space and reading tables by name or query."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from binderlake.plans.inspection.analysis_steps import latest_price
from binderlake.sources import scratch
from binderlake.sources.store import TableStore, publish_table
from binderlake.sources.tables import append_table, read_table
from tests.support import MONDAY, make_dataframes, price_row, rows_of


def test_reader_has_snapshot_isolation(spark, tmp_path):
    publish_table(spark.range(1), "numbers", tmp_path)
    reader = TableStore(spark, tmp_path)
    publish_table(spark.range(2), "numbers", tmp_path)
    assert (
        reader["numbers"].count(),
        TableStore(spark, tmp_path)["numbers"].count(),
    ) == (1, 2)


def test_stale_writer_cannot_publish(spark, tmp_path):
    stale_writer = TableStore(spark, tmp_path)
    publish_table(spark.range(1), "numbers", tmp_path)
    with pytest.raises(FileExistsError):
        stale_writer.publish({"numbers": stale_writer.write("numbers", spark.range(2))})
    assert TableStore(spark, tmp_path)["numbers"].count() == 1


def test_superseded_folders_are_listed_but_not_deleted(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    old, new, in_progress = (store.write("numbers", spark.range(1)) for _ in range(3))
    store.publish({"numbers": old})
    store.publish({"numbers": new}, job={"written": in_progress})
    (unused,) = store.unused_folders()
    assert unused.endswith(old.parts[0]) and Path(unused).exists()


def test_plans_read_store_by_path(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    for row in (price_row("a", 0, 2), price_row("a", -1, 3)):
        assert (
            append_table(
                make_dataframes(spark, card_price=[row])["card_price"],
                store,
                "card_price",
            )
            == 1
        )
    assert rows_of(latest_price(spark, tmp_path)) == [("a", 2, MONDAY)]
    with pytest.raises(KeyError, match="No table 'card'"):
        read_table(spark, tmp_path, "card")


def test_query_allows_braces_and_leaves_no_temp_views(spark, awkward_dir):
    query = "WITH costs AS (SELECT mana_cost FROM card_mana) SELECT DISTINCT * FROM costs WHERE mana_cost = '{W/U}{G'"
    assert rows_of(read_table(spark, awkward_dir, query=query)) == [("{W/U}{G",)]
    assert not spark.catalog.listTables()


def make_fake_session(master: str, settings: dict) -> SimpleNamespace:
    return SimpleNamespace(
        conf=settings,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_scratch_space_uses_configured_checkpoint_dir():
    assert (
        scratch.shared_folder(
            make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )


def test_scratch_space_defaults_to_local_dir_only_in_local_mode():
    assert scratch.shared_folder(make_fake_session("local[2]", {})).startswith("file:")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.shared_folder(make_fake_session("yarn", {}))
