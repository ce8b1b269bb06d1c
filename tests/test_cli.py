"""Test the CLI on real files containing synthetic documents."""

import json

import pytest

from keyfold.cli import main
from keyfold.sources.store import Store
from tests.support import at, collect_sorted_tuples

MAPPING = """
tables:
  - name: Shops
    document_type: Shop
    primary_key: shop_id
    fields:
      shop_id: shop.id
      town: shop.town
      created_at: sent
"""


def make_shop_document(shop_id, offset_seconds, town):
    return {
        "document_type": "Shop",
        "sent": at(offset_seconds).isoformat(),
        "shop": {"id": shop_id, "town": town},
    }


@pytest.fixture
def folder(tmp_path, monkeypatch, spark):
    monkeypatch.setattr("keyfold.cli.get_session", lambda: spark)
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "1.json").write_text(
        json.dumps(
            [
                make_shop_document(1, 5, "Ayr"),
                make_shop_document(1, 4, "stale"),
                {"done": True},
            ]
        )
    )
    (tmp_path / "files" / "2.json").write_bytes(b"[\xff]")
    (tmp_path / "shops.yml").write_text(MAPPING)
    return tmp_path


def test_run_processes_each_file_exactly_once(spark, folder):
    run_args = f"run --files {folder}/files --mapping {folder}/shops.yml --root {folder}".split()
    main(run_args)
    commit_numbers = [
        Store(spark, folder / name).snapshot().number
        for name in ("topic", "store", "history")
    ]
    main(run_args)
    assert [
        Store(spark, folder / name).snapshot().number
        for name in ("topic", "store", "history")
    ] == commit_numbers
    (folder / "files" / "3.json").write_text(
        json.dumps([make_shop_document(1, 6, "Rye")])
    )
    main(run_args)
    history_df = Store(spark, folder / "history").read("shops_changes")
    assert collect_sorted_tuples(history_df, "mod_type", "shop_id", "town") == [
        ("INSERT", "1", "Ayr"),
        ("UPDATE", "1", "Rye"),
    ]
    assert collect_sorted_tuples(
        Store(spark, folder / "topic").read("rejected_files"), "reason"
    ) == [("bad_utf8",)]


def test_pipeline_steps_can_run_individually(folder, capsys):
    mapping_arg = f"--mapping {folder}/shops.yml"
    for command in (
        f"setup --store {folder}/history {mapping_arg}",
        f"publish --files {folder}/files --topic {folder}/topic",
        f"ingest --source {folder}/topic/messages --store {folder}/store {mapping_arg}"
        " --capture-changes --stop-after-drain",
        f"replicate --feed {folder}/store/change_feed --store {folder}/history {mapping_arg} --until-caught-up",
    ):
        main(command.split())
    main(
        [
            "sql",
            "--store",
            f"{folder}/history",
            "SELECT concat(mod_type, ' ', town) FROM shops_changes",
        ]
    )
    assert "INSERT Ayr" in capsys.readouterr().out


def test_backfilled_store_supports_extend_delete_and_expire(spark, folder, capsys):
    source_arg = f"--source {folder}/topic/messages"
    store_arg = f"--store {folder}/store"
    (folder / "wider.yml").write_text(
        MAPPING + "      sent_at: {path: sent, type: timestamp}\n"
    )
    main(f"publish --files {folder}/files --topic {folder}/topic".split())
    main(f"backfill {source_arg} {store_arg} --mapping {folder}/shops.yml".split())
    main(f"extend {source_arg} {store_arg} --mapping {folder}/wider.yml".split())
    store = Store(spark, folder / "store")
    assert collect_sorted_tuples(store.read("Shops")) == [("1", "Ayr", at(5))]
    main(f"delete {store_arg} --table Shops --where town='Ayr'".split())
    assert store.read("Shops").isEmpty() and collect_sorted_tuples(
        store.read("change_feed"), "mod_type"
    ) == [("DELETE",)]
    store.compact(max_parts=1)
    main(f"expire {store_arg} --keep 1".split())
    assert store.path("Shops/commit_number=2") in capsys.readouterr().out


def test_invalid_mapping_exits_with_error_message(folder, capsys):
    (folder / "shops.yml").write_text("tables: []")
    with pytest.raises(SystemExit):
        main(f"setup --store {folder}/store --mapping {folder}/shops.yml".split())
    assert "no enabled table" in capsys.readouterr().err
