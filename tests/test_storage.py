"""Test that table writes are atomic and that scratch data goes to the shared checkpoint directory."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from types import SimpleNamespace

import pytest

from firmatlas.errors import WarehouseError
from firmatlas.plans.runs import Run
from firmatlas.sources.scratch import pin, get_checkpoint_folder, temporary_scratch
from tests.support import SimulatedCrash, index_by_key, get_physical_plan, stopped_at


@pytest.fixture
def names(make):
    return lambda name_by_id: make(
        "registry",
        *({"id": key, "razao_social": name} for key, name in name_by_id.items()),
    )


def stored(table, as_of=None):
    return index_by_key(table.read(as_of), "id", "razao_social")


def test_interrupted_write_leaves_previous_version_readable(start, names, monkeypatch):
    table = start().warehouse.registry
    assert stored(table) == {}
    table.publish(names({1: "old"}), "one")
    with stopped_at(monkeypatch, "two"):
        table.publish(names({1: "new"}), "two")
    assert stored(table) == {1: "old"}
    assert table.find("two") is None
    assert table.publish(names({1: "new"}), "two").counts == {"rows": 1}
    assert (stored(table), stored(table, as_of=1)) == ({1: "new"}, {1: "old"})


def test_rows_that_fail_verification_are_not_published(start, names):
    def fail_verification(written_df):
        raise WarehouseError(f"{written_df.count()} bad row")

    table = start(registry=[{"id": 1, "razao_social": "seed"}]).warehouse.registry
    with pytest.raises(WarehouseError, match="1 bad row"):
        table.publish(names({2: "bad"}), "one", verify=fail_verification)
    assert stored(table) == {1: "seed"}


def test_incremental_write_rewrites_only_files_with_changed_rows(start, make, names):
    table = start(
        registry=[{"id": n, "uf": "PR", "cidade": "MARINGA"} for n in range(1_000)]
    ).warehouse.registry
    table.layout = replace(table.layout, rows_per_file=50)
    changes = [
        {1_000: "with the seed"},
        {7: "changed"},
        {1_001: "new"},
        {8: "one file", 900: "and another"},
    ]
    assert [table.amend(names(rows), "change").counts["rows"] for rows in changes] == [
        1_001,
        50,
        1,
        99,
    ]
    assert (
        table.amend(names({}), "removal", removed=names({500: None})).counts["rows"]
        == 49
    )
    assert table.append(names({1_002: "more"}), "more").counts["rows"] == 1
    expected_names = {key: name for rows in changes for key, name in rows.items()} | {
        1_002: "more"
    }
    assert stored(table) == dict.fromkeys({*range(1_000)} - {500}) | expected_names
    assert "Join" not in get_physical_plan(table.read())


def test_small_files_are_compacted_periodically(start, names, monkeypatch):
    monkeypatch.setattr("firmatlas.sources.tables._SPARE_PIECES", 0)
    table = start().warehouse.registry
    file_counts = [
        len(table.amend(names({n: "new"}), "change").version.facts["pieces"])
        for n in range(5)
    ]
    assert (file_counts, stored(table)) == (
        [1, 2, 3, 1, 2],
        dict.fromkeys(range(5), "new"),
    )


def test_table_without_schema_cannot_be_read_before_first_write(start):
    with pytest.raises(WarehouseError, match="nothing has been published"):
        start().warehouse.table("report").read()


def test_run_does_not_overwrite_concurrent_change(start, names):
    run = start(registry=[{"id": 1, "razao_social": "seed"}])
    registry = run.registry_before("rename")
    run.warehouse.registry.publish(names({1: "meanwhile"}), "other")
    with pytest.raises(WarehouseError, match="has changed"):
        run.update_registry("rename", lambda: registry)
    assert stored(run.warehouse.registry) == {1: "meanwhile"}


def test_run_name_rejects_path_traversal(start):
    with pytest.raises(ValueError, match="name"):
        Run(start().warehouse, "../elsewhere")


def test_pin_writes_to_session_checkpoint_directory(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in pin(spark.range(3)).inputFiles()
    )


def test_cluster_without_checkpoint_directory_is_rejected():
    cluster = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(WarehouseError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(cluster)


def test_temporary_scratch_cleans_up_only_its_own_scope_and_thread_even_on_failure(
    spark, scratch_tables
):
    existing_df = pin(spark.range(1))
    with pytest.raises(SimulatedCrash), temporary_scratch(spark), ThreadPoolExecutor(
        1
    ) as pool:
        pin(spark.range(2))
        other_thread_df = pool.submit(pin, spark.range(3)).result()
        assert scratch_tables() == 3
        raise SimulatedCrash
    assert scratch_tables() == 2
    assert (existing_df.count(), other_thread_df.count()) == (1, 3)
