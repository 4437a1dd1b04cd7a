"""Tests for batch and streaming reads of a delivery folder. All archives, including the corrupt ones, are synthetic."""

import os
from pathlib import Path

import pytest

from firmatlas.plans import landing
from firmatlas.queries import streams
from firmatlas.sources import delivery_source
from firmatlas.sources.archives import read_archive_files
from firmatlas.streaming import deliveries
from tests import brute_force
from tests.support import (
    archive,
    assert_same_rows,
    index_by_key,
    covers_query,
    read_rows,
    stopped_at,
)

ARCHIVE_NAMES = (
    "Empresas0.zip",
    "ESTABELECIMENTOS 1.ZIP",
    "Cnaes.zip",
    "Municipios.zip",
)


@pytest.fixture
def downloads(tmp_path) -> Path:
    """Create a complete January delivery, a February delivery missing one archive kind, and files to be ignored."""
    paths = [f"2026-01/{name}" for name in ARCHIVE_NAMES] + [
        f"2026-02/{name}" for name in ARCHIVE_NAMES[:3]
    ]
    for path in [
        *paths,
        "2026-01/Socios.zip",
        "2026-01/Cnaes.csv",
        "old/Cnaes.zip",
        "old/2026-03/Cnaes.zip",
    ]:
        write_delivery_file(tmp_path / "the downloads", path, archive(f"1;{path}\n2"))
    return tmp_path / "the downloads"


def write_delivery_file(
    folder: Path, path: str, content: bytes, second: int = 1_000
) -> None:
    (folder / path).parent.mkdir(parents=True, exist_ok=True)
    (folder / path).write_bytes(content)
    os.utime(folder / path, (second + 0.1234567,) * 2)


def restrict_archive_reads(monkeypatch, allowed_suffix: str) -> None:
    """Make tasks fail if they open an archive whose URI does not end with ``allowed_suffix``."""
    open_file = delivery_source.open_file
    monkeypatch.setattr(
        delivery_source,
        "open_file",
        lambda uri: open_file(uri * uri.endswith((allowed_suffix, ".json"))),
    )


@covers_query(streams.stream_delivery_intake)
def test_stream_delivery_intake(result, tables):
    assert_same_rows(
        result, brute_force.compute_delivery_states(read_rows(tables, "zip_archives"))
    )


def test_month_and_kind_filter_pushdown_skips_other_archives(
    spark, downloads, monkeypatch
):
    restrict_archive_reads(monkeypatch, "2026-02/Cnaes.zip")
    delivery_source.register(spark)

    def read_lines(condition: str) -> dict:
        return index_by_key(
            spark.read.format("deliveries").load(str(downloads)).where(condition),
            "src_line",
            "text",
        )

    assert read_lines("folder > '2026-01' AND kind = 'cnae' AND src_line > 0") == {
        1: "1;2026-02/Cnaes.zip",
        2: "2",
    }
    assert read_lines("folder IN ('old', '2026-03')") == {}
    with pytest.raises(Exception, match="URI"):
        read_lines("folder = '2026-02'")


def test_watch_folder_with_month_and_kind_skips_other_archives(
    start, downloads, monkeypatch
):
    restrict_archive_reads(monkeypatch, "2026-02/Cnaes.zip")
    warehouse = start().warehouse
    deliveries.watch_folder(warehouse, downloads, "2026-02", "cnae").awaitTermination()
    assert index_by_key(
        deliveries.delivered_files(warehouse).read(), "file_path", "n_short"
    ) == {"2026-02/Cnaes.zip": 1}


def test_file_versions_land_exactly_once_across_restarts_and_late_corrupt_file_invalidates_delivery(
    spark, start, downloads, monkeypatch
):
    run = start()
    warehouse = run.warehouse
    landing_table = landing.landed(run.warehouse)

    def ingest_and_get_current_months() -> set[str]:
        deliveries.watch_folder(warehouse, downloads).awaitTermination()
        return {
            state.folder
            for state in deliveries.get_delivery_states_table(warehouse)
            .read()
            .where("is_current")
            .collect()
        }

    with stopped_at(monkeypatch, "batch-0"):
        ingest_and_get_current_months()
    write_delivery_file(downloads, "2026-02/Municipios.zip", archive("1;a"), second=5)
    assert (ingest_and_get_current_months(), landing_table.rows().count()) == (
        {"2026-02"},
        15,
    )

    write_delivery_file(downloads, "2026-02/Empresas1.zip", archive("1;a")[:-9])
    assert ingest_and_get_current_months() == {"2026-01"}
    assert index_by_key(
        warehouse.table("unreadable_archives").read(), "folder", "kind"
    ) == {"2026-02": "empresa"}

    write_delivery_file(downloads, "2026-02/Empresas1.zip", archive("1;a"))
    assert (ingest_and_get_current_months(), landing_table.rows().count()) == (
        {"2026-02"},
        16,
    )
    snapshot = landing.land_delivery(
        run, read_archive_files(spark, str(downloads)), "2026-02"
    )
    assert (snapshot.companies.count(), landing_table.rows().count()) == (3, 16)
