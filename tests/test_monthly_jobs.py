"""Tests for input validation, restarts and reporting in the build and load jobs. All records are synthetic."""

import csv
import gzip
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from firmatlas.errors import InputError, WarehouseError
from firmatlas.operators import history, upsert
from firmatlas.operators.records import MonthlyFiles
from firmatlas.plans import building, exporting, filling, loading, monthly
from firmatlas.plans.runs import Run
from firmatlas.settings import Level, Selection
from firmatlas.sources.inputs import stream_input
from firmatlas.sources.schemas import (
    COMPANY_FIELDS,
    ESTABLISHMENT_FIELDS,
    REGISTRY_COLUMNS,
)
from firmatlas.streaming.registry import upsert_registry
from tests.support import (
    LARGE_TABLE_CONF,
    archive,
    as_dicts,
    assert_same_rows,
    index_by_key,
    configured,
    line,
    stopped_at,
    write_table,
)

SITE = {
    "cnpj_ordem": "1",
    "cnpj_dv": "0",
    "situacao_cadastral": "02",
    "uf": "pr",
    "municipio": "7",
}
CNPJ_1 = "00000001000100"
CNPJ_2 = "00000002000100"


def record(file="a", number=1, **fields):
    return {
        "snapshot": "2026-01",
        "src_file": file,
        "src_line": number,
        "n_fields": 30,
        **fields,
    }


def site(company, name, file="a", number=1, **fields):
    return record(
        file,
        number,
        **{**SITE, "cnpj_basico": company, "nome_fantasia": name, **fields},
    )


@pytest.fixture
def month_of(make):
    return lambda *establishments: MonthlyFiles(
        make(
            "companies",
            record(cnpj_basico="1", razao_social="old"),
            record("b", cnpj_basico=" 1", razao_social="new"),
        ),
        make("establishments", *establishments),
        make("activities", record(codigo="1", descricao="x")),
        make(
            "municipalities",
            record(codigo="7", nome="Sarandi"),
            record(number=2, codigo="8", nome="Other"),
        ),
    )


@pytest.fixture
def delivery(make):
    def make_archives(**overrides):
        defaults = {
            "Empresas": archive(
                line(COMPANY_FIELDS, cnpj_basico="1", razao_social="Aço")
            ),
            "Estabelecimentos": archive(
                "".join(line(ESTABLISHMENT_FIELDS, cnpj_basico=n, **SITE) for n in "12")
            ),
            "Cnaes": archive("1;x"),
            "Municipios": archive("7;SARANDI"),
        }
        archives = {
            f"2026-01/{name}.zip": data
            for name, data in (defaults | overrides).items()
            if data
        }
        archives["2026-02/Cnaes.zip"] = b"a later delivery that is broken"
        return make(
            "zip_archives",
            *({"file_path": path, "content": data} for path, data in archives.items()),
        )

    return make_archives


def test_build_filters_by_month_state_status_and_city(start, month_of):
    files = month_of(
        site("1", "wanted", uf="SP", municipio="8", situacao_cadastral="08"),
        site("1", "repeated", "b", uf="SP", municipio="8", situacao_cadastral="08"),
        site("2", "default selection", number=2),
        site("3", "later", snapshot="2026-02"),
    )
    outcome = building.build_local(
        start(), files, "2026-01", Selection("SP", ("OTHER",), "08")
    )
    assert index_by_key(outcome.rows, "cnpj", "nome_fantasia", "razao_social") == {
        CNPJ_1: ("wanted", "new")
    }
    assert outcome.report == {"month": "2026-01", "rows_kept": 1}


@pytest.mark.parametrize(
    "job", [building.build_local, building.build_by_file, building.build_national]
)
def test_build_writes_nothing_when_input_is_missing(start, month_of, make, job):
    run = start()
    with pytest.raises(InputError, match="2026-01 has no activities"):
        job(run, month_of(site("1", "x"))._replace(activities=make("activities")))
    assert not run.warehouse.folder.exists()


def test_rejects_month_without_target_city(start, month_of):
    files = month_of(site("1", "x"))
    with pytest.raises(InputError, match="no target city"):
        building.build_local(start(), files, selection=Selection(cities=("NOWHERE",)))
    with pytest.raises(InputError, match="no target city"):
        building.validate_municipalities(files.municipalities, ["NOWHERE"])


def test_build_by_file_skips_ingested_files_and_ignores_ingestion_order(
    start, month_of, monkeypatch
):
    run = start()
    later_records = [
        site("1", "second in c", "c", 2),
        site("1", "first in c", "c"),
        site("2", "closed", "d", uf="SP"),
    ]
    with stopped_at(monkeypatch, "lot", skip=1):
        building.build_by_file(run, month_of(*later_records), files_per_lot=1)
    earlier_records = [site("1", "in a"), site("2", "in a", number=2)]
    outcome = building.build_by_file(
        run,
        month_of(
            site("1", "c is not read again", "c"), later_records[2], *earlier_records
        ),
    )
    assert index_by_key(outcome.rows, "cnpj", "nome_fantasia") == {
        CNPJ_1: "first in c",
        CNPJ_2: "in a",
    }
    assert index_by_key(outcome.details, "src_file", "rows_kept") == {
        "a": 2,
        "c": 1,
        "d": 0,
    }


@pytest.mark.parametrize(
    ("changed", "complaint"),
    [
        ({"Cnaes": None}, "no file of kind cnae"),
        ({"Empresas2": b"no archive"}, "Empresas2.zip is unreadable"),
        ({"Municipios": archive("7;ELSEWHERE")}, "no target city"),
    ],
)
def test_invalid_delivery_leaves_registry_unchanged(
    start, delivery, changed, complaint
):
    run = start()
    with pytest.raises(InputError, match=complaint):
        monthly.load_delivery(run, delivery(**changed), "2026-01")
    assert run.warehouse.registry.version_number() == 0


def test_interrupted_delivery_load_resumes_without_archives(
    spark, start, make, delivery, monkeypatch, tmp_path
):
    run = start(
        registry=[
            {
                "id": 5,
                "cnpj": CNPJ_1,
                "latitude": 1.0,
                "longitude": 1.0,
                "geocoding_nivel": "exato",
            }
        ]
    )
    with stopped_at(monkeypatch, "first.load", skip=1):
        monthly.load_delivery(run, delivery(), "2026-01")
    assert index_by_key(run.warehouse.registry.read(), "id", "latitude") == {5: 1.0}

    outcome = monthly.load_delivery(
        Run(run.warehouse, run.name), make("zip_archives"), csv_path=tmp_path / "csv"
    )
    assert index_by_key(
        outcome.rows, "cnpj", "razao_social", "latitude", "geocoding_nivel"
    ) == {
        CNPJ_1: ("Aço", None, "exato"),
        CNPJ_2: (None, None, None),
    }
    assert (outcome.report["rows_loaded"], outcome.report["inserted"]) == (2, 1)
    assert (
        spark.read.csv(
            exporting.get_latest_export(spark, tmp_path / "csv").path, header=True
        ).count()
        == 2
    )


def test_interrupted_refresh_resumes_after_last_completed_phase(
    start, make, month_of, monkeypatch
):
    run = start()
    centres_df = make(
        "city_centres", {"cidade": "SARANDI", "latitude": -23.0, "longitude": -51.0}
    )
    with stopped_at(monkeypatch, "row-mode-requests"):
        monthly.refresh(run, month_of(site("1", "x")), centres_df)
    latitude_by_id = index_by_key(run.warehouse.registry.read(), "id", "latitude")
    assert list(latitude_by_id.values()) == [None]

    outcome = monthly.refresh(Run(run.warehouse, run.name), month_of(), centres_df)
    assert index_by_key(outcome.rows, "id", "latitude") == dict.fromkeys(
        latitude_by_id, -23.0
    )
    assert run.warehouse.registry.version_number() == 2
    assert outcome.report["rows_filled"] == {
        "mesmo_endereco": 0,
        "exato": 0,
        "cidade": 1,
    }
    assert (outcome.report["rows_loaded"], outcome.report["unanswered_requests"]) == (
        1,
        1,
    )


def test_upsert_is_idempotent_and_ids_are_independent_of_partitioning(spark, make):
    registry_df = make(
        "registry", {"id": 1, "cnpj": "0"}, {"id": 9, "cnpj": "0"}, {"id": 4}
    )
    staged_df = make(
        "staged_loads",
        *({"staged_id": n, "cnpj": str(n % 200), "email": str(n)} for n in range(300)),
    )
    upserted_df = upsert.upsert(registry_df, staged_df)
    expected = as_dicts(upserted_df)
    assert len({row["id"] for row in expected}) == 201
    with configured(spark, LARGE_TABLE_CONF):
        assert_same_rows(upsert.upsert(registry_df, staged_df.repartition(5)), expected)
    assert_same_rows(upsert.upsert(upserted_df, staged_df), expected)


def test_load_fill_and_streaming_upsert_preserve_city_clustering(
    spark, start, make, tmp_path
):
    def make_rows(id_column, ids):
        return [
            {id_column: n, "cnpj": str(n), "uf": "PR", "cidade": f"city {n % 40}"}
            for n in ids
        ]

    def get_matching_files(condition):
        return (
            run.warehouse.registry.read()
            .where(condition)
            .select("_metadata.file_path")
            .distinct()
            .collect()
        )

    run = start(registry=[*make_rows("id", range(800)), {"id": 800, "uf": "SP"}])
    write_table(
        tmp_path / "input", "staged_loads", make_rows("staged_id", range(900, 1100))
    )
    centres_df = make(
        "city_centres", {"cidade": "city 7", "latitude": 1.0, "longitude": 1.0}
    )
    stream_df = stream_input(spark, tmp_path / "input", "staged_loads")
    jobs = [
        lambda: loading.load_rows(
            run, make("staged_loads", *make_rows("staged_id", range(600, 1000)))
        ),
        lambda: filling.fill_points(run, centres_df, ["city 7"], [Level.CITY]),
        lambda: upsert_registry(run.warehouse, stream_df).awaitTermination(),
    ]
    with configured(spark, LARGE_TABLE_CONF):
        loading.prepare_registry(Run(run.warehouse, "registry-upsert"))
        other_state_files = get_matching_files("uf = 'SP'")
        for job in jobs:
            job()
            assert (
                len(get_matching_files("cidade = 'city 7'")) <= 2
                and len(get_matching_files("uf = 'PR'")) == 8
            )
            assert get_matching_files("uf = 'SP'") == other_state_files


def test_new_run_uses_corrected_archive_and_drops_removed_archive(start, delivery):
    def make_establishments_archive(*company_ids, name):
        return archive(
            "".join(
                line(ESTABLISHMENT_FIELDS, cnpj_basico=n, nome_fantasia=name, **SITE)
                for n in company_ids
            )
        )

    def load_trade_names(first_wins=False, **overrides):
        outcome = monthly.load_delivery(
            Run(warehouse),
            delivery(**overrides),
            "2026-01",
            first_record_wins=first_wins,
        )
        return index_by_key(outcome.details, "cnpj", "nome_fantasia")

    warehouse = start().warehouse
    archives = {
        "Estabelecimentos": make_establishments_archive("1", name="wrong"),
        "Estabelecimentos2": make_establishments_archive("1", "2", name="later"),
    }
    assert load_trade_names(first_wins=True, **archives) == {
        CNPJ_1: "wrong",
        CNPJ_2: "later",
    }
    assert load_trade_names(
        Estabelecimentos=make_establishments_archive("1", name="right")
    ) == {CNPJ_1: "right"}


def test_truncated_records_are_quarantined_with_source_file_and_line(start, month_of):
    run = start()
    building.validate_files(
        run, month_of(site("1", "whole"), site("2", "cut", "b", 7, n_fields=5))
    )
    quarantine_df = run.warehouse.table("quarantine").read()
    assert index_by_key(quarantine_df, "nome_fantasia", "src_file", "src_line") == {
        "cut": ("b", 7)
    }


def test_interrupted_run_cannot_overwrite_newer_version(start, make, monkeypatch):
    run = start()
    staged_df = make("staged_loads", {"staged_id": 1, "cnpj": "1"})
    with stopped_at(monkeypatch, "first.load", skip=1):
        loading.load_rows(run, staged_df)
    loading.load_rows(Run(run.warehouse, "second"), staged_df)
    with pytest.raises(WarehouseError, match="start a new run"):
        loading.load_rows(run, staged_df)


def test_prepare_registry_creates_missing_table(start):
    registry_df = loading.prepare_registry(start()).rows
    assert (tuple(registry_df.columns), registry_df.count()) == (REGISTRY_COLUMNS, 0)


def test_prepare_registry_migrates_legacy_schema_and_clusters_by_city(
    spark, start, tmp_path
):
    (tmp_path / "seed").mkdir()
    legacy_table = pa.table(
        {
            "id": range(800),
            "uf": ["PR"] * 800,
            "cidade": [f"city {n % 40}" for n in range(800)],
        }
    )
    pq.write_table(legacy_table, tmp_path / "seed" / "registry.parquet")
    with configured(spark, LARGE_TABLE_CONF):
        registry_df = loading.prepare_registry(start()).rows
    assert tuple(registry_df.columns) == REGISTRY_COLUMNS
    assert len(registry_df.inputFiles()) == 8
    assert (
        registry_df.where("cidade = 'city 7'")
        .select("_metadata.file_name")
        .distinct()
        .count()
        <= 2
    )


@pytest.mark.parametrize("opener", [gzip.open, open])
def test_export_writes_sorted_standard_csv_and_replaces_previous_export(
    spark, start, make, tmp_path, opener
):
    run, path = start(), tmp_path / "export"
    rows = [
        {"cnpj": str(n * 37 % 100) if n % 3 else None, "email": ' a,"b"\r\n\\'}
        for n in range(100)
    ]
    exporting.export_rows(run, make("registry", {"cnpj": "earlier"}), path)
    with configured(spark, LARGE_TABLE_CONF):
        exporting.export_rows(
            run, make("registry", *rows), path, compress=opener is gzip.open
        )
    exported_rows = []
    for file in sorted(
        Path(exporting.get_latest_export(spark, path).path).glob("part-*")
    ):
        with opener(file, "rt", encoding="utf-8", newline="") as lines:
            exported_rows += [
                (row["cnpj"], row["email"], row["latitude"])
                for row in csv.DictReader(lines)
            ]
    assert exported_rows == sorted(
        (row["cnpj"] or "", row["email"], "") for row in rows
    )


def test_single_snapshot_marks_all_valid_records_as_new(make):
    changes_df = history.detect_monthly_changes(
        make("establishments", site("1", "x"), site("2", "short", n_fields=3))
    )
    assert index_by_key(changes_df, "cnpj", "change_kind") == {CNPJ_1: "new"}


def test_snapshot_gap_and_reverted_value_each_start_new_period(make):
    cep_by_month = {
        "2026-01": "1",
        "2026-02": "1",
        "2026-04": "1",
        "2026-05": "2",
        "2026-07": "1",
    }
    records = [
        site("1", "x", snapshot=month, cep=cep) for month, cep in cep_by_month.items()
    ]
    periods_df = history.build_state_periods(
        make("establishments", *records, record(snapshot="2026-03", n_fields=1))
    )
    assert index_by_key(periods_df, "valid_from", "valid_to", "is_current") == {
        "2026-01": ("2026-02", False),
        "2026-04": ("2026-04", False),
        "2026-05": ("2026-05", False),
        "2026-07": ("2026-07", True),
    }
