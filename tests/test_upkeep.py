"""Test monthly sync and key repair against manually calculated results. Names and contacts are synthetic."""

import pytest

from firmatlas.errors import InputError
from firmatlas.operators.records import MonthlyFiles
from firmatlas.plans import upkeep
from firmatlas.plans.runs import Run
from tests.geocoding_rows import row
from tests.support import as_dicts, assert_same_rows, index_by_key, stopped_at

BASE_RECORD = {"snapshot": "2026-05", "src_file": "a", "src_line": 1, "n_fields": 30}


def cnpj(number: int) -> str:
    return f"{number:08d}000100"


def site(number: int, **fields: str) -> dict:
    defaults = {
        "situacao_cadastral": "02",
        "uf": "PR",
        "municipio": "1",
        "logradouro": "SÃO JOÃO",
        "cep": "87",
    }
    return BASE_RECORD | {
        "src_line": number,
        "cnpj_basico": str(number),
        "cnpj_ordem": "1",
        **defaults,
        **fields,
    }


def stored(number: int, **fields) -> dict:
    defaults = {
        "cnpj": cnpj(number),
        "logradouro": "SÃO JOÃO",
        "cep": "87",
        "geocoding_nivel": "exato",
    }
    return row(number, -23.4, **defaults | fields)


def company(number: int, name: str) -> dict:
    return BASE_RECORD | {
        "src_line": number,
        "cnpj_basico": str(number),
        "razao_social": name,
    }


def test_monthly_sync_is_idempotent_across_crashes_and_reruns(start, make, monkeypatch):
    sites = [
        site(1),
        site(2),
        site(3, numero="9"),
        site(9, situacao_cadastral="08"),
        site(6),
    ]
    lookups = make("activities", BASE_RECORD), make(
        "municipalities", BASE_RECORD | {"codigo": "1", "nome": "SARANDI"}
    )
    files = MonthlyFiles(
        make("companies", company(6, "NEW")), make("establishments", *sites), *lookups
    )
    reformatted = stored(2, logradouro=" sao joao", cep="8-7")
    older_duplicate = stored(0, cnpj=cnpj(1))
    run = start(
        registry=[
            older_duplicate,
            stored(1),
            reformatted,
            stored(3),
            stored(5),
            stored(9),
        ]
    )
    warehouse = run.warehouse

    with pytest.raises(InputError, match="no companies"):
        upkeep.sync_month(Run(warehouse), files._replace(companies=make("companies")))
    assert warehouse.folder.names() == []
    with stopped_at(monkeypatch, "first.sync", skip=3):
        upkeep.sync_month(run, files)
    assert warehouse.registry.read().count() == 6

    result = upkeep.sync_month(run, files)
    counts = dict.fromkeys(
        [
            "inserted",
            "updated",
            "moved",
            "same",
            "retired",
            "untouched",
            "points_cleared",
        ],
        1,
    )
    assert result.report == counts | {
        "month": "2026-05",
        "points_kept": 2,
        "last_stored_id": 9,
    }
    levels = {1: "exato", 2: "exato", 3: None, 5: "exato", 6: None}
    assert index_by_key(result.rows, "cnpj", "geocoding_nivel") == {
        cnpj(number): level for number, level in levels.items()
    }

    assert_same_rows(upkeep.sync_month(Run(warehouse), files).rows, result.rows)
    assert index_by_key(
        upkeep.retired_rows(warehouse).read(), "id", "month", "latitude"
    ) == {9: ("2026-05", -23.4)}
    actions = {
        cnpj(2): "updated",
        cnpj(3): "moved",
        cnpj(9): "retired",
        cnpj(6): "inserted",
    }
    assert (
        index_by_key(upkeep.registry_changes(warehouse).read(), "cnpj", "action")
        == actions
    )


def test_key_repair_cleans_links_and_deduplicates_idempotently(start, make):
    companies = [
        company(1, "PÃO LTDA"),
        company(2, "TWINS"),
        company(3, "TWINS"),
        company(4, ""),
    ]
    source_dfs = make("establishments", *map(site, (1, 2, 3, 4))), make(
        "companies", *companies
    )
    registry = [
        stored(1, email="oldest", telefone="1"),
        stored(2, cnpj="1/0001-00", email="newer"),
        stored(3, cnpj="-", razao_social=" pao ltda", email=""),
        stored(4, cnpj=None, razao_social="Twins"),
        stored(5, cnpj=""),
        stored(6, cnpj="6.0001-00"),
        stored(7),
    ]
    run = start(registry=registry)
    warehouse = run.warehouse
    result = upkeep.repair_keys(run, *source_dfs)
    assert result.report == {"cleaned": 1, "linked": 1, "unresolved": 2, "removed": 2}
    assert index_by_key(result.rows, "id", "cnpj") == {
        3: cnpj(1),
        4: None,
        5: None,
        6: cnpj(6),
        7: cnpj(7),
    }
    assert index_by_key(result.details, "id", "email", "telefone", "n_merged")[3] == (
        "newer",
        "1",
        3,
    )

    assert_same_rows(
        upkeep.repair_keys(Run(warehouse), *source_dfs).rows, as_dicts(result.rows)
    )
    assert index_by_key(
        warehouse.table("unresolved_keys").read(), "id", "n_matches"
    ) == {4: 2, 5: 0}
    quarantined = index_by_key(
        upkeep.key_quarantine(warehouse).read(), "id", "cnpj", "replaced_by"
    )
    assert quarantined == {1: (cnpj(1), 3), 2: ("1/0001-00", 3)}
