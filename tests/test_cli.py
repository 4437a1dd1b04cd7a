import json
import re
from pathlib import Path

import pytest

from firmatlas import cli
from tests.geocoding_rows import row
from tests.support import read_rows, write_table


@pytest.fixture
def command(spark, small_tables, tmp_path, capsys):
    """Provide a runner that executes jobs in one warehouse and returns the report, or the exit status on failure."""

    def run(*arguments):
        status = cli.main(
            [
                *arguments,
                "--input",
                small_tables,
                "--warehouse",
                str(tmp_path / "warehouse"),
            ]
        )
        return status or json.loads(capsys.readouterr().out)

    return run


def test_consecutive_jobs_share_warehouse_state(spark, command, tmp_path):
    load_report = command("load-staged", "--run", "monday")
    assert load_report["run"] == "monday" and load_report["inserted"] > 0
    assert command("load-staged", "--run", "monday") == load_report
    assert list(
        command("fill", "--stages", "cidade", "--cities", "maringa")["rows_filled"]
    ) == ["cidade"]

    export_report = command("export", "--plain", "--csv", str(tmp_path / "csv"))
    df = spark.read.csv(
        export_report["folder"], header=True, multiLine=True, escape='"'
    ).where("cidade = 'MARINGA'")
    assert df.count() > 0 == df.where("latitude IS NULL").count()


def test_match_list_and_preview_load_do_not_modify_registry(
    command, small_tables, tmp_path
):
    cnpjs = (record["cnpj"] or "" for record in read_rows(small_tables, "registry"))
    stored_cnpj = next(cnpj for cnpj in cnpjs if re.fullmatch("[0-9]{14}", cnpj))
    (tmp_path / "customers.txt").write_text(
        f"{stored_cnpj[:8]}/{stored_cnpj[8:]}\n1\nnone\n"
    )
    match_report = command("match-list", "--list", str(tmp_path / "customers.txt"))
    assert (
        match_report["found"],
        match_report["unknown"],
        match_report["unreadable"],
    ) == (1, 1, 1)
    assert (
        command("preview-load")["insert"] > 0
        and not (tmp_path / "warehouse" / "registry").exists()
    )


def test_job_with_invalid_input_fails_and_logs_error(command, caplog):
    assert command("build", "--month", "1999-01") == 1
    assert "month 1999-01 has no companies" in caplog.text


def test_query_prints_results(spark, small_tables, capsys):
    assert cli.main(["query", "coverage_report", "--input", small_tables]) == 0
    assert "email_share" in capsys.readouterr().out


def test_find_prints_filtered_sorted_page_and_exports_full_csv(spark, tmp_path, capsys):
    shops = [
        row(n, -23.4, razao_social=f"SHOP {n:03d}", email="a@example.org" * (n % 2))
        for n in range(110)
    ]
    write_table(
        tmp_path,
        "registry",
        [*shops, row(200, -23.4, razao_social="BAR", email="b@example.org")],
    )
    write_table(tmp_path, "city_centres", [row(0, -23.4)])
    view_args = [
        "--contact",
        "email",
        "--text",
        "shop",
        "--sort",
        "razao_social",
        "--descending",
        "--page",
        "2",
    ]
    path_args = [
        "--input",
        str(tmp_path),
        "--warehouse",
        str(tmp_path / "warehouse"),
        "--csv",
        str(tmp_path / "sheets"),
    ]
    assert cli.main(["find", "--city", "Sarandi", *view_args, *path_args]) == 0
    *page, report = capsys.readouterr().out.splitlines()
    assert re.findall(r"SHOP \d+|BAR", "".join(page)) == [
        f"SHOP 00{n}" for n in (9, 7, 5, 3, 1)
    ]
    assert (
        len(Path(json.loads(report)["folder"], "search_0.csv").read_text().splitlines())
        == 112
    )
