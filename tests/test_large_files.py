"""Tests that parallel file reads match a sequential read. All file contents, including malformed ones, are synthetic."""

import json
import os
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from firmatlas.operators.cache import parse_cache_files, parse_cache_members
from firmatlas.plans import caching, landing
from firmatlas.plans.exporting import get_latest_export
from firmatlas.plans.runs import Run
from firmatlas.sources import cache_files
from firmatlas.sources.plain_files import read_plain_files
from firmatlas.sources.task_files import list_files_df
from tests import brute_force
from tests.geocoding_rows import entry
from tests.support import archive, as_dicts, assert_same_rows, index_by_key, read_rows
from tests.test_archives import EDGE_CASE_TOKENS


def write_files(folder: Path, contents: dict[str, bytes]) -> Path:
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
        os.utime(folder / name, (0, 0))
    return folder


@pytest.mark.parametrize("range_bytes", [3, 40, 1 << 20])
def test_plain_records_are_independent_of_split_boundaries(
    spark, start, tmp_path, monkeypatch, range_bytes
):
    monkeypatch.setattr("firmatlas.sources.byte_ranges.RANGE_BYTES", range_bytes)
    rng = random.Random(range_bytes)
    texts = [
        "".join(rng.choices(EDGE_CASE_TOKENS, k=rng.randrange(120))) for _ in range(150)
    ] + ['"\n' * 41, '1;"a\n\nb']
    texts_by_path = {
        f"2026-0{number % 2}/Cnaes {number} 100%.zip": text
        for number, text in enumerate(texts)
    }
    contents = {name: text.encode("latin-1") for name, text in texts_by_path.items()}
    folder = write_files(tmp_path / "plain", contents | {"notes.txt": b"1;a"})
    expected = brute_force.landed(
        [
            {"file_path": name, "content": archive(text)}
            for name, text in texts_by_path.items()
        ]
    )
    outcome = landing.profile_plain_files(start(), list_files_df(spark, folder))
    assert_same_rows(outcome.details.select(*expected[0]), expected)
    assert_same_rows(outcome.rows, brute_force.field_profile(expected))
    assert outcome.report == {"records": len(expected)}


def test_large_file_is_split_across_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("firmatlas.sources.byte_ranges.RANGE_BYTES", 300_000)
    folder = write_files(
        tmp_path,
        {
            "big": "".join(
                f'"{number}";"a\r\n;b"\r\n' for number in range(1, 150_001)
            ).encode()
        },
    )
    records_df = read_plain_files(list_files_df(spark, folder / "big")).withColumn(
        "task", F.spark_partition_id()
    )
    valid_count_expr = "count_if(fields = array(string(src_line), 'a;b'))"
    row_count, valid_count, task_count = records_df.selectExpr(
        "count(*)", valid_count_expr, "count(DISTINCT task)"
    ).first()
    assert row_count == valid_count == 150_000 and task_count >= 8


@pytest.mark.parametrize("range_bytes", [2, 37, 1 << 20])
def test_json_members_are_independent_of_split_boundaries(
    spark, tmp_path, monkeypatch, range_bytes
):
    monkeypatch.setattr("firmatlas.sources.byte_ranges.RANGE_BYTES", range_bytes)
    monkeypatch.setattr(cache_files, "_SEARCH_BYTES", 11)
    rng = random.Random(range_bytes)

    def random_string() -> str:
        return "".join(rng.choices('a\\\\",{}[]é😀\n', k=rng.randrange(5)))

    def random_value(depth: int):
        children = [
            random_value(depth - 1) for _ in range(rng.randrange(3) if depth else 0)
        ]
        return rng.choice(
            [
                None,
                -1.5,
                random_string(),
                children,
                {random_string(): item for item in children},
            ]
        )

    objects = [
        {random_string(): random_value(2) for _ in range(rng.randrange(6))}
        for _ in range(50)
    ]
    texts = [
        json.dumps(obj, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1]))
        for obj in objects
    ]
    mutation_points = [(text, rng.randrange(len(text))) for text in texts]
    texts += [
        text[:pos] + rng.choice(["", ",", '"', "}"]) + rng.choice(["", text[pos + 1 :]])
        for text, pos in mutation_points
    ]
    texts += [
        "",
        "[1,2]",
        '{"a":1,}',
        '{,"a":1}',
        '{"a":1,,"b":2}',
        '{"a":1},{"b":2}',
        '{"a":1}{"b":2,"c":3}',
    ]
    texts += ['{"a":NaN}', ' {"a":1,"b":2,"a":3}\n', '"a,b"', '["a":1,"b":2]']
    folder = write_files(
        tmp_path / "caches",
        {f"{number:03d}.json": text.encode() for number, text in enumerate(texts)},
    )

    actual = [{} for _ in texts]
    for member in as_dicts(
        cache_files.read_json_members(
            cache_files.list_cache_files(spark, folder)
        ).orderBy("pos")
    ):
        actual[member["file_id"]][member["key"]] = json.loads(member["value"])
    assert actual == [brute_force.parse_json_object(text) for text in texts]


def test_cache_files_parse_identically_from_disk_and_table(
    spark, make, small_tables, tmp_path, monkeypatch
):
    monkeypatch.setattr("firmatlas.sources.byte_ranges.RANGE_BYTES", 2_000)
    stored_files = read_rows(small_tables, "cache_files")
    files = [
        {"file_id": number, "content": file["content"]}
        for number, file in enumerate(stored_files)
    ]
    folder = write_files(
        tmp_path / "caches",
        {f"{file['file_id']:05d}": file["content"].encode() for file in files},
    )
    actual_df = parse_cache_members(
        cache_files.read_json_members(cache_files.list_cache_files(spark, folder))
    )
    assert_same_rows(actual_df, parse_cache_files(make("cache_files", *files)))


def test_cache_sync_exports_exact_json(spark, start, tmp_path):
    def sync_and_read_export(run: Run, source: Path):
        outcome = caching.sync_cache_files(
            run, cache_files.list_cache_files(spark, source), tmp_path / "out"
        )
        return (
            outcome,
            Path(
                get_latest_export(spark, tmp_path / "out").path, cache_files.FILE_NAME
            ).read_text(),
        )

    outcome, text = sync_and_read_export(Run.trial(spark), tmp_path / "absent.json")
    assert (as_dicts(outcome.rows), text) == ([], "{}")

    file_entries = {
        'B "Ç"\t': {"latitude": 1.25, "longitude": -2.0, "display_name": "São\nJosé"},
        "C": {"latitude": 1.0},
    }
    source_dir = write_files(
        tmp_path,
        {
            ".cache.json": json.dumps(
                file_entries | {"A": None, "D": file_entries['B "Ç"\t']}
            ).encode()
        },
    )
    outcome, text = sync_and_read_export(
        start(geocode_cache=[entry("A", -23.4), entry("D")]), source_dir / ".cache.json"
    )
    merged = {
        "A": {"latitude": -23.4, "longitude": -52.0},
        **file_entries,
        "C": None,
        "D": None,
    }
    assert text == json.dumps(merged, indent=2, ensure_ascii=False)
    assert index_by_key(outcome.rows, "cache_key", "source") == dict(
        zip(merged, ["table", "file", "file", "table"])
    )
