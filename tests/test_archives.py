"""Tests for archive extraction and landing. All archives, including the corrupt ones, are synthetic."""

import io
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from firmatlas.plans import landing
from firmatlas.sources import archives
from tests import brute_force
from tests.support import (
    archive,
    assert_same_rows,
    index_by_key,
    configured,
    stopped_at,
)

EDGE_CASE_TOKENS = [
    '"',
    '"',
    '";"',
    ";",
    "\n",
    "\r",
    "\r\n",
    "a",
    "\\",
    "\xe7",
    "\x85",
    "\x00",
    " ",
]


@settings(database=None, max_examples=500)
@given(st.lists(st.sampled_from(EDGE_CASE_TOKENS)).map("".join), st.integers(1, 9))
def test_records_are_independent_of_block_boundaries(text, block_size):
    def read_records(size):
        data = text.encode("latin-1")
        blocks = (data[start : start + size] for start in range(0, len(data), size))
        return [
            record for batch in archives.iter_record_batches(blocks) for record in batch
        ]

    assert read_records(block_size) == read_records(len(text) + 1)
    assert len(read_records(block_size)) == len(brute_force.parse_records(text))


def test_fields_match_standard_csv_reader(make):
    rng = random.Random(8)
    texts = [
        "".join(rng.choices(EDGE_CASE_TOKENS, k=rng.randrange(30))) for _ in range(1500)
    ]
    texts += ['"' + 'long ""text"" ' * 5000 + '";x', ";".join(['"f"'] * 5000)]
    files = [
        {"file_path": f"cnae{index}.zip", "content": archive(text)}
        for index, text in enumerate(texts)
    ]
    expected = [
        {name: row[name] for name in ("file_path", "src_line", "fields")}
        for row in brute_force.landed(files)
    ]
    assert_same_rows(archives.unpack_archives(make("zip_archives", *files)), expected)


def test_landing_resumes_after_crash_and_ingests_repaired_archive(
    start, make, monkeypatch
):
    def make_delivery(*contents):
        files = [
            {"file_path": f"2026-01/Cnaes{n}.zip", "content": content}
            for n, content in enumerate(contents)
        ]
        return make("zip_archives", *files)

    run = start()
    first = archive("1;a\n2;b")
    second = archive("3;c")
    third = archive("4")
    with stopped_at(monkeypatch, "lot", skip=1):
        landing.land_archives(
            run, make_delivery(first, second, third[:-9]), files_per_lot=1
        )
    assert landing.landed(run.warehouse).rows().count() == 2

    outcome = landing.land_archives(run, make_delivery(first, second, third[:-9]))
    assert landing.landed(run.warehouse).ledger().count() == 2
    assert sorted(row.fields[0] for row in outcome.rows.collect()) == ["1", "2", "3"]
    assert index_by_key(outcome.details, "file_path", "kind") == {
        "2026-01/Cnaes2.zip": "cnae"
    }
    assert all(
        "/folder=2026-01/kind=cnae/" in path
        for path in landing.landed(run.warehouse).rows().inputFiles()
    )

    outcome = landing.land_archives(run, make_delivery(first, second, third))
    assert sorted(row.fields[0] for row in outcome.rows.collect()) == [
        "1",
        "2",
        "3",
        "4",
    ]
    assert outcome.report == {"unreadable_archives": 0}


def test_partial_records_from_corrupt_archive_are_discarded(start, make, monkeypatch):
    monkeypatch.setattr(archives, "BLOCK_BYTES", 5_000)
    content = bytearray(archive("1;a\n" * 50_000))
    content[content.index(b"PK\x01\x02") + 16] ^= 1
    files_df = make(
        "zip_archives", {"file_path": "2026-01/Cnaes.zip", "content": bytes(content)}
    )
    assert archives.unpack_archives(files_df).count() > 1_000
    outcome = landing.land_archives(start(), files_df)
    assert (outcome.rows.count(), outcome.report) == (0, {"unreadable_archives": 1})


def test_files_exceeding_binary_file_max_length_are_streamed(spark, start, tmp_path):
    folder = tmp_path / "os arquivos é 100%" / "2026-01"
    folder.mkdir(parents=True)
    (folder / "Cnaes.zip").write_bytes(archive("1;a"))
    with configured(spark, {"spark.sql.sources.binaryFile.maxLength": 10}):
        records_df = landing.land_archives(
            start(), archives.read_archive_files(spark, str(folder.parent))
        ).rows
        assert index_by_key(records_df, "file_path", "fields") == {
            "2026-01/Cnaes.zip": ["1", "a"]
        }


@pytest.mark.parametrize("good_reads", range(6))
def test_io_error_fails_task_instead_of_marking_archive_corrupt(good_reads):
    class FlakyStream(io.BytesIO):
        reads = iter(range(good_reads))

        def read(self, size=None):
            if next(self.reads, None) is None:
                raise ConnectionResetError
            return super().read(size)

    with pytest.raises(archives.ArchiveReadError):
        list(
            archives.iter_arrival_batches(
                FlakyStream(archive("1;a")), {"file_path": "Cnaes.zip"}
            )
        )


def test_empty_archive_is_readable_by_path(spark, tmp_path):
    (tmp_path / "Cnaes.zip").write_bytes(archive())
    assert (
        archives.probe_archives(archives.read_archive_files(spark, str(tmp_path)))
        .first()
        .readable
    )
