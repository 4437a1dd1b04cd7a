import hashlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from firmatlas.sources.scratch import pin
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    documents,
    sort_rows,
    table,
    with_conflicting_columns,
)
from tests.llm.test_quality_rules import BOILERPLATE_LINE, random_sentence
from tests.support import as_dicts, index_by_key

QUESTION = random_sentence(1_000, 15)


@pytest.fixture
def folder(tmp_path) -> str:
    pq.write_table(
        pa.table({"item_id": [1], "text": [QUESTION]}), tmp_path / "benchmark.parquet"
    )
    return str(tmp_path)


def test_pipeline_applies_all_stages_and_cleans_up_intermediate_tables(
    spark, folder, scratch_tables
):
    clean_texts = {doc_id: random_sentence(doc_id, 80) for doc_id in range(5)}
    rows = [
        (doc_id, f"{text}\n{BOILERPLATE_LINE}") for doc_id, text in clean_texts.items()
    ]
    rows += [(5, None), (6, "too short"), (7, "spam " * 50), (8, BOILERPLATE_LINE)]
    rows += [(9, clean_texts[0]), (10, f"{clean_texts[1]}s\n{random_sentence(10)}")]
    rows += [
        (11, f"{clean_texts[2]} and a new end"),
        (12, random_sentence(12)),
        (12, random_sentence(12)),
    ]
    rows += [
        (13, f"{random_sentence(13)} {QUESTION.upper()}"),
        (14, f"{clean_texts[3]}s\n{random_sentence(14, 60)}"),
    ]
    pq.write_table(table(rows), f"{folder}/documents.parquet")
    # Documents 10 and 14 both lose their first line. Document 10 is a near-duplicate of 1, so it is dropped entirely.
    expected = clean_texts | {12: random_sentence(12), 14: random_sentence(14, 60)}
    digests = {
        doc_id: hashlib.sha256(text.encode()).hexdigest()
        for doc_id, text in expected.items()
    }
    assert (
        index_by_key(corpus_pipeline.run(spark, folder), "doc_id", "decoded_sha256")
        == digests
    )
    assert scratch_tables() == 1


def test_multiline_near_duplicate_is_dropped_entirely(spark, folder):
    lines = [random_sentence(seed, 30) for seed in range(10)]
    doc_lines = [
        lines,
        [*lines[:9], f"and now {lines[9]}"],
        [lines[0], "just nine words of its own are left here"],
    ]
    docs_df = documents(
        spark,
        enumerate(map("\n".join, [*doc_lines, [lines[0], random_sentence(10, 30)]])),
    )
    actual = index_by_key(
        corpus_pipeline.drop_repeated_lines(spark, docs_df, folder), "doc_id", "text"
    )
    assert actual == {0: "\n".join(lines), 3: random_sentence(10, 30)}


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_rules", [None, 3, 3, 4]),
        ("line_dedup", [None, 1, 2, 3, 3, 4]),
        ("jaccard_join", [None, 1, 2, 3, 4]),
        ("decontamination", [None, 1, 2, 3, 3, 4]),
        ("byte_bpe", [None, 1, 2, 3, 3, 4]),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, folder, name, kept):
    stage = dict(corpus_pipeline.STAGES)[name]
    rows = [
        (None, random_sentence(0)),
        (1, None),
        (2, ""),
        (3, random_sentence(3)),
        (3, random_sentence(3)),
        (4, random_sentence(4, 50_000)),
    ]
    result_df = pin(
        stage(
            spark,
            with_conflicting_columns(
                documents(spark, rows), "kept", "n_removed", "token_ids"
            ),
            folder,
        )
    )
    assert sort_rows(row["doc_id"] for row in as_dicts(result_df)) == sort_rows(kept)
    assert name == "byte_bpe" or result_df.columns == DOCUMENT_SCHEMA.names
    assert as_dicts(stage(spark, documents(spark, []), folder)) == []
