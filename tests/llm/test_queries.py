import hashlib
import html
import re

import duckdb
import pytest

from firmatlas.llm import queries, queries_sql
from tests.support import as_dicts, assert_same_rows, index_by_key, read_rows


@pytest.fixture(scope="module")
def corpus(samples) -> str:
    return str(samples / "sf0.01")


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.near_copy_groups, queries_sql.NEAR_COPY_GROUPS),
        (queries.repeated_passages, queries_sql.REPEATED_PASSAGES),
        (queries.quality_verdicts, queries_sql.QUALITY_VERDICTS),
        (queries.benchmark_overlap, queries_sql.BENCHMARK_OVERLAP),
        (queries.infilling_examples, queries_sql.INFILLING_EXAMPLES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, corpus, query, sql):
    with duckdb.connect() as conn:
        for table_name in ("documents", "benchmark"):
            conn.read_parquet(f"{corpus}/{table_name}.parquet").create_view(table_name)
        assert_same_rows(query(spark, corpus), conn.sql(sql))


def test_page_texts_match_sample_article_content(spark, corpus):
    def extract_article_text(page_html: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>",
            re.search("<article>(.*)</article>", page_html, re.DOTALL)[1],
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", " ", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, texts))

    expected = {
        page["page_id"]: extract_article_text(page["html"])
        for page in read_rows(corpus, "pages")
    }
    assert (
        index_by_key(queries.page_texts(spark, corpus), "page_id", "text") == expected
    )


def test_tokenization_round_trips_every_document(spark, small_tables):
    docs = read_rows(small_tables, "documents")
    expected = {
        doc["doc_id"]: hashlib.sha256(doc["text"].encode()).hexdigest() for doc in docs
    }
    assert (
        index_by_key(
            queries.token_digests(spark, small_tables), "doc_id", "decoded_sha256"
        )
        == expected
    )


def test_toxicity_recall_and_precision_on_held_out_documents(spark, samples):
    data_dir = str(samples / "sf0.1")
    labels = index_by_key(read_rows(data_dir, "labels"), "doc_id", "toxic")
    held_out = as_dicts(queries.toxicity_scores(spark, data_dir).where("held_out"))
    rows = [row for row in held_out if row["doc_id"] in labels]
    true_positives = sum(row["predicted"] and labels[row["doc_id"]] for row in rows)
    assert true_positives >= 0.9 * sum(labels[row["doc_id"]] for row in rows)
    assert true_positives >= 0.9 * sum(row["predicted"] for row in rows)


def test_language_accuracy_on_held_out_documents(spark, corpus):
    languages = index_by_key(read_rows(corpus, "documents"), "doc_id", "lang")
    rows = [
        row
        for row in as_dicts(queries.document_languages(spark, corpus))
        if row["held_out"]
    ]
    assert 200 < len(rows) < 300
    assert sum(
        row["lang_pred"] == languages[row["doc_id"]] for row in rows
    ) >= 0.98 * len(rows)
