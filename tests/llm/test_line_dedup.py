import random
import re
from os.path import commonprefix

import duckdb
import pytest
from pyspark.sql.classic.dataframe import DataFrame

from firmatlas.llm.line_dedup import remove_repeated_lines
from firmatlas.llm.queries import deduplicated_lines
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    sort_rows,
    random_text,
    with_conflicting_columns,
    words,
)
from tests.support import (
    as_dicts,
    assert_same_rows,
    index_by_key,
    get_physical_plan,
    read_rows,
)


def apply_random_edits(rng: random.Random, line: str) -> str:
    for _ in range(rng.randint(0, 3)):
        pos = rng.choice([0, len(line), rng.randint(0, len(line)), len(line) // 2])
        line = (
            line[:pos]
            + rng.choice(["", "a", "b", "z"])
            + line[pos + rng.randint(0, 1) :]
        )
    return line


def brute_force_dedup(texts: list[str], max_edits: int) -> dict[int, str]:
    lines = [line for text in texts for line in text.split("\n")]
    near_duplicates_sql = """
        WITH lines AS (SELECT unnest($lines) AS line, unnest(range(len($lines))) AS place)
        SELECT DISTINCT b.place FROM lines a, lines b
        WHERE a.place < b.place AND a.line != '' AND b.line != '' AND levenshtein(a.line, b.line) <= $edits"""
    removed = {
        index
        for (index,) in duckdb.execute(
            near_duplicates_sql, {"lines": lines, "edits": max_edits}
        ).fetchall()
    }
    line_indices = iter(range(len(lines)))
    return {
        n: "\n".join(x for x in text.split("\n") if next(line_indices) not in removed)
        for n, text in enumerate(texts)
    }


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_removes_only_lines_within_max_edits_of_an_earlier_line(spark, max_edits):
    rng = random.Random(max_edits)
    originals = [
        "".join(rng.choices("aab", k=rng.choice([1, 4, 9, 33, 70]))) for _ in range(60)
    ]
    texts = [
        "\n".join(
            apply_random_edits(rng, rng.choice(originals))
            for _ in range(rng.randint(1, 6))
        )
        for _ in range(80)
    ]
    cleaned = remove_repeated_lines(documents(spark, enumerate(texts)), max_edits)
    assert index_by_key(cleaned, "doc_id", "text") == brute_force_dedup(
        texts, max_edits
    )


def test_handles_edge_case_rows_without_python_udfs_or_cross_joins(spark, monkeypatch):
    plans, original_write = [], DataFrame.write.fget
    monkeypatch.setattr(
        DataFrame,
        "write",
        property(lambda df: plans.append(get_physical_plan(df)) or original_write(df)),
    )
    long_text = random_text(random.Random(3), 30_000)
    cases = [
        (None, "Ünï 😀 line\nfrom no id", "from no id"),
        (1, None, None),
        (2, "", ""),
        (3, "Ünï 😀 line\n\n \nÜnï 😃 line\n", "Ünï 😀 line\n\n \n"),
        (4, "a repeated row", "a repeated row"),
        (4, "a repeated row", "a repeated row"),
        (4, "the same id\nÜnï 😀 lin", "the same id"),
        (5, long_text, long_text),
        (
            6,
            f"{long_text[:100_000]}{long_text[100_001:]}\n{long_text[2:]}",
            long_text[2:],
        ),
        (7, "a repeated row!\n" * 20_000, ""),
    ]
    docs = documents(spark, [case[:2] for case in cases])
    cleaned = remove_repeated_lines(
        with_conflicting_columns(docs, "n_lines", "removed_lines")
    )
    rows = as_dicts(cleaned)
    assert sort_rows((row["doc_id"], row["text"]) for row in rows) == sort_rows(
        (c[0], c[2]) for c in cases
    )
    for row in rows:
        assert row["n_lines"] - row["n_removed"] == sum(
            map(bool, map(words, (row["text"] or "").split("\n")))
        )
    assert_conflicting_columns_preserved(rows)
    assert not re.search(
        "Python|Pandas|InArrow|Cartesian|NestedLoop",
        "".join([*plans, get_physical_plan(cleaned)]),
    )


def test_empty_input_returns_no_rows(spark):
    assert as_dicts(remove_repeated_lines(documents(spark, []))) == []


def within_one_edit(left: str, right: str) -> bool:
    if abs(len(left) - len(right)) > 1:
        return False
    prefix_len = len(commonprefix([left, right]))
    return (
        left[prefix_len + 1 :] in (right[prefix_len:], right[prefix_len + 1 :])
        or left[prefix_len:] == right[prefix_len + 1 :]
    )


def test_deduplicated_lines_query_matches_pairwise_comparison_on_sample_data(
    spark, small_tables
):
    seen, expected = set(), []
    for doc in sorted(
        read_rows(small_tables, "documents"), key=lambda doc: doc["doc_id"]
    ):
        lines, retained_lines = doc["text"].split("\n"), []
        for line in lines:
            if not (
                words(line) and any(within_one_edit(line, earlier) for earlier in seen)
            ):
                retained_lines.append(line)
            seen.update([line] if words(line) else [])
        counts = {
            "n_lines": sum(bool(words(line)) for line in lines),
            "n_removed": len(lines) - len(retained_lines),
        }
        expected.append(
            {"doc_id": doc["doc_id"], **counts, "text": "\n".join(retained_lines)}
        )
    assert any(row["n_removed"] for row in expected)
    assert_same_rows(deduplicated_lines(spark, small_tables), expected)
