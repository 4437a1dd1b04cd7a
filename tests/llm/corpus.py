"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "\n\n",
    "x",
    "ünï ÇÖDÉ 漢字 😀 a b c",
    "nul\0byte \x1c\x1f",
    "it's 1,5 % <b>",
]

# Names that collide with the operators' internal columns, including a case variant, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "line",
    "place",
    "count",
    "found",
    "Node",
    "_key_hash",
    "a.b",
)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def random_text(rng: random.Random, num_words: int, vocabulary: int = 5_000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def table(rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table of documents from (doc_id, text) tuples, optionally followed by language and source."""
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    return spark.createDataFrame(table(rows)).repartition(num_partitions)


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns and the given output columns."""
    return df.select(
        "*",
        *(
            F.lit("mine").alias(name)
            for name in (*CONFLICTING_COLUMNS, *output_columns)
        ),
    )


def assert_conflicting_columns_preserved(rows: list[dict]) -> None:
    assert rows and all(
        row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS
    )


def sort_rows(rows: Iterable) -> list:
    return sorted(rows, key=repr)
