"""Corpus pipeline from raw documents to token ids: filter, deduplicate, decontaminate and tokenize.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the input directory, and processes the full output of the
previous stage. All stages but the last return exactly the ``documents`` columns, with ``n_chars`` updated to match the
text. The first stage drops null and empty texts, and empty input produces empty output. Long texts are never truncated.
Duplicate rows are kept or dropped together, except in near-duplicate removal, which keeps one of them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmatlas.llm.byte_bpe import read_ranks, round_trip
from firmatlas.llm.decontamination import remove_contaminated
from firmatlas.llm.jaccard_join import deduplicate_by_jaccard
from firmatlas.llm.line_dedup import remove_repeated_lines
from firmatlas.llm.quality_rules import QualityThresholds, apply_quality_rules
from firmatlas.llm.queries import RANKS_FILE, read_table, resolve_tokenizer_file
from firmatlas.llm.workspace import Workspace

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines and drop documents that fail the quality rules."""
    return _refresh_char_count(apply_quality_rules(docs).where("kept"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicate lines and drop documents that become too short as a result.

    This removes most of a near-duplicate document, and the next stage would not match the remainder to its original.
    Documents that lose lines are therefore rechecked against the minimum word count and percentage of words retained.
    """
    word_count = F.regexp_count(F.col("text").cast("string"), F.lit(r"\S+")).cast(
        "bigint"
    )
    thresholds = QualityThresholds()
    deduplicated_df = remove_repeated_lines(
        docs.select(*DOCUMENT_COLUMNS, word_count.alias("words_before"))
    )
    has_enough_words = (word_count >= thresholds.min_words) & (
        100 * word_count >= thresholds.min_left_percent * F.col("words_before")
    )
    return _refresh_char_count(
        deduplicated_df.where((F.col("n_removed") == 0) | has_enough_words)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster and drop duplicate rows."""
    return deduplicate_by_jaccard(docs.select(*DOCUMENT_COLUMNS))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` input table."""
    return remove_contaminated(
        docs.select(*DOCUMENT_COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's packed token ids, with checksums of the ids and of the decoded bytes."""
    return round_trip(docs, read_ranks(resolve_tokenizer_file(RANKS_FILE))).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "lang",
        "source",
        "token_ids",
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` input table, materializing each stage's output in shared storage.

    Only the final output is retained; intermediate tables are deleted when the run ends.
    """
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, encode_stage = (stage for _, stage in STAGES)
    with Workspace(spark) as workspace:
        for stage in filter_stages:
            docs = workspace.table(stage(spark, docs, sf_dir))
        return workspace.result(encode_stage(spark, docs, sf_dir))


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    char_count = F.when(
        F.size("removed_lines") > 0, F.length("text").cast("bigint")
    ).otherwise(F.col("n_chars"))
    return docs.withColumn("n_chars", char_count).select(*DOCUMENT_COLUMNS)
