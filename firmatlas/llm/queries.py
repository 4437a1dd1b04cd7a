"""Predefined reports over a directory of corpus tables. Each applies one operator to a whole table."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmatlas.errors import InputError
from firmatlas.llm.byte_bpe import read_ranks, round_trip
from firmatlas.llm.decontamination import find_contamination
from firmatlas.llm.fill_in_middle import fill_in_middle, restore_original_frames
from firmatlas.llm.jaccard_join import jaccard_components
from firmatlas.llm.language_id import fit_language_model
from firmatlas.llm.line_dedup import remove_repeated_lines
from firmatlas.llm.main_text import extract_main_text
from firmatlas.llm.quality_rules import apply_quality_rules
from firmatlas.llm.seekable_text import add_digests
from firmatlas.llm.substring_dedup import remove_repeated_passages
from firmatlas.llm.token_counts import count_tokens, read_word_pieces
from firmatlas.llm.toxicity import fit_toxicity_model
from firmatlas.sources.inputs import input_location

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
RANKS_FILE = "byte_bpe_50k.tiktoken"
PIECES_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``pages``, ``labels``, ``benchmark`` or ``conversations`` table from ``data_dir``."""
    return spark.read.parquet(input_location(spark, data_dir, name).path)


def resolve_tokenizer_file(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise InputError(
            f"pass the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return Path(directory) / name


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, with checksums of its token ids and decoded bytes."""
    ranks = read_ranks(resolve_tokenizer_file(RANKS_FILE, tokenizer_dir))
    return round_trip(read_table(spark, data_dir, "documents"), ranks).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with lines within one edit of an earlier line removed."""
    deduplicated = remove_repeated_lines(read_table(spark, data_dir, "documents"))
    return deduplicated.select("doc_id", "n_lines", "n_removed", "text")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. A fifth of the ids are held out from training for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(0, of=5)
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").where(~is_held_out)
    )
    return model.score(docs).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, identified by the cluster's smallest document id."""
    return jaccard_components(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_shingles", "component_id"
    )


def word_piece_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the words and greedily matched word pieces in each document."""
    vocabulary = read_word_pieces(resolve_tokenizer_file(PIECES_FILE, tokenizer_dir))
    token_counts = count_tokens(read_table(spark, data_dir, "documents"), vocabulary)
    return token_counts.select("doc_id", "n_words", "n_tokens", "n_unknown")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in passages duplicated from an earlier document, and checksum the remaining words."""
    deduplicated = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"[\t-\r]\s*| \s+", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the ids are held out from training for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(2, of=4)
    model = fit_language_model(docs.where(~is_held_out))
    return model.predict(docs).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "family"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document passes the quality rules, along with the supporting metrics."""
    return apply_quality_rules(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.size("removed_lines").cast("bigint").alias("n_lines_removed"),
        "n_words_left",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much benchmark text each document contains, with a count and checksum of the matched items."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split, with checksums of the example and the restored text."""
    examples = fill_in_middle(read_table(spark, data_dir, "documents"))
    return add_digests(
        examples,
        output_sha256=F.col("output"),
        restored_sha256=restore_original_frames(),
    ).selectExpr(
        "doc_id",
        "n_units AS n",
        "form",
        "prefix_chars",
        "middle_chars",
        "output_sha256",
        "restored_sha256",
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether a row is in ``fold``, assigning folds by the CRC32 of ``doc_id``. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
