"""Test that operators return the same results when shuffle output is lost mid-job. All texts are synthetic."""

import random

import pytest

from firmatlas.llm.conversation_repair import repair_conversations, build_repair_report
from firmatlas.llm.fingerprints import cluster_by_edit_distance
from firmatlas.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import documents, random_text
from tests.support import (
    LARGE_TABLE_CONF,
    as_dicts,
    assert_same_rows,
    index_by_key,
    configured,
    losing_shuffle_output,
)


@pytest.fixture
def with_losses(spark):
    """Return a function that collects a result using several task waves per stage, losing all shuffle output once per job."""

    def collect_with_shuffle_loss(build_df) -> list[dict]:
        multi_wave_conf = {
            **LARGE_TABLE_CONF,
            "spark.sql.shuffle.partitions": 3 * spark.sparkContext.defaultParallelism,
        }
        with configured(spark, multi_wave_conf), losing_shuffle_output(spark):
            return as_dicts(build_df())

    return collect_with_shuffle_loss


def test_substring_dedup_with_multi_stage_shuffle_survives_shuffle_loss(
    spark, monkeypatch, tiny_buffers, with_losses
):
    monkeypatch.setattr("firmatlas.llm.census.TEXT_BYTES_PER_BUCKET", 1_000)
    monkeypatch.setattr("firmatlas.llm.census.FAN_OUT", 8)
    rng = random.Random(0)
    passages = [random_text(rng, 15) for _ in range(20)]
    docs = documents(
        spark,
        (
            (n, f"{random_text(rng, 20)} a{n} {passages[n % 20]} b{n}")
            for n in range(200)
        ),
    )
    removed_counts = index_by_key(
        with_losses(lambda: remove_repeated_passages(docs)), "doc_id", "n_removed"
    )
    assert removed_counts == {n: 15 * (n >= 20) for n in range(200)}


def test_edit_distance_clustering_survives_shuffle_loss(spark, with_losses):
    rng = random.Random(1)
    originals = [random_text(rng, 200) for _ in range(30)]
    docs = documents(
        spark, ((n, originals[n % 30] + "!" * (n // 30)) for n in range(120))
    )
    assert index_by_key(
        with_losses(lambda: cluster_by_edit_distance(docs)), "doc_id", "class_id"
    ) == {n: n % 30 for n in range(120)}


def test_chunked_repair_of_skewed_conversation_matches_unchunked_after_shuffle_loss(
    spark, with_losses
):
    rng = random.Random(2)
    roles = ["user", "assistant", "system"]
    endings = [".", ".", "?", ""]
    rows = [
        (
            n % 3 and 1 + n // 9,
            n,
            rng.choice(roles),
            random_text(rng, 1, 300) + rng.choice(endings),
        )
        for n in range(900)
    ]
    turns = spark.createDataFrame(
        rows, "conv_id bigint, turn bigint, role string, text string"
    )
    expected = as_dicts(build_repair_report(repair_conversations(turns)))
    assert_same_rows(
        with_losses(
            lambda: build_repair_report(repair_conversations(turns, part_turns=32))
        ),
        expected,
    )
