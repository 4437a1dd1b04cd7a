"""Tests that join, ranking and graph operators give exact results under any partitioning and handle skewed keys."""

import random

import pytest
from pyspark.sql import functions as F

from firmatlas.operators import graph
from firmatlas.operators.joins import lookup
from firmatlas.operators.ranking import (
    cutoff_values,
    top_n_per_group,
    add_global_row_number,
)
from firmatlas.operators.records import get_legal_names
from tests import brute_force
from tests.support import LARGE_TABLE_CONF, index_by_key, configured, get_physical_plan

SMALL_PARTITIONS_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 64,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
}


def test_lookup_splits_skewed_key_across_tasks(spark):
    df = spark.range(300_000, numPartitions=8).withColumn(
        "key", F.expr("IF(id % 3 = 0, 0, id % 5000)")
    )
    lookup_df = (
        spark.range(50_000, numPartitions=4)
        .groupBy((F.col("id") % 4000).alias("key"))
        .count()
    )
    with configured(spark, SMALL_PARTITIONS_CONF):
        totals_df = lookup(df, lookup_df, "key").agg(
            F.count("*"), F.count("count"), F.max("id")
        )
        expected_matches = sum(n % 3 == 0 or n % 5000 < 4000 for n in range(300_000))
        assert totals_df.collect()[0][:2] == (300_000, expected_matches)
        assert "skew=true" in get_physical_plan(totals_df)


def test_legal_name_lookup_splits_skewed_company_across_tasks(spark):
    records_df = spark.range(300_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS number",
        "string(id) AS razao_social",
        "'a' src_file",
        "id src_line",
        "7 n_fields",
    )
    with configured(spark, SMALL_PARTITIONS_CONF):
        names_df = get_legal_names(
            records_df, F.col("number"), wanted=spark.range(4000).toDF("company")
        )
        assert dict(names_df.collect())[0] == "299997"
        assert "skew=true" in get_physical_plan(names_df)


def test_lookup_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="same types"):
        lookup(spark.range(1), spark.sql("SELECT 0 AS id"), "id")


@pytest.mark.parametrize("size", [0, 1, 5000])
def test_global_row_numbers_are_ordered_and_consecutive(spark, size):
    df = spark.range(size, numPartitions=5).withColumn(
        "key", F.expr("IF(id % 3 = 0, 7, id * 7919 % 101)")
    )
    with configured(spark, LARGE_TABLE_CONF):
        numbered = add_global_row_number(df, [F.desc("key"), "id"], "pos").collect()
    assert [
        row.pos for row in sorted(numbered, key=lambda row: (-row.key, row.id))
    ] == list(range(1, size + 1))


def test_top_n_per_group_is_exact_with_or_without_cutoff(spark):
    rng = random.Random(5)
    limits = {0: 1, 1: 40, 2: 700, 3: 2**31 - 1}
    values = [0, 0, 0, -5, 17, 17, 2**62, *range(1000, 1010)]
    rows = [(n % 4, limits[n % 4], rng.choice(values), n) for n in range(4000)]
    expected = {
        row[3]: pos
        for team, limit in limits.items()
        for pos, row in enumerate(sorted(rows[team::4])[:limit], 1)
    }
    df = spark.createDataFrame(rows, "team int, wanted int, value bigint, id int")
    prefiltered_df = df.join(
        cutoff_values(df, ["team"], "value", "wanted"), "team"
    ).where("value <= cutoff")
    assert prefiltered_df.where("team = 1").count() < 300
    with configured(spark, LARGE_TABLE_CONF):
        for candidates_df in (df, prefiltered_df):
            ranked_df = top_n_per_group(
                candidates_df, ["team"], ["value", "id"], "wanted", "pos"
            )
            assert index_by_key(ranked_df, "id", "pos") == expected


@pytest.mark.parametrize(
    "edges_per_chunk", [10**6, 4], ids=["merged within tasks", "by star steps alone"]
)
def test_connected_components_of_paths_stars_and_cycles(
    spark, monkeypatch, edges_per_chunk
):
    monkeypatch.setattr(graph, "EDGES_PER_CHUNK", edges_per_chunk)
    shuffled = random.Random(6).sample(range(1000, 1100), 100)
    edges = [
        *zip(range(60), range(1, 61)),
        *zip(shuffled, shuffled[1:]),
        *((n, 999) for n in range(500, 600)),
    ]
    edges += [(-1, -2), (-2, -1), (-2, -3), (-3, -1), (5, 5)]
    with configured(
        spark, {**LARGE_TABLE_CONF, "spark.sql.execution.arrow.maxRecordsPerBatch": 4}
    ):
        components_df = graph.connected_components(
            spark.createDataFrame(edges, "node int, other int")
        )
        labels = index_by_key(components_df, "node", "component")
    assert labels == {
        node: min(group)
        for node, group in brute_force.components([a for a, _ in edges], edges).items()
    }
