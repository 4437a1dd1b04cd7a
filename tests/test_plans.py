"""Physical plan tests for large tables: column pruning, predicate pushdown, partial aggregation, broadcast limits."""

import re

from firmatlas.operators import fills
from firmatlas.operators.joins import lookup, with_size_stats
from firmatlas.queries import reports, searches
from firmatlas.sources.inputs import read_input
from tests.geocoding_rows import NOON
from tests.support import LARGE_TABLE_CONF, configured, get_physical_plan


def test_radius_search_pushes_down_bounding_box_and_avoids_global_sort(
    spark, small_tables
):
    plan = get_physical_plan(searches.radius_search(spark, small_tables))
    (pushed_filters,) = re.findall("PushedFilters: .*", plan)
    for column in ("latitude", "longitude"):
        assert (
            f"GreaterThanOrEqual({column}," in pushed_filters
            and f"LessThanOrEqual({column}," in pushed_filters
        )
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


def test_saved_searches_push_down_city_and_bounding_box_filters(spark, small_tables):
    pushed_filters = " ".join(
        re.findall(
            "PushedFilters: .*",
            get_physical_plan(searches.search_kpis(spark, small_tables)),
        )
    )
    assert (
        "In(cidade, [" in pushed_filters
        and "GreaterThanOrEqual(latitude," in pushed_filters
    )


def test_report_prunes_unused_columns(spark, small_tables):
    (read_schema,) = re.findall(
        "ReadSchema: struct<(.*)>",
        get_physical_plan(reports.top_activities_by_city(spark, small_tables)),
    )
    assert re.findall(r"(\w+):", read_schema) == [
        "id",
        "cnae_principal",
        "descricao_cnae",
        "cidade",
        "uf",
    ]


def test_fill_uses_partial_aggregation_and_does_not_force_broadcast(
    spark, small_tables
):
    registry_df = read_input(spark, small_tables, "registry")
    with configured(spark, LARGE_TABLE_CONF):
        plan = get_physical_plan(
            fills.fill_postcode_mean(registry_df, registry_df, NOON)
        )
    assert "partial_sum" in plan and "Broadcast" not in plan


def test_small_aggregate_with_size_stats_is_broadcast_to_avoid_shuffle(spark):
    large_df = spark.range(3_000_000).selectExpr("id", "id % 10 AS key")
    means_df = large_df.groupBy("key").avg("id")
    assert "SortMergeJoin" in get_physical_plan(lookup(large_df, means_df, "key"))
    assert "hashpartitioning" not in get_physical_plan(
        lookup(large_df, with_size_stats(means_df), "key")
    )


def test_saved_searches_are_broadcast_only_below_size_threshold(
    spark, small_tables, monkeypatch
):
    with configured(spark, LARGE_TABLE_CONF):
        assert "BroadcastHashJoin" in get_physical_plan(
            searches.radius_market_size(spark, small_tables)
        )
        monkeypatch.setattr("firmatlas.operators.joins.BROADCAST_BYTES", 1000)
        assert "Broadcast" not in get_physical_plan(
            searches.radius_market_size(spark, small_tables)
        )
