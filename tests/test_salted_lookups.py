"""Test salted joins of group aggregates back to their rows when one key holds a third of the data."""

from pyspark.sql import functions as F

from firmatlas.operators.joins import salted_lookup, salt_count
from tests.support import LARGE_TABLE_CONF, assert_same_rows, configured


def test_skewed_key_is_spread_across_partitions_without_aqe(spark):
    df = spark.range(9_000).selectExpr(
        "IF(id % 7 = 0, NULL, id) AS member", "IF(id % 3 = 0, 0, id div 2) AS team"
    )
    agg_df = (
        df.groupBy("team")
        .agg(F.count("*").alias("size"), salt_count("member"))
        .where("team != 1")
    )
    with configured(
        spark,
        {
            **LARGE_TABLE_CONF,
            "spark.sql.adaptive.enabled": False,
            "spark.sql.shuffle.partitions": 16,
        },
    ):
        joined_df = salted_lookup(df, agg_df, "team", "member")
        assert_same_rows(joined_df, df.join(agg_df.drop("salts"), "team"))
        assert (
            max(
                size
                for _, size in joined_df.groupBy(F.spark_partition_id())
                .count()
                .collect()
            )
            < 1_000
        )
