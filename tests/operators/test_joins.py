from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when, xxhash64

from tests.support.compare import row_multiset, make_df, physical_plan
from wardlens.operators.joins import broadcast_if_small, join_on, with_group_aggregates


def session_without_broadcast(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def test_null_safe_join_matches_null_keys(spark):
    left = make_df(spark, [(1, "a"), (None, "b"), (2, "c")], "key int, x string")
    right = make_df(spark, [(1, "d"), (None, "e")], "key int, y string")
    joined = join_on(left, right, ["key"], "left")
    assert set(row_multiset(joined)) == {
        (1, "a", "d"),
        (None, "b", "e"),
        (2, "c", None),
    }


def test_skew_join_applies_between_aggregations_on_join_key(spark):
    session = session_without_broadcast(spark)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "100k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    key = when(col("id") % 10 < 9, 0).otherwise(col("id")).alias("key")
    skewed_df = session.range(200_000).select(key, xxhash64("id").alias("value"))
    with_min_df = with_group_aggregates(
        skewed_df, ["key"], F.min("value").alias("least")
    )
    result = with_min_df.groupBy("key").agg(count_if(col("value") > col("least")))
    assert (0, 179_999) in row_multiset(result)
    assert "skew=true" in physical_plan(result)


def test_broadcast_if_small_respects_max_rows(spark):
    session = session_without_broadcast(spark)

    def get_join_plan(row_count):
        right = broadcast_if_small(session.range(row_count), max_rows=5)
        return physical_plan(session.range(99).join(right, "id"))

    assert "BroadcastHashJoin" in get_join_plan(5)
    assert "Broadcast" not in get_join_plan(6)
