import random
from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, when

from tests.support.compare import row_multiset, make_df, physical_plan, rows
from wardlens.operators.hot_groups import HOT_GROUP_ROWS_SETTING, HotGroups, per_group
from wardlens.operators.ordered import OrderedGroups, Lag, RunningMax, RunningSum

SCHEMA = "key string, place int, value int"


def sample_rows():
    rng = random.Random(3)
    keys = ["hot"] * 150 + [None] * 90 + list("abcdefgh") * 4
    records = [
        (key, position, rng.choice([None, *range(50)]))
        for position, key in enumerate(keys)
    ]
    records += [records[70]] * 60
    rng.shuffle(records)
    return records


def reference_scan(records):
    for key in {row[0] for row in records}:
        group = sorted(
            (row for row in records if row[0] == key), key=lambda row: row[1]
        )
        seen = [None]
        for row_number, row in enumerate(group, 1):
            preceding_max = max(
                (value for value in seen if value is not None), default=None
            )
            yield (
                *row,
                seen[-1],
                row_number,
                preceding_max,
                sum(range(row_number + 1)),
            )
            seen.append(row[2])


def run_ordered_scan(df):
    return (
        OrderedGroups.of(df, ["key"], ["place"])
        .scan(
            previous=Lag(col("value")),
            number=RunningSum(lit(1)),
            before=RunningMax(col("value"), include_current=False),
        )
        .scan(numbers=RunningSum(col("number")))
    )


def test_unsliced_groups_match_reference_with_one_shuffle_and_one_sort(spark):
    groups = run_ordered_scan(make_df(spark, sample_rows(), SCHEMA))
    plan = physical_plan(groups.aggregate(["before"], F.sum("numbers")))
    assert (plan.count("Exchange"), plan.count("Sort [")) == (1, 1)
    assert row_multiset(groups.rows()) == Counter(reference_scan(sample_rows()))


def test_sliced_groups_match_reference(strained):
    groups = run_ordered_scan(make_df(strained, sample_rows(), SCHEMA))
    assert groups.sliced.count() == 300
    assert row_multiset(groups.rows()) == Counter(reference_scan(sample_rows()))


def test_scan_is_deterministic_when_task_retries_reorder_rows(strained):
    def reorder_and_fail_once(batches):
        for batch in batches:
            yield batch.take(random.sample(range(len(batch)), len(batch)))
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("a failure made up for the test")

    df = (
        make_df(strained, sample_rows(), SCHEMA)
        .coalesce(2)
        .mapInArrow(reorder_and_fail_once, SCHEMA)
    )
    assert row_multiset(run_ordered_scan(df).rows()) == Counter(
        reference_scan(sample_rows())
    )


def test_exact_duplicates_are_distributed_evenly_across_slices(spark):
    session = spark.newSession()
    session.conf.set(HOT_GROUP_ROWS_SETTING, "20000")
    key = when(col("id") % 3 == 0, -1).otherwise(col("id")).alias("key")
    groups = OrderedGroups.of(
        session.range(150_000).select(key, key.alias("at")), ["key"], ["at"]
    )
    sizes = [size for _, size in rows(groups.sliced.groupBy("_slice").count())]
    assert sum(sizes) == 50_000 and max(sizes) < 5_000


def test_hot_group_keys_must_be_subset_of_group_keys(strained):
    df = make_df(strained, sample_rows(), SCHEMA)
    hot_groups = HotGroups.find(df, ["key"])
    groups = OrderedGroups.of(df, ["key", "value"], ["place"], hot_groups)
    numbered = groups.scan(n=RunningSum(lit(1)))
    assert row_multiset(numbered.aggregate([], F.max("n"))) == row_multiset(
        df.groupBy("key", "value").count()
    )
    with pytest.raises(ValueError, match="tear apart"):
        OrderedGroups.of(df, ["value"], ["place"], hot_groups)


def test_per_group_uses_one_shuffle_and_handles_hot_groups(spark, strained):
    def count_distinct_values(session):
        return per_group(
            make_df(session, sample_rows(), SCHEMA),
            ["key"],
            lambda df, _: df.distinct().groupBy("key").agg(count_distinct("value")),
        )

    assert physical_plan(count_distinct_values(spark)).count("Exchange") == 1
    assert row_multiset(count_distinct_values(strained)) == row_multiset(
        count_distinct_values(spark)
    )
