"""Test approximate aggregations and sampling against exact results."""

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, when

from tests.support.compare import row_multiset, physical_plan, rows, sql_rows
from wardlens import jobs
from wardlens.plans.estimates.sketches import estimate_distinct_staff
from wardlens.plans.visits.sql import REAL_VISITS
from wardlens.sources.tables import StoredTable
from wardlens.sources.warehouse import Warehouse


@pytest.fixture(params=["medium_data", "messy_data"])
def data(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_staff_is_accurate_at_every_grain_and_from_stored_sketches(
    spark, data, tmp_path
):
    exact = sql_rows(
        data,
        """SELECT location_key, group_date_key, list(DISTINCT staff_key) FROM fact_event_activity
           WHERE in_room_duration > 0 AND staff_key > 0
             AND location_key + group_date_key IS NOT NULL
           GROUP BY CUBE (1, 2)""",
    )
    staff_by_group = {(location, day): set(staff) for location, day, staff in exact}
    estimates = rows(jobs.approx_distinct_staff(spark, data, output=tmp_path))
    exact_counts = {group: len(staff) for group, staff in staff_by_group.items()}
    assert {row[1:3]: row[3] for row in estimates} == pytest.approx(
        exact_counts, rel=0.03
    )

    two_day_estimate = estimate_distinct_staff(
        StoredTable(spark, tmp_path).read([20131120, 20131121])
    )
    two_day_staff = staff_by_group[None, 20131120] | staff_by_group[None, 20131121]
    assert two_day_estimate.first()[0] == pytest.approx(len(two_day_staff), rel=0.03)


def test_stay_quantiles_are_observed_durations_within_rank_error(spark, data):
    query = """SELECT service_level_key, list(in_room_duration ORDER BY in_room_duration)
                   FROM fact_event_activity WHERE in_room_duration > 0 GROUP BY 1"""
    durations = dict(sql_rows(data, query))
    result = rows(jobs.approx_stay_quantiles(spark, data))
    assert {row[:2] for row in result} == {
        (role, len(values)) for role, values in durations.items()
    }
    for role, count, *estimates in result:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in durations[role]
            assert (
                bisect_left(durations[role], estimate) <= (quantile + 0.005) * count + 1
            )
            assert (
                bisect_right(durations[role], estimate)
                >= (quantile - 0.005) * count - 1
            )


def test_approx_busy_locations_finds_all_heavy_hitters_within_error_bounds(spark, data):
    query = """SELECT group_date_key, location_key FROM fact_event_activity
                   WHERE location_key + group_date_key IS NOT NULL"""
    event_counts = Counter(sql_rows(data, query))
    daily_totals = Counter(day for day, _ in event_counts.elements())
    result = {row[:2]: row[2:] for row in rows(jobs.approx_busy_locations(spark, data))}
    assert result.keys() >= {
        key
        for key, count in event_counts.items()
        if count >= 0.01 * daily_totals[key[0]]
    }
    for key, (total, estimate) in result.items():
        assert total == daily_totals[key[0]] and event_counts[key] >= 0.008 * total
        assert 0 <= event_counts[key] - estimate <= 0.001 * total


def test_approx_busy_locations_handles_high_cardinality_without_python_udfs(
    spark, ward_data
):
    warehouse = Warehouse.of(spark, ward_data)
    location = when(col("id") % 100 < 3, col("id") % 2).otherwise(col("id"))
    events = spark.range(300_000).withColumns(
        dict.fromkeys(warehouse.events.columns, lit(1))
    )
    events = events.withColumn("event_time", lit(None).cast("timestamp_ntz"))
    skewed_warehouse = warehouse.with_tables(
        fact_event_activity=events.withColumn("location_key", location)
    )
    result = jobs.approx_busy_locations(spark, skewed_warehouse)
    assert dict(rows(result.select("location_key", "event_estimate"))) == {
        0: 6_000,
        1: 3_000,
    }
    assert not re.search("Python|Pandas|Arrow", physical_plan(result))


def test_audit_sample_is_unbiased_and_has_expected_size(spark, data):
    query = f"""
        SELECT group_date_key, location_key, staff_key, first_row, start_key, duration,
               count(*) OVER (PARTITION BY staff_key), row_number() OVER (
                   PARTITION BY staff_key ORDER BY group_date_key, location_key, first_row)
        FROM ({REAL_VISITS}) WHERE staff_key > 0"""
    ranks = {row[:-1]: row[-1] for row in sql_rows(data, query)}
    sample = row_multiset(jobs.visit_audit_sample(spark, data))
    assert Counter(row[2] for row in sample) == {
        row[2]: min(5, row[-1]) for row in ranks
    }
    mean_relative_rank = sum((ranks[row] - 0.5) / row[-1] for row in sample) / len(
        sample
    )
    assert abs(mean_relative_rank - 0.5) <= 1.5 / math.sqrt(len(sample))


def test_audit_sample_depends_on_seed_but_not_row_order(spark, small_data):
    warehouse = Warehouse.of(spark, small_data)
    shuffled = warehouse.with_tables(
        fact_event_activity=warehouse.events.repartition(5)
    )
    baseline = row_multiset(jobs.visit_audit_sample(spark, warehouse))
    assert row_multiset(jobs.visit_audit_sample(spark, shuffled)) == baseline
    assert row_multiset(jobs.visit_audit_sample(spark, warehouse, seed=1)) != baseline
