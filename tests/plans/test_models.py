"""Evaluate the models on held-out days and synthetic test cases."""

import random
from collections import Counter
from datetime import datetime, timedelta
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.support.compare import row_multiset, make_df, rows, sql_rows
from tests.support.tables import make_event, write_tables
from wardlens import jobs
from wardlens.plans.events.sql import CALL_RESPONSE
from wardlens.plans.models.stay_roles import RoleModel
from wardlens.plans.models.waits import WaitModel
from wardlens.plans.presence.sql import STAFF_MOVES
from wardlens.sources.schemas import FACT_TABLE, SCHEMAS
from wardlens.sources.warehouse import Warehouse

CUTOFF = datetime(2013, 11, 28)
STAYS_SQL = """SELECT location_key, event_time FROM (SELECT DISTINCT * FROM fact_event_activity)
           WHERE in_room_duration > 0 AND location_key IS NOT NULL AND event_time IS NOT NULL"""


def test_role_model_beats_majority_baseline_and_predicts_after_reload(
    spark, medium_data, tmp_path
):
    scored = rows(jobs.infer_stay_role(spark, medium_data, output=tmp_path))
    labelled = [
        (label, predicted) for _, label, predicted in scored if label is not None
    ]
    baseline_accuracy = Counter(label for label, _ in labelled).most_common(1)[0][
        1
    ] / len(labelled)
    assert (
        fmean(label == predicted for label, predicted in labelled)
        > baseline_accuracy + 0.15
    )

    stays = [
        make_event(1, "09:00:00", 900, activity=5),
        make_event(2, "09:00:00", 25, location=None),
    ]
    predictions_df = RoleModel.load(spark, tmp_path).predict(
        make_df(spark, stays, SCHEMAS[FACT_TABLE])
    )
    assert [row[-1] for row in sorted(rows(predictions_df))] == ["housekeeping", "pct"]


def test_wait_model_beats_median_baseline_and_handles_unseen_categories(
    spark, medium_data, tmp_path
):
    query = f"SELECT median(wait_seconds) FROM ({CALL_RESPONSE}) WHERE called_at < '{CUTOFF}'"
    ((median,),) = sql_rows(medium_data, query)
    scored = rows(jobs.predict_call_wait(spark, medium_data, output=tmp_path).dropna())
    mae = fmean(abs(wait - predicted) for _, wait, predicted in scored)
    assert mae < 0.75 * fmean(abs(wait - median) for _, wait, _ in scored)

    schema = "call_type string, location_key long, called_at timestamp_ntz"
    unseen_call_df = make_df(spark, [("new call", -9, CUTOFF)], schema)
    predictions_df = WaitModel.load(spark, tmp_path).predict(unseen_call_df)
    assert median / 2 < predictions_df.first().predicted_seconds < median * 2


def test_forecast_beats_mean_baseline(spark, medium_data):
    stays = sql_rows(medium_data, STAYS_SQL)
    train_counts = Counter(location for location, time in stays if time < CUTOFF)
    actual = Counter((location, f"{time:%F %H}") for location, time in stays)
    forecasts = rows(jobs.forecast_hourly_stays(spark, medium_data))
    assert len(forecasts) == 96 * len(train_counts)
    assert all(
        count == actual[location, f"{hour:%F %H}"]
        for location, hour, count, _ in forecasts
    )
    baseline_sse = sum(
        (count - train_counts[location] / 240) ** 2
        for location, _, count, _ in forecasts
    )
    assert (
        sum((count - forecast) ** 2 for *_, count, forecast in forecasts)
        < 0.95 * baseline_sse
    )


def test_forecast_does_not_leak_data_after_cutoff(spark, messy_data):
    warehouse = Warehouse.of(spark, messy_data)
    train_df = warehouse.events.filter(col("event_time") < str(CUTOFF))
    train_only_forecast = jobs.forecast_hourly_stays(
        spark, warehouse.with_tables(fact_event_activity=train_df)
    )
    full_data_forecast = jobs.forecast_hourly_stays(spark, warehouse)
    assert row_multiset(train_only_forecast.drop("actual")) == row_multiset(
        full_data_forecast.drop("actual")
    )


def test_clusters_explain_profile_variance_and_distances_use_unweighted_centroids(
    spark, medium_data
):
    hourly_counts = Counter(
        (location, time.hour) for location, time in sql_rows(medium_data, STAYS_SQL)
    )
    locations, counts, clusters, distances = map(
        np.array, zip(*rows(jobs.cluster_location_profiles(spark, medium_data)))
    )
    stays = np.array(
        [
            [hourly_counts[location, hour] for hour in range(24)]
            for location in locations
        ]
    )
    assert (stays.sum(axis=1) == counts).all() and counts.min() >= 24
    profiles = stays / counts[:, None]
    centroids = np.array(
        [profiles[clusters == cluster].mean(axis=0) for cluster in clusters]
    )
    assert distances == pytest.approx(np.linalg.norm(profiles - centroids, axis=1))
    assert (distances**2).sum() < 0.65 * ((profiles - profiles.mean(axis=0)) ** 2).sum()


def test_only_injected_badge_faults_are_flagged(spark, tmp_path):
    rng = random.Random(19)
    shift_start = datetime(2013, 11, 20, 7)
    readings = [
        (staff, shift_start + timedelta(minutes=20 * visit), rng.randint(30, 300))
        for staff in range(1, 200)
        for visit in range(15)
    ]
    readings += [(1, shift_start - timedelta(seconds=6 * i), 4) for i in range(1, 60)]
    readings += [(2, shift_start, 50_000)]
    readings += [reading for reading in readings if reading[0] == 3]
    events = [
        make_event(key, ts, duration, staff=staff)
        for key, (staff, ts, duration) in enumerate(readings)
    ]
    badge_days_df = jobs.detect_faulty_badges(
        spark, write_tables(tmp_path, fact_event_activity=events)
    )
    flagged = dict(rows(badge_days_df.filter("is_faulty").select("staff_key", "fault")))
    assert flagged == {1: "flickering", 2: "stuck", 3: "doubled"}


def test_flow_ranks_match_stationary_distribution(spark, medium_data):
    scores = dict(rows(jobs.location_flow_rank(spark, medium_data)))
    location_index = {location: index for index, location in enumerate(scores)}
    move_counts = np.zeros((len(location_index), len(location_index)))
    for source, target, count, *_ in sql_rows(medium_data, STAFF_MOVES):
        move_counts[location_index[source], location_index[target]] = count
    move_counts[move_counts.sum(axis=1) == 0] = 1
    transitions = 0.85 * move_counts / move_counts.sum(
        axis=1, keepdims=True
    ) + 0.15 / len(location_index)
    assert list(scores.values()) == pytest.approx(
        np.linalg.matrix_power(transitions, 512)[0], rel=0.001
    )
