"""Patient calls and the staff response to them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, min_by, struct, when

from wardlens.functions.clock import from_epoch_seconds, to_epoch_seconds
from wardlens.functions.predicates import all_not_null, is_attributed
from wardlens.operators.joins import join_on
from wardlens.plans.events.summaries import get_activities
from wardlens.sources.schemas import FACT_COLUMNS, FACT_KEY
from wardlens.sources.warehouse import WarehouseSource, Warehouse

# An activity is a patient call if its description ends with this suffix.
CALL_SUFFIX = " call"


def select_call_events(events: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Select calls (non-null ``call_type``) and candidate responses (``attends`` is true)."""
    return (
        events.filter(all_not_null("summary_id", "event_time"))
        .join(_get_call_activities(warehouse), "detail_desc_key", "left")
        .select(
            "summary_id",
            to_epoch_seconds(col("event_time")).alias("second"),
            FACT_KEY,
            col("activity").alias("call_type"),
            is_attributed().alias("attends"),
            "location_key",
            "staff_key",
        )
        .filter(all_not_null("call_type") | col("attends"))
    )


def match_responses(call_events: DataFrame) -> DataFrame:
    """Match each summary's first call to the first staff response at or after it.

    Expects the output of :func:`select_call_events`. Both rows are selected with aggregates, so a
    summary of any size is partially aggregated before the shuffle.
    """
    first_call = F.min(struct("second", FACT_KEY, "call_type", "location_key")).alias(
        "call"
    )
    calls = (
        call_events.filter(all_not_null("call_type"))
        .groupBy("summary_id")
        .agg(first_call)
    )
    calls = calls.select(
        "summary_id",
        "call.call_type",
        "call.location_key",
        col("call.second").alias("called"),
    )
    # The call event itself satisfies the join condition, so unanswered calls are retained.
    events_since_call = join_on(
        call_events.drop("call_type", "location_key"),
        calls,
        ["summary_id"],
        where=col("second") >= col("called"),
    )
    first_response = F.min(
        when(col("attends"), struct("second", FACT_KEY, "staff_key"))
    )
    return (
        events_since_call.groupBy(*calls.columns)
        .agg(first_response.alias("response"))
        .select(
            "summary_id",
            "call_type",
            "location_key",
            from_epoch_seconds(col("called")).alias("called_at"),
            col("response.staff_key").alias("responder_key"),
            (col("response.second") - col("called")).alias("wait_seconds"),
        )
    )


def call_response(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Compute the wait from each patient call until staff were in a room, or null if unanswered."""
    warehouse = Warehouse.of(spark, source)
    return match_responses(select_call_events(warehouse.events, warehouse))


def get_first_calls(
    warehouse: Warehouse, columns: Sequence[str] = FACT_COLUMNS
) -> DataFrame:
    """Return the fact ``columns`` of each summary's first call, as chosen by :func:`call_response`."""
    calls = warehouse.events.filter(all_not_null("summary_id", "event_time"))
    # Activity types are a small, fixed set, so they are safe to broadcast.
    calls = calls.join(
        broadcast(_get_call_activities(warehouse)), "detail_desc_key", "left_semi"
    )
    first_call = min_by(
        struct(*columns), struct(to_epoch_seconds(col("event_time")), FACT_KEY)
    )
    return calls.groupBy("summary_id").agg(first_call.alias("call")).select("call.*")


def _get_call_activities(warehouse: Warehouse) -> DataFrame:
    return get_activities(warehouse).filter(col("activity").endswith(CALL_SUFFIX))
