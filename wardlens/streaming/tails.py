"""Incrementally merge stays into visits, with cost proportional to batch size, not daily volume.

An in-order stay can only extend its group's last visit. That visit is stored as one state row, the
group's *tail*, and is merged with new stays as if it were a stay itself. Each day has a *horizon*,
a watermark that lags its incoming stays. A tail is evicted once no stay at or after the horizon
could extend it, which limits state to recently active groups.

Late data is never dropped. If a stay precedes its group's tail, or the horizon when there is no
tail, the group is recomputed from the full log of stays. An isolated future-dated stay is stored
alongside the tail until the horizon catches up, because using it as the tail would cause the
group's stays to be treated as late for hours.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bitwise_not,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    from_json,
    isnull,
    lit,
    max_by,
    min_by,
    percentile_approx,
    sequence,
    when,
)

from wardlens.functions.clock import SECONDS_PER_DAY
from wardlens.functions.predicates import all_not_null
from wardlens.functions.records import make_struct
from wardlens.operators.hot_groups import (
    NO_HOT_GROUPS,
    HotGroups,
    get_hot_group_threshold,
    per_group,
)
from wardlens.operators.joins import join_on, bloom_semi_join, union_all
from wardlens.operators.ordered import OrderedGroups, RunningMax
from wardlens.operators.visits import VISIT_GROUP_KEYS, VisitRule, order_stays
from wardlens.session import run_concurrently
from wardlens.sources.buckets import BUCKET_COLUMN, LOCATION_BUCKETS
from wardlens.sources.folders import materialize
from wardlens.sources.schemas import DATE_KEY, FACT_KEY
from wardlens.sources.slots import QUARTER, quarter_day_index
from wardlens.sources.tables import BY_DAY, StoredTable
from wardlens.streaming.live import BATCH_COLUMN, is_batch_committed

# How far a day's horizon lags the median start time of its latest batch.
ALLOWED_LATENESS_SECONDS = 1_800

# A run of consecutive stays is represented by its last stay and aggregates over the whole run.
_LAST_STAY_COLUMNS = [FACT_KEY, "start_key", "end_key"]
_AGGREGATE_COLUMNS = [
    "first_key",
    "first_start_key",
    "least_end_key",
    "duration",
    "stay_count",
]


def time_key_to_quarter_day(time_key: Column) -> Column:
    """Return the quarter-day index for ``time_key`` on the row's date."""
    return quarter_day_index(col(DATE_KEY), SECONDS_PER_DAY - time_key.cast("double"))


@dataclass(frozen=True)
class _BatchStats:
    """Statistics for planning a batch. They affect the merge strategy but never the result.

    Attributes:
        middles: Approximate median time key for each day.
        rows: Number of stays.
        buckets: Number of distinct location buckets.
        busiest: Approximate maximum stay count per location and day, an upper bound on group size.
    """

    middles: dict[int, int]
    rows: int
    buckets: int
    busiest: int

    @classmethod
    def of(cls, stays: DataFrame) -> _BatchStats:
        """Compute statistics in a single scan of ``stays``, collecting one row per day."""
        aggregations = (
            percentile_approx("start_key", 0.5, 100).alias("middle"),
            count("*").alias("rows"),
            collect_set(BUCKET_COLUMN).alias("buckets"),
            expr("approx_top_k(location_key, 1)").alias("busiest"),
        )
        daily_stats = (
            LOCATION_BUCKETS.tag(stays).groupBy(DATE_KEY).agg(*aggregations).collect()
        )
        return cls(
            middles={row[DATE_KEY]: row.middle for row in daily_stats},
            rows=sum(row.rows for row in daily_stats),
            buckets=len({bucket for row in daily_stats for bucket in row.buckets}),
            busiest=max(
                (top["count"] for row in daily_stats for top in row.busiest), default=0
            ),
        )


class IncrementalVisitStore:
    """Maintains the table of qualifying ``visits``, its tail state and its log under ``folder``.

    See :func:`wardlens.operators.visits.merge_visits` for ``scope`` and ``labels``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rule: VisitRule,
        scope: Sequence[str] = (),
        labels: Sequence[str] = (),
    ) -> None:
        self._rule = rule
        self._scope = scope
        self._group = [*VISIT_GROUP_KEYS, *scope]
        self._carried = ["service_level_key", *labels]
        value_columns = ["start_key", "end_key", "duration", "stay_count", "first_key"]
        all_columns = [QUARTER, *self._group, *self._carried, *value_columns]
        self.visits = StoredTable(
            spark, f"{folder}/visits", [QUARTER], all_columns, ["start_key"]
        )
        self._tails = StoredTable(spark, f"{folder}/tails", BY_DAY)
        log_layout = {
            "partition_by": [QUARTER, BUCKET_COLUMN],
            "sort_by": ["location_key"],
        }
        self._log = StoredTable(spark, f"{folder}/arrivals", **log_layout)

    def advance(
        self,
        stays: DataFrame,
        batch_id: int,
        on_changes: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Merge one batch of ``stays``. Safe to retry after a partial failure.

        ``on_changes`` is called once ``visits`` is up to date. It receives the changed rows with
        their ``before`` and ``after`` occurrence counts, and may receive them again on a retry.
        """
        if is_batch_committed(self._tails, batch_id):
            return
        duration = col("in_room_duration").cast("long").alias("duration")
        stays = stays.select(
            *self._group, *self._carried, FACT_KEY, "start_key", duration
        )
        new_stays = materialize(stays.filter(all_not_null("start_key")))
        stats = _BatchStats.of(new_stays)
        horizons, next_horizons = self._horizons(stats)
        runs, stored_dfs = new_stays.withColumn("is_new", lit(True)), []
        if horizons:
            prior_runs, stored_dfs = self._known(new_stays, horizons, batch_id)
            runs = union_all([runs, prior_runs])

        def append_to_log() -> None:
            if not is_batch_committed(self._log, batch_id):
                log_columns = {
                    QUARTER: time_key_to_quarter_day(col("start_key")),
                    BATCH_COLUMN: lit(batch_id),
                }
                log_rows = LOCATION_BUCKETS.tag_batch(
                    new_stays.withColumns(log_columns), stats.buckets
                )
                self._log.append(log_rows, {BATCH_COLUMN: batch_id})

        def apply_changes(changes: DataFrame) -> None:
            if not is_batch_committed(self.visits, batch_id):
                updates = _replicate_rows(changes, "after").select(*self.visits.keys)
                self.visits.revise(
                    changes.filter("before > 0"), updates, {BATCH_COLUMN: batch_id}
                )
            if on_changes:
                on_changes(changes)

        def write_visits_and_stage_tails() -> Callable[[], StoredTable]:
            hot = self._hot_groups(new_stays, stats, stored_dfs)
            compute_updates = partial(self._settle, next_horizons)
            visits = materialize(per_group(runs, self._group, compute_updates, hot))
            metadata = {BATCH_COLUMN: batch_id} | {
                _horizon_metadata_key(day): key for day, key in next_horizons.items()
            }
            tails = _replicate_rows(visits, "kept")
            tails = tails.select(
                *self._group, *self._carried, *_LAST_STAY_COLUMNS, *_AGGREGATE_COLUMNS
            )
            _, commit = run_concurrently(
                stays.sparkSession,
                lambda: apply_changes(self._changes(visits)),
                lambda: self._tails.stage(tails, next_horizons, metadata),
            )
            return commit

        # Commit the tails last, so that a retry before this point computes the same changes.
        _, commit_tails = run_concurrently(
            stays.sparkSession, append_to_log, write_visits_and_stage_tails
        )
        commit_tails().free()

    def _settle(
        self, horizons: dict[int, int], runs: DataFrame, hot: HotGroups | None
    ) -> DataFrame:
        """Return the distinct visits that the batch changes or that must be retained as state.

        ``before`` and ``after`` count a qualifying visit's occurrences without and with the batch.
        ``kept`` counts tails that can still be extended and future-dated stays that follow a tail.
        """
        is_after_flags = when(col("is_new"), lit([True])).otherwise(lit([False, True]))
        visits = self._merged(
            _stays_to_runs(runs).withColumn("is_after", explode(is_after_flags)), hot
        )
        visits = visits.withColumns(
            {"is_ahead": _is_beyond_horizon(horizons), "back": -col("first_row")}
        )
        if hot is None:
            visits = materialize(visits)
        # Put the highest-cardinality key first, since it resolves most sort comparisons.
        group_keys = ["location_key", "staff_key", DATE_KEY, *self._scope, "is_after"]
        latest_first = OrderedGroups.of(visits, group_keys, ["back"], hot)
        precedes_tail = RunningMax(when(~col("is_ahead"), True), include_current=False)
        is_open = col("end_key") < _lookup_by_day(horizons) + max(self._rule.gap, 0)
        is_after = col("is_after")
        is_qualifying = self._rule.qualifies()
        is_kept = col("is_kept")
        return (
            latest_first.scan(passed=precedes_tail)
            .rows()
            .withColumn(
                "is_kept", is_after & isnull("passed") & (col("is_ahead") | is_open)
            )
            .filter(is_qualifying | is_kept)
            .groupBy(*self._group, *self._carried, *_AGGREGATE_COLUMNS)
            .agg(
                count_if(is_qualifying & ~is_after).alias("before"),
                count_if(is_qualifying & is_after).alias("after"),
                count_if(is_kept).alias("kept"),
                *(
                    F.max(when(is_kept, col(name))).alias(name)
                    for name in _LAST_STAY_COLUMNS
                ),
            )
            .filter("before != after OR kept > 0")
        )

    def _merged(self, runs: DataFrame, hot: HotGroups | None) -> DataFrame:
        ordered_runs = order_stays(runs, [*self._scope, "is_after"], hot)
        return ordered_runs.scan(first_row=self._rule.first_row()).aggregate(
            ["first_row"],
            *(F.max(name).alias(name) for name in (*self._carried, "first_start_key")),
            *(max_by(key, "stay_row").alias(key) for key in _LAST_STAY_COLUMNS),
            *(F.sum(name).alias(name) for name in ("duration", "stay_count")),
            min_by("first_key", "stay_row").alias("first_key"),
            F.min("least_end_key").alias("least_end_key"),
        )

    def _horizons(self, stats: _BatchStats) -> tuple[dict[int, int], dict[int, int]]:
        """Return the current and next horizons, as time keys, for the days in the batch."""
        medians = stats.middles.items()
        metadata = self._tails.notes()
        horizons = {
            day: metadata[_horizon_metadata_key(day)]
            for day, _ in medians
            if _horizon_metadata_key(day) in metadata
        }
        return horizons, {
            day: min(key + ALLOWED_LATENESS_SECONDS, horizons.get(day, SECONDS_PER_DAY))
            for day, key in medians
        }

    def _hot_groups(
        self, new_stays: DataFrame, stats: _BatchStats, stored_dfs: list[DataFrame]
    ) -> HotGroups:
        """Find the hot groups in the union of ``new_stays`` and ``stored_dfs``.

        The batch is sampled only if it has a high-volume location. Otherwise it is enough to check
        the stored rows, with the threshold reduced by the most rows the batch can add to a group.
        """
        headroom = get_hot_group_threshold(new_stays.sparkSession) - stats.busiest
        if stats.busiest >= headroom:
            return HotGroups.find(union_all([new_stays, *stored_dfs]), self._group)
        hot = (
            HotGroups.find(union_all(stored_dfs), self._group, headroom)
            if stored_dfs
            else NO_HOT_GROUPS
        )
        return replace(hot, total_rows=hot.total_rows + stats.rows)

    def _known(
        self, new_stays: DataFrame, horizons: dict[int, int], batch_id: int
    ) -> tuple[DataFrame, list[DataFrame]]:
        """Load the tails for the batch's days, or all logged stays for groups with late data.

        Also returns the DataFrames these rows are filtered from, whose size is cheaper to estimate.
        """
        tails = self._tails.read(horizons)
        sort_key = make_struct(elapsed=bitwise_not("start_key"), key=col(FACT_KEY))
        # A lower bound on the group's first stay avoids a sort. At worst, a tie is treated as late.
        lower_bound = make_struct(
            elapsed=bitwise_not(F.max("start_key")), key=F.min(FACT_KEY)
        )
        batch_bounds = new_stays.groupBy(*self._group).agg(lower_bound.alias("first"))
        tail_bounds = tails.filter(~_is_beyond_horizon(horizons)).select(
            *self._group, sort_key.alias("last")
        )
        bounds = join_on(batch_bounds, tail_bounds, self._group, "left")
        is_before_horizon = bitwise_not("first.elapsed") > _lookup_by_day(horizons)
        is_late = coalesce(col("first") <= col("last"), is_before_horizon)
        late_groups = materialize(bounds.filter(is_late).select(*self._group))
        if late_groups.isEmpty():
            return tails, [tails]

        day_quarters = sequence(
            time_key_to_quarter_day(lit(SECONDS_PER_DAY)),
            time_key_to_quarter_day(lit(0)),
        )
        prior_stays = LOCATION_BUCKETS.read_near(
            self._log, late_groups.withColumn(QUARTER, explode(day_quarters))
        )
        prior_stays = prior_stays.filter(col(BATCH_COLUMN) < batch_id).select(
            *new_stays.columns
        )
        on_time_tails = join_on(tails, late_groups, self._group, "left_anti")
        return union_all(
            [on_time_tails, bloom_semi_join(prior_stays, late_groups, self._group)]
        ), [tails, prior_stays]

    def _changes(self, visits: DataFrame) -> DataFrame:
        visit_bounds = {
            "start_key": col("first_start_key"),
            "end_key": col("least_end_key"),
        }
        return (
            visits.filter("before != after")
            .withColumns(
                visit_bounds
                | {QUARTER: time_key_to_quarter_day(col("first_start_key"))}
            )
            .select(*self.visits.keys, "before", "after")
        )


def _stays_to_runs(df: DataFrame) -> DataFrame:
    """Fill in the tail columns for single stays, which are stored and shuffled without them."""
    end_key = col("start_key") - col("duration")
    defaults = {
        "end_key": end_key,
        "first_key": col(FACT_KEY),
        "first_start_key": col("start_key"),
        "least_end_key": end_key,
        "stay_count": lit(1).cast("long"),
    }
    if "stay_count" not in df.columns:
        return df.withColumns(defaults)
    return df.withColumns(
        {name: coalesce(name, value) for name, value in defaults.items()}
    )


def _replicate_rows(df: DataFrame, count_column: str) -> DataFrame:
    return df.select("*", explode(array_repeat(lit(0), col(count_column).cast("int"))))


def _is_beyond_horizon(horizons: dict[int, int]) -> Column:
    """Flag single-stay runs starting more than twice the allowed lateness after the horizon."""
    return (col("stay_count") == 1) & (
        col("start_key") < _lookup_by_day(horizons) - 2 * ALLOWED_LATENESS_SECONDS
    )


def _horizon_metadata_key(day: int) -> str:
    return f"horizon_{day}"


def _lookup_by_day(values_by_day: dict[int, int]) -> Column:
    lookup_map = from_json(lit(json.dumps(values_by_day)), "map<string, long>")
    return lookup_map[col(DATE_KEY).cast("string")]
