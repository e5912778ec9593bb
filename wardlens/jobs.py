"""Entry points for all jobs. Each is called as ``job(spark, source, **options)``."""

from wardlens.plans.care.call_rates import calls_since_last_visit
from wardlens.plans.care.coverage import (
    bed_hour_grid,
    rounding_coverage,
    rounding_gaps,
    unvisited_beds,
    visit_trend,
)
from wardlens.plans.care.workload import busiest_beds, care_time_rollup, staff_workload
from wardlens.plans.estimates.sketches import (
    approx_busy_locations,
    approx_distinct_staff,
    approx_stay_quantiles,
)
from wardlens.plans.events.calls import call_response
from wardlens.plans.events.labels import label_events
from wardlens.plans.events.summaries import (
    event_timeline,
    repeat_locations,
    summary_paths,
)
from wardlens.plans.ingest.feed import load_event_feed
from wardlens.plans.ingest.nightly import nightly_close
from wardlens.plans.ingest.pseudonyms import export_pseudonymised
from wardlens.plans.ingest.retention import archive_old_days
from wardlens.plans.ingest.staff import merge_staff_changes
from wardlens.plans.ingest.upserts import refresh_visits, upsert_events
from wardlens.plans.models.badges import detect_faulty_badges
from wardlens.plans.models.rhythms import (
    cluster_location_profiles,
    forecast_hourly_stays,
)
from wardlens.plans.models.stay_roles import infer_stay_role
from wardlens.plans.models.waits import predict_call_wait
from wardlens.plans.network.exposure import exposure_trace
from wardlens.plans.network.flow import location_flow_rank
from wardlens.plans.presence.movement import badge_conflicts, staff_moves, staff_shifts
from wardlens.plans.presence.occupancy import (
    attended_time,
    peak_occupancy,
    presence_by_hour,
)
from wardlens.plans.presence.overlap import (
    co_presence,
    co_presence_seconds,
    stay_intervals,
)
from wardlens.plans.quality.events import (
    duplicate_events,
    event_quality_by_day,
    late_events,
)
from wardlens.plans.quality.repair import repair_versions
from wardlens.plans.quality.roles import role_mismatches
from wardlens.plans.quality.versions import version_conflicts
from wardlens.plans.reports.answers import (
    answer_detail_requests,
    answer_hourly_requests,
    window_visits,
)
from wardlens.plans.reports.daily import (
    hourly_staff_visits,
    hourly_visits,
    hourly_visits_all,
    hourly_visits_preview,
    visit_detail,
)
from wardlens.plans.reports.history import hourly_visits_history, visit_detail_history
from wardlens.plans.reports.requests import check_request_names, resolve_requests
from wardlens.plans.scope.beds import unit_bed_periods, unit_beds
from wardlens.plans.scope.matching import matched_stays
from wardlens.plans.scope.roster import named_roster, role_roster, staff_roster
from wardlens.plans.visits.funnel import stay_funnel
from wardlens.plans.visits.sensitivity import double_match_impact, threshold_sweep
from wardlens.plans.visits.statistics import visit_audit_sample, visit_duration_stats
from wardlens.plans.visits.table import merge_stays, visit_membership
from wardlens.streaming.alerts import stream_overdue_calls
from wardlens.streaming.board import stream_location_board
from wardlens.streaming.fact import stream_event_upserts
from wardlens.streaming.overlaps import stream_co_presence
from wardlens.streaming.visits import stream_hourly_visits, stream_visits

__all__ = [
    "answer_detail_requests",
    "answer_hourly_requests",
    "approx_busy_locations",
    "approx_distinct_staff",
    "approx_stay_quantiles",
    "archive_old_days",
    "attended_time",
    "badge_conflicts",
    "bed_hour_grid",
    "busiest_beds",
    "call_response",
    "calls_since_last_visit",
    "care_time_rollup",
    "check_request_names",
    "cluster_location_profiles",
    "co_presence",
    "co_presence_seconds",
    "detect_faulty_badges",
    "double_match_impact",
    "duplicate_events",
    "event_quality_by_day",
    "event_timeline",
    "export_pseudonymised",
    "exposure_trace",
    "forecast_hourly_stays",
    "hourly_staff_visits",
    "hourly_visits",
    "hourly_visits_all",
    "hourly_visits_history",
    "hourly_visits_preview",
    "infer_stay_role",
    "label_events",
    "late_events",
    "load_event_feed",
    "location_flow_rank",
    "matched_stays",
    "merge_staff_changes",
    "merge_stays",
    "named_roster",
    "nightly_close",
    "peak_occupancy",
    "predict_call_wait",
    "presence_by_hour",
    "refresh_visits",
    "repair_versions",
    "repeat_locations",
    "resolve_requests",
    "role_mismatches",
    "role_roster",
    "rounding_coverage",
    "rounding_gaps",
    "staff_moves",
    "staff_roster",
    "staff_shifts",
    "staff_workload",
    "stay_funnel",
    "stay_intervals",
    "stream_co_presence",
    "stream_event_upserts",
    "stream_hourly_visits",
    "stream_location_board",
    "stream_overdue_calls",
    "stream_visits",
    "summary_paths",
    "threshold_sweep",
    "unit_bed_periods",
    "unit_beds",
    "unvisited_beds",
    "upsert_events",
    "version_conflicts",
    "visit_audit_sample",
    "visit_detail",
    "visit_detail_history",
    "visit_duration_stats",
    "visit_membership",
    "visit_trend",
    "window_visits",
]
