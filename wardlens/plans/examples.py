"""Runnable API examples that call the jobs with required arguments for a sample day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlens.plans.ingest import pseudonyms, retention
from wardlens.plans.reports import daily
from wardlens.plans.scope import beds, roster
from wardlens.plans.scope.roster import NURSING_LEVELS
from wardlens.sources.warehouse import WarehouseSource

SAMPLE_DAY = "2013-11-20 23:59:01"
NEXT_DAY = "2013-11-21 23:59:01"

_MED_SURG = {"as_of": SAMPLE_DAY, "unit": "Med Surg", "levels": NURSING_LEVELS}


def hourly_visits(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Count nursing visits per bed and hour in Med Surg."""
    return daily.hourly_visits(spark, source, **_MED_SURG)


def hourly_visits_all(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Count nursing visits per bed and hour in Med Surg, including incomplete events."""
    return daily.hourly_visits_all(spark, source, **_MED_SURG)


def visit_detail(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """List each nursing visit in Med Surg."""
    return daily.visit_detail(spark, source, **_MED_SURG)


def hourly_staff_visits(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Report hourly visits by identified nursing staff in two units of the trial facility."""
    return daily.hourly_staff_visits(
        spark, source, as_of=NEXT_DAY, units="Test, Telemetry", levels=NURSING_LEVELS
    )


def hourly_visits_preview(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Preview the hourly report for the Test unit, limited to four stays."""
    return daily.hourly_visits_preview(
        spark, source, as_of=SAMPLE_DAY, units="Test", levels=NURSING_LEVELS
    )


def unit_beds(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """List the beds of all units."""
    return beds.unit_beds(spark, source, as_of=SAMPLE_DAY)


def role_roster(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """List the nursing roles and staff of all facilities."""
    return roster.role_roster(spark, source, as_of=SAMPLE_DAY)


def named_roster(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """List the nursing roles and staff of all facilities, with names."""
    return roster.named_roster(spark, source, as_of=SAMPLE_DAY)


def staff_roster(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """List the staff members included in the staff report, across all facilities."""
    return roster.staff_roster(spark, source, as_of=SAMPLE_DAY)


def archive_old_days(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Apply a seven-day retention period as of the end of the last day with events."""
    return retention.archive_old_days(
        spark, source, as_of="2013-12-01 23:59:01", keep_days=7
    )


def export_pseudonymised(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Run the pseudonymised export for analysts. The secret is a placeholder and is not secure."""
    return pseudonyms.export_pseudonymised(spark, source, secret="sample")
