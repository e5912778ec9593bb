"""Merge hires, name changes and departures into the SCD Type 2 staff dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lead, lit, struct, when

from wardlens.functions.clock import timestamp_literal
from wardlens.functions.predicates import all_not_null, is_known_key
from wardlens.operators.joins import join_on
from wardlens.sources.folders import output_folder
from wardlens.sources.tables import StoredTable
from wardlens.sources.warehouse import WarehouseSource, Warehouse

# Sentinel end date for the current version of a row.
OPEN_END_DATE = "2099-12-31"

_NAME_COLUMNS = ["staff_last_name", "staff_first_name"]


def apply_staff_changes(staff: DataFrame, changes: DataFrame) -> DataFrame:
    """Return ``dim_staff`` with ``changes`` applied. The operation is idempotent.

    Validity has daily granularity, so only the latest change per person and day is used. Existing
    history is overwritten from a person's earliest such change onward. Each change, except a
    departure, opens a version that is valid until the next change.
    """
    latest_change = F.max(
        struct("changed_at", "change_id", *_NAME_COLUMNS, "has_left")
    ).alias("change")
    daily_changes = (
        changes.filter(all_not_null("changed_at") & is_known_key("staff_key"))
        .groupBy("staff_key", col("changed_at").cast("date"))
        .agg(latest_change)
        .select("staff_key", "change.*")
    )
    next_changed_at = lead("changed_at").over(
        Window.partitionBy("staff_key").orderBy("changed_at")
    )
    new_versions = (
        daily_changes.withColumn(
            "row_end_date", coalesce(next_changed_at, timestamp_literal(OPEN_END_DATE))
        )
        .filter(~coalesce("has_left", lit(False)))
        .select(
            "staff_key",
            *_NAME_COLUMNS,
            col("changed_at").alias("row_start_date"),
            "row_end_date",
        )
    )

    first_changes = daily_changes.groupBy("staff_key").agg(
        F.min("changed_at").alias("cut")
    )
    cutoff = col("cut")
    ends_after_cutoff = col("row_end_date") > cutoff
    is_superseded = coalesce(
        ends_after_cutoff & (col("row_start_date") >= cutoff), lit(False)
    )
    retained_versions = (
        join_on(staff, first_changes, ["staff_key"], "left")
        .filter(~is_superseded)
        .withColumn(
            "row_end_date",
            when(ends_after_cutoff, cutoff).otherwise(col("row_end_date")),
        )
        .drop("cut")
    )
    return retained_versions.unionByName(new_versions)


def merge_staff_changes(
    spark: SparkSession, source: WarehouseSource, *, output: str | None = None
) -> DataFrame:
    """Merge ``staff_changes`` into ``<output>/dim_staff``, seeded from the warehouse on the first run."""
    warehouse = Warehouse.of(spark, source)
    table = StoredTable(spark, f"{output_folder(spark, output, 'staff')}/dim_staff")
    staff = table.read() if table.exists() else warehouse.table("dim_staff")
    return table.replace(
        apply_staff_changes(staff, warehouse.table("staff_changes"))
    ).read()
