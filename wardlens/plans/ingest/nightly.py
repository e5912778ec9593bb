"""Nightly close: correct and clean the warehouse, then restate the published report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

from wardlens.operators.joins import union_all
from wardlens.operators.visits import STANDARD_RULE, VisitRule, select_stays
from wardlens.plans.ingest.upserts import ESTIMATED_ROWS, UNCHANGED, upsert_events
from wardlens.plans.quality.events import write_deduplicated_events
from wardlens.plans.quality.repair import repair_versions
from wardlens.plans.reports.history import (
    get_beds_and_unit_periods,
    build_unit_hourly_report,
)
from wardlens.plans.reports.layout import HOUR_OF_DAY
from wardlens.plans.scope.beds import UNIT_BED_KEYS
from wardlens.plans.scope.roster import NURSING_LEVELS
from wardlens.session import run_concurrently, use_small_tasks
from wardlens.sources.folders import materialize, output_folder, materialization_scope
from wardlens.sources.schemas import DATE_KEY, FACT_TABLE, FACT_COLUMNS
from wardlens.sources.tables import BY_DAY, StoredTable
from wardlens.sources.warehouse import WarehouseSource, Warehouse

_FIGURE = [DATE_KEY, *UNIT_BED_KEYS, HOUR_OF_DAY]


def nightly_close(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    levels: str | None = NURSING_LEVELS,
    rule: VisitRule = STANDARD_RULE,
    output: str | None = None,
) -> DataFrame:
    """Ingest the feed, clean the fact and dimension tables, and restate the hourly report.

    Under ``output``, ``hourly_visits`` holds the report and is replaced atomically, and
    ``change_log`` holds the added, removed and revised rows. ``published`` holds the report built
    from the source tables, ``corrected`` the upserted fact table and rejected feed lines, and
    ``warehouse`` the cleaned tables and quarantined versions. Every step is idempotent.
    Returns one row per key in either report, with both counts and its ``outcome``.
    """
    source_warehouse = Warehouse.of(spark, source)
    folder = output_folder(spark, output, "nightly_close")
    published, report, change_log = (
        StoredTable(spark, f"{folder}/{name}", BY_DAY)
        for name in ("published", "hourly_visits", "change_log")
    )

    def build_hourly_report(warehouse: Warehouse) -> DataFrame:
        beds, unit_periods = get_beds_and_unit_periods(warehouse, levels)
        visits = beds.visits(select_stays(warehouse.events, rule), rule)
        return build_unit_hourly_report(
            visits, warehouse.table("dim_time"), unit_periods
        )

    with materialization_scope():
        published.replace(build_hourly_report(source_warehouse))
        if not report.exists():
            with use_small_tasks(spark):
                report.replace(published.read(), placed=True)
        report.replace(build_hourly_report(_closed(source_warehouse, folder)))
    diff_df = materialize(_compared(published.read(), report.read()))
    change_log.replace(diff_df.filter(col("outcome") != UNCHANGED))
    return diff_df


def _closed(source_warehouse: Warehouse, folder: str) -> Warehouse:
    spark = source_warehouse.spark
    warehouse_path = f"{folder}/warehouse"

    def upsert_and_deduplicate_fact() -> None:
        upsert_events(spark, source_warehouse, output=f"{folder}/corrected")
        corrected_table = StoredTable(spark, f"{folder}/corrected/{FACT_TABLE}")
        events = corrected_table.read_settled()
        estimated_rows = corrected_table.notes().get(ESTIMATED_ROWS)
        write_deduplicated_events(
            events.select(*FACT_COLUMNS),
            warehouse_path,
            by_day=True,
            estimated_rows=estimated_rows,
        )

    run_concurrently(
        spark,
        upsert_and_deduplicate_fact,
        lambda: repair_versions(spark, source_warehouse, output=warehouse_path),
        lambda: StoredTable(spark, f"{warehouse_path}/dim_time").replace(
            source_warehouse.table("dim_time")
        ),
    )
    return Warehouse.from_folder(spark, warehouse_path)


def _compared(published: DataFrame, restated: DataFrame) -> DataFrame:
    reports = {"published": published, "restated": restated}
    compared_values = struct("room_bed", "num_of_staff")
    combined_df = union_all(
        df.select(*_FIGURE, compared_values.alias(name)) for name, df in reports.items()
    )
    outcome = (
        when(isnull("published"), "added")
        .when(isnull("restated"), "removed")
        .when(col("published") != col("restated"), "revised")
        .otherwise(UNCHANGED)
    )
    paired_df = combined_df.groupBy(*_FIGURE).agg(
        *(F.max(name).alias(name) for name in reports)
    )
    return paired_df.select(
        *_FIGURE,
        coalesce("restated", "published")["room_bed"].alias("room_bed"),
        *(
            coalesce(f"{name}.num_of_staff", lit(0)).alias(f"{name}_count")
            for name in reports
        ),
        outcome.alias("outcome"),
    )
