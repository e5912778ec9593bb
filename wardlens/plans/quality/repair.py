"""Repair of the SCD Type 2 dimensions so that at most one version of a member covers any day."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, struct, when

from wardlens.functions.clock import day_start
from wardlens.operators.joins import union_all
from wardlens.operators.periods import (
    ONE_MICROSECOND,
    merge_periods,
    resolve_periods_by_rank,
)
from wardlens.plans.quality.versions import (
    COMMON_COLUMNS_BY_TABLE,
    MEMBER_KEYS,
    VALUE_COLUMN_TYPES,
    to_common_schema,
)
from wardlens.session import run_concurrently
from wardlens.sources.folders import materialize, output_folder, materialization_scope
from wardlens.sources.schemas import SCHEMAS, VERSION_DATE_COLUMNS
from wardlens.sources.tables import StoredTable
from wardlens.sources.warehouse import WarehouseSource, Warehouse


def repair_versions(
    spark: SparkSession, source: WarehouseSource, *, output: str | None = None
) -> DataFrame:
    """Write the six versioned tables to ``output`` without overlaps and return all their versions.

    A version is valid from its start day (inclusive) to its end day (exclusive). The latest start
    takes precedence on each day, so an older version resumes when a newer one ends. Adjacent
    versions with equal values are merged. Rows that cover no day go to ``version_quarantine`` with
    a ``reason`` of ``undated``, ``reversed`` or ``same_day``. The repair is idempotent.
    """
    warehouse = Warehouse.of(spark, source)
    folder = output_folder(spark, output, "repaired")
    versions = union_all(
        to_common_schema(warehouse.table(name), name) for name in VERSION_DATE_COLUMNS
    )
    start_day = day_start(col("start"))
    end_day = day_start(col("end"))
    reason = (
        when(start_day.isNull() | end_day.isNull(), "undated")
        .when(start_day > end_day, "reversed")
        .when(start_day == end_day, "same_day")
    )
    invalid_versions = versions.withColumn("reason", reason).filter(isnotnull("reason"))
    with materialization_scope():
        repaired = materialize(_resolve_overlaps(versions.filter(start_day < end_day)))
        _, *written_dfs = run_concurrently(
            spark,
            partial(
                _append_to_quarantine,
                invalid_versions,
                StoredTable(spark, f"{folder}/version_quarantine"),
            ),
            *(
                partial(_write_repaired_table, repaired, name, folder)
                for name in VERSION_DATE_COLUMNS
            ),
        )
    date_columns = (
        col(bound).cast("date").alias(f"{bound}_day") for bound in ("start", "end")
    )
    return union_all(written_dfs).select(
        *MEMBER_KEYS, *date_columns, *VALUE_COLUMN_TYPES
    )


def _resolve_overlaps(versions: DataFrame) -> DataFrame:
    ranked = versions.select(
        *MEMBER_KEYS,
        struct("start", *VALUE_COLUMN_TYPES).alias("rank"),
        day_start(col("start")).alias("valid_from"),
        (day_start(col("end")) - expr(ONE_MICROSECOND)).alias("valid_to"),
    )
    # Add the microsecond back so that adjacent segments share an endpoint and can be merged.
    segments = resolve_periods_by_rank(ranked, MEMBER_KEYS, "rank").select(
        *MEMBER_KEYS,
        "rank.*",
        "valid_from",
        (col("valid_to") + expr(ONE_MICROSECOND)).alias("valid_to"),
    )
    merged = merge_periods(segments, [*MEMBER_KEYS, *VALUE_COLUMN_TYPES])
    return merged.withColumnsRenamed({"valid_from": "start", "valid_to": "end"})


def _write_repaired_table(repaired: DataFrame, name: str, folder: str) -> DataFrame:
    """Write one table in its original schema and read it back in the common schema."""
    table_df = repaired.filter(col("table_name") == name)
    table_df = table_df.select(*COMMON_COLUMNS_BY_TABLE[name]).toDF(
        *SCHEMAS[name].names
    )
    table = StoredTable(repaired.sparkSession, f"{folder}/{name}").replace(table_df)
    return to_common_schema(table.read(), name)


def _append_to_quarantine(broken: DataFrame, quarantine: StoredTable) -> None:
    quarantine.append(
        broken.exceptAll(quarantine.read()) if quarantine.exists() else broken
    )
