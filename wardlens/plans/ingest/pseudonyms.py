"""Pseudonymized export for external analysts."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, isnull, lit

from wardlens.functions.aliases import alias_of
from wardlens.functions.predicates import is_known_key
from wardlens.operators.joins import broadcast_if_small, join_on, union_all
from wardlens.session import run_concurrently
from wardlens.sources.folders import materialize, output_folder
from wardlens.sources.schemas import FACT_TABLE
from wardlens.sources.tables import BY_DAY, StoredTable
from wardlens.sources.warehouse import WarehouseSource, Warehouse

# Maps each exported table to the name of its per-person row count column.
_EXPORTED = {
    FACT_TABLE: "fact_rows",
    "dim_staff": "staff_rows",
    "dim_staff_service_level": "role_rows",
}
_NAMES = ("staff_last_name", "staff_first_name")


class AliasCollisionError(RuntimeError):
    """Raised when multiple staff keys map to the same alias. No tables are published."""


def export_pseudonymised(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    secret: str,
    output: str | None = None,
) -> DataFrame:
    """Export the fact table and both staff tables with names nulled and staff keys pseudonymized.

    Aliases depend only on the key and ``secret``, so they are stable across exports. No table is
    committed until all three pass row count validation and all aliases are unique. A rerun
    overwrites the previous export. Returns the key-to-alias mapping with per-person metrics read
    back from the export. The mapping is as confidential as the secret; neither is written to
    ``output``.
    """
    warehouse = Warehouse.of(spark, source)
    folder = output_folder(spark, output, "pseudonymised")
    staff_keys = union_all(
        warehouse.table(name).select("staff_key") for name in _EXPORTED
    )
    staff_keys = staff_keys.filter(is_known_key("staff_key")).distinct()
    aliases = materialize(
        staff_keys.withColumn("alias_key", alias_of(col("staff_key"), secret))
    )
    if (
        collision_count := aliases.groupBy("alias_key")
        .count()
        .filter("count > 1")
        .count()
    ):
        raise AliasCollisionError(
            f"{collision_count} aliases belong to more than one person"
        )

    stage_table = partial(
        _stage_masked_table, warehouse, broadcast_if_small(aliases), folder
    )
    commit_fns = run_concurrently(
        spark, *(partial(stage_table, name) for name in _EXPORTED)
    )
    exported_df = union_all(
        commit().free().read().withColumn(count_col, lit(True))
        for commit, count_col in zip(commit_fns, _EXPORTED.values())
    )
    metrics_df = exported_df.groupBy(col("staff_key").alias("alias_key")).agg(
        *(count(count_col).alias(count_col) for count_col in _EXPORTED.values()),
        F.sum(greatest("in_room_duration", lit(0))).alias("stay_seconds"),
    )
    return join_on(aliases, metrics_df, ["alias_key"])


def _stage_masked_table(
    warehouse: Warehouse, aliases: DataFrame, folder: str, name: str
) -> Callable[[], StoredTable]:
    source_df = warehouse.table(name)
    # Unknown keys are very common, so they bypass the join unchanged to avoid skew.
    aliased_df = join_on(
        source_df.filter(is_known_key("staff_key")), aliases, ["staff_key"]
    )
    masked_df = aliased_df.withColumn("staff_key", col("alias_key")).drop("alias_key")
    masked_df = masked_df.union(
        source_df.filter(isnull("staff_key") | ~is_known_key("staff_key"))
    )
    nulled_names = {
        column: lit(None).cast("string")
        for column in _NAMES
        if column in source_df.columns
    }
    masked_df = masked_df.withColumns(nulled_names)
    if name != FACT_TABLE:
        # Shuffle by alias so that row order does not leak the order of the original keys.
        masked_df = masked_df.hint("rebalance", "staff_key")
    partition_cols = BY_DAY if name == FACT_TABLE else ()
    table = StoredTable(
        warehouse.spark, f"{folder}/{name}", partition_cols, sort_by=["staff_key"]
    )
    return table.stage(masked_df, expected_rows=source_df.count())
