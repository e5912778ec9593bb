"""Predict the staff role for each stay, since the reports exclude stays with no known staff member."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    floor,
    get,
    hour,
    lit,
    log1p,
    log2,
    when,
)

from wardlens.functions.clock import TimestampLike, timestamp_literal
from wardlens.functions.predicates import all_not_null, is_known_key
from wardlens.functions.records import explode_structs, make_struct
from wardlens.functions.text import lower_trim
from wardlens.operators.joins import join_on
from wardlens.plans.models.training import DEFAULT_CUTOFF, select_timestamped_stays
from wardlens.sources.folders import materialize, output_folder
from wardlens.sources.schemas import FACT_KEY
from wardlens.sources.tables import StoredTable
from wardlens.sources.warehouse import WarehouseSource, Warehouse

# Prior weight, in stays, for smoothing each feature value's role distribution toward the global one.
PRIOR_STAYS = 20

_DURATION_BUCKETS_PER_DOUBLING = 3


def _features() -> dict[str, Column]:
    features = {
        "length": floor(log2("in_room_duration") * _DURATION_BUCKETS_PER_DOUBLING),
        "activity": col("detail_desc_key"),
        "hour": hour("event_time"),
        "location": col("location_key"),
    }
    return {name: value.cast("bigint") for name, value in features.items()}


@dataclass(frozen=True)
class RoleModel:
    """A persisted naive Bayes classifier over a stay's duration, activity, hour and location.

    The model table has one row per feature value, with an ``evidence`` array of per-role log weights.
    """

    table: StoredTable

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RoleModel:
        return cls(StoredTable(spark, path))

    @classmethod
    def fit(cls, stays: DataFrame, path: str) -> RoleModel:
        """Train on the stays that have a ``known_role`` and save the model to ``path``."""
        feature_values = explode_structs(
            *(
                make_struct(feature=name, value=column)
                for name, column in _features().items()
            )
        )
        labelled_df = stays.filter(all_not_null("known_role")).select(
            "known_role", feature_values
        )
        counts = materialize(
            labelled_df.groupBy("feature", "value", "known_role").count()
        )
        role_totals = dict(sorted(counts.groupBy("known_role").sum("count").collect()))
        priors = {
            role: total / sum(role_totals.values())
            for role, total in role_totals.items()
        }

        def compute_evidence(role: str) -> Column:
            role_count = F.sum(
                when(col("known_role") == role, col("count")).otherwise(0)
            )
            return log1p(role_count / (priors[role] * PRIOR_STAYS))

        model_df = counts.groupBy("feature", "value").agg(
            array(*map(compute_evidence, priors))
            .cast("array<double>")
            .alias("evidence")
        )
        return cls(
            StoredTable(stays.sparkSession, path).replace(
                model_df, notes={"shares": priors}
            )
        )

    def predict(self, stays: DataFrame) -> DataFrame:
        """Add a ``predicted_role`` column. Returns no rows if the model had no labelled training data."""
        priors = self.table.notes()["shares"]
        model_df = self.table.read()
        scored_df, evidence_cols = stays, []
        for name, value in _features().items():
            evidence_cols.append(f"_{name}_evidence")
            lookup_df = model_df.filter(col("feature") == name).select(
                "value", "evidence"
            )
            scored_df = scored_df.withColumn("_value", value)
            scored_df = join_on(
                scored_df,
                lookup_df.toDF("_value", evidence_cols[-1]),
                ["_value"],
                "left",
            )

        def compute_log_score(role_index: int, prior: float) -> Column:
            terms = (
                coalesce(get(evidence_col, role_index), lit(0.0))
                for evidence_col in evidence_cols
            )
            return sum(terms, lit(math.log(prior)))

        candidates = [make_struct(odds=-math.inf, role=lit(None).cast("string"))] + [
            make_struct(odds=compute_log_score(role_index, prior), role=role)
            for role_index, (role, prior) in enumerate(priors.items())
        ]
        predicted_role = array_max(array(*candidates))["role"].alias("predicted_role")
        return scored_df.select(*stays.columns, predicted_role).filter(
            lit(bool(priors))
        )


def infer_stay_role(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    cutoff: TimestampLike = DEFAULT_CUTOFF,
    output: str | None = None,
) -> DataFrame:
    """Fit a :class:`RoleModel` on stays before ``cutoff`` and predict roles for the remaining stays.

    ``known_role`` is the recorded role, if any, for evaluating the predictions.
    """
    warehouse = Warehouse.of(spark, source)
    role_names = (
        warehouse.table("dim_service_level")
        .filter(is_known_key("service_level_key"))
        .groupBy("service_level_key")
        .agg(F.max(lower_trim(col("service_level_name"))).alias("known_role"))
    )
    input_cols = "event_time", "in_room_duration", "detail_desc_key", "location_key"
    stays = select_timestamped_stays(warehouse.events).join(
        role_names, "service_level_key", "left"
    )
    stays = stays.select(FACT_KEY, *input_cols, "known_role").distinct()
    is_before_cutoff = col("event_time") < timestamp_literal(cutoff)
    model = RoleModel.fit(
        stays.filter(is_before_cutoff), output_folder(spark, output, "role_model")
    )
    return model.predict(stays.filter(~is_before_cutoff)).select(
        FACT_KEY, "known_role", "predicted_role"
    )
