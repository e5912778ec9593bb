"""Prediction of patient call wait times."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expm1,
    greatest,
    hour,
    lit,
    log1p,
)

from wardlens.functions.clock import TimestampLike, add_seconds, timestamp_literal
from wardlens.functions.predicates import all_not_null
from wardlens.operators.joins import join_on, union_all
from wardlens.plans.events.calls import call_response
from wardlens.plans.models.training import DEFAULT_CUTOFF
from wardlens.sources.folders import materialize, output_folder
from wardlens.sources.tables import StoredTable
from wardlens.sources.warehouse import WarehouseSource

# Smoothing pseudo-count: each effect is shrunk as if it had this many extra zero-residual calls.
PRIOR_CALLS = 5


def _features() -> dict[str, Column]:
    features = {
        "type": col("call_type"),
        "hour": hour("called_at"),
        "location": col("location_key"),
    }
    return {name: value.cast("string") for name, value in features.items()}


@dataclass(frozen=True)
class WaitModel:
    """A persisted multiplicative model: a baseline wait scaled by call type, hour and location.

    It is fitted in log space, so it approximates the median and is robust to a few very long waits.
    Unseen feature values get a factor of 1.
    """

    table: StoredTable

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> WaitModel:
        return cls(StoredTable(spark, path))

    @classmethod
    def fit(cls, calls: DataFrame, path: str) -> WaitModel:
        """Fit on the answered ``calls``, each feature on the residuals of the previous ones."""
        calls = calls.filter(all_not_null("wait_seconds"))
        intercept = calls.agg(avg(log1p("wait_seconds"))).first()[0] or 0.0
        calls = calls.withColumn("_fitted", lit(intercept))
        residual = log1p("wait_seconds") - col("_fitted")
        effect = (F.sum(residual) / (count("*") + PRIOR_CALLS)).alias("effect")
        effect_dfs = []
        for name, feature in _features().items():
            effects = calls.groupBy(feature.alias("value")).agg(effect)
            effect_dfs.append(effects.withColumn("feature", lit(name)))
            calls = _add_effect(calls, feature, effects)
        table = StoredTable(calls.sparkSession, path)
        return cls(table.replace(union_all(effect_dfs), notes={"base": intercept}))

    def predict(self, calls: DataFrame) -> DataFrame:
        """Add ``predicted_seconds``, using only each call's type, time and location."""
        effects = self.table.read()
        calls = calls.withColumn("_fitted", lit(self.table.notes()["base"]))
        for name, feature in _features().items():
            calls = _add_effect(calls, feature, effects.filter(col("feature") == name))
        seconds = greatest(expm1("_fitted"), lit(0.0))
        return calls.withColumn("predicted_seconds", seconds).drop("_fitted")


def predict_call_wait(
    spark: SparkSession,
    source: WarehouseSource,
    *,
    cutoff: TimestampLike = DEFAULT_CUTOFF,
    output: str | None = None,
) -> DataFrame:
    """Fit a :class:`WaitModel` on the calls answered before ``cutoff`` and score later calls."""
    calls = materialize(call_response(spark, source))
    answered_at = add_seconds(col("called_at"), col("wait_seconds"))
    model_path = output_folder(spark, output, "wait_model")
    model = WaitModel.fit(
        calls.filter(answered_at < timestamp_literal(cutoff)), model_path
    )
    predictions = model.predict(
        calls.filter(col("called_at") >= timestamp_literal(cutoff))
    )
    return predictions.select("summary_id", "wait_seconds", "predicted_seconds")


def _add_effect(calls: DataFrame, feature: Column, effects: DataFrame) -> DataFrame:
    effects = effects.select("value", "effect").toDF("_value", "_effect")
    joined = join_on(calls.withColumn("_value", feature), effects, ["_value"], "left")
    fitted = col("_fitted") + coalesce("_effect", lit(0.0))
    return joined.withColumn("_fitted", fitted).drop("_value", "_effect")
