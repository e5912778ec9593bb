"""The second-of-day dimension, for sites that do not have one yet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, when

from wardlens.functions.clock import SECONDS_PER_DAY, SECONDS_PER_HOUR

UNKNOWN_TIME_KEY = -1


def build_time_dimension(spark: SparkSession) -> DataFrame:
    """Build ``dim_time``: a row per second, keyed 86400 (midnight) down to 1, and an unknown row."""
    second = col("id").cast("int")
    hour = (second / SECONDS_PER_HOUR).cast("int")
    minute = (second / 60).cast("int") % 60

    def default_if_unknown(value: Column, default: int | str | None = None) -> Column:
        return when(second != UNKNOWN_TIME_KEY, value).otherwise(default)

    columns = {
        "time_key": default_if_unknown(SECONDS_PER_DAY - col("id"), UNKNOWN_TIME_KEY),
        "seconds_past_midnight": second,
        "time_of_day_military": default_if_unknown(
            format_string("%02d:%02d:%02d", hour, minute, second % 60)
        ),
        "hour_of_day_military": default_if_unknown(
            format_string("%02d", hour), str(UNKNOWN_TIME_KEY)
        ),
        "hour_of_day_ampm": default_if_unknown(
            ((hour + 11) % 12 + 1).cast("string"), str(UNKNOWN_TIME_KEY)
        ),
        "ampm": default_if_unknown(when(hour < 12, "AM").otherwise("PM")),
        "minute_of_hour": default_if_unknown(format_string("%02d", minute)),
        "second_of_minute": default_if_unknown(format_string("%02d", second % 60)),
    }
    return (
        spark.range(UNKNOWN_TIME_KEY, SECONDS_PER_DAY).withColumns(columns).drop("id")
    )
