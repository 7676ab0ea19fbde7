"""Short-term forecast of weekly application volume."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, floor, unix_seconds

from hireloom.entities import APPLICATION
from hireloom.functions.times import SECONDS_PER_DAY, parse_timestamp
from hireloom.storage.scratch import materialize
from hireloom.storage.warehouse import open_warehouse

FORECAST_START = datetime(2024, 8, 5, tzinfo=timezone.utc)
FORECAST_HORIZON_WEEKS = 4

_WEEK_SECONDS = 7 * SECONDS_PER_DAY
_TREND_WEEKS = 13
_WEEKLY_DECAY = 0.9
# Prior strength: above this many applications, a source's own trend outweighs the pooled trend.
_TREND_PRIOR = 500


def forecast_weekly_counts(
    events: DataFrame, start: datetime, weeks: int = FORECAST_HORIZON_WEEKS
) -> DataFrame:
    """Forecast weekly event counts per source from the events before ``start``.

    Growth is a source's quarter-over-quarter ratio, shrunk towards the pooled ratio of all
    sources. The level is an exponentially weighted average of the last quarter's weekly counts,
    adjusted for that growth so that it does not lag behind a growing source. Weeks without events
    count as 0.

    Args:
        events: One row per event, with its ``source`` and the timestamp ``at``.
    """
    week = floor((unix_seconds("at") - int(start.timestamp())) / _WEEK_SECONDS)
    is_recent = f"week BETWEEN -{_TREND_WEEKS} AND -1"
    source_stats = materialize(
        events.select("source", week.alias("week"))
        .groupBy("source")
        .agg(
            expr("-min(week) AS age"),
            expr(f"count_if({is_recent}) AS recent"),
            expr(
                f"count_if(week + {_TREND_WEEKS} BETWEEN -{_TREND_WEEKS} AND -1) AS earlier"
            ),
            expr(
                f"sum(if({is_recent}, pow({_WEEKLY_DECAY}, -1 - week), 0)) AS decayed"
            ),
            array(
                *(expr(f"count_if(week = {offset})") for offset in range(weeks))
            ).alias("came"),
        )
        .where("age > 0")
    )
    # Ignore the trend of sources younger than two quarters, whose launch would look like growth.
    has_full_history = expr(f"int(age >= {2 * _TREND_WEEKS})")
    recent_count = has_full_history * col("recent")
    earlier_count = has_full_history * col("earlier")
    pooled_ratio = source_stats.agg(
        (F.sum(recent_count) + 1) / (F.sum(earlier_count) + 1)
    ).scalar()
    smoothed_ratio = (recent_count + _TREND_PRIOR * pooled_ratio) / (
        earlier_count + _TREND_PRIOR
    )
    weekly_growth = F.pow(smoothed_ratio, 1 / _TREND_WEEKS)

    lags_sql = f"sequence(0, least(age, {_TREND_WEEKS}) - 1)"
    add_weight_sql = f"(total, back) -> total + pow({_WEEKLY_DECAY} / growth, back)"
    level_sql = f"decayed / aggregate({lags_sql}, 0D, {add_weight_sql})"
    first_week = start.astimezone(timezone.utc).date()
    return (
        source_stats.withColumn("growth", weekly_growth)
        .selectExpr("*", "posexplode(came) AS (ahead, actual)")
        .selectExpr(
            "source",
            f"date_add(DATE'{first_week}', 7 * ahead) AS week_start",
            "actual",
            f"{level_sql} * pow(growth, ahead + 1) AS forecast",
        )
    )


def application_forecast(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = FORECAST_START,
) -> DataFrame:
    """Return forecast and actual counts per source for the four weeks starting at ``as_of``."""
    applications = open_warehouse(spark, data_dir, warehouse_dir).current(
        APPLICATION, "created_at"
    )
    return forecast_weekly_counts(
        applications.select("source", parse_timestamp("created_at").alias("at")), as_of
    )
