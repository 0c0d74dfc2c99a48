"""Forecast monthly bug counts per topic.

A single topic's monthly counts are too noisy to estimate trend or seasonality, so both are estimated
across all topics and the total is allocated by each topic's recent share. Incident-day spikes are
replaced with the median daily count, since outages do not recur annually.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, median, posexplode, try_divide, when

from ticketlens.analytics.trends import count_daily_bugs
from ticketlens.model import Tracker
from ticketlens.scratch import materialize

_INCIDENT_FACTOR = 5
_YEARLY_DECAY = 0.8
_SLOWEST_GROWTH, _FASTEST_GROWTH = 0.5, 2.0


def forecast_topic_bugs(tracker: Tracker, year: int) -> DataFrame:
    """Forecast bugs per known topic and month of ``year`` from earlier years, with actual and prior-year counts."""
    daily = materialize(
        count_daily_bugs(tracker.tickets).join(tracker.topics, "topic_id", "left_semi")
    )
    daily = daily.selectExpr(
        "*", f"{year} - year(published_on) AS age", "month(published_on) AS month"
    )
    median_bugs = median("bugs").over(Window.partitionBy("topic_id", "age"))
    history = materialize(
        daily.filter("age > 0")
        .withColumn(
            "bugs",
            when(col("bugs") > _INCIDENT_FACTOR * median_bugs, median_bugs).otherwise(
                col("bugs")
            ),
        )
        .groupBy("topic_id", "age", "month")
        .agg(F.sum("bugs").alias("bugs"))
    )

    # Safe to collect: there is only one row per year and month.
    monthly_totals = {
        (age, month): bugs
        for age, month, bugs in history.groupBy("age", "month").sum("bugs").collect()
    }
    total_weight = sum(
        bugs * _YEARLY_DECAY**age for (age, _), bugs in monthly_totals.items()
    )
    topic_weight = F.sum(col("bugs") * F.pow(lit(_YEARLY_DECAY), "age"))
    shares = history.groupBy("topic_id").agg(
        try_divide(topic_weight, lit(total_weight)).alias("share")
    )

    observed = daily.groupBy("topic_id", "month").agg(
        expr("sum(if(age = 0, bugs, 0)) AS actual_bugs"),
        expr("sum(if(age = 1, bugs, 0)) AS last_year_bugs"),
    )
    return (
        tracker.topics.join(shares, "topic_id", "left")
        .select(
            "topic_id",
            "share",
            posexplode(lit(_forecast_monthly_totals(monthly_totals))).alias(
                "index", "total"
            ),
        )
        .withColumn("month", col("index") + 1)
        .join(observed, ["topic_id", "month"], "left")
        .fillna(0)
        .selectExpr(
            "topic_id",
            f"make_date({year}, month, 1) AS month_start",
            "actual_bugs",
            "last_year_bugs",
            "share * total AS forecast_bugs",
        )
    )


def _forecast_monthly_totals(
    monthly_totals: Mapping[tuple[int, int], float],
) -> list[float]:
    """Forecast twelve monthly totals from historical totals keyed by (age in years, month).

    Each forecast is the weighted mean of that month's historical totals, adjusted for growth up to the
    forecast year. Months with no history are filled with the mean of the others.
    """
    if not monthly_totals:
        return [0.0] * 12
    totals = np.zeros((max(age for age, _ in monthly_totals), 12))
    for (age, month), bugs in monthly_totals.items():
        totals[-age, month - 1] = bugs
    ages = np.arange(len(totals), 0, -1)[:, None]
    since_first_bug = totals.cumsum().reshape(totals.shape) > 0
    weights = _YEARLY_DECAY**ages * since_first_bug

    base_total = (weights[:-1] * totals[:-1]).sum()
    next_year_total = (weights[:-1] * totals[1:]).sum()
    growth = (
        np.clip(next_year_total / base_total, _SLOWEST_GROWTH, _FASTEST_GROWTH)
        if base_total
        else 1.0
    )
    # A mistyped year can make the history span centuries. Any resulting overflow still gives the correct limit.
    with np.errstate(over="ignore"):
        exposure = np.where(since_first_bug, (_YEARLY_DECAY / growth) ** ages, 0)
    forecast = np.ma.divide((weights * totals).sum(axis=0), exposure.sum(axis=0))
    return forecast.filled(forecast.mean()).tolist()
