"""Train and apply the models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ticketlens.learning import forecast, predictions, recommendations, themes
from ticketlens.plans import REPORTING_DATE
from ticketlens.sources.tables import read_table, read_tracker
from ticketlens.sources.working_copy import WorkingCopy

# Hold out the last full year from training so it can be used for model evaluation.
HOLDOUT_START_DATE = date(REPORTING_DATE.year - 1, 1, 1)


def predict_ticket_topic(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Predict the most likely topic for recent tickets and tickets with an unknown topic."""
    return predictions.predict_topic(WorkingCopy(spark, data_dir), cutoff)


def predict_feature_environment(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Predict the environment (web or mobile) for recent feature requests and those without a valid environment."""
    return predictions.predict_environment(WorkingCopy(spark, data_dir), cutoff)


def predict_ticket_closure(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Predict the probability that each recent ticket will be resolved."""
    return predictions.predict_closure(WorkingCopy(spark, data_dir), cutoff)


def forecast_topic_bugs(
    spark: SparkSession, data_dir: str, year: int = HOLDOUT_START_DATE.year
) -> DataFrame:
    """Return forecast and actual monthly bug counts per topic for the given year."""
    return forecast.forecast_topic_bugs(read_tracker(spark, data_dir), year)


def cluster_bug_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each topic's bugs into recurring themes and return each bug with its theme."""
    return themes.cluster_bug_themes(read_table(spark, data_dir, "tickets"))


def recommend_engineers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each unassigned ticket, recommend the three specialists whose tickets are most similar to it."""
    return recommendations.recommend_engineers(read_tracker(spark, data_dir))
