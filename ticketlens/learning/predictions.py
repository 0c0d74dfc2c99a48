"""Predict a ticket's topic, environment and closure.

Each model uses a time-based split to mirror production: it is trained on tickets before a cutoff date and evaluated
on tickets from that date on. Models are saved under ``<store>/models``, and metrics are appended to ``model_quality``.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    current_timestamp,
    floor,
    greatest,
    isnotnull,
    lit,
    months_between,
    when,
)

from ticketlens.functions.text import words
from ticketlens.functions.tickets import is_dated, is_feature
from ticketlens.learning.classifier import TextClassifier
from ticketlens.model import CLOSED_STATUSES, ENVIRONMENTS, MOBILE, OPEN_STATUSES, WEB
from ticketlens.operators.joins import lookup_join
from ticketlens.scratch import materialize
from ticketlens.sources.store import Store

MODEL_QUALITY = "model_quality"
_TEXT_COLUMNS = ("title", "summary", "description")

log = logging.getLogger(__name__)


def predict_topic(store: Store, cutoff: date) -> DataFrame:
    """Predict the topic from text for held-out tickets and tickets whose topic is not in the catalogue."""
    known_topics = store.read("topics").select("topic_id", lit(True).alias("known"))
    examples = lookup_join(
        store.read("tickets"), known_topics, "topic_id", "left"
    ).withColumns(
        {
            "scored_as": _assign_split(col("known"), cutoff, "unknown_topic"),
            "target": col("topic_id").cast("string"),
        }
    )
    scores = _train_and_score(
        store,
        "ticket_topic",
        examples,
        words(*_TEXT_COLUMNS),
        NaiveBayes(smoothing=0.3),
    )
    _report_accuracy(store, "ticket_topic", scores)
    return scores.selectExpr(
        "ticket_id",
        "topic_id",
        "scored_as",
        "bigint(predicted) predicted_topic_id",
        "confidence",
    )


def predict_environment(store: Store, cutoff: date) -> DataFrame:
    """Predict web or mobile for feature tickets that are held out or have a missing or invalid environment."""
    split = _assign_split(col("environment").isin(*ENVIRONMENTS), cutoff, "unlabelled")
    feature_tickets = store.read("tickets").filter(is_feature())
    examples = feature_tickets.withColumns(
        {"scored_as": split, "target": col("environment")}
    )
    scores = _train_and_score(
        store,
        "feature_environment",
        examples,
        words("title", "summary"),
        _build_logistic_regression(),
        MOBILE,
    )
    _report_accuracy(store, "feature_environment", scores)
    environment = when(col("chance") > 0.5, MOBILE).when(isnotnull("chance"), WEB)
    return scores.select("ticket_id", "scored_as", environment, "chance").toDF(
        "ticket_id", "scored_as", "predicted_environment", "mobile_probability"
    )


def predict_closure(store: Store, cutoff: date) -> DataFrame:
    """Predict each held-out ticket's closure probability from its text, topic, kind and age.

    Older tickets have had longer to close. Age in years is included as a feature so that
    held-out tickets are scored like the most recent training tickets.
    """
    age = greatest(floor(months_between(lit(cutoff), "published_on") / 12), lit(0))
    categorical_features = {"topic": col("topic_id"), "kind": col("kind"), "age": age}
    tags = array(
        *(
            concat(lit(f"{name}="), value.cast("string"))
            for name, value in categorical_features.items()
        )
    )
    tickets = store.read("tickets").filter(
        is_dated() & col("status").isin(*OPEN_STATUSES, *CLOSED_STATUSES)
    )
    label = when(col("status").isin(*CLOSED_STATUSES), "closed").otherwise("open")
    examples = tickets.withColumns(
        {"scored_as": _assign_split(lit(True), cutoff), "target": label}
    )
    scores = _train_and_score(
        store,
        "ticket_closure",
        examples,
        concat(words(*_TEXT_COLUMNS), tags),
        _build_logistic_regression(),
        "closed",
    )
    scores = scores.selectExpr(
        "ticket_id", "target = 'closed' AS is_closed", "chance AS close_probability"
    )

    eval_df = scores.dropna().selectExpr(
        "double(is_closed) AS label", "close_probability AS rawPrediction"
    )
    held_out_count = eval_df.count()
    auc = BinaryClassificationEvaluator().evaluate(eval_df) if held_out_count else None
    _report_metric(store, "ticket_closure", "area_under_roc", auc, held_out_count)
    return scores


def _build_logistic_regression() -> Estimator:
    """Build a logistic regression that runs until convergence, with effectively no iteration limit."""
    return LogisticRegression(
        maxIter=2**31 - 1, regParam=0.002, standardization=False, tol=1e-4
    )


def _assign_split(
    is_labelled: Column, cutoff: date, unlabelled_split: str | None = None
) -> Column:
    is_recent = col("published_on") >= cutoff
    return (
        when(is_labelled & is_recent, "held_out")
        .when(is_labelled, "training")
        .otherwise(unlabelled_split)
    )


def _train_and_score(
    store: Store,
    model_name: str,
    tickets: DataFrame,
    tokens: Column,
    estimator: Estimator,
    positive_label: str | None = None,
) -> DataFrame:
    classifier = TextClassifier(f"{store.root}/models/{model_name}", tokens)
    classifier.train(tickets.filter("scored_as = 'training'"), estimator)
    return materialize(
        classifier.score(
            tickets.filter("scored_as <> 'training'"), positive_label
        ).drop(*_TEXT_COLUMNS)
    )


def _report_accuracy(store: Store, model_name: str, scores: DataFrame) -> None:
    held_out = scores.filter("scored_as = 'held_out'")
    _report_metric(
        store,
        model_name,
        "accuracy",
        *held_out.selectExpr(
            "avg(int(predicted = target))", "count(predicted)"
        ).first(),
    )


def _report_metric(
    store: Store, model_name: str, metric: str, value: float | None, held_out_count: int
) -> None:
    log.info(
        "%s: %s of %s on %d held-out tickets", model_name, metric, value, held_out_count
    )
    metric_df = store.spark.range(1, numPartitions=1).select(
        lit(model_name).alias("model"),
        lit(metric).alias("metric"),
        lit(value).cast("double").alias("value"),
        lit(held_out_count).cast("bigint").alias("held_out"),
        current_timestamp().alias("measured_at"),
    )
    store.append({MODEL_QUALITY: metric_df})
