"""Model tests using held-out tickets and data with known patterns. All ticket text is synthetic."""

import random
from collections import Counter
from datetime import date
from math import log

import numpy as np
import pytest

from tests.laws import group_members_by_key, read_topic_pools
from tests.support import (
    bag,
    make_df,
    collect_rows,
    run_duckdb,
    get_sample_dir,
    make_tracker,
)
from ticketlens.learning import predictions
from ticketlens.learning.forecast import forecast_topic_bugs
from ticketlens.learning.recommendations import recommend_engineers
from ticketlens.learning.themes import cluster_bug_themes
from ticketlens.model import BUG, FEATURE
from ticketlens.plans import models
from ticketlens.plans.shared_sql import ENGINEER_POOL_CTES
from ticketlens.sources.working_copy import WorkingCopy

CUTOFF = date(2025, 1, 1)


def test_predict_topic_exceeds_accuracy_threshold_and_records_metric(spark):
    store = WorkingCopy(spark, get_sample_dir("sf0.01"))
    scores = predictions.predict_topic(store, CUTOFF).toArrow().to_pandas()
    held_out = scores[scores.scored_as == "held_out"]
    accuracy = (held_out.predicted_topic_id == held_out.topic_id).mean()
    assert accuracy > 0.7 and scores.confidence.between(0, 1).all()
    assert set(scores.scored_as) == {"held_out", "unknown_topic"}
    reported = store.read(predictions.MODEL_QUALITY).first()
    assert (reported.value, reported.held_out) == (
        pytest.approx(accuracy),
        len(held_out),
    )


def test_predict_environment_exceeds_accuracy_threshold(spark):
    store = WorkingCopy(spark, get_sample_dir("sf0.01"))
    scores = predictions.predict_environment(store, CUTOFF).join(
        store.read("tickets"), "ticket_id"
    )
    scores = scores.toArrow().to_pandas()
    held_out = scores[scores.scored_as == "held_out"]
    assert (held_out.predicted_environment == held_out.environment).mean() > 0.8
    assert (
        (scores.mobile_probability > 0.5) == (scores.predicted_environment == "Movil")
    ).all()
    assert (
        scores.environment.isin(["Web", "Movil"]) == (scores.scored_as == "held_out")
    ).all()


def test_predict_ticket_closure_exceeds_auc_threshold(spark):
    scores = (
        models.predict_ticket_closure(spark, get_sample_dir("sf0.01"))
        .toArrow()
        .to_pandas()
    )
    closed_scores, open_scores = (
        scores.close_probability[scores.is_closed == state].to_numpy()
        for state in (True, False)
    )
    assert (np.sign(closed_scores[:, None] - open_scores).mean() + 1) / 2 > 0.7


def test_models_train_on_one_textless_example_without_label_leakage(spark, store):
    tickets = [
        {
            "ticket_id": 1,
            "topic_id": 2**60 + 1,
            "kind": FEATURE,
            "environment": "Movil",
        },
        {
            "ticket_id": 2,
            "topic_id": 5,
            "kind": FEATURE,
            "environment": "Web",
            "title": "web",
            "published_on": CUTOFF,
        },
    ]
    store.append(
        {
            "tickets": make_df(spark, tickets, "tickets"),
            "topics": make_df(spark, [(5,), (2**60 + 1,)], "topics"),
        }
    )
    assert collect_rows(predictions.predict_topic(store, CUTOFF)) == [
        (2, 5, "held_out", 2**60 + 1, 1.0)
    ]
    assert collect_rows(predictions.predict_environment(store, CUTOFF)) == [
        (2, "held_out", "Movil", 1.0)
    ]


def test_predictions_are_null_without_training_data(spark, store):
    ticket = {
        "ticket_id": 1,
        "topic_id": 5,
        "status": "Cerrado",
        "kind": FEATURE,
        "published_on": CUTOFF,
    }
    store.append({"tickets": make_df(spark, [ticket], "tickets")})
    assert collect_rows(predictions.predict_topic(store, CUTOFF)) == [
        (1, 5, "unknown_topic", None, None)
    ]
    assert collect_rows(predictions.predict_environment(store, CUTOFF)) == [
        (1, "unlabelled", None, None)
    ]
    assert collect_rows(predictions.predict_closure(store, CUTOFF)) == [(1, True, None)]


def test_forecast_beats_seasonal_naive_baseline(spark):
    forecasts = (
        models.forecast_topic_bugs(spark, get_sample_dir("sf0.01"))
        .toArrow()
        .to_pandas()
    )
    assert (forecasts.groupby("topic_id").size() == 12).all() and (
        forecasts.forecast_bugs >= 0
    ).all()
    forecast_error, naive_error = (
        (forecasts[name] - forecasts.actual_bugs).abs().sum()
        for name in ("forecast_bugs", "last_year_bugs")
    )
    assert forecast_error < 0.85 * naive_error


def test_forecast_follows_trend_and_ignores_outliers_and_future_data(spark):
    bugs_per_month = {2023: 8, 2024: 12}
    days = [
        date(year, month, 1 + n)
        for year in bugs_per_month
        for month in range(1, 13)
        for n in range(bugs_per_month[year])
    ]
    bugs = [(0, day) for day in days + [date(2024, 6, 1)] * 500] + [
        (1, date(2025, 6, 1))
    ] * 7
    tickets = [
        {"topic_id": topic, "kind": BUG, "published_on": day} for topic, day in bugs
    ]
    forecasts = collect_rows(
        forecast_topic_bugs(
            make_tracker(spark, tickets=tickets, topics=[(0,), (1,)]), 2025
        )
    )
    june_rows = sorted(row for row in forecasts if row[1].month == 6)
    assert [row[2:] for row in june_rows] == [
        (0, 512, pytest.approx(18, rel=0.25)),
        (7, 0, 0.0),
    ]


@pytest.mark.parametrize("years", [(2013, 2014), (1, 2024)])
def test_forecast_uses_arbitrarily_old_history(spark, years):
    days = [date(year, n % 12 + 1, 1) for year in years for n in range(60)]
    tickets = [{"topic_id": 0, "kind": BUG, "published_on": day} for day in days]
    forecasts = collect_rows(
        forecast_topic_bugs(make_tracker(spark, tickets=tickets, topics=[(0,)]), 2025)
    )
    assert all(0 < row[-1] < 100 for row in forecasts)


def test_theme_clustering_keeps_rare_terms(spark):
    tickets = [
        (ticket_id, 0, None, BUG, "atasco papel" if ticket_id > 1 else "factura doble")
        for ticket_id in range(600)
    ]
    themes = cluster_bug_themes(make_df(spark, tickets, "tickets"))
    assert bag(themes.select("theme_label")) == {
        ("atasco, papel",): 598,
        ("doble, factura",): 2,
    }


def test_themes_cover_all_bugs_and_recommendations_cover_pending_tickets(spark):
    data_dir = get_sample_dir("sf0.001")
    themes = models.cluster_bug_themes(spark, data_dir).toArrow().to_pandas()
    bugs = run_duckdb(data_dir, f"SELECT ticket_id FROM tickets WHERE kind = '{BUG}'")
    assert bag(zip(themes.ticket_id)) == bag(bugs)
    clustered = themes.dropna()
    assert len(clustered) > 0.9 * len(themes)
    assert (
        clustered.groupby(["topic_id", "theme_no"]).ticket_id.transform("size")
        == clustered.theme_size
    ).all()

    pools = read_topic_pools(data_dir)
    pending = dict(
        collect_rows(
            run_duckdb(
                data_dir,
                f"WITH {ENGINEER_POOL_CTES} SELECT ticket_id, topic_id FROM pending",
            )
        )
    )
    recommendations = group_members_by_key(
        collect_rows(
            models.recommend_engineers(spark, data_dir).select(
                "ticket_id", "engineer_id"
            )
        )
    )
    assert recommendations.keys() <= pending.keys()
    assert all(
        len(recommendations[ticket] & pools[topic]) == min(3, len(pools[topic]))
        for ticket, topic in pending.items()
    )


def test_theme_clustering_recovers_known_subjects_within_each_topic(spark):
    rng = random.Random(0)
    subjects = [
        "impresora atasco papel bandeja",
        "clave sesión bloqueo acceso",
        "factura monto duplicado cobro",
    ]
    ground_truth = {
        ticket_id: (ticket_id % 2, ticket_id % 3) for ticket_id in range(240)
    }
    tickets = [
        (
            ticket_id,
            topic,
            None,
            BUG,
            "Falla de " + " ".join(rng.sample(subjects[subject].split(), 3)),
        )
        for ticket_id, (topic, subject) in ground_truth.items()
    ]
    edge_cases = [
        (900, 0, None, BUG, None),
        (901, 7, None, BUG, "único"),
        (902, 0, None, FEATURE, subjects[0]),
    ]
    themes_by_ticket = {
        row[0]: row[1:]
        for row in collect_rows(
            cluster_bug_themes(make_df(spark, tickets + edge_cases, "tickets"))
        )
    }
    assert (themes_by_ticket.pop(900), themes_by_ticket.pop(901)) == (
        (0, None, None, None, None),
        (7, None, None, None, None),
    )
    assert set(themes_by_ticket) == set(ground_truth)
    for (_, _, label, size), members in group_members_by_key(
        (row[:4], ticket_id) for ticket_id, row in themes_by_ticket.items()
    ).items():
        ((_, subject),) = {ground_truth[ticket_id] for ticket_id in members}
        assert size == len(members) and set(label.split(", ")[:3]) <= set(
            subjects[subject].split()
        )


def test_recommendations_match_brute_force_scoring(spark):
    rng = random.Random(1)
    words_by_ticket = {
        ticket_id: rng.choices(
            "red cola pago mapa lote ruta".split(), k=rng.randint(0, 5)
        )
        for ticket_id in range(120)
    }
    pools = {0: list("abcdefgh"), 1: list("gh"), 2: []}
    assignments = {(rng.choice("abcdefg"), rng.randrange(40)) for _ in range(45)}
    tracker = make_tracker(
        spark,
        tickets=[
            (ticket_id, ticket_id % 3, None, BUG, " ".join(words) or None)
            for ticket_id, words in words_by_ticket.items()
        ],
        engineers=list(zip("abcdefgh")),
        engineer_topics=[
            (topic, engineer)
            for topic, engineers in pools.items()
            for engineer in engineers
        ]
        * 2,
        ticket_engineers=[*assignments, *assignments, (None, 100), ("unknown", 101)],
    )

    def get_ngrams(ticket_id: int) -> set[tuple]:
        words = words_by_ticket[ticket_id]
        return {
            tuple(words[i : i + n])
            for n in (1, 3, len(words))
            for i in range(len(words) - n + 1)
        } - {()}

    ngram_counts = Counter(
        (engineer, ngram)
        for engineer, ticket_id in assignments
        for ngram in get_ngrams(ticket_id)
    )
    workload = Counter(engineer for engineer, _ in assignments)

    def score(ticket_id: int, engineer: str) -> float:
        pool = pools[ticket_id % 3]
        matches = [
            (ngram, ngram_counts[engineer, ngram])
            for ngram in get_ngrams(ticket_id)
            if ngram_counts[engineer, ngram]
        ]
        idf = {
            ngram: log(
                1 + len(pool) / sum(ngram_counts[other, ngram] for other in pool)
            )
            for ngram, _ in matches
        }
        return max(
            (
                len(ngram) * idf[ngram] * count / (count + 0.5)
                for ngram, count in matches
            ),
            default=0,
        )

    expected = [
        (ticket_id, rank, engineer, pytest.approx(score(ticket_id, engineer)))
        for ticket_id in sorted(
            words_by_ticket.keys() - {ticket_id for _, ticket_id in assignments}
        )
        for rank, engineer in enumerate(
            sorted(
                pools[ticket_id % 3],
                key=lambda e: (-score(ticket_id, e), workload[e], e),
            )[:3],
            1,
        )
    ]
    recommendations = recommend_engineers(tracker).select(
        "ticket_id", "place", "engineer_id", "score"
    )
    assert sorted(collect_rows(recommendations)) == expected
