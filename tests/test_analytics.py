"""Test what unordered comparisons with reference SQL do not cover: ordering, fallbacks, estimates and query plans."""

from bisect import bisect_left, bisect_right
from datetime import date, timedelta

import pytest

from tests.support import bag, collect_rows, run_duckdb, get_sample_dir, make_tracker
from ticketlens import Tracker
from ticketlens.analytics import reports, sketches
from ticketlens.analytics.adhoc import run_sql
from ticketlens.model import BUG
from ticketlens.plans import get_all_jobs
from ticketlens.plans.reports import OLDEST_BUGS_SQL

JOBS = get_all_jobs()


def test_ordered_reports_return_sorted_rows(spark):
    data_dir = get_sample_dir("sf0.001")
    assert collect_rows(JOBS["oldest_bugs"](spark, data_dir)) == collect_rows(
        run_duckdb(data_dir, OLDEST_BUGS_SQL)
    )
    for name in ("tickets_per_user", "topics_by_volume"):
        totals = [total for _, total in collect_rows(JOBS[name](spark, data_dir))]
        assert totals == sorted(totals, reverse=True)


def test_oldest_bugs_skips_any_number_of_authorless_bugs(spark):
    days = [date(2010, 1, 1) + timedelta(n) for n in range(1500)] + [None]
    tickets = [
        {"ticket_id": n, "kind": BUG, "title": str(n), "published_on": day}
        for n, day in enumerate(days)
    ]
    links = [("u", 1500), ("u", 1499), ("u", 3), ("unknown", 2)]
    oldest_df = reports.oldest_bugs(
        make_tracker(spark, tickets=tickets, users=[("u", "Ana")], ticket_authors=links)
    )
    assert [title for title, *_ in collect_rows(oldest_df)] == ["3", "1499", "1500"]


def test_busy_engineers_groups_by_name_before_applying_threshold(spark):
    engineers = [("a", "Five"), ("b", "Six"), ("c", "Twin"), ("d", "Twin")]
    links = [
        (engineer, 1)
        for engineer, count in zip("abcd", (5, 6, 3, 3))
        for _ in range(count)
    ] + [("a", None)]
    busy_df = reports.busy_engineers(
        make_tracker(spark, engineers=engineers, ticket_engineers=links)
    )
    assert sorted(collect_rows(busy_df)) == [("Six", 6), ("Twin", 6)]


def test_adhoc_sql_accepts_parameters(spark):
    tracker = make_tracker(spark, topics=[(1, "O'Neil {x}"), (2, "Red")])
    statement = "SELECT topic_id FROM topics WHERE topic_name = :name"
    assert collect_rows(run_sql(tracker, statement, {"name": "O'Neil {x}"})) == [(1,)]


def test_adhoc_sql_accepts_spanish_table_and_column_names(spark):
    tickets = [
        {"ticket_id": n, "kind": BUG, "published_on": date(year, 1, 1)}
        for n, year in enumerate((2001, 2999))
    ]
    tracker = make_tracker(spark, tickets=tickets, ticket_authors=[("u", 0), ("v", 1)])
    statement = """
        SELECT rutUsuario FROM DETALLE_SOLICITUD JOIN SOLICITUD USING (idSolicitud)
        WHERE fechaPublicacion + INTERVAL '2 years' < CURRENT_DATE;"""
    assert collect_rows(run_sql(tracker, statement)) == [("u",)]


def test_reporter_counts_are_exact_at_low_cardinality(spark, awkward_dir):
    exact_sql = """
        SELECT topic_id, period, count(*), count(DISTINCT user_id)
        FROM (SELECT topic_id, user_id, unnest([coalesce(year(published_on)::VARCHAR, 'undated'), 'all']) AS period
              FROM tickets JOIN ticket_authors USING (ticket_id) WHERE user_id IS NOT NULL) GROUP BY ALL"""
    assert bag(JOBS["approx_topic_reporters"](spark, awkward_dir)) == bag(
        run_duckdb(awkward_dir, exact_sql)
    )


def test_reporter_estimates_are_close_at_high_cardinality_and_ignore_duplicates(spark):
    ids = spark.range(200_000).toDF("ticket_id")
    tickets = ids.selectExpr(
        "ticket_id",
        "0L AS topic_id",
        "make_date(2020 + ticket_id % 2, 1, 1) AS published_on",
    )
    links = ids.selectExpr("string(ticket_id) AS user_id", "ticket_id")

    def estimate_reporters(authors) -> dict[str, int]:
        reporters = sketches.topic_reporters(
            Tracker.of(tickets=tickets, ticket_authors=authors)
        )
        return dict(collect_rows(reporters.select("period", "reporters")))

    baseline = estimate_reporters(links)
    duplicated = estimate_reporters(links.union(links.filter("ticket_id % 3 = 0")))
    assert (
        baseline
        == duplicated
        == pytest.approx({"2020": 100_000, "2021": 100_000, "all": 200_000}, rel=0.03)
    )


def test_age_quantile_rank_error_is_within_half_a_percent(spark):
    data_dir = get_sample_dir("sf0.1")
    exact_sql = """
        SELECT topic_id, kind, list_sort(list(DATE '2026-01-01' - published_on)) FROM tickets
        WHERE status IN ('Abierto', 'Progreso') AND published_on IS NOT NULL GROUP BY ALL"""
    ages_by_group = {
        row[:2]: row[2] for row in collect_rows(run_duckdb(data_dir, exact_sql))
    }
    estimates = collect_rows(JOBS["approx_backlog_age_quantiles"](spark, data_dir))
    assert {row[:2]: row[2] for row in estimates} == {
        group: len(ages) for group, ages in ages_by_group.items()
    }
    for topic, kind, count, *quantiles in estimates:
        ages, tolerance = ages_by_group[topic, kind], 0.005 * count + 1
        for probability, age in zip((0.5, 0.9, 0.99), quantiles):
            assert age in ages
            assert (
                bisect_left(ages, age) + 1 - tolerance
                <= probability * count
                <= bisect_right(ages, age) + tolerance
            )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, capsys):
    JOBS["stale_bugs"](spark, get_sample_dir("sf0.001")).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "EqualTo(kind,gestion_error)" in plan
        and "LessThan(published_on,2021-01-01)" in plan
    )
    assert "description" not in plan and "Exchange" not in plan


def test_top_n_per_topic_applies_partial_limit_before_shuffle(spark, capsys):
    JOBS["oldest_open_bugs_per_topic"](spark, get_sample_dir("sf0.001")).explain()
    assert "row_number(), 10, Partial" in capsys.readouterr().out
