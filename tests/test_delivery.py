"""Tests for building a tracker from CSV files. All people, IDs and malformed records are synthetic."""

import shutil
from collections import Counter
from datetime import date
from pathlib import Path

import pytest

from tests.laws import assert_valid_teams, group_members_by_key
from tests.support import bag, make_df, collect_rows, run_duckdb, write_data_dir
from ticketlens import Store
from ticketlens.analytics import reports
from ticketlens.cli import main
from ticketlens.ingest import loading
from ticketlens.ingest.delivery import Delivery, build_tracker
from ticketlens.maintenance.publishing import run_report_suite
from ticketlens.maintenance.updates import update_table
from ticketlens.model import BUG, BUG_FEED, FEATURE_FEED, TABLE_SCHEMAS, USER_FEED
from ticketlens.plans import load_steps, loads
from ticketlens.plans.shared_sql import FEED_VALIDATION_CTES

SKILLS = ["1;2", "2", "0;1", "1", "2", "1;2", "0;1", "1", "0", "2"]
FEATURE_TOPICS = {
    0: (1, 4, 8, 12, 18),
    1: (2, 6, 9, 16, 20),
    2: (3, 7, 11, 14, 17),
    3: (5, 10, 15, 19),
}
MOBILE_FEATURES = {2, 5, 7, 8, 11, 16, 18, 20}
HEADERS = {
    "user_feed": "RUT,nombUsuario,email",
    "engineer_feed": "RUT,nombre,especialidad,email",
    "topic_feed": "idTopico,nomTopico",
    "bug_feed": "idSolicitud,idTopicoSolicitud,estado,titulo,fechaPublicacion,descripcion",
    "feature_feed": "idSolicitud,idTopicoSolicitud,estado,titulo,ambiente,resumen",
}


def write_feeds(feed_dir: Path, **records: list[str]) -> str:
    feed_dir.mkdir()
    for feed, header in HEADERS.items():
        (feed_dir / f"{feed}.csv").write_text(
            "\n".join([header, *records.get(feed, []), "", ""]), encoding="utf-8"
        )
    return str(feed_dir)


@pytest.fixture(scope="module")
def small_office(tmp_path_factory) -> str:
    """Write feeds with 10 users, 10 engineers, 3 topics, 19 bugs and 19 features.

    One feature record is missing a closing quote and has a 20th record merged into its last field.
    """
    features = {
        ticket_id: f"{ticket_id},{topic},Abierto,Petición de mejora {ticket_id:02},"
        f'{"Movil" if ticket_id in MOBILE_FEATURES else "Web"},"Útil, dicen"'
        for topic, ticket_ids in FEATURE_TOPICS.items()
        for ticket_id in ticket_ids
    }
    features[12] = features[12][:-1] + ',1,Abierto,Petición que se perdió,Movil,"resto"'
    dates = {7: "07/01/2015", 9: "09/01/2015", 17: "1-01-2015"}
    return write_feeds(
        tmp_path_factory.mktemp("office") / "feeds",
        user_feed=[
            f"9{9 - n}.000.000-K,Persona {n},u{n}@example.test" for n in range(10)
        ],
        engineer_feed=[
            f"8{n}.000.000-1,Técnica {n},{skills},e{n}@example.test"
            for n, skills in enumerate(SKILLS)
        ],
        topic_feed=["0,Backend", "1,Seguridad", "2,UX/UI"],
        bug_feed=[
            f'{200 + n},0,Abierto,Fallo {n},{dates.get(n, f"{n:02}-01-2015")},"Sí, falla"'
            for n in range(1, 20)
        ],
        feature_feed=[features[ticket_id] for ticket_id in sorted(features)],
    )


@pytest.fixture(scope="module")
def built(spark, small_office, tmp_path_factory) -> Store:
    root = str(tmp_path_factory.mktemp("built"))
    main(["build", root, small_office, "--namespace", "small_office"])
    return Store(spark, root, "small_office")


def contents(store: Store, *extra_tables: str) -> dict:
    return {table: bag(store.read(table)) for table in (*TABLE_SCHEMAS, *extra_tables)}


def test_small_office_is_loaded_and_linked_in_file_order(built):
    tables = contents(built)
    row_counts = {table: rows.total() for table, rows in tables.items()}
    assert list(row_counts.values()) == [10, 10, 3, 38, 38, 90, 14]
    assert {user for user, _ in tables["ticket_authors"]} == {"99.000.000-K"}
    assert sorted(collect_rows(built.read("skipped_tickets"))) == sorted(
        (ticket_id, topic)
        for topic in (0, 3)
        for ticket_id in FEATURE_TOPICS[topic]
        if ticket_id != 1
    )
    assert built.read("refused_rows").isEmpty()
    assert built.spark.table("small_office.tickets").count() == 38


def test_small_office_reports_match_expected_results(built, tmp_path):
    row_counts = dict(
        collect_rows(
            run_report_suite(built, date(2026, 1, 1), str(tmp_path)).select(
                "statement_no", "row_count"
            )
        )
    )
    assert [row_counts[statement_no] for statement_no in range(2, 11)] == [
        10,
        7,
        1,
        0,
        0,
        6,
        1,
        1,
        19,
    ]
    output = Store(built.spark, str(tmp_path))
    at_capacity = {
        name
        for name, total in collect_rows(output.read("busy_engineers"))
        if total == 20
    }
    assert at_capacity == {"Técnica 2", "Técnica 6", "Técnica 8"}
    assert collect_rows(output.read("specialists_summary")) == [
        ("Backend: 3, Seguridad: 6, UX/UI: 5",)
    ]
    oldest_titles = [
        title for title, *_ in collect_rows(reports.oldest_bugs(built.tracker()))
    ]
    assert oldest_titles == [f"Fallo {n}" for n in (1, 17, *range(2, 10))]


def test_repeatedly_interrupted_build_matches_uninterrupted_build(
    built, small_office, store, stopping_at
):
    for table in ("refused_rows", "tickets", "skipped_tickets"):
        with stopping_at(table):
            build_tracker(store, small_office)
    build_tracker(store, small_office)
    assert contents(store, "skipped_tickets") == contents(built, "skipped_tickets")


def test_build_completes_after_invalid_header_is_fixed(
    built, small_office, store, tmp_path
):
    users_path = (
        Path(shutil.copytree(small_office, tmp_path / "feeds")) / "user_feed.csv"
    )
    original_bytes = users_path.read_bytes()
    users_path.write_bytes(original_bytes.replace(b"RUT", b"id"))
    with pytest.raises(ValueError, match="lacks the column RUT"):
        build_tracker(store, str(users_path.parent))
    users_path.write_bytes(original_bytes)
    build_tracker(store, str(users_path.parent))
    assert contents(store, "skipped_tickets", "refused_rows") == contents(
        built, "skipped_tickets", "refused_rows"
    )


@pytest.mark.parametrize("meanwhile", ["nothing", "compact", "update"])
def test_build_resumes_from_copied_feeds_after_table_rewrite(
    built, small_office, store, tmp_path, meanwhile
):
    Delivery(store, small_office).load()
    if meanwhile == "compact":
        store.compact("tickets")
    elif meanwhile == "update":
        update_table(store, "tickets", {"status": "status"}, f"kind <> '{BUG}'")
    for copy in ("one", "other"):
        build_tracker(
            store,
            shutil.copytree(
                small_office, f"{tmp_path}/{copy}", copy_function=shutil.copyfile
            ),
        )
    assert contents(store, "skipped_tickets", "refused_rows") == contents(
        built, "skipped_tickets", "refused_rows"
    )


def test_strict_build_stops_at_invalid_engineer_row_and_resumes_after_fix(
    built, small_office, store, tmp_path
):
    engineers_path = (
        Path(shutil.copytree(small_office, tmp_path / "feeds")) / "engineer_feed.csv"
    )
    engineers_path.write_bytes(
        engineers_path.read_bytes().replace(b"83.000.000-1", b"")
    )
    with pytest.raises(SystemExit, match="line 4 of engineer_feed"):
        main(["build", store.root, str(engineers_path.parent), "--stop-on-error"])
    assert [rows.total() for rows in contents(store).values()] == [10, 3, 0, 0, 0, 0, 0]
    assert build_tracker(store, small_office, stop_on_error=True) is None
    assert contents(store, "skipped_tickets") == contents(built, "skipped_tickets")


def test_incremental_delivery_does_not_assign_existing_or_already_linked_tickets(
    spark, tmp_path
):
    data_dir = write_data_dir(
        tmp_path,
        users=[("z", "Zoe", "z@example.test")],
        engineers=[(name, name, "e@example.test") for name in "ab"],
        topics=[(0, "Red")],
        engineer_topics=[(0, "a"), (0, "b")],
        tickets=[(ticket_id, 0, None, BUG) for ticket_id in range(100, 130)],
        ticket_authors=[("z", ticket_id) for ticket_id in (1, *range(100, 123))],
        ticket_engineers=[("a", ticket_id) for ticket_id in (2, *range(100, 117))],
        user_feed=[(1, None, "n", "Nuria", "n@example.test")],
        engineer_feed=[(1, None, "c", "Ce", "0", "c@example.test")],
        bug_feed=[
            (line, None, str(n), "0", None, "t", "1-1-2026")
            for line, n in enumerate((100, 1, 2, 4, 3))
        ],
    )
    assert sorted(
        (row[0], *row[3:])
        for row in collect_rows(loads.build_tracker_second_delivery(spark, data_dir))
    ) == [
        (1, None, "a", "b", "c"),
        (2, "z", None, None, None),
        (3, "n", None, None, None),
        (4, "n", "a", "b", "c"),
    ]


def test_second_delivery_appends_within_assignment_limits(store, tmp_path):
    def make_bugs(ticket_ids: range) -> list[str]:
        return [f"{ticket_id},0,Abierto,Fallo,1-1-2020," for ticket_id in ticket_ids]

    engineers = [f"e{n},Técnica,0,e@example.test" for n in range(3)]
    users = [f"{user},Persona,u@example.test" for user in ("z", "y", "a")]
    first_dir = write_feeds(
        tmp_path / "first",
        user_feed=users[:2],
        engineer_feed=engineers,
        topic_feed=["0,Red"],
        bug_feed=make_bugs(range(15)),
    )
    second_dir = write_feeds(
        tmp_path / "second",
        user_feed=users[2:],
        engineer_feed=engineers * 2,
        bug_feed=make_bugs(range(14, 30)),
    )
    for feed_dir in (first_dir, second_dir):
        build_tracker(store, feed_dir)
    tables = contents(store)
    assert tables["engineer_topics"].total() == 3
    assert tables["ticket_engineers"] == bag(
        (f"e{n}", ticket) for n in range(3) for ticket in range(20)
    )
    assert tables["ticket_authors"] == bag(
        ("z" if ticket < 25 else "y", ticket) for ticket in range(30)
    )
    rejected = bag(store.read("refused_rows").select("feed", "reasons"))
    assert rejected == {("engineer_feed", "key_taken"): 3, ("bug_feed", "key_taken"): 1}


def test_edge_case_feeds_produce_valid_teams_and_first_fit_authors(spark, awkward_dir):
    def query_feeds(statement: str) -> list[tuple]:
        return collect_rows(
            run_duckdb(awkward_dir, f"WITH {FEED_VALIDATION_CTES} {statement}")
        )

    tickets = query_feeds(
        "SELECT ticket_id, kind, topic_id FROM loaded_bugs ORDER BY line_no"
    )
    tickets += query_feeds(
        "SELECT ticket_id, kind, topic_id FROM loaded_features ANTI JOIN loaded_bugs USING (ticket_id) ORDER BY line_no"
    )
    users = [
        user
        for user, in query_feeds("SELECT user_id FROM loaded_users ORDER BY line_no")
    ]
    result = {
        row[:3]: row[3:]
        for row in collect_rows(loads.build_tracker(spark, awkward_dir))
    }
    assert sorted(result) == sorted(tickets)
    counts_by_kind = Counter()
    for ticket in tickets:
        assert result[ticket][0] == users[counts_by_kind[ticket[1]] // 25]
        counts_by_kind[ticket[1]] += 1
    skills = query_feeds("FROM loaded_skills")
    assert_valid_teams(
        [(ticket[2], *result[ticket][1:]) for ticket in tickets],
        group_members_by_key(skills),
    )

    summary = loads.build_tracker_restart(spark, awkward_dir).first()
    staffed_count = sum(row[1] is not None for row in result.values())
    assert staffed_count
    assert (summary.user_rows, summary.ticket_rows, summary.skill_links) == (
        len(users),
        len(tickets),
        len(skills),
    )
    assert summary[-4:] == (len(tickets), 3 * staffed_count, 0, 0)
    row_counts = dict(
        collect_rows(
            loads.built_tracker_inventory(spark, awkward_dir).select(
                "table_name", "row_count"
            )
        )
    )
    assert sorted(row_counts.values()) == sorted(summary[:7])


def test_rejected_rows_keep_raw_values_and_exact_duplicates_are_dropped(spark, store):
    rows = [
        (1, None, "7", "0", "En Progreso", "t", "ayer"),
        (2, None, "7", "0", "En Progreso", "t", "ayer"),
        (3, None, "007", "0", "Abierto     ", "", "2-1-2020"),
        (4, None, "007", "0", "Abierto     ", "", "2-1-2020"),
        (5, None, "+7", "0", "Cerrado", "t", "2-1-2020"),
    ]
    loading.load_feed(store, BUG_FEED, make_df(spark, rows, "bug_feed"), "label")
    assert collect_rows(store.read("tickets")) == [
        (7, 0, "Abierto   ", BUG, None, None, None, date(2020, 1, 2), None)
    ]
    assert bag(
        store.read("refused_rows").select(
            "feed", "line_no", "reasons", "cells.ticket_id"
        )
    ) == bag(
        [
            ("bug_feed", 1, "long_status,bad_date", "7"),
            ("bug_feed", 5, "duplicate_key", "+7"),
        ]
    )


def test_feature_feed_accepts_optional_publication_date(store, tmp_path):
    records = [
        f"{n},0,,Un título de largo suficiente,Web,,{day}"
        for n, day in enumerate(["3-4-2020", "", "ayer"])
    ]
    header = HEADERS["feature_feed"] + ",fechaPublicacion"
    (tmp_path / "feature_feed.csv").write_text(
        "\n".join([header, *records]), encoding="utf-8"
    )
    Delivery(store, str(tmp_path)).load([FEATURE_FEED])
    assert dict(
        collect_rows(store.read("tickets").select("ticket_id", "published_on"))
    ) == {0: date(2020, 4, 3), 1: None}
    assert collect_rows(
        store.read("refused_rows").select("reasons", "cells.published_on")
    ) == [("bad_date", "ayer")]


def test_skill_tokens_are_validated_independently(spark, store):
    store.append(
        {
            "engineers": make_df(spark, [("a",)], "engineers"),
            "topics": make_df(spark, [(1,), (2,)], "topics"),
        }
    )
    cases = [(" a\t", "1; 2;1"), ("a", "x;9;1"), ("a", None), ("b", "1"), (None, "1")]
    rows = [
        {"line_no": line, "engineer_id": raw_id, "skills": skills}
        for line, (raw_id, skills) in enumerate(cases)
    ]
    loading.load_skills(store, make_df(spark, rows, "engineer_feed"), "label")
    assert sorted(collect_rows(store.read("engineer_topics"))) == [(1, "a"), (2, "a")]
    assert sorted(
        collect_rows(
            store.read("refused_rows").select("line_no", "reasons", "cells.skills")
        )
    ) == [
        (1, "bad_skill", "x"),
        (1, "unknown_topic", "9"),
        (2, "missing_skills", None),
        (3, "unknown_engineer", "1"),
        (4, "missing_engineer_id", "1"),
    ]


def test_null_skill_list_is_not_a_foreign_key_violation(spark, tmp_path):
    rows = [
        {"line_no": line, "skills": skills}
        for line, skills in enumerate([None, "1;2;x"])
    ]
    data_dir = write_data_dir(tmp_path, topics=[(1, "Red")], engineer_feed=rows)
    invalid_df = load_steps.unusable_skill_tokens(spark, data_dir)
    assert sorted(collect_rows(invalid_df)) == [
        (1, "2", 2, "unknown_topic"),
        (1, "x", None, "bad_skill"),
    ]


@pytest.mark.parametrize(
    ("third_id", "stop", "kept"), [("c", None, "abcd"), ("", 3, "ab"), (" a", 3, "ab")]
)
def test_strict_load_keeps_rows_before_first_invalid_row(
    spark, store, third_id, stop, kept
):
    rows = [
        (line, None, user, "NA", "u@example.test")
        for line, user in enumerate(["a", "a", "b", third_id, "d"])
    ]
    assert (
        loading.load_until_error(
            store, USER_FEED, make_df(spark, rows, "user_feed"), "label"
        )
        == stop
    )
    assert sorted(row.user_id for row in store.read("users").collect()) == list(kept)
