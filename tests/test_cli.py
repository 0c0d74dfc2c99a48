import pytest

from tests.support import assert_matches_sql, bag, make_df, get_sample_dir, make_tracker
from ticketlens.cli import main
from ticketlens.maintenance.publishing import import_tracker
from ticketlens.model import BUG
from ticketlens.plans.reports import STALE_BUGS_SQL


def test_runs_job_by_its_listed_name(spark, tmp_path, capsys):
    main(["jobs"])
    assert "\nstale_bugs " in capsys.readouterr().out
    main(
        [
            "run",
            "stale_bugs",
            get_sample_dir("sf0.001"),
            "--output",
            f"{tmp_path}/result",
        ]
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/result"),
        get_sample_dir("sf0.001"),
        STALE_BUGS_SQL,
    )
    with pytest.raises(SystemExit, match="no job"):
        main(["run", "nothing", get_sample_dir("sf0.001")])


def test_assign_and_sql_commands_run_against_store(spark, store, capsys):
    pool = {
        "engineers": list(zip("abc")),
        "engineer_topics": [(0, member) for member in "abc"],
    }
    import_tracker(
        store,
        make_tracker(spark, tickets=[(1, 0, None, BUG)], users=[("u", "Ana")], **pool),
    )
    main(["assign", store.root])
    assert bag(store.read("ticket_engineers")) == bag((member, 1) for member in "abc")
    main(
        [
            "sql",
            store.root,
            "SELECT user_name FROM users JOIN ticket_authors USING (user_id)",
        ]
    )
    assert "Ana" in capsys.readouterr().out


def test_skipped_tickets_are_recorded_once_and_removed_when_staffed(spark, store):
    pool = {"engineers": list(zip("abc")), "engineer_topics": [(0, "a"), (0, "b")]}
    import_tracker(
        store,
        make_tracker(spark, tickets=[(1, 0, None, BUG), (2, 5, None, BUG)], **pool),
    )
    for _ in range(2):
        main(["assign", store.root])
    assert bag(store.read("skipped_tickets")) == bag([(1, 0), (2, 5)])
    store.append({"engineer_topics": make_df(spark, [(0, "c")], "engineer_topics")})
    main(["assign", store.root])
    assert bag(store.read("skipped_tickets")) == bag([(2, 5)])


def test_update_applies_valid_changes_and_rejects_invalid_ones(spark, store):
    import_tracker(store, make_tracker(spark, topics=[(1, "a"), (2, "b")]))
    main(
        [
            "update",
            store.root,
            "topics",
            "topic_name = topic_name || '=x'",
            "--where",
            "topic_id = 2",
        ]
    )
    with pytest.raises(SystemExit, match="missing_topic_name"):
        main(["update", store.root, "topics", "topic_name=NULL", "--where", "true"])
    assert bag(store.read("topics")) == bag([(1, "a"), (2, "b=x")])
