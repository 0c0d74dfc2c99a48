from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tests.support import bag, make_df, write_data_dir
from ticketlens import Store, read_tracker
from ticketlens.analytics.reports import stale_bugs
from ticketlens.maintenance.retention import archive_old_features, purge_stale_bugs
from ticketlens.model import BUG, FEATURE, LINE_NO, TABLE_SCHEMAS
from ticketlens.scratch import get_scratch_dir, sized, temporary_results
from ticketlens.session import run_concurrently
from ticketlens.sources.working_copy import WorkingCopy


def topics(spark, *ids):
    return {
        "topics": make_df(spark, [(topic_id, "name") for topic_id in ids], "topics")
    }


def collect_topic_ids(df) -> list[int]:
    return sorted(row.topic_id for row in df.collect())


def test_new_store_has_empty_typed_tables_and_rejects_unknown_tables(store):
    assert store.read("tickets").schema == TABLE_SCHEMAS["tickets"]
    assert store.read("tickets").isEmpty()
    with pytest.raises(LookupError):
        store.read("something_else")


def test_append_resolves_columns_by_name_and_is_idempotent_per_label(spark, store):
    df = make_df(spark, [(9, "bug", 1)], "line_no bigint, kind string, ticket_id int")
    for _ in range(2):
        store.append({"tickets": df}, "first")
    assert bag(store.read("tickets", [LINE_NO])) == bag(
        [(1, None, None, "bug", None, None, None, None, None, 9)]
    )
    store.compact("tickets")
    store.append({"tickets": df}, "first")
    assert bag(store.read("tickets", [LINE_NO]).select("line_no")) == bag([(9,)])


def test_reads_are_snapshot_isolated_and_old_versions_are_retained(spark, store):
    store.append(topics(spark, 1))
    snapshot = store.read("topics")
    store.append(topics(spark, 2))
    store.replace(topics(spark, 3))
    assert (collect_topic_ids(snapshot), collect_topic_ids(store.read("topics"))) == (
        [1],
        [3],
    )
    assert [Path(path).name for path in store.superseded("topics")] == ["v00000001"]


def test_failed_write_leaves_all_tables_unchanged(spark, store):
    store.append(topics(spark, 1))
    failing_df = spark.range(2).selectExpr(
        "if(id = 0, 'x', raise_error('on purpose')) AS user_id"
    )
    with pytest.raises(Exception, match="on purpose"):
        store.replace(topics(spark, 2) | {"users": failing_df})
    with pytest.raises(Exception, match="on purpose"):
        store.append({"users": failing_df})
    assert collect_topic_ids(store.read("topics")) == [1]
    assert store.read("users").isEmpty()


def test_catalog_stays_in_sync_with_store(spark, tmp_path):
    store = Store(spark, f"{tmp_path}/it's a 100% store", "followed")
    store.create()
    assert {
        table.name
        for table in spark.catalog.listTables("followed")
        if not table.isTemporary
    } == set(TABLE_SCHEMAS)
    assert collect_topic_ids(spark.table("followed.topics")) == []
    store.append(topics(spark, 1))
    assert collect_topic_ids(spark.table("followed.topics")) == [1]
    store.replace(topics(spark, 2))
    store.append(topics(spark, 3))
    store.create()
    assert (
        collect_topic_ids(spark.table("followed.topics"))
        == collect_topic_ids(store.read("topics"))
        == [2, 3]
    )
    with pytest.raises(ValueError, match="belongs to"):
        Store(spark, f"{tmp_path}/other", "followed").create()


def test_ticket_reads_and_rewrites_prune_partitions_by_kind_and_year(spark, tmp_path):
    store = Store(spark, f"{tmp_path}/a store", "parted")
    today = date(2026, 1, 1)
    kinds_and_days = [
        (kind, day)
        for kind in (BUG, FEATURE, "")
        for day in (date(2016, 5, 1), date(2025, 5, 1), None)
    ]
    rows = [
        {"ticket_id": n, "kind": kind, "published_on": day}
        for n, (kind, day) in enumerate(kinds_and_days)
    ]
    store.create()
    store.append({"tickets": make_df(spark, rows, "tickets")}, "first")
    plan = (
        stale_bugs(store.tracker(), today)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert (
        f"= {BUG})]"
        in plan.partition("PartitionFilters: [")[2].partition("PushedFilters")[0]
    )

    archive_old_features(store, today)
    table_dir = tmp_path / "a store" / "tickets"
    assert {file.parts[-3:-1] for file in table_dir.glob("v*2/**/*.parquet")} == {
        (f"of_kind={FEATURE}", "of_year=2016")
    }
    purge_stale_bugs(store, today)
    expected = bag(
        (n, "Archivado" if n == 3 else None, kind)
        for n, (kind, _) in enumerate(kinds_and_days)
        if n
    )
    for tickets in (
        store.read("tickets"),
        store.read("tickets", only="first"),
        spark.table("parted.tickets"),
    ):
        assert bag(tickets.select("ticket_id", "status", "kind")) == expected
    assert store.read("tickets", without="first").isEmpty()
    superseded_paths = [
        path.partition("/tickets/")[2] for path in store.superseded("tickets")
    ]
    assert superseded_paths == [
        f"v00000001/first/of_kind={kind}/of_year=2016" for kind in (FEATURE, BUG)
    ]


def test_temporary_results_are_deleted_on_context_exit_unless_retained(spark):
    with temporary_results() as keep:
        temporary_df, retained_df = run_concurrently(
            spark, [lambda: sized(spark.range(3)), lambda: keep(sized(spark.range(3)))]
        )
        files = [
            Path(urlparse(df.inputFiles()[0]).path)
            for df in (temporary_df, retained_df)
        ]
    assert [file.exists() for file in files] == [False, True]


def test_root_with_glob_characters_is_supported_only_without_catalog(spark, tmp_path):
    store = Store(spark, f"{tmp_path}/a [store]")
    store.append(topics(spark, 1) | {"tickets": make_df(spark, [(7, 1)], "tickets")})
    assert (
        collect_topic_ids(store.read("topics"))
        == collect_topic_ids(store.read("tickets"))
        == [1]
    )
    with pytest.raises(ValueError, match="glob pattern"):
        Store(spark, store.root, "bracketed")


@pytest.mark.parametrize("name", ["../up", "a b", "_hidden", "*"])
def test_store_rejects_unsafe_labels_and_table_names(spark, store, name):
    with pytest.raises(ValueError):
        store.append(topics(spark, 1), name)
    with pytest.raises(ValueError):
        store.read(name)


def test_working_copy_append_preserves_rows_of_uncopied_table(spark, tmp_path):
    working_copy = WorkingCopy(spark, write_data_dir(tmp_path, topics=[(1, "name")]))
    working_copy.append(topics(spark, 2))
    assert collect_topic_ids(working_copy.read("topics")) == [1, 2]
    assert collect_topic_ids(read_tracker(spark, str(tmp_path)).topics) == [1]


def test_get_scratch_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(SimpleNamespace(sparkContext=context, conf={}))
