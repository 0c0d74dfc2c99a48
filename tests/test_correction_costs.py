"""Check that an upsert shuffles only the resubmitted tickets. All ticket text is synthetic."""

from datetime import date

from tests.metrics import measured
from tests.support import bag, make_df, collect_rows
from ticketlens.maintenance.corrections import upsert_tickets
from ticketlens.model import BUG, BUG_FEED
from ticketlens.operators.joins import split_by_keys


def sent(spark, *bugs: tuple[int, int]) -> dict:
    rows = [
        {
            "line_no": bug_id,
            "ticket_id": str(bug_id),
            "topic_id": "1",
            "title": "Nuevo",
            "published_on": f"1-1-{year}",
        }
        for bug_id, year in bugs
    ]
    return {BUG_FEED: make_df(spark, rows, "bug_feed")}


def test_split_by_keys_preserves_rows_and_has_no_false_negatives(
    spark, many_partitions
):
    df = spark.range(6000).selectExpr("nullif(id % 3000, 0) AS key", "id")
    candidates, unmatched = map(bag, split_by_keys(df, df.filter("id < 50"), "key"))
    assert candidates + unmatched == bag(df)
    assert candidates >= bag(df.filter("id % 3000 < 50")) and len(candidates) < 110


def test_small_upsert_does_not_shuffle_stored_descriptions(
    spark, store, many_partitions
):
    columns = (
        "id AS ticket_id",
        "1 AS topic_id",
        f"'{BUG}' AS kind",
        "DATE '2020-01-01' AS published_on",
    )
    store.append(
        {
            "tickets": spark.range(20_000).selectExpr(
                *columns, "sha2(string(id), 512) AS description"
            )
        }
    )
    with measured(spark) as metrics:
        merged = collect_rows(
            upsert_tickets(store, sent(spark, (7, 2020), (20_000, 2020)), "first")
        )
    assert len(merged) == 20_001
    assert {row[0]: row[-1] for row in merged if row[-1] != "unchanged"} == {
        7: "updated",
        20_000: "inserted",
    }
    assert 0 < metrics["shuffled_bytes"] < 20_000 * 32


def test_untouched_partition_does_not_report_actions_from_earlier_upsert(spark, store):
    existing = [
        {
            "ticket_id": n,
            "topic_id": 1,
            "kind": BUG,
            "published_on": date(2020 + n, 1, 1),
        }
        for n in (1, 2)
    ]
    store.append({"tickets": make_df(spark, existing, "tickets")})
    upsert_tickets(store, sent(spark, (1, 2021), (3, 2023)), "first")
    merged = upsert_tickets(store, sent(spark, (2, 2022)), "second")
    assert sorted(collect_rows(merged.select("ticket_id", "action"))) == [
        (1, "unchanged"),
        (2, "updated"),
        (3, "unchanged"),
    ]
