"""Tests for recovering malformed rows. The fused records are synthetic."""

import pytest

from tests.support import make_df, collect_rows, write_data_dir
from ticketlens.ingest.salvage import assign_serial_ids, split_fused_records
from ticketlens.model import BUG_FEED, FEATURE_FEED
from ticketlens.plans.feeds import recover_fused_records

BASE_RECORD = ("12", "0", "Cerrado", "Restaurar copias", "Web")


def split_summaries(spark, summaries: list) -> dict:
    feed_df = make_df(
        spark,
        [
            (line_no, None, *BASE_RECORD, summary)
            for line_no, summary in enumerate(summaries)
        ],
        "feature_feed",
    )
    records_by_summary = {summary: [] for summary in summaries}
    for _, line_no, _, *fields in sorted(
        collect_rows(split_fused_records(feed_df, FEATURE_FEED))
    ):
        records_by_summary[summaries[line_no]].append(tuple(fields))
    return records_by_summary


def test_split_recovers_embedded_records_with_available_fields(spark):
    cases = {
        'inicio,1,Abierto,Chat en vivo,Movil,"resto, con coma"': [
            (*BASE_RECORD, "inicio"),
            (None, "1", "Abierto", "Chat en vivo", "Movil", "resto, con coma"),
        ],
        'a, b,15,Pendiente,Ordenar la cola,"resto': [
            (*BASE_RECORD, "a, b"),
            (None, "15", "Pendiente", "Ordenar la cola", None, "resto"),
        ],
        'fin\r\n13,2,Progreso,Uno,Web,sin comillas\n14,3,,Dos,Web,"con\nsalto': [
            (*BASE_RECORD, "fin"),
            ("13", "2", "Progreso", "Uno", "Web", "sin comillas"),
            ("14", "3", None, "Dos", "Web", "con\nsalto"),
        ],
        ",4,cerrado,Solo el título": [
            (*BASE_RECORD, None),
            (None, "4", "cerrado", "Solo el título", None, None),
        ],
    }
    assert split_summaries(spark, list(cases)) == cases


def test_recover_fused_records_processes_both_ticket_feeds(spark, tmp_path):
    rows = [
        (1, None, *BASE_RECORD, "sano"),
        (2, None, *BASE_RECORD, "fin,4,Cerrado,Otro título"),
    ]
    recovered_df = recover_fused_records(
        spark, write_data_dir(tmp_path, bug_feed=rows, feature_feed=rows)
    )
    assert sorted(
        collect_rows(recovered_df.select("feed", "line_no", "part", "title"))
    ) == [
        (feed, 2, *part)
        for feed in ("bug_feed", "feature_feed")
        for part in ((1, BASE_RECORD[3]), (2, "Otro título"))
    ]


def test_split_ignores_plain_text_and_finds_record_boundary_after_long_text(spark):
    plain_summaries = [
        None,
        "",
        'dice "ups", y falla',
        'columnas 1,2,3,4,"cinco"',
        "caso 7, Abierto, sin más",
        "1,5, 2,5, 3",
    ]
    long_log = "línea 1, paso 2\n" * 3000
    records_by_summary = split_summaries(
        spark, [*plain_summaries, f'{long_log},1,Abierto,Al final,"x']
    )
    assert [len(records) for records in records_by_summary.values()] == [0] * len(
        plain_summaries
    ) + [2]


def test_serial_ids_start_at_one_and_raise_on_64_bit_overflow(spark, configure):
    configure({"spark.sql.ansi.enabled": "false"})
    feeds = {
        BUG_FEED: make_df(
            spark,
            [(1, None, " ", "a"), (2, None, None, "a"), (3, None, "", "b")],
            "bug_feed",
        )
    }

    def assign_ids_after(max_id: int) -> list[tuple]:
        return sorted(
            collect_rows(
                assign_serial_ids(make_df(spark, [(max_id,)], "tickets"), feeds).drop(
                    "feed"
                )
            )
        )

    assert assign_ids_after(-5) == [(1, 1), (3, 2)]
    assert assign_ids_after(2**63 - 3)[-1] == (3, 2**63 - 1)
    with pytest.raises(Exception, match="64 bits"):
        assign_ids_after(2**63 - 2)
