"""Tests for the CSV reader and writer. The malformed files are synthetic."""

import random
from itertools import product

import pytest

from tests.awkward import NON_BMP_CHAR
from tests.support import bag, make_df, collect_rows
from ticketlens.model import TOPIC_FEED
from ticketlens.sources.csv_feeds import (
    CsvFeed,
    FeedLayoutError,
    to_csv_record,
    read_csv_feed,
    write_csv_feed,
)
from ticketlens.sources.csv_lines import CsvFiles

SPECIAL_CHARACTERS = [
    '"',
    ",",
    "\n",
    "\r",
    "\\",
    " ",
    "\t",
    "#",
    "a",
    "\x00",
    "\x85",
    "\N{BYTE ORDER MARK}",
    NON_BMP_CHAR,
]
EDGE_CASE_CELLS = [
    "".join(chars)
    for length in range(4)
    for chars in product(SPECIAL_CHARACTERS, repeat=length)
]


def write_files(tmp_path, **files: str) -> str:
    for name, content in files.items():
        (tmp_path / f"{name}.csv").write_bytes(content.encode())
    return str(tmp_path)


def quoted(cell: str) -> str:
    return '"' + cell.replace('"', '""') + '"' if set(cell) & set(',"\r\n') else cell


def test_special_characters_round_trip_in_any_column(spark, tmp_path):
    cells = [*EDGE_CASE_CELLS, "NA", "null", "007", "idTopico", "x\n" * 40_000]
    rows = [(cell, line, cell) for line, cell in enumerate(cells)]
    schema = "topic_id string, line_no bigint, topic_name string"
    write_csv_feed(make_df(spark, rows, schema), TOPIC_FEED, f"{tmp_path}/feed")
    expected = [
        (line, cell or None, cell or None, None) for line, cell in enumerate(cells)
    ]
    assert bag(read_csv_feed(spark, f"{tmp_path}/feed", TOPIC_FEED)) == bag(expected)


def test_records_are_written_with_minimal_quoting(spark, tmp_path):
    df = make_df(
        spark,
        [("1", cell) for cell in EDGE_CASE_CELLS],
        "topic_id string, topic_name string",
    ).coalesce(1)
    write_csv_feed(df, TOPIC_FEED, f"{tmp_path}/feed")
    records = [f"1,{quoted(cell)}" for cell in EDGE_CASE_CELLS]
    assert collect_rows(df.select(to_csv_record(df.columns))) == list(zip(records))
    (file,) = (tmp_path / "feed").glob("part-*")
    assert file.read_bytes().decode() == "\n".join(["idTopico,nomTopico", *records, ""])


def test_columns_are_mapped_by_header_and_records_are_numbered_in_file_order(
    spark, tmp_path
):
    files = {
        "a": '\N{BYTE ORDER MARK}idTopico,nomTopico\r\n1,"Uno, ""el primero"""\r\n\r\n2, Dos \r\n',
        "b [1] 100%": '\n"nomTopico",nota,idTopico\n"Tres\n\nlíneas",x,03\n  \n,,\n',
        "c": "idTopico,nomTopico\n4,NA",
        "d": "idTopico,nomTopico\n",
        "e": "",
    }
    assert sorted(
        collect_rows(read_csv_feed(spark, write_files(tmp_path, **files), TOPIC_FEED))
    ) == [
        (1, "1", 'Uno, "el primero"', None),
        (2, "2", " Dos ", None),
        (3, "03", "Tres\n\nlíneas", None),
        (4, None, None, None),
        (5, "4", "NA", None),
    ]


def test_large_file_without_multiline_cells_is_read_in_parallel(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "4k",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    cells = [cell for cell in EDGE_CASE_CELLS if not set(cell) & set("\r\n")] + [
        '"' * 20_000
    ]
    feed_dir = write_files(
        tmp_path,
        a="\n".join(["nomTopico,idTopico", *(f"{quoted(cell)},1" for cell in cells)]),
    )
    assert (
        read_csv_feed(
            spark, feed_dir, TOPIC_FEED, line_numbers=False
        ).rdd.getNumPartitions()
        > 3
    )
    numbered_rows = sorted(collect_rows(read_csv_feed(spark, feed_dir, TOPIC_FEED)))
    assert numbered_rows == [
        (line, "1", cell or None, None) for line, cell in enumerate(cells, start=1)
    ]


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_multiline_records_are_reassembled_across_input_splits(
    spark, tmp_path, configure, ending
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "4k",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    cells = [*EDGE_CASE_CELLS, "idTopico", "a,b\n\n" * 3000]
    records = [
        "",
        "nomTopico,idTopico",
        *(f"{quoted(cell)},{quoted(cell)}" for cell in cells),
        "",
        "ragged",
        "",
    ]
    feed_dir = write_files(tmp_path, a=ending.join(records))
    actual = [
        row[1:]
        for row in sorted(collect_rows(read_csv_feed(spark, feed_dir, TOPIC_FEED)))
    ]
    assert actual == [
        *((cell or None, cell or None, None) for cell in cells),
        (None, "ragged", "ragged"),
    ]


@pytest.mark.parametrize(
    ("ending", "cell"),
    [("\r\n", "a\r\nb"), ("\r\n", "a\rb"), ("\n", "a\rb"), ("\r", "a,b")],
)
def test_line_ending_does_not_affect_cell_values(spark, tmp_path, ending, cell):
    feed_dir = write_files(
        tmp_path,
        a=ending.join(["idTopico,nomTopico", f"1,{quoted(cell)}", "2,Dos", ""]),
    )
    df = read_csv_feed(spark, feed_dir, TOPIC_FEED, line_numbers=False)
    assert bag(df) == bag([("1", cell, None), ("2", "Dos", None)])


@pytest.mark.parametrize("block_bytes", ["7", "128m"])
@pytest.mark.parametrize(
    ("body", "names"),
    [
        ('1,5" disco\n2,Dos\n3,7" tableta\n', ['5" disco', "Dos", '7" tableta']),
        ('1,"a\nb"\r\n2,Dos\r\n3,Tres\n', ["a\nb", "Dos", "Tres"]),
        (
            '1,"a\r\nb"\r\n2,5" disco\r\n3,"c\r\nd"\r\n',
            ["a\r\nb", '5" disco', "c\r\nd"],
        ),
    ],
)
def test_split_size_and_stray_quotes_do_not_affect_cell_values(
    spark, tmp_path, configure, block_bytes, body, names
):
    configure({"spark.sql.files.maxPartitionBytes": block_bytes})
    df = read_csv_feed(
        spark, write_files(tmp_path, a=f"idTopico,nomTopico\n{body}"), TOPIC_FEED
    )
    assert sorted(collect_rows(df)) == [
        (line, str(line), name, None) for line, name in enumerate(names, start=1)
    ]


@pytest.mark.parametrize("block_bytes", ["7", "128m"])
def test_unterminated_quote_corrupts_only_its_own_record(
    spark, tmp_path, configure, block_bytes
):
    configure({"spark.sql.files.maxPartitionBytes": block_bytes})
    feed_dir = write_files(
        tmp_path, a='idTopico,nomTopico\n1,"Uno\n2,Dos\n3,""\n4,Cuatro\n'
    )
    first, *others = sorted(collect_rows(read_csv_feed(spark, feed_dir, TOPIC_FEED)))
    assert first[-1] == '1,"Uno' and others == [
        (2, "2", "Dos", None),
        (3, "3", None, None),
        (4, "4", "Cuatro", None),
    ]


def records_one_by_one(text: str) -> list[str] | None:
    """Split CSV text into records one character at a time. Return None if a quote is unterminated."""
    records, state = [""], "cell start"
    for character in text:
        if state == "quoted":
            state = "after quote" if character == '"' else state
        elif character in ",\r\n":
            state = "cell start"
        else:
            state = "quoted" if character == '"' and state != "plain" else "plain"
        if character in "\r\n" and state != "quoted":
            records.append("")
        else:
            records[-1] += character
    return None if state == "quoted" else [record for record in records if record]


@pytest.mark.parametrize(
    ("block_bytes", "batch_lines"), [("150", "2"), ("128m", "10000")]
)
def test_record_splitting_matches_sequential_parser_on_random_input(
    spark, tmp_path, configure, block_bytes, batch_lines
):
    configure({"spark.sql.files.maxPartitionBytes": block_bytes})
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_lines})
    rng = random.Random(0)
    texts = ("header\n" + "".join(rng.choices('"",\n\n\ra', k=2000)) for _ in range(8))
    files = dict(zip("abcd", filter(records_one_by_one, texts)))
    records = sorted(
        collect_rows(CsvFiles(spark, write_files(tmp_path, **files)).records({}))
    )
    expected = [
        (record, False)
        for text in files.values()
        for record in records_one_by_one(text)[1:]
    ]
    assert [row[-2:] for row in records] == expected


def test_collects_only_header_from_file_with_cr_line_endings(spark, tmp_path):
    files = CsvFiles(
        spark, write_files(tmp_path, a="idTopico,nomTopico\r" + "1,Uno\r" * 50_000)
    )
    assert (
        list(files.headers.values()) == ["idTopico,nomTopico"]
        and files.records({}).count() == 50_000
    )


def test_record_with_wrong_column_count_preserves_raw_text(spark, tmp_path):
    feed_dir = write_files(
        tmp_path, a="line_no,idTopico,nomTopico\n10,1,Uno,sobra\n20,2\n30,3,Tres\n"
    )
    corrupt_records = {
        line: record and record.strip()
        for line, *_, record in collect_rows(read_csv_feed(spark, feed_dir, TOPIC_FEED))
    }
    assert corrupt_records == {10: "10,1,Uno,sobra", 20: "20,2", 30: None}


@pytest.mark.parametrize(
    ("header", "message"),
    [
        ("idTopico,nombre", "b.csv lacks the column nomTopico"),
        ("idTopico,nomTopico,idTopico", "b.csv repeats the column idTopico"),
        ("line_no,idTopico,nomTopico", "line_no or none"),
    ],
)
def test_invalid_header_raises_descriptive_error(spark, tmp_path, header, message):
    feed_dir = write_files(tmp_path, a="idTopico,nomTopico\n1,Uno\n", b=f"{header}\n")
    with pytest.raises(FeedLayoutError, match=message):
        read_csv_feed(spark, feed_dir, TOPIC_FEED)


def test_fingerprint_depends_only_on_content(spark, tmp_path, configure):
    text = "idTopico,nomTopico\n1,Uno\n"
    write_files(tmp_path, a=text, b=text, c=text.replace("Uno", "Dos"))
    baseline = CsvFeed(spark, f"{tmp_path}/a.csv", TOPIC_FEED).fingerprint
    configure({"spark.sql.files.maxPartitionBytes": "10"})
    assert [
        CsvFeed(spark, f"{tmp_path}/{name}.csv", TOPIC_FEED).fingerprint == baseline
        for name in "bc"
    ] == [True, False]
