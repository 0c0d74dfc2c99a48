from datetime import date

import pytest
from pyspark.sql.functions import col

from tests.awkward import COMBINING_ACUTE, NON_BMP_CHAR, IDEOGRAPHIC_SPACE
from tests.support import make_df, collect_rows
from ticketlens.functions import dates, text
from ticketlens.ingest.inspection import with_parsed_dates


def apply_column_function(spark, function, values) -> dict:
    return dict(
        collect_rows(
            make_df(spark, zip(values), "value string").select(
                "value", function(col("value"))
            )
        )
    )


def test_strip_removes_only_unicode_whitespace(spark):
    zero_width = "\N{ZERO WIDTH SPACE}a"
    cases = {
        f"\t\xa0a b{IDEOGRAPHIC_SPACE}\r\n": "a b",
        " \x85": "",
        zero_width: zero_width,
        "\x1fa": "\x1fa",
        None: None,
    }
    assert apply_column_function(spark, text.strip, cases) == cases


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_id_accepts_only_signed_64_bit_ascii_integers(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    cases = {
        " 2\n": 2,
        "007": 7,
        "+7": 7,
        "-0": 0,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    cases |= dict.fromkeys(
        [
            "2.0",
            "1e3",
            "7L",
            "x",
            "",
            "-",
            "1 2",
            str(2**63),
            "\N{FULLWIDTH DIGIT ONE}",
            None,
        ]
    )
    assert apply_column_function(spark, text.parse_id, cases) == cases


def test_exceeds_max_length_ignores_only_trailing_spaces(spark):
    cases = {
        NON_BMP_CHAR * 3: False,
        "abc   ": False,
        "abcd": True,
        " abc": True,
        "abc\t": True,
        None: None,
    }
    assert (
        apply_column_function(
            spark, lambda value: text.exceeds_max_length(value, 3), cases
        )
        == cases
    )


def test_fold_normalizes_case_whitespace_and_unicode_form_but_keeps_accents(spark):
    cases = {
        f" CAFE{COMBINING_ACUTE}\t{IDEOGRAPHIC_SPACE}ya\n": "café ya",
        "Café  ya": "café ya",
        "Cafe ya": "cafe ya",
        None: None,
    }
    assert apply_column_function(spark, text.fold, cases) == cases


def test_words_tokenizes_all_columns_without_truncation(spark):
    df = make_df(
        spark,
        [("No ABRE el menú v2.1", None, "x " * 30_000 + "final")],
        "a string, b string, c string",
    )
    assert collect_rows(
        df.select(text.words("a", "b", "c"), text.content_words("a", "b", "c"))
    ) == [(["no", "abre", "el", "menú", "final"], ["abre", "menú", "final"])]


def test_parse_date_prefers_day_first_regardless_of_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "Pacific/Apia"})
    cases = {
        "3-04-2019": date(2019, 4, 3),
        " 05/06.2019\xa0": date(2019, 6, 5),
        "04-25-2019": date(2019, 4, 25),
        "2019-03-04": date(2019, 3, 4),
        "30-12-2011": date(2011, 12, 30),
        "1-1-0001": date(1, 1, 1),
    }
    cases |= dict.fromkeys(
        [
            "31-02-2019",
            "3-4-19",
            "1-1-0000",
            "1 2 2020",
            "1-2-2020 10:00",
            "2019-25-04",
            "",
            None,
        ]
    )
    assert apply_column_function(spark, dates.parse_date, cases) == cases


def test_lenient_date_parsing_reports_detected_format(spark):
    cases = {
        "1 2 00 99:99": (date(2000, 2, 1), "day_first", True),
        "2.2.2020 10:00:59": (date(2020, 2, 2), "day_first", False),
        "12/31/25": (date(2025, 12, 31), "month_first", False),
        "2020 1 02": (date(2020, 1, 2), "year_first", False),
        "7 SEP 21": (date(2021, 9, 7), "month_name", False),
        "31-December-2025": (date(2025, 12, 31), "month_name", False),
    }
    unparseable = ["7 Sept 2021", "31 june 2020", "1  2 2020", "May 3 2020", None]
    cases |= dict.fromkeys(unparseable, (None, "unreadable", False))
    df = make_df(spark, enumerate(cases), "line_no bigint, published_on string")
    assert [row[1:] for row in sorted(collect_rows(with_parsed_dates(df)))] == list(
        cases.values()
    )


def test_years_before_clamps_leap_day_to_february_28(spark):
    assert spark.range(1).select(dates.years_before(date(2024, 2, 29), 3)).first()[
        0
    ] == date(2021, 2, 28)
