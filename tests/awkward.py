"""Small test tables and feeds with frequent edge-case values and key collisions.

All people, ids and texts here, including the deliberately malformed ones, are synthetic.
"""

from __future__ import annotations

import random
from datetime import UTC, date, datetime, timedelta

from ticketlens.model import BUG, FEATURE

COMBINING_ACUTE = "\N{COMBINING ACUTE ACCENT}"
IDEOGRAPHIC_SPACE = "\N{IDEOGRAPHIC SPACE}"
NON_BMP_CHAR = "\N{LADY BEETLE}"

PERSON_IDS = [
    *(f"1{n}.222.333-K" for n in range(8)),
    "10222333-k",
    "",
    ".-",
    " 7",
    "a:b",
]
PERSON_IDS += [NON_BMP_CHAR, "\N{FULLWIDTH TILDE}"]
NAMES = [
    "Ana Sol",
    "Ana Sol",
    "ana sol",
    "Ana Sol ",
    "José",
    f"Jose{COMBINING_ACUTE}",
    "NA",
    "Paz, Luz",
    "",
]
EMAILS = [
    *(f"p{n}@example.test" for n in range(25)),
    " P1@EXAMPLE.TEST ",
    "É@example.test",
    "é@example.test",
    " ",
    "",
]
TOPICS = [(0, "Backend"), (1, "Seguridad"), (2, "Seguridad"), (3, "seguridad")]
TOPICS += [(-4, "Red, nube"), (2**40, ""), (6, "Fax")]
STATUSES = [
    "Abierto",
    "Abierto",
    "Progreso",
    "Resuelto",
    "Cerrado",
    "Archivado",
    "abierto",
    "Cerrado ",
    "NA",
    "",
    None,
]
TITLES = [
    "Añadir exportación mensual",
    f"  AÑADIR\texportacio{COMBINING_ACUTE}n{IDEOGRAPHIC_SPACE}\xa0mensual",
    "Añadir exportacion mensual",
    'Un "botón", otro\r\ny C:\\ruta\\',
    NON_BMP_CHAR * 19,
    NON_BMP_CHAR * 20,
    "#" + "x" * 63,
    " " * 20,
    "Corto",
    "",
    None,
]
TEXTS = [
    "Falla al guardar",
    'dice "no"\ny se cierra',
    "a\rb",
    " con margen ",
    '"',
    '""',
    "\\",
    '\\"',
    "NA",
    "",
    None,
]
DAYS = [
    *(
        date(2020, 12, 3) + timedelta(days)
        for days in (0, 1, 28, 29, 29, 29, 29, 29, 30)
    ),
    *(date(year, 1, 1) - timedelta(days) for year in (2023, 2025) for days in (0, 1)),
    date(1969, 12, 31),
    date(2027, 2, 28),
    None,
]
RAW_IDS = [
    "007",
    "+7",
    "-0",
    " 12\n",
    f"{IDEOGRAPHIC_SPACE}13\xa0",
    "7.0",
    "T-7",
    "1 2",
]
RAW_IDS += ["\N{ARABIC-INDIC DIGIT THREE}", "+"]
RAW_IDS += [str(-(2**63)), str(2**63), "0" * 30 + "5", "\x1f4", "", " ", None, None]
RAW_DATES = [
    "3-04-2019",
    "05/06.2019",
    "04-25-2019",
    "2019-3-4",
    "\t29.02.2020\xa0",
    "1-1-0001",
    "10-10-1582",
]
INVALID_DATES = ["29-02-2019", "1-1-0000", "2019-13-01", "3-4-19", "1 2 00", "7 SEP 21"]
INVALID_DATES += ["7-Sept-2021", "31 june 2020", "ayer"]
INVALID_DATES += [
    "9.March.2020 25:61",
    "01-02-2020 10:00:00",
    "01-02-2020  10:00",
    "1-2-2020-3",
    "001-2-2020",
    "",
    None,
]


def make_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    choice = rng.choice
    ticket_ids = [-3, 0, *range(1, 240), 2**33]
    topic_ids = [0, 0, 0, 0, 1, 2, 3, -4, 2**40, 99]
    linked_person_ids = [*PERSON_IDS, *PERSON_IDS[:1] * 6, "unknown", None]

    def weighted_choice(common_values: list, edge_cases: list):
        return choice(common_values if rng.random() < 0.85 else edge_cases)

    def make_text(values: list, max_length: int):
        at_limit = "é" * max_length
        return weighted_choice(
            values,
            [
                at_limit,
                at_limit + "é",
                at_limit + "  ",
                " " * (max_length + 3),
                at_limit + "\t",
            ],
        )

    def make_link_rows(count: int) -> list[tuple]:
        rows = [
            (choice(linked_person_ids), weighted_choice(ticket_ids, [5, 5, 777, None]))
            for _ in range(count)
        ]
        return rows + rows[:15]

    def make_feed(count: int, row_factory) -> list[tuple]:
        rows = []
        for _ in range(count):
            rows.append(choice(rows) if rows and rng.random() < 0.15 else row_factory())
        start = datetime(2026, 1, 1, tzinfo=UTC)
        timestamps = [
            start + timedelta(hours=hours, microseconds=micros)
            for hours in (0, 1, 168, 336)
            for micros in (-1, 0, 1)
        ]
        numbered_rows = [
            (7 * i - 20, choice([*timestamps, None]), *row)
            for i, row in enumerate(rows)
        ]
        return rng.sample(numbered_rows, count)

    def make_person(max_name_length: int) -> tuple:
        raw_id = weighted_choice(
            PERSON_IDS, [f"\t{PERSON_IDS[1]}\xa0", "1" * 13, "new", "newer", None]
        )
        return raw_id, make_text([*NAMES, None], max_name_length)

    def make_topic() -> tuple:
        return weighted_choice(["0", "1", "2", "3"], RAW_IDS), make_text(
            ["Backend", "NA", "", None], 20
        )

    def make_ticket() -> tuple:
        ticket_id = weighted_choice(
            [str(n) for n in (*range(225, 300), *[250] * 15)], RAW_IDS
        )
        return (
            ticket_id,
            weighted_choice([str(n) for n in topic_ids], RAW_IDS),
            make_text(STATUSES, 10),
            make_text(TITLES, 64),
        )

    def make_skills():
        tokens = (
            weighted_choice(["0", "1", " 2", "03", "99"], ["", "x", "1,2", "2.0"])
            for _ in range(rng.randint(1, 3))
        )
        return weighted_choice([";".join(tokens)], ["", ";", None])

    environments = ["Web", "Movil", "Movil", "movil", "Móvil", "", None]
    return {
        "users": [
            (person_id, choice(NAMES), choice(EMAILS))
            for person_id in PERSON_IDS[:1] + PERSON_IDS[7:]
        ],
        "engineers": [
            (person_id, choice(NAMES), choice(EMAILS)) for person_id in PERSON_IDS
        ],
        "topics": TOPICS,
        "tickets": [
            (
                ticket_id,
                choice(topic_ids),
                choice(STATUSES),
                weighted_choice([BUG, BUG, FEATURE], ["Funcionalidad", "consulta", ""]),
            )
            + (
                choice(TITLES),
                choice(environments),
                choice(TEXTS),
                choice(DAYS),
                choice(TEXTS),
            )
            for ticket_id in ticket_ids
        ],
        "ticket_authors": make_link_rows(330),
        "ticket_engineers": make_link_rows(330),
        "engineer_topics": [
            (choice([*topic_ids, None]), choice(linked_person_ids)) for _ in range(45)
        ],
        "user_feed": make_feed(
            60, lambda: (*make_person(35), make_text([*EMAILS, None], 35))
        ),
        "engineer_feed": make_feed(
            60,
            lambda: (*make_person(60), make_skills(), make_text([*EMAILS, None], 35)),
        ),
        "topic_feed": make_feed(25, make_topic),
        "bug_feed": make_feed(
            330,
            lambda: (
                *make_ticket(),
                choice(RAW_DATES * 7 + INVALID_DATES),
                make_text(TEXTS, 200),
            ),
        ),
        "feature_feed": make_feed(
            260,
            lambda: (*make_ticket(), make_text(environments, 5), make_text(TEXTS, 150)),
        ),
    }
