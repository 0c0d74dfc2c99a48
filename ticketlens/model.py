"""The tracker's domain constants, business limits, table schemas and feed definitions."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Categorical values for tickets and topics, in Spanish to match the source data.
BUG = "gestion_error"
FEATURE = "funcionalidad"
KINDS = (BUG, FEATURE)
OPEN_STATUSES = ("Abierto", "Progreso")
CLOSED_STATUSES = ("Resuelto", "Cerrado")
ARCHIVED = "Archivado"
STATUSES = (*OPEN_STATUSES, *CLOSED_STATUSES, ARCHIVED)
WEB = "Web"
MOBILE = "Movil"
ENVIRONMENTS = (WEB, MOBILE)
SECURITY_TOPIC = "Seguridad"
LISTED_TOPICS = ("Backend", SECURITY_TOPIC, "UX/UI")

# The tracker's business limits.
TEAM_SIZE = 3
MAX_TICKETS_PER_ENGINEER = 20
AUTHOR_QUOTA = 25
MAX_SKILLS = 2
MIN_FEATURE_TITLE_LENGTH = 20
ARCHIVE_FEATURES_AFTER_YEARS = 3
BUGS_STALE_AFTER_YEARS = 5

# Maximum length of each text column, in code points.
MAX_LENGTH = {
    "user_id": 12,
    "user_name": 35,
    "engineer_id": 12,
    "engineer_name": 60,
    "email": 35,
    "topic_name": 20,
    "status": 10,
    "kind": 20,
    "title": 64,
    "environment": 5,
    "summary": 150,
    "description": 200,
}

_NON_STRING_TYPES = {
    "ticket_id": LongType(),
    "topic_id": LongType(),
    "published_on": DateType(),
}


def _build_schema(*columns: str) -> StructType:
    return StructType(
        [
            StructField(name, _NON_STRING_TYPES.get(name, StringType()))
            for name in columns
        ]
    )


TABLE_SCHEMAS = {
    "users": _build_schema("user_id", "user_name", "email"),
    "engineers": _build_schema("engineer_id", "engineer_name", "email"),
    "topics": _build_schema("topic_id", "topic_name"),
    "tickets": _build_schema(
        "ticket_id",
        "topic_id",
        "status",
        "kind",
        "title",
        "environment",
        "summary",
        "published_on",
        "description",
    ),
    "ticket_authors": _build_schema("user_id", "ticket_id"),
    "ticket_engineers": _build_schema("engineer_id", "ticket_id"),
    "engineer_topics": _build_schema("topic_id", "engineer_id"),
}
LINK_TABLES = ("ticket_authors", "ticket_engineers", "engineer_topics")

# The parent table referenced by each foreign key column of a link table.
PARENT_TABLE = {
    "user_id": "users",
    "engineer_id": "engineers",
    "topic_id": "topics",
    "ticket_id": "tickets",
}

# Non-nullable columns. The first is the table's primary key.
REQUIRED_COLUMNS = {
    **{table: TABLE_SCHEMAS[table].names for table in ("users", "engineers", "topics")},
    "tickets": ["ticket_id", "topic_id", "kind"],
}

LINE_NO = StructField("line_no", LongType())
SENT_AT = StructField("sent_at", TimestampType())

# Provenance columns (load label, load time and source line), stored in the files alongside the declared columns.
LOAD_LABEL = StructField("load_label", StringType())
PROVENANCE = (LOAD_LABEL, StructField("loaded_at", TimestampType()), LINE_NO)


@dataclass(frozen=True, eq=False)
class Feed:
    """A source of manually entered records for one table.

    ``headers`` maps each field to its CSV header, starting with the record's id. ``kind`` is set
    for ticket feeds. ``optional_headers`` lists additional stored fields that a sender may supply.
    With ``lenient_dates``, a date may include a month name, a two-digit year or a time of day.
    """

    name: str
    table: str
    headers: Mapping[str, str]
    kind: str | None = None
    optional_headers: Mapping[str, str] = field(default_factory=dict)
    lenient_dates: bool = False

    @property
    def cells(self) -> list[str]:
        return list(self.headers)

    @property
    def key(self) -> str:
        return self.cells[0]

    @property
    def stored_cells(self) -> list[str]:
        """The fields that are stored as columns of the target table."""
        return [
            column
            for column in self.headers
            if column in TABLE_SCHEMAS[self.table].names
        ]

    @property
    def schema(self) -> StructType:
        """The raw feed schema: arrival sequence number, sender timestamp and the unparsed string fields."""
        return StructType(
            [
                LINE_NO,
                SENT_AT,
                *(StructField(column, StringType()) for column in self.headers),
            ]
        )


# The five feeds, with their source CSV headers.
_TICKET_HEADERS = {
    "ticket_id": "idSolicitud",
    "topic_id": "idTopicoSolicitud",
    "status": "estado",
    "title": "titulo",
}
USER_FEED = Feed(
    "user_feed",
    "users",
    {"user_id": "RUT", "user_name": "nombUsuario", "email": "email"},
)
ENGINEER_FEED = Feed(
    "engineer_feed",
    "engineers",
    {
        "engineer_id": "RUT",
        "engineer_name": "nombre",
        "skills": "especialidad",
        "email": "email",
    },
)
TOPIC_FEED = Feed(
    "topic_feed", "topics", {"topic_id": "idTopico", "topic_name": "nomTopico"}
)
BUG_FEED = Feed(
    "bug_feed",
    "tickets",
    {
        **_TICKET_HEADERS,
        "published_on": "fechaPublicacion",
        "description": "descripcion",
    },
    BUG,
)
FEATURE_FEED = Feed(
    "feature_feed",
    "tickets",
    {**_TICKET_HEADERS, "environment": "ambiente", "summary": "resumen"},
    FEATURE,
    optional_headers={"published_on": "fechaPublicacion"},
)
DIRECTORY_FEEDS = (USER_FEED, ENGINEER_FEED, TOPIC_FEED)
TICKET_FEEDS = (BUG_FEED, FEATURE_FEED)
FEEDS = (*DIRECTORY_FEEDS, *TICKET_FEEDS)

FeedRows = Mapping[Feed, DataFrame]


class Tracker:
    """The seven tables of one tracker, each loaded lazily by ``read`` and then memoized."""

    def __init__(self, read: Callable[[str], DataFrame]) -> None:
        self.table = cache(read)

    @classmethod
    def of(cls, **tables: DataFrame) -> Tracker:
        """Create a tracker from arbitrary DataFrames. Only the tables that the job reads are required."""
        return cls(tables.__getitem__)

    @property
    def users(self) -> DataFrame:
        return self.table("users")

    @property
    def engineers(self) -> DataFrame:
        return self.table("engineers")

    @property
    def topics(self) -> DataFrame:
        return self.table("topics")

    @property
    def tickets(self) -> DataFrame:
        return self.table("tickets")

    @property
    def ticket_authors(self) -> DataFrame:
        return self.table("ticket_authors")

    @property
    def ticket_engineers(self) -> DataFrame:
        return self.table("ticket_engineers")

    @property
    def engineer_topics(self) -> DataFrame:
        return self.table("engineer_topics")
