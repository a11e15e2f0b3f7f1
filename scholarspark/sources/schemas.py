"""Schemas for the two sources of paper records and their supporting tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


_STRING = StringType()
_STRING_ARRAY = ArrayType(_STRING)
_LONG = LongType()
_AUTHORS = ArrayType(_struct(name=_STRING, org=_STRING))


@dataclass(frozen=True, eq=False)
class Source:
    """A data source's schema and the columns required for a valid record.

    To make cleaning more or less strict, pass ``dataclasses.replace(CATALOG, required=...)``.
    """

    name: str
    schema: StructType
    required: tuple[str, ...]
    venue_name: str = "venue"
    json_keys: Mapping[str, str] = field(default_factory=dict)

    @property
    def table(self) -> str:
        """The name of the table that holds this source's parsed rows."""
        return f"{self.name}_papers"


CATALOG = Source(
    name="catalog",
    schema=_struct(
        id=_STRING,
        title=_STRING,
        authors=_AUTHORS,
        fos=_STRING_ARRAY,
        keywords=_STRING_ARRAY,
        lang=_STRING,
        n_citation=_LONG,
        publisher=_STRING,
        refs=_STRING_ARRAY,
        venue=_STRING,
        year=_LONG,
        page_start=_STRING,
        page_end=_STRING,
        doi=_STRING,
        abstract=_STRING,
    ),
    required=(
        "authors",
        "fos",
        "id",
        "keywords",
        "lang",
        "n_citation",
        "publisher",
        "refs",
        "title",
        "venue",
        "year",
    ),
    json_keys={"refs": "references"},
)

HARVEST = Source(
    name="harvest",
    schema=_struct(
        id=_STRING,
        title=_STRING,
        authors=_AUTHORS,
        keywords=_STRING_ARRAY,
        lang=_STRING,
        n_citation=_LONG,
        venue=_struct(raw=_STRING),
        year=_LONG,
        page_start=_STRING,
        page_end=_STRING,
        doi=_STRING,
        abstract=_STRING,
    ),
    required=(
        "authors",
        "id",
        "keywords",
        "lang",
        "n_citation",
        "title",
        "venue",
        "year",
    ),
    venue_name="venue.raw",
)

SOURCES = (CATALOG, HARVEST)

UPDATE_SCHEMA = StructType(
    [
        *_struct(
            update_id=_LONG,
            changed_at=TimestampType(),
            received_at=TimestampType(),
            withdrawn=BooleanType(),
        ),
        *CATALOG.schema,
    ]
)

LINE_SCHEMA = _struct(line_id=_LONG, file_name=_STRING, json_text=_STRING)

MATCH_LABEL_SCHEMA = _struct(
    label_id=_LONG, catalog_id=_STRING, harvest_id=_STRING, same_paper=BooleanType()
)

MENTION_LABEL_SCHEMA = _struct(
    label_id=_LONG,
    **{
        f"{column}_{side}": _STRING
        for side in "ab"
        for column in ("source", "id", "name")
    },
    same_person=BooleanType(),
)

PAPER_SCHEMA = _struct(
    source=_STRING,
    id=_STRING,
    title=_STRING,
    authors=_STRING_ARRAY,
    fos=_STRING_ARRAY,
    keywords=_STRING_ARRAY,
    lang=_STRING,
    n_citation=_LONG,
    publisher=_STRING,
    venue=_STRING,
    year=_LONG,
    page_span=_LONG,
)
