"""Small test corpora. All papers, names and malformed lines are synthetic."""

import json
import random
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scholarspark.corpus.records import clean
from scholarspark.sources.schemas import (
    CATALOG,
    HARVEST,
    LINE_SCHEMA,
    MATCH_LABEL_SCHEMA,
    MENTION_LABEL_SCHEMA,
    UPDATE_SCHEMA,
)

CS = "Computer Science"
START = datetime(2025, 1, 30, tzinfo=UTC)


def catalog_row(paper_id, author_names=("Ann", "Bob"), **overrides) -> dict:
    """Build a complete raw catalog row, with ``overrides`` replacing the default values."""
    defaults = {
        "id": paper_id,
        "title": f"Title of {paper_id}",
        "authors": [{"name": name, "org": None} for name in author_names],
        "fos": [CS],
        "keywords": ["graph", "rank"],
        "lang": "en",
        "n_citation": 1,
        "publisher": "P1",
        "refs": [],
        "venue": "V1",
        "year": 2015,
    }
    return dict.fromkeys(CATALOG.schema.names) | defaults | overrides


def as_harvest(row: dict) -> dict:
    """Convert a catalog row to the harvest schema."""
    return {name: row[name] for name in HARVEST.schema.names} | {
        "venue": {"raw": row["venue"]}
    }


def update_row(
    update_id: int, hour: float, record: dict, delay_hours: float = 0, withdrawn=False
) -> dict:
    """Build an update for a change made ``hour`` hours after ``START``. A withdrawal keeps only the record's id."""
    changed_at = START + timedelta(hours=hour)
    metadata = {
        "update_id": update_id,
        "changed_at": changed_at,
        "received_at": changed_at + timedelta(hours=delay_hours),
        "withdrawn": withdrawn,
    }
    return metadata | (
        dict.fromkeys(record) | {"id": record["id"]} if withdrawn else record
    )


def as_json(row: dict, **options) -> str:
    """Serialize a row as a JSON line in the source format, omitting null fields."""
    payload = {
        CATALOG.json_keys.get(name, name): value
        for name, value in row.items()
        if value is not None
    }
    return json.dumps(payload, **options)


def write_data_folder(
    data_dir: Path,
    catalog: Sequence[dict] = (),
    harvest: Sequence[dict] = (),
    updates: Sequence[dict] = (),
    labels: Sequence[dict] = (),
    catalog_lines: Sequence[str] = (),
    harvest_lines: Sequence[str] = (),
) -> str:
    """Write all input tables as Parquet and return the directory path. Tables default to empty."""

    def to_line_rows(lines: Sequence[str]) -> list[dict]:
        return [
            {
                "line_id": line_id,
                "file_name": f"part-{line_id % 3}.json",
                "json_text": text,
            }
            for line_id, text in enumerate(lines)
        ]

    tables = {
        "catalog_papers": (catalog, CATALOG.schema),
        "harvest_papers": (harvest, HARVEST.schema),
        "catalog_updates": (updates, UPDATE_SCHEMA),
        "match_labels": (labels, MATCH_LABEL_SCHEMA),
        "mention_labels": ((), MENTION_LABEL_SCHEMA),
        "catalog_lines": (to_line_rows(catalog_lines), LINE_SCHEMA),
        "harvest_lines": (to_line_rows(harvest_lines), LINE_SCHEMA),
    }
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, (rows, schema) in tables.items():
        pq.write_table(
            pa.Table.from_pylist(list(rows), to_arrow_schema(schema)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def make_raw_df(
    spark: SparkSession, rows: Sequence[dict], schema: StructType = CATALOG.schema
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def make_records_df(spark: SparkSession, *rows: dict) -> DataFrame:
    """Create a DataFrame of cleaned records from raw catalog rows."""
    return clean(make_raw_df(spark, rows), CATALOG)


def table(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """A table of ``rows`` with columns such as ``"src long, dst long"``."""
    schema = StructType.fromDDL(schema_ddl)
    return make_raw_df(spark, [dict(zip(schema.names, row)) for row in rows], schema)


def write_lines(path: Path, lines: Iterable[str]) -> str:
    """Write a JSON Lines file and return its parent directory."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path.parent)


def tiny_corpus() -> dict:
    """Build a ten-row corpus with m1 duplicated. Cleaning drops m5 (no refs), m6 (no keywords) and a2 (no venue)."""
    columns = (
        "fos",
        "keywords",
        "lang",
        "n_citation",
        "publisher",
        "refs",
        "venue",
        "year",
    )
    papers = {
        "m1": (
            ["Ann", "Bob", "Cy"],
            [CS, "Economics"],
            ["graph", "spark"],
            "en",
            10,
            "P1",
            ["m2"],
            "V1",
            2015,
        ),
        "m2": (["Ann", "Bob"], [CS], ["graph", "rank"], "en", 5, "P2", [], "V2", 2016),
        "m3": (
            ["Cy", "Dee", None],
            ["Economics", "Marketing"],
            ["price"],
            "de",
            5,
            "P1",
            ["m1"],
            "V1",
            2016,
        ),
        "m4": (["Eve"], [CS], ["spark", "spark"], "en", 0, "P1", ["m1"], "V2", 2015),
        "m5": (
            ["Ann", "Eve"],
            ["Economics"],
            ["price"],
            "en",
            99,
            "P1",
            None,
            "V1",
            2015,
        ),
        "m6": (["Bob", "Eve"], ["Economics"], [], "en", 1, "P2", ["m1"], "V1", 2017),
        "m7": (["Cy", "Fay"], [CS], ["rank"], "fr", 2, "P2", ["m2"], "V2", 2017),
        "a1": (
            ["Ann", "Gus"],
            None,
            ["graph", "mining"],
            "en",
            7,
            None,
            None,
            "V1",
            2016,
        ),
        "a2": (["Gus"], None, ["mining"], "zh", 3, None, None, None, 2017),
    }
    rows = {
        paper_id: catalog_row(paper_id, names, **dict(zip(columns, values)))
        for paper_id, (names, *values) in papers.items()
    }
    page_ranges = {
        "m1": "1-10",
        "m2": "5-9",
        "m3": "xii-20",
        "m4": "7-7",
        "m7": "30-20",
        "a1": "11-15",
    }
    for paper_id, page_range in page_ranges.items():
        rows[paper_id]["page_start"], rows[paper_id]["page_end"] = page_range.split("-")
    harvest = [as_harvest(rows.pop(paper_id)) for paper_id in ("a1", "a2")]
    return {"catalog": [rows["m1"], *rows.values()], "harvest": harvest}


# Values that differ only in case, whitespace or Unicode normalization, and two that sort differently in UTF-16.
_EDGE_CASE_STRINGS = ["", " ", "null", "é", "é", "Ａ", "\U0001d400", "a, b", "it's"]
_NAMES = [
    *_EDGE_CASE_STRINGS,
    "Ann Lee",
    "A. Lee",
    "ann  lee",
    *(f"Author {i}" for i in range(40)),
]
_KEYWORDS = [*_EDGE_CASE_STRINGS, *(f"topic {i}" for i in range(14))]
_FIELDS = [
    CS,
    CS,
    CS.lower(),
    "Economics",
    "Economics",
    "Marketing",
    "Marketing",
    "",
    "\U0001d400",
    "Ａ",
]
_PAGES = [
    "1",
    "12",
    "40",
    "00012",
    "999999999",
    "1234567890",
    "xiv",
    "1e3",
    "-3",
    " 7",
    "7\n",
    "７",
    "",
]
_YEARS = [-1, 0, 9999, *range(2015, 2023), *range(2017, 2021)]

MALFORMED_LINES = [
    "",
    " \t",
    "{}",
    "plain text",
    '{"id": "cut", "title": "off',
    '{"id": "one"} {"id": "two"}',
    '{"id": "one"}, {"id": "two"}',
    '[{"id": "in a list"}]',
    '{"id": "one"}, 2] and more',
    '{"id": "2"}, {"end_of_line": true}] junk',
    '{"id": "2"}, {"line digest": "forged"}] junk',
    '{"line digest": ["no" "comma"]}',
    """{"id": 'single quotes'}""",
    '{"id": "a raw\ttab"}',
    '"text"',
    "null",
]


def _random_edge_case_row(rng: random.Random, ids: Sequence[str]) -> dict:
    def sample_with_nulls(values: Sequence, max_size: int) -> list:
        return [
            None if rng.random() < 0.05 else rng.choice(values)
            for _ in range(rng.randint(1, max_size))
        ]

    name_offset = rng.randrange(len(_NAMES))
    names = sample_with_nulls(_NAMES[name_offset : name_offset + 5], 4) + [
        "Hot Name"
    ] * (rng.random() < 0.2)
    row = catalog_row(
        rng.choice(ids),
        title=rng.choice(
            [
                "Editorial",
                "EDITORIAL!",
                "",
                "?",
                "Line\nbreak",
                f"Study {rng.randrange(60)}",
            ]
        ),
        authors=[
            (
                None
                if rng.random() < 0.03
                else {"name": name, "org": sample_with_nulls("XY", 1)[0]}
            )
            for name in names
        ],
        fos=sample_with_nulls(_FIELDS, 3),
        keywords=sample_with_nulls(_KEYWORDS, 6),
        lang=rng.choice(["en", "en", "EN", "de", ""]),
        n_citation=rng.choice([-2, 0, 0, 0, 1, 2, 3, 5, 8, 10**12]),
        publisher=rng.choice(["P1", "P2", ""]),
        refs=sample_with_nulls([*ids[:12], *ids[:12], *ids, "unknown"], 9),
        venue=rng.choice(["V1", "V1", "v1", "V2", "V3", "V4", "V5", "V6", "V7", ""]),
        year=rng.choice(_YEARS),
        page_start=rng.choice(_PAGES),
        page_end=rng.choice(_PAGES),
        doi=rng.choice(
            [None, "", f"10.0/a{rng.randrange(40)}", f"10.0/A{rng.randrange(40)}"]
        ),
    )
    for name, value in row.items():
        if rng.random() < 0.02:
            row[name] = (
                rng.choice([None, [], [None]]) if isinstance(value, list) else None
            )
    return row


def _edge_case_json_lines(rng: random.Random, rows: Sequence[dict]) -> list[str]:
    type_mismatches = [
        {"year": "n.d."},
        {"keywords": "one string"},
        {"page_start": 7},
        {"url": [{"at": None}, 1.5]},
    ]
    return [
        *(as_json(row) for row in rows),
        *(
            as_json(row, sort_keys=True, ensure_ascii=False, separators=(" ,\r", ":"))
            for row in rows[:15]
        ),
        *(as_json(rng.choice(rows) | override) for override in type_mismatches * 3),
        *MALFORMED_LINES,
    ]


def generate_edge_case_corpus(seed: int = 0) -> dict:
    """Generate the input tables from low-cardinality values so that ids, titles and names often collide."""
    rng = random.Random(seed)
    ids = ["", *(f"p{i}" for i in range(130))]
    catalog = [_random_edge_case_row(rng, ids) for _ in range(140)]
    catalog += [
        dict.fromkeys(CATALOG.schema.names),
        catalog_row("sole", ["Loner"]),
        catalog_row("couple", ["Left", "Right", "Left"]),
        catalog_row("crowd", ["Author 1", *(f"Member {i}" for i in range(80))]),
        *(catalog_row(f"chain {i}", [f"Link {i}", f"Link {i + 1}"]) for i in range(6)),
        *(catalog_row("revised", doi=f"10.0/r{i}") for i in range(3)),
        catalog_row("revised", keywords=["graph", None, "rank"]),
        catalog_row("revised", keywords=["graph", "rank", None]),
        *[catalog_row("copied", ["Author 2", "Author 30"], refs=["p1", "copied"])] * 80,
        *catalog[:10],
    ]
    harvest = [
        as_harvest(
            _random_edge_case_row(rng, [*ids[:10], *(f"h{i}" for i in range(50))])
        )
        for _ in range(60)
    ]
    harvest += [
        as_harvest(row | {"id": f"same {i}"}) for i, row in enumerate(catalog[:15])
    ]
    harvest += [
        dict.fromkeys(HARVEST.schema.names),
        harvest[0] | {"venue": None},
        *harvest[:5],
    ]

    updates = [
        update_row(
            update_id,
            hour=rng.randrange(0, 96, 12),
            record=_random_edge_case_row(
                rng, [*ids[:25], "copied", "new 1", "new 2", "new 3"]
            ),
            delay_hours=rng.choice([0, 0, -1, 24, 25, 500]),
            withdrawn=rng.random() < 0.2,
        )
        for update_id in rng.sample(range(1000), 70)
    ]
    match_labels = [
        (row["id"] or "unknown", f"same {i}", True) for i, row in enumerate(catalog[:8])
    ]
    match_labels += [
        ("p1", "h1", False),
        ("p1", "h1", True),
        ("p2", "h2", None),
        ("p3", "h3", False),
    ]
    rng.shuffle(catalog)
    return {
        "catalog": catalog,
        "harvest": harvest,
        "updates": updates + updates[:8],
        "labels": [
            dict(zip(MATCH_LABEL_SCHEMA.names, (label_id, *label)))
            for label_id, label in enumerate(match_labels)
        ],
        "catalog_lines": _edge_case_json_lines(rng, catalog[:90]),
        "harvest_lines": _edge_case_json_lines(rng, harvest[:40]),
    }
