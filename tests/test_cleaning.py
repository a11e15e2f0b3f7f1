"""Tests for JSON Lines parsing, record validation and deduplication."""

import gzip
from dataclasses import replace

from pyspark.sql import functions as F

from scholarspark.corpus.records import (
    clean,
    deduplicate_records,
    flat_row_count,
    flatten,
    missing_columns,
)
from scholarspark.functions.records import page_span
from scholarspark.functions.text import (
    normalize_name,
    initial_and_family,
    keep_alphanumeric,
    tokenize_words,
)
from scholarspark.sources.json_lines import (
    parse_lines,
    read_lines,
    classify_source_lines,
    unreadable_lines,
)
from scholarspark.sources.json_shapes import profile_json_schema
from scholarspark.sources.schemas import CATALOG
from tests.comparing import assert_same_rows
from tests.corpora import (
    MALFORMED_LINES,
    catalog_row,
    make_raw_df,
    make_records_df,
    table,
    write_lines,
)


def test_malformed_lines_are_quarantined_with_file_name(spark, tmp_path):
    lines = read_lines(spark, write_lines(tmp_path / "broken.json", MALFORMED_LINES))
    rejected = unreadable_lines(classify_source_lines(lines, CATALOG)).collect()
    assert [row.json_text for row in rejected] == [
        line for line in MALFORMED_LINES if line.strip() not in ("", "{}")
    ]
    assert all(row.file_name.endswith("/broken.json") for row in rejected)
    assert parse_lines(lines, CATALOG).count() == 1


def test_type_mismatch_nulls_only_the_affected_field(spark, tmp_path):
    line = '{"id": 7, "year": "n.d.", "keywords": "one", "references": ["a", null], "url": {}, "title": "T"}'
    (row,) = parse_lines(
        read_lines(spark, write_lines(tmp_path / "one.json", [line])), CATALOG
    ).collect()
    non_null_fields = {
        name: value for name, value in row.asDict().items() if value is not None
    }
    assert non_null_fields == {"id": "7", "refs": ["a", None], "title": "T"}


def test_json_keys_do_not_collide_with_internal_columns(spark, tmp_path):
    lines = [
        '{"id": "1", "end_of_line": true}',
        '{"id": "2", "line digest": {}}',
        '{"id": "3", "_corrupt_record": 1}',
    ]
    parsed_df = parse_lines(
        read_lines(spark, write_lines(tmp_path / "keys.json", lines)), CATALOG
    )
    assert [row.id for row in parsed_df.collect()] == ["1", "2", "3"]


def test_numbers_cast_to_shortest_string_and_mistyped_element_nulls_array(
    spark, tmp_path
):
    line = '{"authors": [{"name": "Ann"}, "Bob"], "page_start": 12.10, "page_end": "12.10", "keywords": ["a", 1]}'
    (row,) = parse_lines(
        read_lines(spark, write_lines(tmp_path / "one.json", [line])), CATALOG
    ).collect()
    assert (row.authors, row.page_start, row.page_end, row.keywords) == (
        None,
        "12.1",
        "12.10",
        ["a", "1"],
    )


def test_reads_nested_gzipped_and_crlf_files(spark, tmp_path):
    write_lines(tmp_path / "nested" / "a.json", ['{"id": "a"}\r', "\r"])
    (tmp_path / "b.json.gz").write_bytes(gzip.compress(b'{"id": "b"}'))
    lines = read_lines(spark, str(tmp_path))
    assert sorted(row.id for row in parse_lines(lines, CATALOG).collect()) == ["a", "b"]
    assert unreadable_lines(classify_source_lines(lines, CATALOG)).isEmpty()


def test_schema_profile_counts_nested_paths_once_per_line(spark):
    lines = [
        '{"a": [{"b": 1}, {"b": 2}, [null]]}',
        r'{"\u0061": true, "\ud800": ""}',
        '{"a": NaN}',
        " ",
    ]
    expected = [
        ("a", "array", 1),
        ("a", "boolean", 1),
        ("a[]", "object", 1),
        ("a[]", "array", 1),
        ("a[].b", "number", 1),
        ("a[][]", "null", 1),
        ("?", "string", 1),
        ("", "unreadable", 1),
    ]
    assert_same_rows(
        profile_json_schema(table(spark, "json_text string", zip(lines))), expected
    )


def test_schema_profile_has_no_depth_limit(spark):
    lines = ['{"a": ' * 8 + "1" + "}" * 8] * 2 + ['{"a": {}}']
    expected = [
        (".".join("a" * depth), "object" if depth < 8 else "number", 2 + (depth == 1))
        for depth in range(1, 9)
    ]
    assert_same_rows(
        profile_json_schema(table(spark, "json_text string", zip(lines))), expected
    )


def test_missing_columns_are_listed_in_order(spark):
    rows = [
        catalog_row("empty text is a value", [""], title="", refs=[]),
        catalog_row("empty lists", [None], fos=[], keywords=[None]),
        catalog_row(None, year=None, refs=None),
    ]
    actual = make_raw_df(spark, rows).select(missing_columns(CATALOG)).collect()
    assert actual == [("",), ("authors,fos,keywords",), ("id,refs,year",)]


def test_required_columns_can_be_relaxed(spark):
    raw_df = make_raw_df(
        spark, [catalog_row("a", refs=None, fos=None), catalog_row("b", fos=[None])]
    )
    lenient = replace(CATALOG, required=tuple(set(CATALOG.required) - {"refs", "fos"}))
    assert clean(raw_df, CATALOG).isEmpty()
    valid_df = clean(raw_df, lenient)
    assert (
        valid_df.agg(F.sum(flat_row_count())).first()[0]
        == flatten(valid_df).count()
        == 8
    )


def test_deduplication_removes_only_exact_duplicates(spark):
    variants = [
        {},
        {"doi": ""},
        {"abstract": ""},
        {"refs": [None]},
        {"keywords": ["rank", "graph"]},
        {"keywords": ["graph", "rank", None]},
        {"authors": [{"name": "Ann", "org": "Bob"}]},
    ]
    cleaned_df = make_records_df(
        spark, *(catalog_row("a", **variant) for variant in variants * 2)
    )
    assert deduplicate_records(cleaned_df, "id").count() == len(variants)


def test_page_span_requires_ascii_digits(spark):
    spans = {"12": 2, "00012": 2, "10": 0, "3": -7, "999999999": 999_999_989}
    spans |= dict.fromkeys(
        [
            "1234567890",
            "xiv",
            "1e3",
            "12.0",
            "-12",
            "+12",
            " 12",
            "12\n",
            "１２",
            "",
            None,
        ]
    )
    pages = table(
        spark, "page_start string, page_end string", [("10", end) for end in spans]
    )
    assert dict(pages.select("page_end", page_span()).collect()) == spans


def test_text_is_normalized_for_comparison(spark):
    name = normalize_name(F.lit(" Łúkaš-Novák,  Ána Marie"))
    df = spark.range(1).select(
        name,
        initial_and_family(name),
        tokenize_words(F.lit("Graphs: 图论 2.0")),
        keep_alphanumeric(F.lit("É-1, b!")),
    )
    assert df.first() == (
        "ana marie łukas novak",
        "a novak",
        ["graphs", "图", "论", "2", "0"],
        "é1b",
    )
