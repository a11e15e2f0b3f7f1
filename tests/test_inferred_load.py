"""Tests that schema inference handles arbitrary JSON Lines input without data loss. All lines are synthetic."""

import json
from collections import defaultdict

import pytest

from scholarspark.jobs.inferred_load import describe_records, load_inferred
from tests.comparing import assert_same_rows, select
from tests.corpora import MALFORMED_LINES, write_lines

EDGE_CASE_LINES = [
    '{"n": 1, "wide": 9223372036854775807, "huge": 9223372036854775808, "real": 1, "flag": true, "none": null}',
    '{"n": -0, "real": 1.0, "power": 1e3, "far": 1e999, "flag": false, "hollow": {}, "bare": [], "gaps": [null]}',
    '{"mixed": {"lost": 1}, "text": "12", "half": {}, "grid": [[1], [], null], "twice": {"a": 1}, "twice": 2}',
    '{"mixed": [1], "text": "{\\"a\\": 1}", "half": {"only": null}, "Text": "s", "": 1, "_corrupt_record": 5}',
    ' {"deep": {"a": [{"b": [{"c": {"d": {"e": [1, 2.5], "E": "x"}}}]}]}, "\\u006e": 3, "a.b": 1, "it`s": ""}',
]


def expected_columns(lines):
    """Infer the expected (path, type, non-null count) of each column using Python's JSON parser."""

    def infer_columns(path, raw_values):
        values = [value for value in raw_values if value is not None]
        types = {
            (
                float
                if type(value) is int and not -(2**63) <= value < 2**63
                else type(value)
            )
            for value in values
        }
        if types == {dict} and any(values):
            yield path, "struct", len(values)
            yield from infer_struct_fields(f"{path}.", values)
        elif types == {list}:
            yield path, "array", len(values)
            if elements := [element for value in values for element in value]:
                yield from infer_columns(f"{path}[]", elements)
        else:
            type_names = [
                ({bool}, "boolean"),
                ({int}, "integer"),
                ({float}, "number"),
                ({int, float}, "number"),
            ]
            yield path, next(
                (name for type_set, name in type_names if types == type_set), "string"
            ), len(values)

    def infer_struct_fields(prefix, objects):
        values_by_key = defaultdict(list)
        for obj in objects:
            for key, value in obj.items():
                values_by_key[key].append(value)
        for key, raw_values in values_by_key.items():
            yield from infer_columns(prefix + key, raw_values)

    def try_parse_json(line):
        try:
            return json.loads(line)
        except ValueError:
            return None

    return list(
        infer_struct_fields(
            "",
            [
                record
                for record in map(try_parse_json, lines)
                if isinstance(record, dict)
            ],
        )
    )


def load(spark, base_dir, lines):
    load_inferred(
        spark,
        write_lines(base_dir / "delivery" / "a.json", lines),
        str(base_dir / "out"),
    )
    return str(base_dir / "out")


@pytest.mark.parametrize(
    "lines",
    [EDGE_CASE_LINES + MALFORMED_LINES, ["{}"], []],
    ids=["awkward", "no fields", "none"],
)
def test_inferred_types_and_counts_match_reference(spark, tmp_path, lines):
    assert_same_rows(
        describe_records(spark, load(spark, tmp_path, lines * 2)),
        expected_columns(lines * 2),
    )


def test_infers_schema_of_sample_data(spark, sample_dir, tmp_path):
    lines = [
        text for (text,) in select(sample_dir, "SELECT json_text FROM catalog_lines")
    ]
    assert_same_rows(
        describe_records(spark, load(spark, tmp_path, lines)), expected_columns(lines)
    )


def test_conflicting_types_fall_back_to_string_and_malformed_lines_are_quarantined(
    spark, tmp_path
):
    output_dir = load(
        spark, tmp_path, ['{"a": [1, {"b": 2}], "A": 1}', '{"a": "x"}', '{"a": ']
    )
    records = spark.read.parquet(f"{output_dir}/records")
    assert (records.columns, records.collect()) == (
        ["A", "a_"],
        [(1, '[1,{"b":2}]'), (None, "x")],
    )
    (rejected,) = spark.read.parquet(f"{output_dir}/unreadable").collect()
    assert rejected.file_name.endswith("a.json") and rejected.json_text == '{"a": '
