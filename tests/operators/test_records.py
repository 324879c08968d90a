import json

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from oddbeat.functions import json_text
from oddbeat.operators import records
from oddbeat.operators.features import with_features
from oddbeat.operators.records import (
    json_key,
    parse_records,
    build_schema_from_types,
    infer_value_types,
    with_rescued_data,
)
from oddbeat.sources import small
from tests.support import by_hand, hostile
from tests.support.compare import collect_rows

# Synthetic JSON values, many of them intentionally malformed.
VALUES = (
    *(
        "0",
        "-0",
        "7",
        "-1",
        "5.0",
        "1.50",
        "1e3",
        "1E-2",
        "-2147483648.9",
        "2147483648",
        "1e999",
    ),
    *(
        "9223372036854775807",
        "9223372036854775808",
        "007",
        "+1",
        ".5",
        "5.",
        "NaN",
        "Infinity",
    ),
    *(
        "true",
        "false",
        "null",
        "nul",
        "'a'",
        '""',
        '" 1"',
        '"1 "',
        '"12"',
        '"1e2"',
        '"0x10"',
    ),
    *(
        '"1d"',
        '"\\u0031"',
        '"null"',
        '"a\\"b\\\\"',
        '"\\q"',
        '"tab\there"',
        '"},{:"',
        '"$1 ${x}"',
    ),
    *(
        '"同期 🔋"',
        '" "',
        "[]",
        "{}",
        "[1 , 2.50]",
        '{"z":1, "a":{"b":"]"}}',
        "[1,]",
        "[1",
    ),
    *(
        '{"a":[1, "\\n", {"b":null}]}',
        "[[[[[1]]]]]",
        "[1, ]",
        "[,1]",
        '{"a":1,}',
        '{"a"}',
        "[01]",
    ),
    *('"\\u12"', '"\\ud83d\\udd0b\\/"', '"�"', "[1}", '{"a":1]', "[1 2]", "{1:2}"),
)
KEYS = (*by_hand.FIELDS, "Signal_1", "note", "", "a b", 'q\\"', "é")
ENDINGS = ("", "", "", "", " ", "\t", ",", "]", "}", " x", "{}", ",1", ',"k":1')


@st.composite
def json_lines(draw):
    padding = st.sampled_from(["", "", "", " ", " \t"])
    fields = draw(
        st.dictionaries(st.sampled_from(KEYS), st.sampled_from(VALUES), max_size=4)
    )
    members = (
        f'{draw(padding)}"{key}"{draw(padding)}:{draw(padding)}{text}'
        for key, text in fields.items()
    )
    line = f"{draw(padding)}{{{','.join(members)}}}{draw(st.sampled_from(ENDINGS))}"
    return line[: draw(st.sampled_from([None] * 8 + [-1, -5]))]


def create_lines_df(spark, lines):
    return small.create_dataframe(
        spark, enumerate(lines), "line_id BIGINT, line_text STRING"
    )


def assert_parsing_matches_reference(spark, lines):
    rescue_rows = collect_rows(
        with_rescued_data(parse_records(create_lines_df(spark, lines), rescue=True))
    )
    default_rows = collect_rows(parse_records(create_lines_df(spark, lines)))
    assert [row["line_text"] for row in rescue_rows] == [
        line for line in lines if line.strip(" \t")
    ]
    for row, default_row in zip(rescue_rows, default_rows, strict=True):
        expected_fields, expected_rescued = by_hand.parse_record(row["line_text"])
        assert {name: row[name] for name in expected_fields} == expected_fields, row[
            "line_text"
        ]
        assert json.loads(row.pop("_rescued_data") or "null") == (
            expected_rescued or None
        ), row["line_text"]
        assert row["is_corrupt"] == (by_hand.parse_members(row["line_text"]) is None)
        assert row == default_row


def test_all_key_value_pairs_match_reference_on_fast_and_fallback_paths(spark):
    members = [f'"{key}":{value}' for key in KEYS for value in VALUES]
    # An escape sequence in a key forces the line off the fast path.
    prefixes = ("", "\t", '"\\u0078":null,')
    lines = [f"{{{prefix}{member}}}" for member in members for prefix in prefixes]
    assert_parsing_matches_reference(
        spark, [*lines, *hostile.EDGE_CASE_LINES, '{"signal_\\u0031":2}']
    )


@settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(json_lines(), min_size=80, max_size=80))
def test_generated_lines_match_reference(spark, lines):
    assert_parsing_matches_reference(spark, lines)


def test_padding_and_unusual_keys_use_fast_path(spark):
    lines = [' { "fw-version" :\t[ 1 , { "a b" : 2 } ] , "é" : "x" } \r', '{"a":1} ']
    tokens_df = create_lines_df(spark, lines).selectExpr(
        json_text.extract_simple_tokens("line_text", {})
    )
    assert [tokens[-1] for (tokens,) in tokens_df.collect()] == ["{", "{"]


def test_wide_schema_parsing_matches_reference(spark, monkeypatch):
    monkeypatch.setattr(records, "_MAX_MATCHED_FIELDS", 0)
    lines = [f'{{"{key}":{value}}}' for key in KEYS for value in VALUES]
    assert_parsing_matches_reference(spark, [*lines, *hostile.EDGE_CASE_LINES])


def test_long_values_are_not_truncated(spark):
    values = ["x" * 200_000, 'é\\"' * 30_000, list(range(20_000))]
    wide_record = json.dumps({f"k{i}": i for i in range(3000)})
    assert_parsing_matches_reference(
        spark, [wide_record, *(json.dumps({"note": value}) for value in values)]
    )


def test_duplicate_keys_do_not_fail_job(spark):
    lines_df = create_lines_df(
        spark, ['{"a":1,"a":2}', '{"a":[1],"a":2}', '{"anomaly":1,"anomaly":-1}']
    )
    assert (
        len(collect_rows(with_rescued_data(parse_records(lines_df, rescue=True)))) == 3
    )


def test_infers_value_types(spark):
    line = '{"a":1,"b":1.0,"c":1e2,"d":9223372036854775808,"e":"1","f":true,"g":{},"h":[],"i":null}'
    inferred_types = dict(
        infer_value_types(
            create_lines_df(spark, [line, "[1]", '{"anomaly":-1}'])
        ).collect()
    )
    assert inferred_types == {
        "a": "bigint",
        **dict.fromkeys("bcd", "double"),
        **{
            "e": "string",
            "f": "boolean",
            "g": "struct",
            "h": "array",
            "anomaly": "bigint",
        },
    }


def test_inferred_schema_supports_keys_that_are_invalid_column_names(spark):
    values = {
        "a": 1,
        "A": 2.5,
        "a.b": True,
        'q"\\E': "x",
        "": [1],
        "line_id": "y",
        "$1": "z",
    }
    value_types = ["bigint", "double", "boolean", "string", "array", "string", "string"]
    schema = build_schema_from_types(dict(zip(values, value_types)))
    [row] = collect_rows(
        parse_records(create_lines_df(spark, [json.dumps(values)]), schema, rescue=True)
    )
    assert {json_key(field): row[field.name] for field in schema} == values | {
        "": "[1]"
    }
    assert (row["line_id"], row["rescued"]) == (0, [])


@pytest.mark.parametrize(
    ("clock", "epoch"),
    [
        ("2024-01-01 00:00:07.999999", 1704067207),
        ("2024-02-29 23:59:59.1", 1709251199),
        ("1969-12-31 23:59:59.5", -1),
        ("2024-01-01 00:00:07", None),
        ("2024-01-01 00:00:60.0", None),
        ("2023-02-29 00:00:00.0", None),
        ("2024-01-01 00:00:07.5Z", None),
        ("2024-01-01 00:00:07.5\n", None),
        ("2024-1-1 0:0:7.5", None),
        (None, None),
    ],
)
def test_parses_timestamp_to_epoch_seconds(spark, clock, epoch):
    assert (
        with_features(small.create_dataframe(spark, [[clock]], "timestamp STRING"))
        .first()
        .epoch
        == epoch
    )
