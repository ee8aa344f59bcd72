"""Tests for raw JSON parsing. All records, including the corrupt ones, are synthetic."""

import json
import random
from dataclasses import replace
from datetime import datetime
from decimal import Decimal

import pytest

from playledger.quality import deliveries
from playledger.schemas import EVENT_STAGING
from playledger.sources import records
from playledger.sources.files import LINE_COLUMNS
from playledger.sources.layouts import EVENT_KEYS, EVENT_LAYOUT, Layout
from tests.brute_force import parse_json_object
from tests.support import to_multiset, make_df

NESTED_LAYOUT = Layout.from_paths(
    EVENT_STAGING, [f"$['a.b c'][1].{key}" for key in EVENT_KEYS]
)

INVALID_JSON_OBJECTS = [
    '{"song":"cut',
    '{"song":"a"}{"song":"b"}',
    '{"song":"a"},{"song":"b"}',
    '{"song":"a"} trailing',
    '{"song":"a"}}',
    '{"song":"a"}]}',
    '{"song":"a"},{"playledger:end":1}]}',
    '{"song":"a",}',
    '{"other":[1,],"song":"a"}',
    '{"other":"\\x"}',
    '{"other":"raw\ttab"}',
    '{"length":NaN}',
    '{"length":01}',
    "{'song':'a'}",
    '[{"song":"a"}]',
    "null",
    "7",
    '""',
    "plain text",
    "{1.5:2}",
    '{"length":1.}',
    '{"song":"' + "x" * 30_000,
]
BAD_VALUES = [
    ('{"itemInSession":"x"}', "iteminsession", "x"),
    ('{"itemInSession":2.5}', "iteminsession", "2.5"),
    ('{"itemInSession":2147483648}', "iteminsession", "2147483648"),
    ('{"itemInSession":"\u0663"}', "iteminsession", "\u0663"),
    ('{"length":""}', "length", ""),
    ('{"length":"1,000"}', "length", "1,000"),
    ('{"length":"1e-999999999"}', "length", "1e-999999999"),
    ('{"length":9999999999999.999995}', "length", "9999999999999.999995"),
    ('{"length":[1]}', "length", "[1]"),
    ('{"length":{"k":1,"k":2.50}}', "length", '{"k":1,"k":2.50}'),
    ('{"length":1e400}', "length", "1e400"),
    ('{"itemInSession":1e-30}', "iteminsession", "1e-30"),
    (
        '{"itemInSession":"1.00000000000000000001"}',
        "iteminsession",
        "1.00000000000000000001",
    ),
    ('{"ts":1,"ts":"x"}', "ts", "x"),
    (json.dumps({"ts": "x" * 30_000}), "ts", "x" * 30_000),
    ('{"ts":true}', "ts", "true"),
    ('{"ts":253402300800000}', "ts", "253402300800000"),
    ('{"ts":9223372036854775807}', "ts", "9223372036854775807"),
    ('{"ts":"noon","length":"long"}', "length", "long"),
]
GOOD_VALUES = [
    ("{}", "song", None),
    (' {"song":" a "} \r', "song", " a "),
    ('{"song":"null"}', "song", "null"),
    ('{"song":{"b": 1, "a": [true]}}', "song", '{"b":1,"a":[true]}'),
    ('{"song":"a","other":{"k":1,"k":2}}', "song", "a"),
    ('{"userId":39}', "userid", "39"),
    ('{"userId":39.0}', "userid", "39.0"),
    *(
        (f'{{"userId":{number}}}', "userid", number)
        for number in ("9007199254740993.0", "1e400", "12345678.0", "-0")
    ),
    (
        '{"song":[1.50, "2.50", {"b":1E2 , "a":"\\"3.0,"}]}',
        "song",
        '[1.50,"2.50",{"b":1E2,"a":"\\"3.0,"}]',
    ),
    ('{"song":"[1.50]"}', "song", "[1.50]"),
    ('{"song":"first","song":"last"}', "song", "last"),
    ('{"song":"first","song":null}', "song", None),
    ('{"itemInSession":7000e-3}', "iteminsession", 7),
    ('{"itemInSession":0.0e-30}', "iteminsession", 0),
    ('{"userId":false}', "userid", "false"),
    ('{"userid":"39"}', "userid", None),
    ('{"itemInSession":"7"}', "iteminsession", 7),
    ('{"itemInSession":7.0}', "iteminsession", 7),
    ('{"itemInSession":1e3}', "iteminsession", 1000),
    ('{"itemInSession":null}', "iteminsession", None),
    ('{"length":-0.000005}', "length", Decimal("-0.00001")),
    ('{"length":0.0000049999999999999999999}', "length", Decimal(0)),
    ('{"length":9999999999999.99999}', "length", Decimal("9999999999999.99999")),
    ('{"registration":1540919166796.0}', "registration", Decimal(1540919166796)),
    ('{"ts":1541106106796}', "ts", datetime(2018, 11, 1, 21, 1, 46, 796000)),
    ('{"ts":"1520735400000"}', "ts", datetime(2018, 3, 11, 2, 30)),
    ('{"ts":-62135596800000}', "ts", datetime(1, 1, 1)),
    (json.dumps({"song": "a" * 300}), "song", "a" * 256),
    (json.dumps({"song": "a" * 255 + "\u00e9"}), "song", "a" * 255),
    (json.dumps({"song": "\u20ac" * 100}), "song", "\u20ac" * 85),
    *(
        (
            json.dumps({"song": "a" * prefix_len + "\U0001f3b5" * 70}),
            "song",
            "a" * prefix_len + "\U0001f3b5" * ((256 - prefix_len) // 4),
        )
        for prefix_len in range(4)
    ),
]


def lines(spark, texts):
    return make_df(
        spark,
        LINE_COLUMNS,
        [("file", line_number, text) for line_number, text in enumerate(texts)],
    )


def parse(spark, texts, layout=EVENT_LAYOUT):
    if layout is NESTED_LAYOUT:
        texts = [f'{{"a.b c":[null,{text}]}}' for text in texts]
    return (
        records.parse_events(lines(spark, texts), layout)
        .orderBy("line_number")
        .toArrow()
        .to_pylist()
    )


both_layouts = pytest.mark.parametrize(
    "layout", [EVENT_LAYOUT, NESTED_LAYOUT], ids=["flat", "nested"]
)


@both_layouts
def test_rejects_lines_that_are_not_a_single_valid_json_object(spark, layout):
    parsed_df = records.parse_events(lines(spark, INVALID_JSON_OBJECTS), layout)
    rejections_df = parsed_df.select(
        "rejection.problem", "rejection.column_name", "rejection.value"
    )
    assert to_multiset(rejections_df) == to_multiset(
        [("not_an_object", None, text) for text in INVALID_JSON_OBJECTS]
    )


@both_layouts
def test_rejects_record_on_first_invalid_value(spark, layout):
    rejections = [
        row["rejection"]
        for row in parse(spark, [text for text, _, _ in BAD_VALUES], layout)
    ]
    assert [
        (rejection["problem"], rejection["column_name"], rejection["value"])
        for rejection in rejections
    ] == [("bad_value", column, value) for _, column, value in BAD_VALUES]


@both_layouts
def test_values_are_cast_to_column_types(spark, layout):
    rows = parse(spark, [text for text, _, _ in GOOD_VALUES], layout)
    assert [row["rejection"] for row in rows] == [None] * len(GOOD_VALUES)
    assert [row[column] for row, (_, column, _) in zip(rows, GOOD_VALUES)] == [
        value for _, _, value in GOOD_VALUES
    ]


def test_parser_matches_reference_parser_on_fuzzed_records(spark):
    rng = random.Random(11)
    valid_json = '{"song":"a\\"b\\u00e9", "other":{"k":[1.5e3,null,true,"x"]},"length":-0.25,"more":"y"}'
    texts = []
    for _ in range(20_000):
        text = valid_json
        for _ in range(rng.randint(1, 3)):
            position = rng.randrange(len(text) + 1)
            text = (
                text[:position]
                + rng.choice(["", *"{}[]\",:\\ \t\r0-+.eEN/'\x00\u00a0"])
                + text[position + rng.randrange(3) :]
            )
        texts.append(text)

    for text, row in zip(texts, parse(spark, texts), strict=True):
        expected = parse_json_object(text)
        rejection_reason = (row["rejection"] or {}).get("problem")
        assert (rejection_reason == "not_an_object") == (expected is None), text
        if rejection_reason is None and isinstance(expected.get("song"), str):
            assert row["song"] == expected["song"], text


def test_blank_lines_are_skipped(spark):
    assert [row["line_number"] for row in parse(spark, ["", " \t\r", "{}"])] == [2]


def test_whole_decimals_round_half_away_from_zero(spark):
    rows = parse(
        spark,
        ['{"length":218.5}', '{"length":-0.49999999}'],
        replace(EVENT_LAYOUT, whole_decimals=True),
    )
    assert [row["length"] for row in rows] == [219, 0]


def test_unresolved_json_path_returns_null(spark):
    nested_values = [
        "null",
        "[]",
        "7",
        '{"1":{"song":"a"}}',
        '[0,"{\\"song\\":\\"a\\"}"]',
        '[0,[{"song":"a"}]]',
    ]
    parsed_df = records.parse_events(
        lines(spark, [f'{{"a.b c":{value}}}' for value in nested_values]), NESTED_LAYOUT
    )
    assert to_multiset(parsed_df.select("song", "rejection")) == {
        (None, None): len(nested_values)
    }


def test_json_keys_are_case_sensitive(spark):
    layout = Layout.from_paths(
        EVENT_STAGING, ["$.key", "$.KEY", "$.list[0]", *["$.absent"] * 15]
    )
    (row,) = parse(spark, ['{"key":"lower","KEY":"upper","list":[null]}'], layout)
    assert (row["artist"], row["auth"], row["firstname"]) == ("lower", "upper", None)


@pytest.mark.parametrize(
    "path", ["", None, "$", "a.b", "$..a", "$.a[*]", "$.a[-1]", "$['a", "$.a b", "$[a]"]
)
def test_malformed_json_path_raises(path):
    with pytest.raises(ValueError, match="Malformed"):
        Layout.from_paths(EVENT_STAGING, [path, *["$.a"] * 17])


@pytest.mark.parametrize(
    "numbers", [range(1, 18), range(1, 20), range(18), [1, *range(1, 18)]]
)
def test_path_list_must_cover_each_column_once(spark, numbers):
    paths_df = make_df(
        spark,
        {"column_number": "bigint", "json_path": "string"},
        [(number, "$.a") for number in numbers],
    )
    with pytest.raises(ValueError, match="one JSON path for each"):
        Layout.from_table(EVENT_STAGING, paths_df)


def test_layout_loads_from_jsonpaths_file(spark, tmp_path):
    (tmp_path / "paths.json").write_text(
        json.dumps({"jsonpaths": [f"$['{key}']" for key in EVENT_KEYS]})
    )
    assert (
        Layout.from_file(EVENT_STAGING, spark, str(tmp_path / "paths.json"))
        == EVENT_LAYOUT
    )


def test_key_usage_keeps_last_duplicate_key_and_distinguishes_strings_from_numbers(
    spark,
):
    texts = [
        '{"ts":1,"x":{"k":1,"k":2},"ts":"1"}',
        '{"ts":-1.5,"x":"[\\"]","":null}',
        '{"ts":1}{"ts":2}',
    ]
    assert to_multiset(
        deliveries.key_usage(
            records.lines_to_records(lines(spark, texts)), EVENT_LAYOUT
        )
    ) == to_multiset(
        [
            ("ts", 2, 0, 1, 1, 0, True),
            ("x", 2, 0, 1, 0, 1, False),
            ("", 1, 1, 0, 0, 0, False),
        ]
    )
