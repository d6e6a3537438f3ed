"""Tests for column-level cleaning and parsing functions. The malformed JSON and invalid values are synthetic."""

import json
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr

from planchet.functions.dates import (
    full_date,
    partial_year,
    period_start,
    seconds_between,
)
from planchet.functions.json import json_object, parse_object, parse_variant, string_at
from planchet.functions.numbers import (
    digits_id,
    face_value,
    face_value_warning,
    page_count,
)
from planchet.functions.text import (
    append_tag,
    join_tags,
    collate_ci_ai,
    metal_of,
    starts_with_ci_ai,
    tag_set,
)
from planchet.operators.responses import extract_ids, extract_result_count
from planchet.sources.landing import landed_id

fast_hypothesis_settings = settings(
    max_examples=5, deadline=None, database=None, derandomize=True
)


def evaluate_expressions(spark, inputs, *expressions, input_type="string"):
    """Evaluate the expressions on each input, in order. Each result is a tuple, or a scalar for one expression."""
    df = spark.createDataFrame([(value,) for value in inputs], f"x {input_type}")
    results = df.select(*(expression(col("x")) for expression in expressions)).collect()
    return [row[0] if len(expressions) == 1 else tuple(row) for row in results]


def assert_cases(spark, cases, *expressions, input_type="string"):
    assert (
        dict(
            zip(
                cases,
                evaluate_expressions(spark, cases, *expressions, input_type=input_type),
            )
        )
        == cases
    )


def test_partial_dates(spark):
    cases = {
        None: (None, None),
        "": (None, None),
        "None": (None, None),
        "1978-01-01": (date(1978, 1, 1), 1978),
        " \t1978-01-01T00:00:00": (date(1978, 1, 1), 1978),
        "0978-01-01": (date(978, 1, 1), 978),
        "1582-10-10": (date(1582, 10, 10), 1582),
        "2000-02-29": (date(2000, 2, 29), 2000),
        "1500-02-29": (None, 1500),
        "1747-00-00": (None, 1747),
        "1747-05-00": (None, 1747),
        "2001-13-01": (None, 2001),
        "978-01-01": (None, 978),
        "0000-01-01": (None, 0),
        "-0044-03-15": (None, -44),
        "1978": (None, 1978),
        "1978-1-1": (None, 1978),
        "circa 1978-01-01": (None, 1978),
        "31/12/2001": (None, 31),
        "mid-1800s": (None, -1800),
        "12345-01-01": (None, 1234),
        "١٩٧٨": (None, None),
    }
    assert_cases(spark, cases, full_date, partial_year)


def test_face_values(spark):
    valid_cases = {
        "0.1": "0.1",
        " 2.5\n": "2.5",
        "+.5E1": "5",
        "7.": "7",
        "1e-05": "0.00001",
        "0.0000005": "0.000001",
        "-0.0000005": "-0.000001",
        "0.00000049": "0",
        "0e50": "0",
        "1e-999999999": "0",
        "-99999999.999999": "-99999999.999999",
    }
    cases = {None: (None, None)} | {
        text: (Decimal(value), None) for text, value in valid_cases.items()
    }
    cases |= dict.fromkeys(
        ["99999999.9999994", "100000000", "1e30", "1e999999", "-Infinity"],
        (None, "out_of_range"),
    )
    cases |= dict.fromkeys(
        ["", "abc", "1/2", "2,50", "NaN", "1d", "0x10", "1 2", "."],
        (None, "unparsable"),
    )
    assert_cases(spark, cases, face_value, face_value_warning)


@fast_hypothesis_settings
@given(
    st.lists(st.decimals(-(10**8) - 9, 10**8 + 9, places=8), min_size=60, max_size=60)
)
def test_face_value_rounding_matches_decimal_half_up(spark, numbers):
    expected = [
        (
            number.quantize(Decimal("1e-6"), ROUND_HALF_UP)
            if abs(number) <= Decimal("99999999.999999")
            else None
        )
        for number in numbers
    ]
    assert evaluate_expressions(spark, map(str, numbers), face_value) == expected


def test_extract_ids(spark):
    cases = {
        '[{"id": 1}, {"id": 1}, 7, null, [{"id": 2}]]': [1, 1],
        '{"types": 3, "data": [{"type_id": "12"}]}': [12],
        '{"types": [], "data": [{"id": 5}]}': [],
        '{"types": "[{\\"id\\": 4}]", "items": [{"id": 5}]}': [5],
        '{"items": [{"id": 0, "typeId": 9}, {"id": false, "typeId": 7}]}': [9, 7],
        '{"items": [{"id": 0.0, "type_id": [], "typeId": 8}]}': [8],
        '{"results": [{"id": "x", "type_id": 4}, {"id": "0", "type_id": 4}, {"id": true, "type_id": 4}]}': [],
        '[{"id": 12.9}, {"id": -12.9}, {"id": "13.9"}, {"id": 0.9}, {"id": 1e3}, {"id": "1e3"}]': [
            12,
            -12,
            1000,
        ],
        '[{"id": "+5"}, {"id": "-06"}, {"id": " 7"}, {"id": "8\\n"}, {"ID": 9}]': [
            5,
            -6,
        ],
        '[{"id": 9223372036854775807}, {"id": 9223372036854775808}, {"id": 1e19}]': [
            2**63 - 1
        ],
        '{"count": 0}': [],
    }
    assert_cases(spark, cases, lambda body: extract_ids(parse_variant(body)))


def test_result_count_and_page_count(spark):
    result_counts = {
        "[1, 2, 3]": 3,
        '{"count": 250}': 250,
        '{"count": "07"}': 7,
        '{"count": 2.5}': None,
        '{"count": "x"}': None,
    }
    assert_cases(
        spark, result_counts, lambda body: extract_result_count(parse_variant(body))
    )
    page_counts = {0: 1, 1: 1, 100: 1, 101: 2, 2**63 - 1: (2**63 - 1) // 100 + 1}
    assert_cases(
        spark, page_counts, lambda total: page_count(total, 100), input_type="bigint"
    )


def test_json_parsing_requires_single_complete_value(spark):
    cases = {
        ' {"id": 1}\n': (True, True),
        "{}": (True, True),
        '{"id": 1, "id": 2}': (True, True),
        '{"id": [1], "tags": "not an array"}': (True, True),
        '[{"id": 1}]': (True, False),
        '"text"': (True, False),
        "null": (True, False),
    }
    malformed = [
        None,
        "",
        '{"id": 1',
        '{"id": 1} x',
        '{"id": 1}}',
        '{"id": 1}]',
        '{"id": 1}{"id": 2}',
        '{"id": 1}, {"id": 2}',
    ]
    malformed += [
        '{"id": 1}, "more": 2',
        '{"id": 1,}',
        "{'id': 1}",
        '{"id": NaN}',
        '{"id": 01}',
        '{"other": [1,]}',
        '{"tags": ["a",]}',
    ]
    cases |= dict.fromkeys(malformed, (False, False))
    assert_cases(
        spark,
        cases,
        lambda text: parse_variant(text).isNotNull(),
        lambda text: parse_object(text, "id int, tags array<string>").isNotNull(),
    )


def test_parse_object_rejects_truncated_or_malformed_json(spark):
    valid_json = json.dumps(
        {"id": 1, "issuer": {"code": "a}"}, "tags": ["x", "y"], "other": [{"a": None}]}
    )
    texts = [valid_json[:end] for end in range(len(valid_json) + 1)] + [
        valid_json[:pos] + valid_json[pos + 1 :] for pos in range(len(valid_json))
    ]
    texts += [
        valid_json[:pos] + char + valid_json[pos:]
        for pos in range(len(valid_json) + 1)
        for char in '}],"'
    ]

    def is_json_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    schema = "id string, issuer struct<code string>, tags array<string>"
    assert_cases(
        spark,
        {text: is_json_object(text) for text in texts},
        lambda text: parse_object(text, schema).isNotNull(),
    )


def test_json_strings_and_objects(spark):
    cases = {
        '{"a": "é"}': "é",
        '{"a": ""}': "",
        '{"a": 1}': None,
        '{"a": null}': None,
        '{"a": ["x"]}': None,
        "[]": None,
    }
    assert_cases(spark, cases, lambda text: string_at(parse_variant(text), "$.a"))
    assert_cases(spark, {None: '{"x":null}', 'a"b': '{"x":"a\\"b"}'}, json_object)


def test_parses_ids_from_text_and_file_names(spark):
    assert_cases(
        spark,
        {
            "012": 12,
            "9" * 18: 10**18 - 1,
            "9" * 19: None,
            "-1": None,
            "1\n": None,
            "": None,
        },
        digits_id,
    )
    cases = dict.fromkeys(
        ["type_12.json", "a/b/type_0012.json", "a.b/type_12.old.json"], 12
    )
    cases |= dict.fromkeys(
        [
            "a/type_12 (1).json",
            "a/type_.json",
            "a/TYPE_1.JSON",
            "a/type_1.json.tmp",
            "type_1/x.json",
        ]
    )
    assert_cases(spark, cases, landed_id)


def test_collation_ignores_case_and_accents_but_not_whitespace(spark):
    assert_cases(
        spark,
        {"ÖRE": True, "öre": True, "ore ": False, " ore": False, None: None},
        lambda x: collate_ci_ai(x) == "ore",
    )
    cases = dict.fromkeys(
        ["TEST", "tést coin", "Testament", "test🪙", "TEST\U0010ffff"], True
    )
    cases |= dict.fromkeys([" TEST", "Tes", "Contest", "Tesu", "Tes t", ""], False)
    assert_cases(
        spark, cases | {None: None}, lambda title: starts_with_ci_ai(title, "TEST")
    )


def test_tags(spark):
    assert evaluate_expressions(
        spark, [None, [], ["a", "", "a"]], join_tags, input_type="array<string>"
    ) == ["", "", "a,,a"]
    assert_cases(
        spark,
        {None: "New", "": "New", "New": "New,New"},
        lambda tags: append_tag(tags, "New"),
    )
    assert_cases(
        spark,
        {
            None: None,
            " , ": [],
            " Ship ,SHIP,, coat of  arms,Shíp": ["ship", "coat of  arms", "shíp"],
        },
        tag_set,
    )
    assert_cases(
        spark, {"(.900) SILVER, plated": "silver", "(?)": None, None: None}, metal_of
    )


def test_period_start_rounds_down(spark):
    assert_cases(
        spark,
        {-32768: -32800, -51: -100, -1: -50, 0: 0, 49: 0, 1950: 1950},
        period_start,
        input_type="smallint",
    )


def test_seconds_between_ignores_daylight_saving_time(scattered):
    start = expr("TIMESTAMP_NTZ '2025-03-09 01:30:00'")
    cases = {
        datetime(2025, 3, 9, 2, 30, 0, 250): 3600.00025,
        datetime(2025, 3, 9, 1, 29): -60.0,
        None: None,
    }
    assert_cases(
        scattered,
        cases,
        lambda end: seconds_between(start, end),
        input_type="timestamp_ntz",
    )
