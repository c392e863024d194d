"""All schemas and values in these tests are synthetic."""

import json

import pytest
from pyspark.sql.functions import col, parse_json

from starmart.llm.json_schema import violations
from tests.llm.support import assert_runs_in_the_jvm

PLACES_SCHEMA = {
    "$defs": {"a/b": {"properties": {"city": {"minLength": 1}}, "required": ["city"]}},
    "properties": {
        "from": {"$ref": "#/$defs/a~1b"},
        "via": {"items": {"$ref": "#/$defs/a~1b"}},
    },
}
# Each case is (schema, valid values, invalid values, violation expected for the invalid values).
CASES = [
    ({"const": {"a": 1, "b": 2}}, [{"b": 2, "a": 1.0}], [{"a": 1}, None], "const:$"),
    ({"exclusiveMinimum": 0}, [0.5, "-1"], [0, -1], "exclusiveMinimum:$"),
    ({"exclusiveMaximum": 1}, [0.5, True], [1, 1e30], "exclusiveMaximum:$"),
    ({"minLength": 2}, ["ab", 1, None], ["", "😀", "\n"], "minLength:$"),
    ({"maxLength": 1}, ['"', "😀", 100], ["ab"], "maxLength:$"),
    ({"pattern": "b+$"}, ["abb", 7], ["ba", ""], "pattern:$"),
    ({"minItems": 1}, [[None], "", {}], [[]], "minItems:$"),
    ({"maxItems": 1}, [[], [[1, 2]]], [[1, None]], "maxItems:$"),
    (
        {"uniqueItems": True},
        [[1, "1", True]],
        [[1, 1.0], [None, None]],
        "uniqueItems:$",
    ),
    (
        {"anyOf": [{"type": "integer"}, {"type": "null"}]},
        [3, None],
        [0.5, "3"],
        "anyOf:$",
    ),
    ({"oneOf": [{"minimum": 0}, {"type": "integer"}]}, [0.5, -1], [1, -0.5], "oneOf:$"),
    ({"allOf": [{"minimum": 0}, {"maximum": 1}]}, [0, 1], [2], "maximum:$"),
    ({"not": {"type": "null"}}, [0, "null"], [None], "not:$"),
    ({"properties": {"a": False, "b": True}}, [{"b": 1}], [{"a": None}], "not:$.a"),
    (PLACES_SCHEMA, [{"from": {"city": "x"}}], [{"from": {}}], "required:$.from.city"),
    (
        PLACES_SCHEMA,
        [{"via": []}],
        [{"via": [{"city": ""}] * 2}],
        "minLength:$.via[].city",
    ),
]


@pytest.mark.parametrize(
    "schema, good, bad, fault", CASES, ids=[case[-1] for case in CASES]
)
def test_keyword_flags_only_invalid_values(table, schema, good, bad, fault):
    expected = {None: []} | {json.dumps(value): [] for value in good}
    expected |= {json.dumps(value): [fault] for value in bad}
    json_df = table("text string", *([text] for text in expected))
    validated_df = json_df.select("text", violations(parse_json("text"), schema))
    assert dict(validated_df.collect()) == expected
    assert_runs_in_the_jvm(validated_df)


@pytest.mark.parametrize(
    "schema, message",
    [
        ({"anyOf": [{"contains": {}}]}, "unsupported"),
        ({"items": {"$ref": "#"}}, "refers to itself"),
        ({"$ref": "#/$defs/absent"}, "no part"),
        ({"$ref": "https://example.org/schema.json"}, "no part"),
    ],
)
def test_rejects_unsupported_keywords_and_refs(spark, schema, message):
    with pytest.raises(ValueError, match=message):
        violations(col("value"), schema)
