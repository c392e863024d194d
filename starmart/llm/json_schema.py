"""JSON Schema validation implemented as a column expression."""

import json
from collections.abc import Mapping
from functools import reduce
from operator import ge, getitem, gt, le, lt

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    concat,
    flatten,
    length,
    lit,
    map_contains_key,
    map_filter,
    map_values,
    parse_json,
    to_json,
    transform,
    try_element_at,
    when,
)

KEYWORDS = {
    "type",
    "enum",
    "const",
    "minimum",
    "maximum",
    "exclusiveMinimum",
    "exclusiveMaximum",
    "minLength",
    "maxLength",
    "pattern",
    "items",
    "minItems",
    "maxItems",
    "uniqueItems",
    "required",
    "properties",
    "additionalProperties",
    "allOf",
    "anyOf",
    "oneOf",
    "not",
    "$ref",
}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "$comment",
    "$defs",
    "definitions",
    "title",
    "description",
    "default",
    "examples",
    "format",
    "deprecated",
}
# Regexes that identify each type by the first character of its canonical JSON.
_TYPE_PATTERNS = {
    "object": r"^\{",
    "array": r"^\[",
    "string": '^"',
    "boolean": "^[tf]",
    "null": "^n",
    "number": r"^[-\d]",
    "integer": r"^[-\d]",
}

Schema = Mapping | bool


def violations(value: Column, schema: Schema, path: str = "$") -> Column:
    """Return a variant's schema violations as an array of `keyword:path`. SQL NULL has none.

    Validation keywords outside `KEYWORDS` raise `ValueError` so they are never silently ignored.
    External and circular `$ref`s also raise `ValueError`. Patterns use Java regex syntax.
    """
    return _find_violations(value, schema, path, root=schema, followed=())


def collect_flags(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true."""
    flags = [when(condition, name) for name, condition in conditions.items()]
    return array_compact(array(*flags).cast("array<string>"))


def _find_violations(
    value: Column, schema: Schema, path: str, root: Schema, followed: tuple[str, ...]
) -> Column:
    if isinstance(schema, bool):
        schema = {} if schema else {"not": {}}
    if unsupported := schema.keys() - KEYWORDS - _ANNOTATION_KEYWORDS:
        raise ValueError(
            f"unsupported schema keywords at {path}: {', '.join(sorted(unsupported))}"
        )
    if empty_combinators := [
        name for name in ("allOf", "anyOf", "oneOf") if schema.get(name) == []
    ]:
        raise ValueError(f"{empty_combinators[0]} at {path} needs at least one schema")

    def validate(instance: Column, subschema: Schema, path_suffix: str = "") -> Column:
        return _find_violations(instance, subschema, path + path_suffix, root, followed)

    def validate_each(elements: Column, subschema: Schema, path_suffix: str) -> Column:
        errors = flatten(
            transform(
                elements, lambda element: validate(element, subschema, path_suffix)
            )
        )
        return coalesce(array_distinct(errors), array())

    def count_matching(subschemas: list[Schema]) -> Column:
        matches = [
            (array_size(validate(value, subschema)) == 0).cast("int")
            for subschema in subschemas
        ]
        return when(value.isNotNull(), sum(matches))

    fields = value.try_cast("map<string,variant>")
    items = value.try_cast("array<variant>")
    properties = schema.get("properties", {})
    failure_conditions = _check_leaf_keywords(value, schema)
    nested_violations = [
        validate(try_element_at(fields, lit(name)), subschema, f".{name}")
        for name, subschema in properties.items()
    ]
    if "items" in schema:
        nested_violations.append(validate_each(items, schema["items"], "[]"))
    additional_values = map_values(
        map_filter(fields, lambda name, _: ~name.isin(*properties))
    )
    if (additional_schema := schema.get("additionalProperties", True)) is False:
        failure_conditions["additionalProperties"] = array_size(additional_values) > 0
    elif additional_schema is not True:
        nested_violations.append(
            validate_each(additional_values, additional_schema, ".*")
        )

    nested_violations += [
        validate(value, subschema) for subschema in schema.get("allOf", [])
    ]
    if "anyOf" in schema:
        failure_conditions["anyOf"] = count_matching(schema["anyOf"]) == 0
    if "oneOf" in schema:
        failure_conditions["oneOf"] = count_matching(schema["oneOf"]) != 1
    if "not" in schema:
        failure_conditions["not"] = count_matching([schema["not"]]) == 1
    if pointer := schema.get("$ref"):
        if pointer in followed:
            raise ValueError(f"the schema at {path} refers to itself: {pointer}")
        nested_violations.append(
            _find_violations(
                value, _resolve_pointer(root, pointer), path, root, (*followed, pointer)
            )
        )

    required_flags = {
        f"required:{path}.{name}": ~map_contains_key(fields, name)
        for name in schema.get("required", [])
    }
    keyword_flags = {
        f"{keyword}:{path}": condition
        for keyword, condition in failure_conditions.items()
    }
    return concat(collect_flags(required_flags | keyword_flags), *nested_violations)


def _check_leaf_keywords(value: Column, schema: Mapping) -> dict[str, Column]:
    """Map each keyword without a subschema to its failure condition. Bounds ignore other types."""
    json_text = to_json(value)
    number = when(
        json_text.rlike(_TYPE_PATTERNS["number"]), json_text.try_cast("double")
    )
    string = when(json_text.rlike(_TYPE_PATTERNS["string"]), value.try_cast("string"))
    items = value.try_cast("array<variant>")

    def is_not_in(allowed: list) -> Column:
        return ~json_text.isin(
            *(to_json(parse_json(lit(json.dumps(option)))) for option in allowed)
        )

    failure_conditions = {}
    if "type" in schema:
        types = [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        type_mismatch = ~json_text.rlike(
            "|".join(_TYPE_PATTERNS[name] for name in types)
        )
        failure_conditions["type"] = (
            type_mismatch if "number" in types else type_mismatch | (number % 1 != 0)
        )
    if "enum" in schema:
        failure_conditions["enum"] = is_not_in(schema["enum"])
    if "const" in schema:
        failure_conditions["const"] = is_not_in([schema["const"]])
    if "pattern" in schema:
        failure_conditions["pattern"] = ~string.rlike(schema["pattern"])
    if schema.get("uniqueItems"):
        distinct_items = array_distinct(transform(items, lambda item: to_json(item)))
        failure_conditions["uniqueItems"] = array_size(distinct_items) < array_size(
            items
        )
    bound_checks = {
        "minimum": (number, lt),
        "maximum": (number, gt),
        "exclusiveMinimum": (number, le),
        "exclusiveMaximum": (number, ge),
        "minLength": (length(string), lt),
        "maxLength": (length(string), gt),
        "minItems": (array_size(items), lt),
        "maxItems": (array_size(items), gt),
    }
    return failure_conditions | {
        keyword: violates_bound(actual, schema[keyword])
        for keyword, (actual, violates_bound) in bound_checks.items()
        if keyword in schema
    }


def _resolve_pointer(root: Schema, pointer: str) -> Schema:
    """Return the subschema referenced by a JSON pointer such as `#/$defs/place`."""
    segments = [
        segment.replace("~1", "/").replace("~0", "~") for segment in pointer.split("/")
    ]
    try:
        return reduce(getitem, segments, {"#": root})
    except (KeyError, TypeError):
        raise ValueError(f"the schema has no part {pointer}") from None
