"""Validation of JSON values against a JSON Schema, as a column expression over Spark's variant type."""

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possible first characters of a serialised JSON value, by type.
_FIRST_CHARS_BY_TYPE = {
    "object": "{",
    "array": "[",
    "string": '"',
    "boolean": "tf",
    "null": "n",
    "number": "-0123456789",
}
_BOUND_KEYWORDS = (
    "minimum",
    "maximum",
    "minLength",
    "maxLength",
    "minItems",
    "maxItems",
)
_VALIDATION_KEYWORDS = {
    "type",
    "enum",
    "required",
    "properties",
    "additionalProperties",
    "items",
    *_BOUND_KEYWORDS,
}
_ANNOTATION_KEYWORDS = {"$schema", "title", "description", "default", "examples"}


def find_violations(value: Column, schema: Mapping, path: str = "$") -> Column:
    """Return a variant's schema violations as an array of `path:keyword` strings, empty for a SQL null.

    Raises `ValueError` if the schema has an unsupported keyword, so that no rule is silently skipped.
    """
    if unsupported := set(schema) - _VALIDATION_KEYWORDS - _ANNOTATION_KEYWORDS:
        raise ValueError(
            f"Unsupported JSON Schema keywords at {path}: {', '.join(sorted(unsupported))}"
        )
    if not isinstance(schema.get("additionalProperties", True), bool):
        raise ValueError(f"additionalProperties at {path} must be true or false")

    json_text = F.to_json(value)
    is_type = {
        json_type: F.left(json_text, F.lit(1)).isin(*first_chars)
        for json_type, first_chars in _FIRST_CHARS_BY_TYPE.items()
    }
    number = F.when(is_type["number"], value.try_cast("double"))
    is_type["integer"] = (number % 1).eqNullSafe(0)
    fields = value.try_cast("map<string, variant>")
    items = value.try_cast("array<variant>")
    length = F.when(is_type["string"], F.length(value.try_cast("string")))
    n_items = F.array_size(items)

    failure_conditions = {}
    if allowed_types := schema.get("type"):
        allowed_types = (
            [allowed_types] if isinstance(allowed_types, str) else allowed_types
        )
        failure_conditions[f"{path}:type"] = ~F.array_contains(
            F.array(*(is_type[json_type] for json_type in allowed_types)), True
        )
    if "enum" in schema:
        allowed_values = (
            F.to_json(F.parse_json(F.lit(json.dumps(option))))
            for option in schema["enum"]
        )
        failure_conditions[f"{path}:enum"] = ~json_text.isin(*allowed_values)
    for keyword, actual in zip(
        _BOUND_KEYWORDS, (number, number, length, length, n_items, n_items)
    ):
        if keyword in schema:
            bound = schema[keyword]
            failure_conditions[f"{path}:{keyword}"] = (
                actual < bound if keyword.startswith("min") else actual > bound
            )
    for name in schema.get("required", ()):
        failure_conditions[f"{path}.{name}:required"] = ~F.map_contains_key(
            fields, name
        )
    properties = schema.get("properties", {})
    if schema.get("additionalProperties") is False:
        failure_conditions[f"{path}:additionalProperties"] = F.exists(
            F.map_keys(fields), lambda name: ~name.isin(*properties)
        )

    empty_array = F.array().cast("array<string>")
    violations = (
        [
            F.array_compact(
                F.array(
                    *(
                        F.when(condition, rule)
                        for rule, condition in failure_conditions.items()
                    )
                )
            )
        ]
        if failure_conditions
        else []
    )
    for name, subschema in properties.items():
        violations.append(
            find_violations(
                F.try_element_at(fields, F.lit(name)), subschema, f"{path}.{name}"
            )
        )
    if "items" in schema:
        item_violations = F.transform(
            items, lambda item: find_violations(item, schema["items"], f"{path}[]")
        )
        violations.append(
            F.coalesce(F.array_distinct(F.flatten(item_violations)), empty_array)
        )
    return F.when(value.isNotNull(), F.concat(empty_array, *violations)).otherwise(
        empty_array
    )
