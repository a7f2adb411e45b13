"""Encoding and decoding of JSON message payloads.

`from_json` alone is too permissive for validation: it ignores text after the first value, coerces numbers into string
fields, and reports type mismatches in the same way as syntax errors. Decoding therefore has two paths. The fast path
is a typed parse that handles flat, well-typed objects, which are nearly all traffic. The rest fall back to a slower,
strict parse that first prefixes every string with a marker. When a field is then read as a string, its first character
identifies its JSON type, and no payload can spoof the unmarked end sentinel used to detect trailing text.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
_TEXT_FIELDS = ("timestamp", "machine_status")
# Matches a number, boolean or array that was coerced into a string field.
_AMBIGUOUS_TYPE_PATTERN = r'\A(?:[-+.0-9eE]++\z|true\z|false\z|[\["])'
_STRING_MARKER = " "
_STRING_LITERAL_PATTERN = r'"((?:[^"\\]++|\\.)*+"?)'


def encode(timestamp: Column, status: Column, keys: Column, values: Column) -> Column:
    """Serialise a reading to JSON, with timestamp and status as strings and each sensor as a number or explicit null.

    `keys` holds each sensor's `key_of`, and `values` its value as JSON text, empty if it is missing. Accepting text
    avoids parsing and formatting every number, which would double the cost of publishing.
    """
    header = F.to_json(
        F.struct(timestamp.alias("timestamp"), status.alias("machine_status"))
    )
    sensors = F.zip_with(
        keys,
        values,
        lambda key, text: F.concat(key, F.when(text == "", "null").otherwise(text)),
    )
    return F.concat(F.rtrim(header, F.lit("}")), F.array_join(sensors, ""), F.lit("}"))


def key_of(name: Column) -> Column:
    """Build the `,"name":` prefix used to append a field to a JSON object."""
    return F.concat(
        F.lit(","), F.btrim(F.to_json(F.array(name)), F.lit("[]")), F.lit(":")
    )


def decode(payload: Column, sensors: Sequence[str]) -> Column:
    """Parse a payload's top-level fields into a struct of `timestamp`, `machine_status` and `sensors`.

    Return null unless the payload is a single JSON object. Timestamp and status are null unless they are strings, and
    a sensor is null unless it is a number. Duplicate keys resolve to the last value. An additional field,
    `well_typed`, is true if the fast path accepted the payload.
    """

    def extract_if_well_typed(parsed: Column) -> Column:
        ambiguity_flags = (
            parsed[name].rlike(_AMBIGUOUS_TYPE_PATTERN).eqNullSafe(True)
            for name in _TEXT_FIELDS
        )
        text_fields = (parsed[name].alias(name) for name in _TEXT_FIELDS)
        values = F.array(*(parsed[name] for name in sensors)).cast("array<double>")
        decoded = F.struct(
            *text_fields, values.alias("sensors"), F.lit(True).alias("well_typed")
        )
        return F.when(parsed["fault"].isNull() & ~F.greatest(*ambiguity_flags), decoded)

    fields = [
        *(f"{name} string" for name in (*_TEXT_FIELDS, "fault")),
        *(f"{name} double" for name in sensors),
    ]
    without_last_byte = F.substring(
        payload.cast("binary"), 1, F.octet_length(payload) - 1
    ).cast("string")
    is_flat = payload.startswith("{") & ~without_last_byte.contains("}")
    fast_path = F.when(
        is_flat,
        _let(
            F.from_json(payload, ", ".join(fields), _STRICT_JSON_OPTIONS),
            extract_if_well_typed,
        ),
    )
    return F.coalesce(fast_path, _decode_strict(payload, sensors))


def parse_entries(payload: Column) -> Column:
    """Parse the top-level entries into an array, keeping the last entry for each key.

    Return null unless the payload is a single JSON object. Read an entry with `entry_key` and `entry_type`.
    """

    def deduplicate_keys(items: Column) -> Column:
        keys = F.array_distinct(items["key"])
        last_items = F.transform(
            keys,
            lambda key: F.element_at(
                F.filter(items, lambda item: item["key"] == key), -1
            ),
        )
        return F.when(F.size(keys) == F.size(items), items).otherwise(last_items)

    return _parse_marked(
        payload,
        "map<string, string>",
        lambda fields: _let(F.map_entries(fields), deduplicate_keys),
    )


def entry_key(entry: Column) -> Column:
    """Return an entry's unescaped key."""
    return _parse_marked_string(entry["key"])


def entry_type(entry: Column) -> Column:
    """Return the JSON type of an entry's value: string, number, boolean, null, object or array."""
    text = entry["value"]
    return (
        F.when(text.isNull(), "null")
        .when(text.startswith(_STRING_MARKER), "string")
        .when(text.startswith("{"), "object")
        .when(text.startswith("["), "array")
        .when(text.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def _decode_strict(payload: Column, sensors: Sequence[str]) -> Column:
    def extract_fields(fields: Column) -> Column:
        text_fields = (
            _parse_marked_string(fields[_STRING_MARKER + name]).alias(name)
            for name in _TEXT_FIELDS
        )
        values = F.transform(
            F.array(*(fields[_STRING_MARKER + name] for name in sensors)).cast(
                "array<string>"
            ),
            _parse_number,
        )
        return F.struct(
            *text_fields, values.alias("sensors"), F.lit(False).alias("well_typed")
        )

    marked_fields = "".join(
        f"`{_STRING_MARKER}{name}`: string, " for name in (*_TEXT_FIELDS, *sensors)
    )
    return _parse_marked(
        payload, f"struct<{marked_fields}`end`: string>", extract_fields
    )


def _parse_marked(
    payload: Column, object_type: str, build: Callable[[Column], Column]
) -> Column:
    """Mark a payload's strings, parse it as `object_type` and apply `build`; return null unless it is one object."""
    # Without escapes, every quote opens or closes a string, and a marker after a closing quote is just whitespace.
    marked = F.when(
        payload.contains("\\"),
        F.regexp_replace(payload, _STRING_LITERAL_PATTERN, f'"{_STRING_MARKER}$1'),
    )
    marked = marked.otherwise(
        F.replace(payload, F.lit('"'), F.lit(f'"{_STRING_MARKER}'))
    )
    envelope = F.concat(F.lit('{"items": ['), marked, F.lit(', {"end": true}]}'))

    def unwrap_envelope(parsed: Column) -> Column:
        fields = F.get(parsed["items"], 0)
        sentinel = F.get(parsed["items"], 1)
        return F.when(
            parsed["fault"].isNull() & fields.isNotNull() & sentinel["end"].isNotNull(),
            build(fields),
        )

    return _let(
        F.from_json(
            envelope, f"items array<{object_type}>, fault string", _STRICT_JSON_OPTIONS
        ),
        unwrap_envelope,
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once, however often `body` uses it."""
    return F.transform(F.array(value), body)[0]


def _parse_marked_string(text: Column) -> Column:
    return F.when(text.startswith(_STRING_MARKER), F.substr(text, F.lit(2)))


def _parse_number(text: Column) -> Column:
    return F.when(~text.startswith(_STRING_MARKER), text).try_cast("double")
