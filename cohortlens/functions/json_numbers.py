"""Extraction of numeric values from JSON objects with mixed value types."""

from cohortlens.functions.numbers import finite_or_null
from cohortlens.functions.sqltext import literal

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_KEY_OR_STRING_VALUE = literal(rf'("{_STRING_BODY}"\s*+:)|("){_STRING_BODY}(")')


def number_entries(json: str) -> str:
    """Return an object's ``key`` and ``value`` pairs in order, with null for non-numeric values.

    The result is null unless the input is exactly one valid JSON object.
    """
    # from_json ignores trailing content, so wrap the input in an array, where that is an error.
    is_single_object = f"""{_parse_json_map(json)} IS NOT NULL
        AND json_array_length(concat('[', {json}, ']')) = 1
        AND json_array_length(concat('[', {json}, ',0]')) = 2"""
    # "3" and 3 are indistinguishable when parsed as strings, so blank out string values first.
    masked_json = f"regexp_replace({json}, {_KEY_OR_STRING_VALUE}, '$1$2$3')"
    numeric_value = finite_or_null("try_cast(entry.value AS DOUBLE)")
    return f"""IF({is_single_object},
        transform(map_entries({_parse_json_map(masked_json)}),
                  entry -> named_struct('key', entry.key, 'value', {numeric_value})),
        NULL)"""


def _parse_json_map(json: str) -> str:
    return f"from_json({json}, 'map<string, string>', {_STRICT_JSON_OPTIONS})"
