"""Strict parsing and type validation of a single CSV record.

``from_csv`` tolerates malformed quotes and accepts numbers such as ``+5`` or ``1e3``. A load must
reject those, so records are parsed with regular expressions instead.
"""

from cohortlens.functions.numbers import finite_or_null
from cohortlens.functions.sqltext import literal

# Possessive quantifiers keep matching linear and non-recursive regardless of record length.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'
_RECORD = literal(rf"\A{_FIELD}(?:,{_FIELD})*+\z")
_FIELD_AND_COMMA = literal(f"({_FIELD}),")
_INTEGER = literal(r"\A-?[0-9]++\z")
_DECIMAL = literal(r"\A-?[0-9]++(?:\.[0-9]++)?\z")


def split_record(record: str) -> str:
    """Split a record into unquoted fields, or return null if its quoting is malformed."""
    unquoted = """replace(substring(field, 2, length(field) - 2), '""', '"')"""
    return f"""CASE
        WHEN NOT contains({record}, '"') THEN split({record}, ',', -1)
        WHEN {record} RLIKE {_RECORD} THEN transform(
            regexp_extract_all(concat({record}, ','), {_FIELD_AND_COMMA}, 1),
            field -> IF(startswith(field, '"'), {unquoted}, field))
        END"""


def fields_match_types(fields: str, types: str) -> str:
    """Check that there is one field per SQL type name and each is empty or valid for its type.

    A number is an optional minus sign followed by ASCII digits. A double may also have a decimal
    point followed by more digits.
    """
    is_valid = f"""field = '' OR CASE type
        WHEN 'int' THEN field RLIKE {_INTEGER} AND try_cast(field AS INT) IS NOT NULL
        WHEN 'bigint' THEN field RLIKE {_INTEGER} AND try_cast(field AS BIGINT) IS NOT NULL
        WHEN 'double' THEN field RLIKE {_DECIMAL}
            AND {finite_or_null("try_cast(field AS DOUBLE)")} IS NOT NULL
        ELSE true END"""
    field_checks = f"zip_with({fields}, {types}, (field, type) -> {is_valid})"
    return f"(size({fields}) = size({types}) AND NOT array_contains({field_checks}, false))"
