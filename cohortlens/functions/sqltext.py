"""Helpers for quoting and building SQL expression strings."""

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr


def ident(name: str) -> str:
    """Quote a column name."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> str:
    """Quote column names and join them with commas."""
    return ", ".join(map(ident, names))


def literal(text: str) -> str:
    """Quote a string literal so that Spark neither unescapes it nor substitutes ``${variable}``."""
    return "'" + re.sub(r"(['\\{])", r"\\\1", text) + "'"


def quote_literals(values: Iterable[str]) -> str:
    """Quote string literals and join them with commas."""
    return ", ".join(map(literal, values))


def number(value: float | None) -> str:
    """Convert a Python number or None to a SQL double without losing precision."""
    return "double(NULL)" if value is None else f"double('{value}')"


def within(value: str, bounds: tuple[float, float]) -> str:
    """Build a predicate that checks whether ``value`` is within ``bounds`` (inclusive)."""
    return f"({value} BETWEEN {bounds[0]} AND {bounds[1]})"


def choose(key: str, branches: Mapping[str, str]) -> str:
    """Build a CASE expression that selects the branch for the string ``key``, or else null."""
    cases = " ".join(
        f"WHEN {literal(name)} THEN {value}" for name, value in branches.items()
    )
    return f"CASE {key} {cases} END"


def over(partition_keys: Iterable[str], order_by: str = "") -> str:
    """Build an OVER clause partitioned by ``partition_keys``, with optional ordering."""
    partition_by = quote_identifiers(partition_keys)
    clauses = [
        partition_by and f"PARTITION BY {partition_by}",
        order_by and f"ORDER BY {order_by}",
    ]
    return f"OVER ({' '.join(clauses).strip()})"


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to columns, for methods that do not accept expression strings."""
    return [expr(expression) for expression in expressions]
