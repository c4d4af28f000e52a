"""Reference implementations of the queries in DuckDB SQL.

Each is stored in the ``sql`` directory next to the code it describes, and the tests compare the
two. They favour clarity over speed. A file declares its dependencies in a ``-- uses:`` line. It
can also inline another definition as ``{{name}}`` to run it against tables it has redefined.
"""

import re
from functools import cache
from importlib.resources import files

_PACKAGES = ("plans", "jobs", "streaming")
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_PLACEHOLDER_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def sql_definition(name: str) -> str:
    """Build a self-contained query for ``name`` that reads views named after the HR tables."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_sql_files()[cte]})" for cte in _resolve_dependencies(name)
    )
    ctes = _PLACEHOLDER_PATTERN.sub(lambda match: sql_definition(match[1]), ctes)
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(_load_sql_files()[name])
        for dep in line.split(", ")
    ]
    all_deps = [cte for dep in direct_deps for cte in _resolve_dependencies(dep)]
    return list(dict.fromkeys([*all_deps, name]))


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in _PACKAGES
        for file in (files("cohortlens") / package / "sql").iterdir()
    }
