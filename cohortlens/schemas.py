"""Schemas, unique keys and partitioning for the HR tables."""

from collections.abc import Mapping
from dataclasses import dataclass

# Maps each organisation dimension to the name of its lookup table.
_LOOKUP_NAMES = {
    "company": "dim_companies",
    "area": "dim_areas",
    "position": "dim_positions",
    "department": "dim_departments",
    "division": "dim_divisions",
    "directorate": "dim_directorates",
    "grade": "dim_grades",
    "education": "dim_education",
    "major": "dim_majors",
}
DIMENSIONS = tuple(_LOOKUP_NAMES)


class SchemaError(ValueError):
    """Raised when an input does not match its declared columns, types or keys."""


@dataclass(frozen=True)
class Table:
    """A table definition: columns and their SQL types, unique keys and partition column."""

    name: str
    columns: Mapping[str, str]
    unique_keys: tuple[tuple[str, ...], ...] = ()
    partition_by: str | None = None

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{column}` {dtype}" for column, dtype in self.columns.items()
        )

    @property
    def primary_key(self) -> tuple[str, ...]:
        return self.unique_keys[0]


EMPLOYEES = Table(
    "employees",
    {
        "employee_id": "string",
        "fullname": "string",
        "nip": "string",
        **{f"{dimension}_id": "bigint" for dimension in DIMENSIONS},
        "years_of_service_months": "int",
    },
    unique_keys=(("employee_id",),),
)
PROFILES = Table(
    "profiles_psych",
    {
        "employee_id": "string",
        "pauli": "double",
        "faxtor": "double",
        "disc": "string",
        "disc_word": "string",
        "mbti": "string",
        "iq": "double",
        "gtq": "int",
        "tiki": "int",
    },
    unique_keys=(("employee_id",),),
)
PAPI = Table(
    "papi_scores",
    {"employee_id": "string", "scale_code": "string", "score": "int"},
    unique_keys=(("employee_id", "scale_code"),),
)
STRENGTHS = Table(
    "strengths",
    {"employee_id": "string", "rank": "int", "theme": "string"},
    unique_keys=(("employee_id", "rank"),),
)
PERFORMANCE = Table(
    "performance_yearly",
    {"employee_id": "string", "year": "int", "rating": "int"},
    unique_keys=(("employee_id", "year"),),
    partition_by="year",
)
COMPETENCIES = Table(
    "competencies_yearly",
    {"employee_id": "string", "pillar_code": "string", "year": "int", "score": "int"},
    unique_keys=(("employee_id", "pillar_code", "year"),),
    partition_by="year",
)
DIM_VALUES = Table(
    "dim_values",
    {"dim_id": "bigint", "dimension": "string", "name": "string"},
    unique_keys=(("dimension", "dim_id"), ("dimension", "name")),
)
DIMENSION_TABLES = {
    dimension: Table(name, {f"{dimension}_id": "bigint", "name": "string"})
    for dimension, name in _LOOKUP_NAMES.items()
}
PILLARS = Table(
    "dim_competency_pillars",
    {"pillar_code": "string", "pillar_label": "string"},
    unique_keys=(("pillar_code",),),
)
VARIABLE_MAP = Table(
    "map_tgv",
    {
        "sub_tv": "string",
        "tv": "string",
        "meaning": "string",
        "behavior_example": "string",
        "tgv": "string",
        "note": "string",
    },
    unique_keys=(("sub_tv",),),
)
BENCHMARKS = Table(
    "talent_benchmarks",
    {
        "job_vacancy_id": "string",
        "role_name": "string",
        "job_level": "string",
        "role_purpose": "string",
        "selected_talent_ids": "array<string>",
        "weights_config": "string",
        "created_at": "timestamp_ntz",
    },
    unique_keys=(("job_vacancy_id",),),
)
REQUESTS = Table(
    "vacancy_requests",
    {
        "request_id": "bigint",
        "job_vacancy_id": "string",
        "role_name": "string",
        "job_level": "string",
        "role_purpose": "string",
        "rating_year": "int",
        "requested_at": "timestamp_ntz",
    },
)
EXPORT_LINES = Table(
    "hr_export_lines",
    {
        "line_id": "bigint",
        "source_site": "string",
        "target_table": "string",
        "exported_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        "csv_line": "string",
    },
    unique_keys=(("line_id",),),
)

CHILD_TABLES = (PROFILES, PAPI, STRENGTHS, PERFORMANCE, COMPETENCIES)
EXPORT_TARGETS = (EMPLOYEES, *CHILD_TABLES)
STORE_TABLES = (*EXPORT_TARGETS, DIM_VALUES, PILLARS, VARIABLE_MAP, BENCHMARKS)
