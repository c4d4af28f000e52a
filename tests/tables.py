"""Small HR tables for tests. All people, scores and export lines are synthetic."""

import random
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cohortlens import schemas
from cohortlens.catalog import PERSONALITY_CODES, Catalog

ALL_TABLES = (*schemas.STORE_TABLES, schemas.REQUESTS, schemas.EXPORT_LINES)
NOON = datetime(2026, 10, 1, 12)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def write_tables(data_dir: Path, **rows_by_table: Iterable[tuple | Mapping]) -> str:
    """Write all HR tables and return the directory. Tables with no rows supplied are empty."""
    assert set(rows_by_table) <= {table.name for table in ALL_TABLES}
    for table in ALL_TABLES:
        add_file(data_dir, table, rows_by_table.get(table.name, []))
    return str(data_dir)


def add_file(
    data_dir: Path | str, table: schemas.Table, rows: Iterable[tuple | Mapping]
) -> None:
    """Append a Parquet part file to a table. Columns missing from a row are null."""
    schema = pa.schema(
        (name, _ARROW_TYPES[dtype]) for name, dtype in table.columns.items()
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(table.columns, row))
        for row in rows
    ]
    table_dir = Path(data_dir) / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    name = f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    pq.write_table(pa.Table.from_pylist(records, schema), table_dir / name)


def make_export_lines(
    *lines: tuple[str | None, str | None], first_id: int = 1
) -> list[tuple]:
    """Build export lines with sequential IDs from (target table, text) pairs."""
    return [
        (line_id, "site", target, NOON, NOON, text)
        for line_id, (target, text) in enumerate(lines, first_id)
    ]


def generate_edge_case_rows(seed: int = 1, staff: int = 90) -> dict[str, list]:
    """Generate adversarial rows that satisfy only the tables' guaranteed constraints."""
    return _EdgeCaseRowGenerator(random.Random(seed), staff).tables()


class _EdgeCaseRowGenerator:
    def __init__(self, rng: random.Random, staff: int):
        self.rng = rng
        self.ids = [
            "",
            "e1",
            "E1 ",
            "É",
            "O'Neil",
            "😀",
            "\uffee",
            *(f"E{n}" for n in range(staff)),
        ]
        self.scales = list(Catalog.scales[:5])
        self.themes = list(Catalog.themes[:9])
        self.pillars = list(Catalog.pillars[:4])
        self.roles = ["Clerk", "Lead, Nights", "Clerk", "Unfilled"]

    def tables(self) -> dict[str, list]:
        size = len(self.ids)
        return {
            "employees": [self.employee(id_) for id_ in self.ids],
            "profiles_psych": [self.profile(id_) for id_ in [*self.ids[:-8], "ghost"]],
            "papi_scores": [self.papi(self.anyone()) for _ in range(8 * size)],
            "strengths": [self.strength(self.anyone()) for _ in range(8 * size)],
            "performance_yearly": [
                self.rating(self.anyone()) for _ in range(12 * size)
            ],
            "competencies_yearly": [
                self.competency(self.anyone()) for _ in range(12 * size)
            ],
            "dim_values": self.dim_values(),
            "dim_competency_pillars": [
                (code, f'The "{code}" pillar') for code in self.pillars[:3]
            ],
            "map_tgv": self.variable_map(),
            "talent_benchmarks": self.benchmarks(),
            "vacancy_requests": [self.request(n) for n in range(40)] * 2,
            "hr_export_lines": self.lines(5 * size),
        }

    def pick(self, typical, *edge_cases):
        """Return a ``typical`` value 80% of the time, otherwise null or one of ``edge_cases``."""
        return self.rng.choice(
            list(typical) if self.rng.random() < 0.8 else [None, *edge_cases]
        )

    def anyone(self):
        """Return an employee ID for a child row. One hot key accounts for a third of the rows."""
        return (
            "E0"
            if self.rng.random() < 1 / 3
            else self.pick(self.ids, "ghost", "new1", "new2")
        )

    def moment(self):
        return self.pick(NOON + timedelta(hours=12 * n) for n in range(4))

    def employee(self, id_):
        name = self.pick(["Ada", 'Bo "B" Li', "Cruz, Dee"], " ", "名前")
        dim_ids = (self.pick([1, 2, 3], 0, 2**40) for _ in schemas.DIMENSIONS)
        return (
            id_,
            name,
            self.pick(["007", "8"]),
            *dim_ids,
            self.pick(range(0, 300, 7), -5, 9000),
        )

    def profile(self, id_):
        edge_case_scores = float("nan"), float("inf"), float("-inf"), 0.0, -3.0
        edge_case_mbti = "", "ENXP", "INTJ-A", "ESTJ\t", "unknown"
        return (
            id_,
            self.pick(
                [round(self.rng.uniform(1, 100), 8)], *edge_case_scores, 1e-7, 1e12
            ),
            self.pick([0.1], float("nan")),
            self.pick(
                ["DI", "sc", " CD ", "DD", None],
                "",
                "D",
                "\tDI",
                "D?",
                "DIS",
                "\u00a0IS",
            ),
            self.pick(
                ["Driving-Careful", "steady  inspiring"], "", "-", "\u2003calm - Direct"
            ),
            self.pick(["INTJ", " entp ", "ESFJ", "ISFP"], *edge_case_mbti),
            self.pick([80.0, 99.5, 110.0, 140.0], *edge_case_scores, 79.9, 1100.0),
            self.pick(range(10, 50), -4, 2**31 - 1),
            self.pick([0, 0, 0, 3, 10]),
        )

    def papi(self, id_):
        return (
            id_,
            self.pick(self.scales, "papi_01", "Papi_99", ""),
            self.pick(range(1, 10), 0, 10),
        )

    def strength(self, id_):
        return (
            id_,
            self.pick(range(1, 8), 99, -1),
            self.pick(self.themes, "anchor", "Anchor ", ""),
        )

    def rating(self, id_):
        year = self.pick([2021, 2023, 2024, 2025, 2025], -1)
        return id_, year, self.pick(range(1, 6), 0, 0, 0, 5)

    def competency(self, id_):
        pillar = self.pick(self.pillars, "adp", "LONG", "")
        score = self.pick([99] if pillar == "adp" else range(1, 6), None, 0, 99)
        return id_, pillar, self.pick([2024, 2025]), score

    def dim_values(self):
        names = {
            name: ["Zeta", "None", 'é, "x"', "spare"] for name in schemas.DIMENSIONS
        }
        return [
            (dim_id, dimension, name)
            for dimension, values in {**names, "position": self.roles}.items()
            for dim_id, name in enumerate(values, 1)
        ]

    def variable_map(self):
        traits = {
            trait: code.upper()
            for code, layout in PERSONALITY_CODES.items()
            for traits_by_letter in layout
            for trait in traits_by_letter.values()
            if trait != "Feeling"
        }
        tests = {
            "IQ a": "IQ",
            "IQ b": "IQ",
            "GTQ": "GTQ",
            "TIKI": "TIKI",
            "Pauli": "Pauli",
        }
        scales = dict.fromkeys(self.scales[:4], "PAPI")
        themes = dict.fromkeys(self.themes[:8], "Strengths")
        notes = [None, None, " INVERSE scale ", "not an inverse scale"]
        return [
            (
                name,
                test,
                None,
                None,
                self.rng.choice("ABCDEFGHIJK"),
                self.rng.choice(notes),
            )
            for name, test in {
                **traits,
                **tests,
                **scales,
                **themes,
                "Papi_05": "Other",
            }.items()
        ]

    def benchmarks(self):
        cohorts = [
            [*self.ids[:30], "E0", "E0", None, "nobody", "ghost"],
            self.ids[40:41],
            self.ids[-3:],
            ["new1"],
            self.ids[50:54],
            [],
            None,
        ]
        configs = [
            '{"A": 2, "A": 3, "B": "4", "C": -1, "D": 0, "E": [1], "F": 1.5e1, "G": 2, "G": null}',
            '{"A": 2} and more',
            "{" + ", ".join(f'"{group}": 0' for group in "ABCDEFGHIJK") + "}",
            '[{"A": 5}]',
            '{"A": {"x": 1, "x": 2}, "B": 0.25, "C": true, "d": 7, "E": "a\\":b"}',
            "",
            None,
        ]
        vacancies = ["JV001", "007", "", "a/b=é", "JV005", "JV006", "JV007"]
        return [
            (
                vacancy,
                "Clerk",
                self.pick(["Entry"]),
                "purpose",
                cohort,
                config,
                self.moment(),
            )
            for vacancy, cohort, config in zip(vacancies, cohorts, configs)
        ]

    def request(self, id_):
        vacancy = self.pick(["JV001", "JV006", "N1", "N2", "N3"])
        role = self.pick(self.roles, "clerk")
        year = self.pick([2022, 2023, 2025])
        return (
            id_,
            vacancy,
            role,
            self.pick([f"L{id_}"]),
            f"P{id_}",
            year,
            self.moment(),
        )

    def lines(self, count):
        builders = (
            self.employee,
            self.profile,
            self.papi,
            self.strength,
            self.rating,
            self.competency,
        )
        lines = []
        for line_id in self.rng.sample(range(10 * count), count):
            table, build_row = self.rng.choice(
                list(zip(schemas.EXPORT_TARGETS, builders))
            )
            text = ",".join(map(self.field, build_row(self.anyone())))
            # Deliberately corrupted variants of the record.
            header = ",".join(table.columns)
            malformed = (
                "",
                header,
                f"{text},",
                f'"{text}',
                f'x"{text}',
                f"{text}0000000000",
            )
            metadata = (
                self.pick(["north", "south"]),
                self.pick([table.name], "permits"),
                self.moment(),
            )
            received_at = NOON + timedelta(hours=self.rng.choice([24, 36, 100]))
            line = line_id, *metadata, received_at, self.pick([text], *malformed)
            is_duplicate = lines and self.rng.random() < 0.2
            lines.append(
                (line_id, *self.rng.choice(lines)[1:]) if is_duplicate else line
            )
        return lines

    def field(self, value):
        text = "" if value is None else str(value)
        needs_quotes = "," in text or '"' in text or self.rng.random() < 0.1
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text
