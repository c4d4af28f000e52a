"""Assessment metadata: valid ranges, personality codes and organisation-specific names."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field

LABEL = "is_high_performer"
HIGH_RATING = 5

# Valid ranges (inclusive).
RATING_RANGE = (1, 5)
COMPETENCY_RANGE = (1, 5)
PAPI_RANGE = (1, 9)
STRENGTH_RANK_RANGE = (1, 14)
IQ_RANGE = (80, 140)

PILLAR_CODE_LENGTH = 3

# Numeric profile columns, and the variable map's test name for each one used in matching.
TEST_COLUMNS = ("pauli", "faxtor", "iq", "gtq", "tiki")
MATCHED_TESTS = {"iq": "IQ", "gtq": "GTQ", "tiki": "TIKI", "pauli": "Pauli"}

# Letter-to-trait mappings for each position of the MBTI and DISC codes.
DISC_TRAITS = {"D": "Dominance", "I": "Influence", "S": "Steadiness", "C": "Compliance"}
PERSONALITY_CODES = {
    "mbti": (
        {"E": "Extraversion", "I": "Introversion"},
        {"S": "Sensing", "N": "Intuition"},
        {"T": "Thinking", "F": "Feeling"},
        {"J": "Judging", "P": "Perceiving"},
    ),
    "disc": (DISC_TRAITS, DISC_TRAITS),
}

# Organisational dimensions tested for association with high performance.
CONTEXT_DIMENSIONS = (
    "grade",
    "education",
    "directorate",
    "division",
    "department",
    "area",
)

PAPI_SCALE_PREFIX = "Papi_"

_SCALES = tuple(f"{PAPI_SCALE_PREFIX}{number:02d}" for number in range(1, 21))
_PILLARS = ("ADP", "CLB", "CRF", "CUS", "DLV", "GUI", "JDG", "LRN", "OWN", "PLN")
_CURRENT_THEMES = """
    Anchor Architect Beacon Bridge Builder Cartographer Compass Curator Diplomat Envoy Finisher
    Forager Gardener Guardian Herald Host Igniter Inventor Keeper Lantern Mender Mentor Navigator
    Pacer Pilot Ranger Scholar Scout Sculptor Sentinel Sprinter Steward Voyager Weaver
""".split()
_RETIRED_THEMES = ["Drifter", "Juggler", "Tinkerer"]
_BUSINESS_GROUPS = {
    "Reliability": ("strength_Finisher", "comp_DLV"),
    "Invention": ("strength_Voyager", "comp_LRN", "comp_PLN"),
    "Values": ("comp_CUS", "comp_CRF", "area_name"),
    "Teamwork": ("comp_CLB", "comp_ADP"),
    "Reasoning": ("education_name", "comp_JDG"),
    "Drive": ("comp_OWN",),
    "Leading": ("comp_GUI",),
}


class CatalogWarning(UserWarning):
    """The lookup tables contain names missing from the catalog, so their rows are ignored."""


@dataclass(frozen=True)
class Catalog:
    """Organisation-specific test, feature and group names.

    The scales, themes and pillars define the columns of the master table, so a misspelt code in
    the data can never change its schema.

    Attributes:
        papi_test: Name of the work-style test in the variable map.
        strengths_test: Name of the theme-ranking test in the variable map.
        scales: Work-style scales that get a feature column.
        themes: Themes that get a feature column.
        pillars: Competency pillars that get a feature column.
        business_groups: Features in each group of the group-level success formula.
    """

    papi_test: str = "PAPI"
    strengths_test: str = "Strengths"
    scales: Sequence[str] = _SCALES
    themes: Sequence[str] = tuple(sorted(_CURRENT_THEMES + _RETIRED_THEMES))
    pillars: Sequence[str] = _PILLARS
    business_groups: Mapping[str, Sequence[str]] = field(
        default_factory=_BUSINESS_GROUPS.copy
    )

    @classmethod
    def from_json(cls, text: str) -> "Catalog":
        """Parse a catalog from a JSON object, using defaults for omitted attributes."""
        return cls(**json.loads(text))

    def to_json(self) -> str:
        return json.dumps(asdict(self), indent=2, ensure_ascii=False)

    @property
    def names(self) -> dict[str, Sequence[str]]:
        """The tests used in matching, and the scales, themes and pillars used as features."""
        codes = (code.upper() for code in PERSONALITY_CODES)
        tests = (*MATCHED_TESTS.values(), *codes, self.papi_test, self.strengths_test)
        return {
            "test": tests,
            "scale": self.scales,
            "theme": self.themes,
            "pillar": self.pillars,
        }

    def left_out(
        self, variables_by_test: Mapping[str, Sequence[str]], pillars: Sequence[str]
    ) -> list[tuple[str, str]]:
        """Return ``(kind, name)`` for each lookup entry missing from this catalog."""
        lookup_names = {
            "test": variables_by_test,
            "scale": variables_by_test.get(self.papi_test, ()),
            "theme": variables_by_test.get(self.strengths_test, ()),
            "pillar": pillars,
        }
        return [
            (kind, name)
            for kind, catalog_names in self.names.items()
            for name in sorted(set(lookup_names[kind]) - set(catalog_names))
        ]
