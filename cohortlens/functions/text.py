"""Normalising and decoding of personality codes."""

from collections.abc import Mapping

from cohortlens.functions.sqltext import choose, literal

_SPACE = r"\p{IsWhite_Space}"
_OUTER_SPACE = literal(rf"\A{_SPACE}+|{_SPACE}+\z")
_WORD = literal(rf"([^-{_SPACE}])[^-{_SPACE}]*")


def normalize_code(code: str) -> str:
    """Uppercase a code and trim leading and trailing Unicode whitespace."""
    return f"upper(regexp_replace({code}, {_OUTER_SPACE}, ''))"


def initials(words: str) -> str:
    """Return the uppercase initials of words separated by hyphens or whitespace."""
    return f"upper(array_join(regexp_extract_all({words}, {_WORD}, 1), ''))"


def trait_at(code: str, position: int, traits: Mapping[str, str]) -> str:
    """Map the letter at ``position`` of a code to its trait, ignoring case; null if unknown."""
    letter = f"upper(substring({code}, {position}, 1))"
    return choose(
        letter, {initial: literal(trait) for initial, trait in traits.items()}
    )
