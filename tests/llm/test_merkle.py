from hashlib import sha256

import pytest

from cohortlens.llm.merkle import fingerprint_documents, locate_edits
from tests.llm.corpus import make_documents, edge_case_rows, random_text


def brute_force_root(text: str | None) -> str:
    def digest(*parts):
        return sha256(",".join(parts).encode()).hexdigest()

    sections, current_section = [], []
    for line in (text or "").split("\n"):
        delimited = (
            line.replace(". ", ". \n").replace("! ", "! \n").replace("? ", "? \n")
        )
        chunks = [
            s[pos : pos + 256]
            for s in delimited.split("\n")
            for pos in range(0, len(s), 256)
        ]
        leaves = [f"{digest(chunk)}{len(chunk)}" for chunk in chunks]
        current_section.append(digest("sentences", *leaves))
        if not line or current_section[-1][0] in "01":
            sections, current_section = [*sections, current_section], []
    hashes = [
        digest("paragraphs", *section)
        for section in [*sections, current_section]
        if section
    ]
    return digest("sections", *hashes)


def test_root_hashes_match_brute_force_and_are_unique_per_text(spark):
    rows = edge_case_rows() + list(
        enumerate(["a\nb", "b\na", "a\nb\n", "a b", "a. b! ", "a. b!", "\n"])
    )
    actual = (
        fingerprint_documents(make_documents(spark, rows))
        .select("doc_id", "fingerprint")
        .collect()
    )
    assert actual == [(doc_id, brute_force_root(text)) for doc_id, text in rows]
    assert len({row.fingerprint for row in actual}) == len(
        {text or "" for _, text in rows}
    )


def test_tree_diff_locates_edits(spark):
    lines = [f"{random_text(n, 6)}. {random_text(-n - 100, 6)}." for n in range(60)]
    edited = ["inserted", *lines[:20], lines[20] + " More.", *lines[21:40], *lines[41:]]
    before = [
        (1, "\n".join(lines)),
        (2, "so"),
        (3, "aaa. bbb"),
        (4, "a\nb"),
        (5, "x"),
        (6, None),
    ]
    after = [
        (1, "\n".join(edited)),
        (2, "so"),
        (3, "aaa. ccc"),
        (4, "b\na"),
        (None, "y"),
        (6, ""),
    ]
    trees = (
        fingerprint_documents(make_documents(spark, rows * 2))
        for rows in (before, after)
    )
    edits = {row.doc_id: row[1:] for row in locate_edits(*trees).collect()}
    assert edits == {
        1: (pytest.approx(0.98, abs=0.01), [20, 40], [0, 21]),
        3: (pytest.approx(2 * 5 / (8 + 8 + 2)), [0], [0]),
        4: (pytest.approx(2 * 2 / (2 + 2 + 2)), [], []),
        5: (0, [0], [0]),
    }


def test_empty_table(spark):
    trees = fingerprint_documents(make_documents(spark, []))
    assert locate_edits(trees, trees).count() == 0
