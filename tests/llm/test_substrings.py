import random

import pytest

from cohortlens.llm.substrings import remove_repeated_spans
from tests.compare import assert_same_rows
from tests.llm.corpus import make_documents, edge_case_rows, random_text, split_words


def brute_force_kept_words(rows, window: int) -> list[tuple]:
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        words, removed_indices = split_words(text), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed_indices.update(range(start, start + window))
            seen.add(ngram)
        kept_words = [word for i, word in enumerate(words) if i not in removed_indices]
        results[doc_id, text] = (
            doc_id,
            len(words),
            len(removed_indices),
            " ".join(kept_words),
        )
    return [results[row] for row in rows]


def assert_equals_brute_force(spark, rows, window, **options):
    cleaned = remove_repeated_spans(
        make_documents(spark, rows), window=window, **options
    ).collect()
    actual = [
        (r.doc_id, r.n_words, r.n_removed, " ".join(split_words(r.text)))
        for r in cleaned
    ]
    assert_same_rows(actual, brute_force_kept_words(rows, window))


def test_handles_shared_passages_duplicates_and_edge_cases(spark):
    passage = random_text(1, 60).split()
    rows = [
        (
            50 - n,
            f"{random_text(n, n)} {' '.join(passage[n // 2 : 14 + n])} {random_text(100 + n, 9)}",
        )
        for n in range(2, 40)
    ]
    rows += [(60, " ".join(passage * 3)), (61, "ha " * 90), (None, "\t".join(passage))]
    assert_equals_brute_force(spark, rows + edge_case_rows(), 20)


@pytest.mark.parametrize("window", [1, 11])
def test_matches_brute_force_with_skewed_routing_keys(spark, as_if_large, window):
    rng = random.Random(window)
    rows = [(n, " ".join(rng.choices("ab", k=rng.randrange(50)))) for n in range(40)]
    rows += [(100 + n, random_text(5, 15)) for n in range(60)]
    assert_equals_brute_force(spark, rows, window, route_rows=12)


def test_preserves_whitespace_outside_removed_spans(spark):
    rows = [(1, "a b c d"), (2, " x\ty\na  b c\nz b c d")]
    cleaned = (
        remove_repeated_spans(make_documents(spark, rows), window=3)
        .filter("doc_id = 2")
        .first()
    )
    assert cleaned.text == " x\ty\nz "
    assert [tuple(span) for span in cleaned.spans] == [(2, 5), (6, 9)]


def test_empty_table(spark):
    assert remove_repeated_spans(make_documents(spark, [])).count() == 0
