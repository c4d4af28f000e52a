import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from cohortlens.llm.components import connected_components
from cohortlens.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    make_documents,
    make_df,
    lower_ascii,
    edge_case_rows,
    random_text,
    split_words,
)


def brute_force_fingerprint(text: str | None) -> int:
    words = split_words(lower_ascii(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_components(rows) -> list[tuple]:
    fingerprints = [brute_force_fingerprint(text) for _, text in rows]
    groups = []
    for fp in set(fingerprints):
        linked = [
            group
            for group in groups
            if any((fp ^ other).bit_count() <= 3 for other in group)
        ]
        groups = [group for group in groups if group not in linked] + [
            {fp}.union(*linked)
        ]
    component_ids = {}
    for group in groups:
        ids = [
            row[0]
            for row, fp in zip(rows, fingerprints)
            if fp in group and row[0] is not None
        ]
        component_ids |= dict.fromkeys(group, min(ids, default=None))
    return [
        (row[0], f"{fp:016x}", component_ids[fp]) for row, fp in zip(rows, fingerprints)
    ]


def make_near_duplicate_chain(count: int) -> list[tuple[int, str]]:
    """Generate texts that each differ from the previous by one word, forming chained components."""
    words = random_text(1, 220).split()
    rng = random.Random(2)
    rows = []
    for doc_id in rng.sample(range(count), count):
        words[rng.randrange(len(words))] = f"Word{doc_id}"
        rows.append((doc_id, " ".join(words)))
    return rows


@pytest.mark.parametrize("bucket_rows", [1024, 8])
def test_near_duplicate_groups_match_brute_force(spark, bucket_rows):
    rows = make_near_duplicate_chain(150) + edge_case_rows()
    groups = near_duplicate_groups(
        make_documents(spark, rows), bucket_rows=bucket_rows
    ).collect()
    expected = brute_force_components(rows)
    assert 15 < len({row[2] for row in expected}) < 100
    actual = [
        (row.doc_id, f"{row.fingerprint % 2**64:016x}", row.component_id)
        for row in groups
    ]
    assert_same_rows(actual, expected)


def test_connected_components_of_path_and_star_graphs(spark, as_if_large):
    path = random.Random(3).sample(range(8), 8)
    edges = [*zip(path, path[1:]), *((500, leaf) for leaf in range(100, 140))]
    actual = connected_components(
        make_df(spark, edges, node=pa.int64(), parent=pa.int64())
    )
    expected = [(n, 0) for n in range(1, 8)] + [
        (n, 100) for n in [*range(101, 140), 500]
    ]
    assert_same_rows(actual, expected)


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    text = random_text(1, 50, "abcdef")
    other = random_text(2, 50)
    rows = [
        (None, text),
        (4, text.upper()),
        (7, text),
        (5, other),
        (5, other),
        (8, None),
        (9, ""),
    ]
    docs = make_documents(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert_same_rows(
        deduped_df, make_documents(spark, [(4, text.upper()), (5, other), (8, None)])
    )


def test_empty_table(spark):
    assert drop_near_duplicates(make_documents(spark, [])).count() == 0
