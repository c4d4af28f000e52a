import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cohortlens.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    find_leaks,
    build_hamming_index,
    probe_hamming_index,
)
from cohortlens.llm.window_simhash import window_fingerprints
from tests.compare import assert_same_rows
from tests.llm.corpus import make_documents, make_df, edge_case_rows, random_text


def make_benchmark(spark, rows):
    return make_df(spark, rows, item_id=pa.int64(), text=pa.string())


def test_window_fingerprints_match_bitwise_majority(spark):
    def bitwise_majority(hashes):
        bit_counts = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0)
        return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()

    rng = np.random.default_rng(1)
    widths = [4, 12, 36, 64]
    rows = [(size, rng.integers(-(2**63), 2**63, size)) for size in (0, 3, 4, 40, 75)]
    rows.append((70, np.full(70, -1)))
    hashed = make_df(spark, rows, key=pa.int64(), hashes=pa.list_(pa.int64()))
    expected = [
        (key, start, width, bitwise_majority(hashes[start : start + width]))
        for key, hashes in rows
        for width in widths
        for start in range(0, len(hashes) - width + 1, 3)
    ]
    assert_same_rows(window_fingerprints(hashed, ["key"], widths, 3), expected)


def test_hamming_index_finds_exactly_the_fingerprints_within_radius(spark):
    rng = random.Random(1)
    target = -0x0123_4567_89AB_CDEF

    def flip_random_bits(num_bits):
        flipped = target ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))
        return (flipped + 2**63) % 2**64 - 2**63

    column_types = {"width": pa.int32(), "fingerprint": pa.int64()}
    index = build_hamming_index(make_df(spark, [(8, target)], **column_types), 7)
    rows = [(n, 8, flip_random_bits(n % 10)) for n in range(2000)] + [(-1, 12, target)]
    actual = (
        probe_hamming_index(
            make_df(spark, rows, n=pa.int64(), **column_types), index, 7
        )
        .select("n")
        .distinct()
    )
    assert_same_rows(actual, [(n,) for n in range(2000) if n % 10 <= 7])


def test_detects_items_across_lengths_and_offsets(spark):
    items = {size: random_text(size, size) for size in (12, 15, 18, 37, 66, 150)}
    rows = edge_case_rows()
    expected = [(doc_id, False, []) for doc_id, _ in edge_case_rows()]
    for size, item in items.items():
        for offset in range(5):
            reformatted = item.upper().replace(" ", ",\n", offset)
            rows.append(
                (
                    size,
                    f"{random_text(offset, offset)} {reformatted} {random_text(7, offset % 2 * 30)}",
                )
            )
            expected.append((size, True, [size]))
        rows.append(
            (-size, random_text(3, 30) + " " + " ".join(item.split()[: size // 2]))
        )
        rows.append((-size, " ".join(reversed(item.split()))))
        expected += [(-size, False, [])] * 2
    rows += [(None, f"{items[12]} {items[37]}")] * 2
    expected += [(None, True, [12, 37])] * 2
    benchmark_rows = [
        *items.items(),
        (12, items[12]),
        (1, None),
        (2, ""),
        (3, "lowest id"),
    ]
    report = contamination_report(
        make_documents(spark, rows), make_benchmark(spark, benchmark_rows)
    )
    assert_same_rows(report.drop("similarity"), expected)


def test_weighted_similarity_with_sharded_index(spark, as_if_large):
    prompt = random_text(1, 24)
    question = random_text(2, 56).split()
    short_item = random_text(3, 5)
    benchmark_rows = [
        (1, f"{prompt} {' '.join(question)}"),
        (2, f"{prompt} {random_text(4, 56)}"),
        (None, short_item),
    ]
    question[30] = "edited"
    rows = [
        (1, f"one two {prompt} {' '.join(question)}"),
        (2, prompt),
        (3, f"one {short_item}"),
    ]
    leaks = find_leaks(
        make_documents(spark, rows),
        make_benchmark(spark, benchmark_rows),
        index_rows=1500,
    )
    shared_weight = math.log(1 + 3 / 2)
    unique_weight = math.log(1 + 3)
    similarity = (20 * shared_weight + 51 * unique_weight) / (
        20 * shared_weight + 56 * unique_weight
    )
    expected = [(1, 1, similarity), (3, None, 1.0)]
    assert_same_rows(leaks.select("doc_id", "item_id", "similarity"), expected)


def brute_force_leaks(rows, items, threshold: float, shingle_size: int):
    """Yield document-item pairs whose best span has IDF-weighted shingle overlap >= ``threshold``.

    Assumes the texts contain only plain lowercase words.
    """

    def get_shingles(text):
        words = text.split()
        return [
            tuple(words[n : n + shingle_size])
            for n in range(len(words) - shingle_size + 1)
        ]

    item_freq = Counter(
        shingle for _, text in items for shingle in set(get_shingles(text))
    )
    for item_id, item in items:
        weights = {
            shingle: math.log1p(len(items) / item_freq[shingle])
            for shingle in get_shingles(item)
        }
        span_length = len(item.split()) + shingle_size + 1
        for doc_id, text in rows:
            doc_shingles = get_shingles(text)
            overlaps = (
                weights.keys() & doc_shingles[n : n + span_length]
                for n in range(len(doc_shingles))
            )
            max_weight = max(
                (sum(map(weights.get, overlap)) for overlap in overlaps), default=0
            )
            if (similarity := max_weight / sum(weights.values())) >= threshold:
                yield doc_id, item_id, similarity


@pytest.mark.parametrize(
    "options",
    [{}, {"similarity": 0.47, "shingle_words": 6, "radius": 3, "index_rows": 1000}],
)
def test_detects_all_edited_copies_meeting_threshold(spark, options):
    items = [(size, random_text(size, size)) for size in (16, 27, 33, 41, 58, 90)]
    items += [(n, f"{random_text(1, 20)} {random_text(n, 31)}") for n in (2, 3)]
    texts = []
    # The items and their corrupted copies are synthetic.
    for _, item in items:
        words = item.split()
        for count in (1, 3, 4, 5, 9, 14):
            new_words = random_text(500 + len(texts), count).split()
            variants = [words[count:], words[:-count], words[count:] + words[:count]]
            for pos in (len(words) // 3, len(words) // 2):
                prefix, suffix = words[:pos], words[pos + count :]
                variants += [
                    prefix + new_words + words[pos:],
                    prefix + new_words + suffix,
                    prefix + suffix,
                ]
            texts += map(" ".join, variants)
    rows = [
        (
            n,
            f"{random_text(1000 + n, n % 7)} {text} {random_text(2000 + n, n % 2 * 20)}",
        )
        for n, text in enumerate(texts)
    ]
    threshold = options.get("similarity", 0.8)
    shingle_size = options.get("shingle_words", 5)
    expected = list(brute_force_leaks(rows, items, threshold, shingle_size))
    assert len(rows) / 3 < len({doc_id for doc_id, _, _ in expected}) < len(rows)
    leaks = find_leaks(
        make_documents(spark, rows), make_benchmark(spark, items), **options
    )
    assert leaks.count() == len(expected)
    assert_same_rows(leaks.select("doc_id", "item_id", "similarity"), expected)


def test_item_sized_windows_match_within_hamming_distance_seven(spark):
    # The item and its corrupted copies are synthetic.
    item = random_text(1, 59).split()
    rows = [
        (
            n,
            " ".join(
                item[:n] + random_text(100 + n, 6).split()[: n % 7] + item[n + n % 7 :]
            ),
        )
        for n in range(42)
    ]
    docs = make_documents(spark, rows)
    hashed = docs.selectExpr(
        "doc_id", "transform(split(text, ' '), w -> xxhash64(w)) AS hashes"
    )
    windows = window_fingerprints(hashed, ["doc_id"], [56], 1).collect()
    item_fingerprints = [row.fingerprint for row in windows if row.doc_id == 0]
    min_distances = {
        row.doc_id: min(
            ((row.fingerprint ^ other) % 2**64).bit_count()
            for other in item_fingerprints
        )
        for row in windows
        if row.start == 0
    }
    assert {0, 7} <= set(min_distances.values()) and max(min_distances.values()) > 7
    leaks = find_leaks(docs, make_benchmark(spark, [(1, " ".join(item))]))
    expected = [
        (n, distance if distance <= 7 else None)
        for n, distance in min_distances.items()
    ]
    assert_same_rows(leaks.select("doc_id", "distance"), expected)


def test_empty_tables(spark):
    docs = make_documents(spark, [(1, random_text(1, 20)), (None, None)])
    assert_same_rows(drop_contaminated(docs, make_benchmark(spark, [])), docs)
    assert (
        drop_contaminated(
            docs.limit(0), make_benchmark(spark, [(1, random_text(1, 9))])
        ).count()
        == 0
    )
