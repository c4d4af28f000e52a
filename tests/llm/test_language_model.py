import math
import random
from collections import Counter, defaultdict

import pytest

from cohortlens import execution
from cohortlens.llm import language_model
from cohortlens.llm.language_model import (
    DISCOUNT,
    STEPS_PER_DECADE,
    fit_language_model,
    score_documents,
)
from tests.llm.corpus import make_documents, lower_ascii, edge_case_rows, split_words

END, RARE = " end", " rare"


def tokenize(text: str | None) -> list[str]:
    return [*split_words(lower_ascii(text)), END]


class BruteForceModel:
    """Reference implementation of interpolated absolute discounting."""

    def __init__(self, texts, min_count: int = 2):
        self.counts = Counter(token for text in texts for token in tokenize(text))
        self.denominator = self.counts.total() + len(self.counts) + 1
        self.frequent = {word for word, n in self.counts.items() if n >= min_count} | {
            END
        }
        self.rare_share = 1 - sum(map(self.unigram, self.frequent))
        self.following = defaultdict(Counter)
        for text in texts:
            for context, word in self._events(text):
                for start in range(len(context)):
                    self.following[context[start:]][word] += 1

    def unigram(self, word: str) -> float:
        return (
            self.rare_share
            if word == RARE
            else (self.counts[word] + 1) / self.denominator
        )

    def probability(self, context: tuple, word: str) -> float:
        if not context:
            return self.unigram(word)
        next_counts = self.following[context]
        discounted_probs = {
            w: (n - DISCOUNT) / next_counts.total()
            for w, n in next_counts.items()
            if n >= 2
        }
        backoff_weight = 1 - sum(discounted_probs.values())
        return discounted_probs.get(word, 0) + backoff_weight * self.probability(
            context[1:], word
        )

    def base_score(self, text) -> float:
        return sum(math.log10(self.unigram(token)) for token in tokenize(text))

    def score(self, text) -> float:
        ratios = (
            self.probability(c, word) / self.unigram(word)
            for c, word in self._events(text)
        )
        return self.base_score(text) + sum(map(math.log10, ratios))

    def _events(self, text):
        tokens = [
            END,
            *(word if word in self.frequent else RARE for word in tokenize(text)),
        ]
        return [
            (tuple(tokens[max(i - 2, 0) : i]), tokens[i]) for i in range(1, len(tokens))
        ]


def generate_markov_text(seed: int) -> str:
    """Generate text in which each word is usually determined by the previous word."""
    rng, word_ids = random.Random(seed), [0]
    for _ in range(rng.randrange(5, 40)):
        is_deterministic = rng.random() < 0.8
        word_ids.append(
            (3 * word_ids[-1] + 1) % 11
            if is_deterministic
            else int(rng.paretovariate(0.4))
        )
    return " ".join(f"{rng.choice('wW')}{word_id}" for word_id in word_ids)


@pytest.mark.parametrize("sharded", [False, True])
def test_scores_match_reference_model(spark, request, sharded):
    train_rows = [(n, generate_markov_text(n)) for n in range(120)] + [
        (None, None),
        (3, generate_markov_text(3)),
    ]
    eval_rows = [
        (n, generate_markov_text(n)) for n in range(100, 140)
    ] + edge_case_rows()
    reference = BruteForceModel([text for _, text in train_rows])
    options = {}
    if sharded:
        request.getfixturevalue("as_if_large")
        num_broadcast_words = sum(count >= 9 for count in reference.counts.values()) - 1
        options = {"ngrams_per_shard": 20, "frequent_words": num_broadcast_words}
    model = fit_language_model(make_documents(spark, train_rows), **options)
    assert model.train_tokens == reference.counts.total()
    assert (model.shards > 5) == sharded

    actual = score_documents(make_documents(spark, eval_rows), model).collect()
    assert Counter(row.doc_id for row in actual) == Counter(
        doc_id for doc_id, _ in eval_rows
    )
    texts = {(doc_id, len(tokenize(text))): text for doc_id, text in eval_rows}
    for row in actual:
        text = texts[row.doc_id, row.n_tokens]
        assert row.n_known == sum(token in reference.counts for token in tokenize(text))
        assert row.base_score == pytest.approx(reference.base_score(text))
        rounding_tolerance = min(row.n_tokens, row.n_known + 50) / STEPS_PER_DECADE
        assert row.score == pytest.approx(
            reference.score(text), abs=rounding_tolerance, rel=0.002
        )
    held_out = [row for row in actual if row.doc_id in range(120, 140)]
    assert sum(row.score for row in held_out) > 0.7 * sum(
        row.base_score for row in held_out
    )


def test_preserves_ngrams_of_non_broadcast_words(spark):
    train_texts = [
        *["red fox runs", "blue owl sleeps"] * 5,
        "red once fox",
        "red sole owl",
    ]
    eval_texts = ["red fox runs", "red owl runs", "new blue once owl sleeps"]
    model = fit_language_model(
        make_documents(spark, list(enumerate(train_texts))), frequent_words=1
    )
    actual = score_documents(
        make_documents(spark, list(enumerate(eval_texts))), model
    ).sort("doc_id")
    expected = list(map(BruteForceModel(train_texts).score, eval_texts))
    scores = [row.score for row in actual.collect()]
    assert scores == pytest.approx(expected, abs=4 / STEPS_PER_DECADE)


def test_fit_deletes_intermediate_ngram_tables(spark, monkeypatch):
    created_folders = []

    class WorkFolderSpy(execution.WorkFolder):
        def __init__(self, *args):
            super().__init__(*args)
            created_folders.append(self)

    monkeypatch.setattr(execution, "WorkFolder", WorkFolderSpy)
    fit_language_model(
        make_documents(spark, [(n, generate_markov_text(n)) for n in range(20)])
    )
    remaining_paths = [
        folder.path
        for folder in created_folders
        if "-table-" in folder.path and folder.has(".")
    ]
    assert remaining_paths and not any(
        "pair" in spark.read.parquet(path).columns for path in remaining_paths
    )


def test_shuffle_joins_only_bigrams_with_infrequent_words(spark, monkeypatch):
    join_row_counts = []
    original_join = language_model.join_skewed

    def join_spy(rows, lookup, keys, **options):
        if keys == ["id"]:
            join_row_counts.append(rows.count())
        return original_join(rows, lookup, keys, **options)

    monkeypatch.setattr(language_model, "join_skewed", join_spy)
    train_texts = ["red fox runs"] * 5 + ["red owl runs"] * 2
    fit_language_model(
        make_documents(spark, list(enumerate(train_texts))), frequent_words=3
    )
    assert join_row_counts == [2, 2]


def test_reference_model_probabilities_sum_to_one():
    model = BruteForceModel([generate_markov_text(n) for n in range(50)])
    for context in [(END,), ("w0", "w1"), (RARE, "w4"), ("w9", "w9")]:
        total = sum(
            model.probability(context, word) for word in [*model.frequent, RARE]
        )
        assert total == pytest.approx(1)


def test_empty_tables(spark):
    model = fit_language_model(make_documents(spark, []))
    row = score_documents(make_documents(spark, [(1, "two words")]), model).first()
    assert (row.n_tokens, row.n_known, row.base_score, row.score) == (3, 0, 0, 0)
    assert score_documents(make_documents(spark, []), model).count() == 0
