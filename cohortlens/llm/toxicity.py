"""Toxicity scoring for deobfuscated text.

The classifier learns a lexicon of deobfuscated words associated with the toxic label. A logistic
regression then scores each text by the strength and density of its lexicon matches.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest, lit, log, xxhash64

from cohortlens.execution import short_lived_work
from cohortlens.llm.arrays import (
    list_array,
    sizes_to_offsets,
    sizes_to_run_ids,
    run_offsets,
)
from cohortlens.llm.deobfuscation import CharacterModel
from cohortlens.llm.frames import (
    DOCUMENT_KEY_COLUMNS,
    join_document_results,
    to_keyed_documents,
    materialize,
)
from cohortlens.llm.tasks import Columns, document_columns, map_texts
from cohortlens.llm.words import Words

THRESHOLD = 0.7

# Minimum G-statistic for a word to be significant, equivalent to a p-value of about 0.0002.
_MIN_G_STATISTIC = 14.0
_PRIOR_DOCUMENTS, _PRIOR_WORDS = 2, 100
_NUM_FEATURES = 7
_RIDGE_PENALTY = 0.02


@dataclass(frozen=True)
class Lexicon:
    """Words with their document frequencies in the toxic examples and in all training examples."""

    words: pa.StringArray
    toxic: np.ndarray
    total: np.ndarray
    base_rate: float

    def features(
        self, texts: pa.StringArray, labels: np.ndarray | None = None
    ) -> np.ndarray:
        """Return a feature matrix with one row per deobfuscated text.

        If ``labels`` is given, the texts are training examples and leave-one-out counts are used.
        """
        words = Words.of(texts)
        lexicon_idx = (
            pc.index_in(words.vocabulary, self.words)
            .fill_null(-1)
            .to_numpy()[words.codes]
        )
        doc_idx = sizes_to_run_ids(words.sizes)[lexicon_idx >= 0]
        lexicon_idx = lexicon_idx[lexicon_idx >= 0]
        toxic = self.toxic[lexicon_idx]
        total = self.total[lexicon_idx]
        if labels is not None:
            toxic, total = toxic - labels[doc_idx], total - 1
        word_scores = self._evidence(toxic, total)

        match_counts = np.bincount(doc_idx, minlength=len(texts))
        sorted_scores = np.pad(word_scores[np.lexsort((-word_scores, doc_idx))], (0, 2))
        top_scores = [
            np.where(
                match_counts > n,
                sorted_scores[sizes_to_offsets(match_counts)[:-1] + n],
                0,
            )
            for n in (0, 1)
        ]
        length_norm = 1 + words.sizes / _PRIOR_WORDS
        power_sums = (
            np.bincount(doc_idx, word_scores**power, len(texts)) for power in (1, 2, 4)
        )
        densities = [np.tanh(power_sum / length_norm) for power_sum in power_sums]
        return np.column_stack(
            [np.ones(len(texts)), 1 / length_norm, *top_scores, *densities]
        )

    def _evidence(self, toxic: np.ndarray, total: np.ndarray) -> np.ndarray:
        """Return each word's smoothed lift over the base toxic rate, normalized to [0, 1].

        Words that are not significant under the G-test score 0.
        """
        base_rate = self.base_rate
        g_statistic = 2 * sum(
            observed
            * np.log(np.maximum(observed, 1) / (np.maximum(total, 1) * expected_rate))
            for observed, expected_rate in (
                (toxic, base_rate),
                (total - toxic, 1 - base_rate),
            )
        )
        lift = (toxic - total * base_rate) / (
            (total + _PRIOR_DOCUMENTS) * (1 - base_rate)
        )
        return np.where(g_statistic >= _MIN_G_STATISTIC, np.maximum(lift, 0), 0)


@dataclass(frozen=True)
class ToxicityModel:
    characters: CharacterModel
    lexicon: Lexicon
    coefficients: np.ndarray

    def predict(self, texts: pa.StringArray) -> np.ndarray:
        return _sigmoid(
            self.lexicon.features(self.characters.restore(texts)) @ self.coefficients
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 200_000,
    max_words: int = 50_000,
) -> ToxicityModel:
    """Fit a toxicity model on ``labels`` (``doc_id, toxic``). Features use only the text.

    The character model is fitted on all documents. The classifier is fitted on the texts of at most
    ``max_examples`` labelled ids, sampled by hash, and its lexicon is capped at ``max_words``.

    Label rows containing a null are ignored. A text with multiple labels is deduplicated to one
    example, which is toxic if any label is. With no training examples, every text scores 0.5.
    """
    char_model = CharacterModel.fit(docs)
    valid_labels = labels.select(
        col("doc_id").cast("long"), col("toxic").cast("boolean")
    ).dropna()
    sample = (
        valid_labels.distinct().orderBy(xxhash64("doc_id"), "toxic").limit(max_examples)
    )
    broadcast_model = docs.sparkSession.sparkContext.broadcast(char_model)

    def deobfuscate_batch(batch: pa.RecordBatch) -> Columns:
        return {
            "text": broadcast_model.value.restore(batch["text"]),
            "toxic": batch["toxic"],
        }

    with short_lived_work():
        labelled = to_keyed_documents(docs).join(
            broadcast(materialize(sample)), "doc_id"
        )
        deduplicated = labelled.groupBy("text").agg(
            F.max(col("toxic").cast("int")).alias("toxic")
        )
        examples = materialize(
            map_texts(deduplicated, deobfuscate_batch, "text string, toxic int")
        )
        lexicon = _fit_lexicon(examples, max_words)
        return ToxicityModel(
            char_model, lexicon, _fit_weights(examples, lexicon, max_examples)
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id, doc_key, score`` for every input row, without a shuffle.

    ``score`` is the probability that the text as a whole is toxic. Null and empty texts are scored
    as having no lexicon matches. Null and duplicate ids pass through, other columns are ignored,
    and empty input returns an empty result.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(batch: pa.RecordBatch) -> Columns:
        return {
            **document_columns(batch),
            "score": broadcast_model.value.predict(batch["text"]),
        }

    return map_texts(
        to_keyed_documents(docs).drop("doc"),
        score_batch,
        "doc_id long, doc_key long, score double",
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the input rows that score below ``threshold``, preserving all columns."""
    toxic_keys = (
        score_toxicity(docs, model)
        .filter(col("score") >= threshold)
        .select(*DOCUMENT_KEY_COLUMNS)
    )
    return join_document_results(
        to_keyed_documents(docs), materialize(toxic_keys), "anti"
    ).select("doc.*")


def _fit_lexicon(examples: DataFrame, max_words: int) -> Lexicon:
    base_rate = examples.selectExpr(
        "(count_if(toxic = 1) + 1) / (count(*) + 2)"
    ).first()[0]
    counts = map_texts(examples, _count_words, "word string, toxic long, total long")
    counts = counts.groupBy("word").agg(
        *(F.sum(name).alias(name) for name in ("toxic", "total"))
    )
    toxic, total = col("toxic"), col("total")
    g_statistic = 2 * sum(
        observed * log(greatest(observed, lit(1)) / (total * expected_rate))
        for observed, expected_rate in (
            (toxic, base_rate),
            (total - toxic, 1 - base_rate),
        )
    )
    significant_words = counts.filter(
        (toxic > total * base_rate) & (g_statistic >= _MIN_G_STATISTIC)
    )
    top_words = (
        significant_words.orderBy(g_statistic.desc(), "word").limit(max_words).toArrow()
    )
    words, toxic_counts, total_counts = (
        column.combine_chunks() for column in top_words.columns
    )
    return Lexicon(words, toxic_counts.to_numpy(), total_counts.to_numpy(), base_rate)


def _count_words(examples: pa.RecordBatch) -> Columns:
    words = Words.of(examples["text"])
    vocab_size = len(words.vocabulary)
    doc_word_pairs = np.sort(sizes_to_run_ids(words.sizes) * vocab_size + words.codes)
    doc_idx, codes = np.divmod(
        doc_word_pairs[run_offsets(doc_word_pairs)[:-1]], vocab_size
    )
    toxic = np.bincount(
        codes[examples["toxic"].to_numpy()[doc_idx] == 1], minlength=vocab_size
    )
    return {
        "word": words.vocabulary,
        "toxic": toxic,
        "total": np.bincount(codes, minlength=vocab_size),
    }


def _fit_weights(
    examples: DataFrame, lexicon: Lexicon, max_examples: int
) -> np.ndarray:
    """Fit a ridge logistic regression with Newton's method on at most ``max_examples`` rows."""

    def extract_features(batch: pa.RecordBatch) -> Columns:
        features = lexicon.features(batch["text"], batch["toxic"].to_numpy())
        offsets = np.arange(len(batch) + 1) * _NUM_FEATURES
        return {
            "features": list_array(offsets, features.ravel()),
            "toxic": batch["toxic"],
        }

    features_df = materialize(
        map_texts(examples, extract_features, "features array<double>, toxic int")
    )
    table = (
        features_df.orderBy(xxhash64("features", "toxic")).limit(max_examples).toArrow()
    )
    features = pc.list_flatten(table["features"]).to_numpy().reshape(-1, _NUM_FEATURES)
    labels = table["toxic"].to_numpy()
    weights = np.zeros(_NUM_FEATURES)
    for _ in range(200):
        predicted = _sigmoid(features @ weights)
        gradient = features.T @ (labels - predicted) - _RIDGE_PENALTY * weights
        hessian = (features.T * predicted * (1 - predicted)) @ features
        step = np.linalg.solve(
            hessian + _RIDGE_PENALTY * np.eye(_NUM_FEATURES), gradient
        )
        weights += step / max(1, np.abs(step).max() / 2)
        if np.abs(step).max() < 1e-7:
            return weights
    raise ArithmeticError("The toxicity classifier did not converge")


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
