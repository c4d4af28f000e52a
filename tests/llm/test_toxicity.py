"""Test toxicity scoring and deobfuscation. All insults and obfuscations are synthetic test data."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from cohortlens.llm.deobfuscation import build_lattice
from cohortlens.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.compare import assert_same_rows
from tests.llm.corpus import make_documents, make_df, edge_case_rows

INSULTS = ["idiot", "stupid", "loser", "worthless"]
NEUTRAL_WORDS = "you are a good friend and the book is on time so we will meet at noon in town".split()


def make_sentence(seed: int, extra_words=()) -> str:
    rng = random.Random(seed)
    words = [*rng.choices(NEUTRAL_WORDS, k=rng.randrange(10, 80)), *extra_words]
    return " ".join(rng.sample(words, len(words))) + "."


def make_labels(spark, rows):
    return make_df(spark, rows, doc_id=pa.int64(), toxic=pa.int32())


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (n, make_sentence(n, rng.choices(INSULTS, k=2 * (n % 5 == 0))))
        for n in range(400)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(400)] + [
        (None, 1),
        (1, None),
        (5, 0),
        (9000, 0),
    ]
    return fit_toxicity(
        make_documents(spark, rows + edge_case_rows()), make_labels(spark, labels)
    )


@pytest.mark.parametrize(
    "disguised, restored",
    [
        ("You 1D10T!", "you idiot"),
        ("$tup!d l0s3r", "stupid loser"),
        ("a l o s e r, friend", "a loser friend"),
        ("i.d.i.o.t s-t-u-p-i-d", "idiot stupid"),
        ("stuuuuupid worthlessssss idioot", "stupid worthless idiot"),
        ("w 0 r t h l 3 $ $", "worthless"),
        ("we will meet at noon, 10 good books", "we will meet at noon 10 good books"),
        ("", ""),
    ],
)
def test_restores_obfuscated_text(model, disguised, restored):
    assert model.characters.restore(pa.array([disguised])).to_pylist() == [restored]


def test_viterbi_matches_brute_force(model):
    def brute_force_decode(token):
        emissions, log_odds = build_lattice(token + "\n")
        paths = []
        for candidates in product(*(np.flatnonzero(row > -np.inf) for row in log_odds)):
            state = np.zeros(1, np.int64)
            score = 0.0
            text = ""
            for pos, candidate in enumerate(candidates):
                emitted, state, step_score = model.characters.advance(
                    state, emissions[pos, [candidate]]
                )
                score += float(log_odds[pos, candidate]) + float(step_score[0])
                text += chr(emitted[0]).strip("\x00\n")
            paths.append((score, text))
        return max(paths)[1]

    rng = random.Random(1)
    tokens = ["".join(rng.choices("oot1$.l", k=rng.randint(1, 5))) for _ in range(40)]
    assert model.characters.decode(tokens) == [
        brute_force_decode(token) for token in tokens
    ]


def test_drops_only_toxic_documents_from_unseen_data(spark, model, at_either_size):
    toxic_rows = [
        (1001, make_sentence(1001, ["idiot", "loser"])),
        (1002, make_sentence(1002, ["1d10t", "s t u p i d"])),
        (None, make_sentence(1003, ["LOOOOSER", "w0rthle$$"])),
    ]
    clean_rows = [
        (n, make_sentence(n + 50)) for n in range(1001, 1030)
    ] + edge_case_rows()
    filtered_df = drop_toxic(make_documents(spark, toxic_rows * 2 + clean_rows), model)
    assert_same_rows(filtered_df, make_documents(spark, clean_rows))


def test_scores_every_edge_case_row(spark, model):
    scores = score_toxicity(make_documents(spark, edge_case_rows()), model).collect()
    assert Counter(row.doc_id for row in scores) == Counter(
        doc_id for doc_id, _ in edge_case_rows()
    )
    assert all(0 <= row.score < 0.5 for row in scores)


def test_empty_tables(spark):
    model = fit_toxicity(make_documents(spark, []), make_labels(spark, []))
    assert model.predict(pa.array(["anything"])).tolist() == pytest.approx([0.5])
    assert drop_toxic(make_documents(spark, []), model).count() == 0
