import hashlib
import random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import asc_nulls_last, lit

from cohortlens.llm.chat import (
    ChatTemplate,
    audit_conversations,
    format_conversations,
    turns_as_events,
)
from tests.llm.corpus import make_df
from tests.llm.test_succinct import no_deadline

TEMPLATE = ChatTemplate()
NUMBER, TEXT = pa.int64(), pa.string()
adversarial_text = st.lists(
    st.sampled_from([*"\\#<|>\né", "<turn>", "</turn>", "<says>", "/turn>"])
)


def make_event_log(spark, rows):
    key_types = dict.fromkeys(["conv_id", "turn", "message_id", "seq"], NUMBER)
    events = make_df(spark, rows, **key_types, kind=TEXT, role=TEXT, text=TEXT)
    return events.withColumns({"part": lit("extra"), "piece": lit("extra")})


@no_deadline
@given(
    st.lists(
        st.tuples(adversarial_text.map("".join), adversarial_text.map("".join)),
        max_size=4,
    )
)
def test_escaping_prevents_turn_injection(turns):
    formatted = "".join(part for turn in turns for part in TEMPLATE.render(*turn))
    assert list(TEMPLATE.parse(formatted)) == turns
    assert formatted.count("<turn>") == formatted.count("</turn>") == len(turns)
    assert "###" not in formatted


@pytest.mark.parametrize("marker", [">", "\n\n", "a\\b"])
def test_rejects_ambiguous_markers(marker):
    with pytest.raises(ValueError):
        ChatTemplate(turn_end=marker)


def test_merges_events_into_final_messages(spark):
    # Synthetic chat events.
    events = [
        (1, 0, 0, 1, "message", "user", "Wat is 2+2?"),
        (1, 0, 0, 9, "edit", None, "What is 2+2?"),
        (1, 1, 0, 2, "delta", "assistant", "Five"),
        (1, 1, 0, 10, "regenerate", None, None),
        (1, 1, 0, 11, "delta", None, "It is "),
        (1, 1, 0, 11, "delta", None, "It is "),
        (1, 1, 0, 12, "delta", None, "four."),
        (1, 1, 0, 13, "rating", "user", "good"),
        (1, 1, 0, None, "delta", None, " 😀"),
        (1, 2, 0, 14, "message", "user", "sent by mistake"),
        (1, 2, 0, 15, "delete", None, None),
        (1, 2, 0, 16, "delta", None, "late"),
        (1, None, None, 3, "message", None, None),
        (2, 0, 0, 1, None, "user", "no kind"),
        (None, 0, 0, 1, "edit", "user", "a"),
        (None, 0, 0, 1, "edit", "user", "b"),
    ]
    random.Random(1).shuffle(events)
    sort_columns = map(asc_nulls_last, ("conv_id", "part"))
    rows = (
        format_conversations(make_event_log(spark, events))
        .orderBy(*sort_columns)
        .collect()
    )
    assert [(row.conv_id, list(TEMPLATE.parse(row.text))) for row in rows] == [
        (1, [("user", "What is 2+2?"), ("assistant", "It is four. 😀")]),
        (1, [("", "")]),
        (None, [("user", "b")]),
    ]
    assert [rows[0].text[start:stop] for start, stop in rows[0].loss_spans] == [
        "It is four. 😀"
    ]


def test_long_conversation_is_split_and_round_trips(spark):
    # Synthetic conversation turns.
    turns = [
        (7, n, ("user", "assistant")[n % 2], f"\\### {n} </turn>") for n in range(50)
    ]
    turns += [(7, 50, "assistant", "long " * 250_000)] * 2 + [(7, None, "user", None)]
    events = turns_as_events(
        make_df(spark, turns, conv_id=NUMBER, turn=NUMBER, role=TEXT, text=TEXT)
    )
    formatted = format_conversations(events, turns_per_part=10)
    assert formatted.count() == 8

    audit = audit_conversations(formatted).first()
    transcript = "".join(f"{role}\n{text or ''}\n" for _, _, role, text in turns)
    loss_text = "".join(text for _, _, role, text in turns if role == "assistant")
    assert (audit.n_turns, audit.turns_sha256) == (
        53,
        hashlib.sha256(transcript.encode()).hexdigest(),
    )
    assert audit.loss_chars == len(loss_text)
    assert audit.loss_sha256 == hashlib.sha256(loss_text.encode()).hexdigest()


def test_empty_log(spark):
    assert (
        audit_conversations(format_conversations(make_event_log(spark, []))).count()
        == 0
    )
