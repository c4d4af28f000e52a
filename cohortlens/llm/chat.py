"""Reconstruct chat transcripts from event logs and render them for training."""

import hashlib
import re
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, coalesce, col, expr, lit, row_number

from cohortlens.llm.tasks import Batches, Columns, map_batches

_PIECE_CHARS = 1_000_000
_EVENT_ORDER = ("conv_id", "part", "turn", "message_id", "seq", "kind", "role", "text")
_FORMATTED_SCHEMA = (
    "conv_id long, part long, piece int, n_turns long, text string, "
    "loss_spans array<struct<start: int, stop: int>>"
)
_AUDIT_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long"
)


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as ``turn_start``, role, ``role_end``, text, ``turn_end`` and a newline.

    Roles and text are escaped to prevent turn injection: backslashes are doubled, and a backslash
    is inserted after the first character of each marker or ``reserved`` string.
    """

    turn_start: str = "<turn>"
    role_end: str = "<says>"
    turn_end: str = "</turn>"
    reserved: tuple[str, ...] = ("###", "<|")

    def __post_init__(self) -> None:
        markers = (self.turn_start, self.role_end, self.turn_end)
        if any(
            len(control) < 2 or "\\" in control
            for control in (*markers, *self.reserved)
        ):
            raise ValueError(
                "A control string needs two or more characters and no backslash"
            )
        if any(m.startswith(m[i:]) for m in markers[1:] for i in range(1, len(m))):
            raise ValueError("A closing marker must not begin with its own ending")

    def escape(self, text: str) -> str:
        return self._control_start.sub(r"\g<0>\\", text.replace("\\", "\\\\"))

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"(?s)\\(.)", r"\1", text)

    def render(self, role: str, text: str) -> tuple[str, str, str]:
        """Return the prefix, escaped text and suffix of a turn."""
        prefix = self.turn_start + self.escape(role) + self.role_end
        return prefix, self.escape(text), self.turn_end + "\n"

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield the unescaped ``(role, text)`` of each rendered turn."""
        start, separator, end = map(
            re.escape, (self.turn_start, self.role_end, self.turn_end)
        )
        for turn in re.finditer(f"(?s){start}(.*?){separator}(.*?){end}\n", formatted):
            yield self.unescape(turn[1]), self.unescape(turn[2])

    @cached_property
    def _control_start(self) -> re.Pattern:
        controls = (self.turn_start, self.role_end, self.turn_end, *self.reserved)
        return re.compile(
            "|".join(f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in controls)
        )


def format_conversations(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Collection[str] = ("assistant",),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Replay an event log and render the final state of each message.

    ``events`` has columns ``conv_id, turn, message_id, seq, kind, role, text``. The first three
    form the message key and define message order. Each message's events are applied in ``seq``
    order: ``delta`` appends text; ``message``, ``edit`` and ``regenerate`` overwrite it; ``delete``
    removes the message until one of those three restores it.

    Returns ``conv_id, part, piece, n_turns, text, loss_spans``, where the spans are the code point
    ranges of text from ``loss_roles``. Most conversations produce one row. Long ones are split at
    turn boundaries into parts of ``turns_per_part`` turns, distributed across tasks, and then into
    pieces of about a million characters, so no task holds a whole conversation in memory.

    Null text is treated as empty. A null role keeps the message's current role, which defaults to
    empty. Events with a null or unknown kind are ignored. Null keys sort last and form their own
    group. Ties are broken by kind, role and text, and duplicate events are applied once. Other
    columns are ignored, and an empty log produces an empty result.
    """
    numeric_cols = (
        col(name).cast("long") for name in ("conv_id", "turn", "message_id", "seq")
    )
    event_log = events.select(*numeric_cols, "kind", "role", "text")
    event_log = event_log.withColumn("part", expr(f"turn DIV {turns_per_part}"))
    ordered = event_log.repartition("conv_id", "part").sortWithinPartitions(
        *map(asc_nulls_last, _EVENT_ORDER)
    )
    render = partial(_render_parts, template, frozenset(loss_roles))
    return map_batches(
        ordered, lambda batches: _batched(render(_rows(batches))), _FORMATTED_SCHEMA
    )


def turns_as_events(turns: DataFrame) -> DataFrame:
    """Convert completed turns (``conv_id, turn, role, text``) to one ``message`` event per row.

    Rows in the same turn, including duplicates, become separate messages ordered by role and text.
    """
    df = turns.select(
        "conv_id", "turn", "role", coalesce("text", lit("")).alias("text")
    )
    turn_window = Window.partitionBy("conv_id", "turn").orderBy(
        asc_nulls_last("role"), "text"
    )
    return df.withColumns(
        {
            "message_id": row_number().over(turn_window),
            "seq": lit(0),
            "kind": lit("message"),
        }
    )


def audit_conversations(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse the output of `format_conversations` and compute checksums for each conversation.

    ``turns_sha256`` hashes the role and text of every parsed turn, each followed by a newline.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text in the loss spans. Pieces are
    streamed.
    """
    sort_cols = map(asc_nulls_last, ("conv_id", "part", "piece"))
    ordered = formatted.repartition("conv_id").sortWithinPartitions(*sort_cols)
    return map_batches(
        ordered,
        lambda batches: _batched(_audit_pieces(template, _rows(batches))),
        _AUDIT_SCHEMA,
    )


def _apply_message_events(events: Iterable[dict]) -> tuple[str, str] | None:
    """Return a message's final role and text, or None if it is deleted or has no content events."""
    role, chunks, deleted = "", [], False
    for event, _ in groupby(events):
        match event["kind"]:
            case "message" | "edit" | "regenerate":
                chunks, deleted = [event["text"] or ""], False
            case "delta":
                chunks.append(event["text"] or "")
            case "delete":
                deleted = True
            case _:
                continue
        role = role if event["role"] is None else event["role"]
    return (role, "".join(chunks)) if chunks and not deleted else None


def _render_parts(
    template: ChatTemplate, loss_roles: frozenset[str], events: Iterable[dict]
) -> Iterator[dict]:
    for (conv_id, part), part_events in groupby(events, itemgetter("conv_id", "part")):
        final_states = (
            _apply_message_events(group)
            for _, group in groupby(part_events, itemgetter("turn", "message_id"))
        )
        messages = filter(None, final_states)
        pieces = iter(partial(_render_piece, template, loss_roles, messages), None)
        for piece_idx, piece in enumerate(pieces):
            yield {"conv_id": conv_id, "part": part, "piece": piece_idx, **piece}


def _render_piece(
    template: ChatTemplate,
    loss_roles: frozenset[str],
    messages: Iterator[tuple[str, str]],
) -> dict | None:
    turns, spans, length = [], [], 0
    for role, text in messages:
        prefix, body, suffix = template.render(role, text)
        if role in loss_roles:
            spans.append((length + len(prefix), length + len(prefix) + len(body)))
        turns.append(prefix + body + suffix)
        length += len(turns[-1])
        if length >= _PIECE_CHARS:
            break
    return (
        {"n_turns": len(turns), "text": "".join(turns), "loss_spans": spans}
        if turns
        else None
    )


def _audit_pieces(template: ChatTemplate, pieces: Iterable[dict]) -> Iterator[dict]:
    for conv_id, conv_pieces in groupby(pieces, itemgetter("conv_id")):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
        for piece in conv_pieces:
            counts["formatted_chars"] += len(piece["text"])
            for role, text in template.parse(piece["text"]):
                turns_hash.update(f"{role}\n{text}\n".encode())
                counts["n_turns"] += 1
            for span in piece["loss_spans"]:
                text = template.unescape(piece["text"][span["start"] : span["stop"]])
                loss_hash.update(text.encode())
                counts["loss_chars"] += len(text)
        digests = {
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
        }
        yield {"conv_id": conv_id, **counts, **digests}


def _rows(batches: Batches) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _batched(rows: Iterator[dict]) -> Iterator[Columns]:
    """Group rows into columnar batches of a few megabytes each."""
    for first_row in rows:
        buffer, num_chars = [first_row], len(first_row.get("text", ""))
        while (
            num_chars < _PIECE_CHARS
            and len(buffer) < 10_000
            and (row := next(rows, None))
        ):
            buffer.append(row)
            num_chars += len(row.get("text", ""))
        yield {name: [row[name] for row in buffer] for name in first_row}
