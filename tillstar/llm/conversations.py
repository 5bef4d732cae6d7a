"""Chat conversations as training text, with the spans that a model learns from.

A template is any function from a list of turns to a string. Nothing is known
about how it works: each turn's span is found by rendering the turns before it
with and without it and comparing the two outputs. A template whose output for
more turns does not begin with the output for fewer rewrites history, and is
reported. All earlier turns are rendered again with each new one, unless the
template declares by ``looks_back`` that fewer suffice.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

_CONTROL = r"(?=/?s>|/?INST\]|/?turn)"
_PLAIN, _ESCAPED = re.compile(rf"([<\[])(\\*){_CONTROL}"), re.compile(rf"([<\[])\\(\\*){_CONTROL}")


def escape(text: str) -> str:
    """Put a backslash into every control string, and one more into those that have some."""
    return _PLAIN.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _ESCAPED.sub(r"\1\2", text)


def instruction_template(turns: list[Turn]) -> str:
    """Replies stand between the end of an instruction and ``</s>``; other turns are named instructions."""
    parts = []
    for k, (role, text) in enumerate(turns):
        start = "<s>" if k == 0 else ""
        if role == "assistant":
            parts.append(f"{start}<turn>{escape(text)}</s>")
        else:
            parts.append(f"{start}[INST]{escape(role)}\n{escape(text)}[/INST]")
    return "".join(parts)


#: What a turn adds to the output depends on this many turns before it, here only on whether there is one.
#: A template may declare this if it never changes earlier output. Long conversations then take time in
#: proportion to their length, not to its square.
instruction_template.looks_back = 1


class TurnSpans:
    """Locates the turns of one conversation, one after another, in a template's output."""

    PROBE = "\ue000"

    def __init__(self, template: Template):
        self.template, self.looks_back, self.recent = template, getattr(template, "looks_back", None), []

    def add(self, role: str, text: str) -> tuple[str, int, int, bool]:
        """What the turn adds to the output, where its text lies in that, and whether earlier output changed."""
        before = self.template(self.recent) if self.recent else ""
        whole = self.template([*self.recent, (role, text)])
        probe = self.template([*self.recent, (role, self.PROBE)])
        rewritten = not whole.startswith(before)
        self.recent.append((role, text))
        if self.looks_back is not None:
            del self.recent[:-max(self.looks_back, 1)]  # one at least tells a later turn from the first
        if rewritten:
            return whole, 0, 0, True
        start = probe.find(self.PROBE, len(before))
        if start < 0:  # the template leaves this turn's text out
            return whole[len(before):], 0, 0, False
        return whole[len(before):], start - len(before), len(whole) - len(before) - (len(probe) - start - 1), False


_TURNS = "conv_id bigint, position bigint, role string, rendered string, text_start int, text_end int, learned boolean, rewritten boolean"


def render_conversations(turns: DataFrame, template: Template = instruction_template) -> DataFrame:
    """Each turn as the template renders it; joined by ``position`` they are the conversation.

    turns needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Turns follow each other by number, turns without one first, equal
    numbers by role and text; a null role or text is empty, and repeated rows
    are rendered as often as they occur. ``text_start`` and ``text_end`` bound
    the turn's text within ``rendered``, ``learned`` is true for the assistant,
    and ``rewritten`` if adding the turn changed earlier output. Rows arrive
    sorted; in memory are the turns of one conversation, or as many as the
    template looks back.
    """
    rows = turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"),
                        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))

    def render(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, spans, position = object(), None, 0
        for batch in batches:
            out = []
            for conv, missing, role, text in zip(batch.conv_id, batch.conv_id.isna(), batch.role, batch.text):
                if (conv := None if missing else int(conv)) != current:
                    current, spans, position = conv, TurnSpans(template), 0
                rendered, start, end, rewritten = spans.add(role, text)
                out.append((conv, position, role, rendered, start, end, role == "assistant", rewritten))
                position += 1
            yield _frame(out)

    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInPandas(render, _TURNS)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=[c.split()[0] for c in _TURNS.split(", ")])
    return frame.astype({"conv_id": "Int64"})


def conversation_digests(rendered: DataFrame) -> DataFrame:
    """Read conversations back from ``render_conversations`` and sum each one up.

    conv_id, n_turns, turns_sha256 (over role, line break, text, line break of
    each turn), loss_chars and loss_sha256 (over all texts that a model learns
    from) and formatted_chars. The rendered rows must come straight from
    ``render_conversations``, in its order.
    """
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = object(), None
        columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

        def closed(conv, n, turns, chars, loss, length):
            return conv, n, turns.hexdigest(), chars, loss.hexdigest(), length

        for batch in batches:
            out = []
            for conv, missing, role, text, start, end, learned in zip(batch.conv_id, batch.conv_id.isna(), batch.role, batch.rendered,
                                                                      batch.text_start, batch.text_end, batch.learned):
                if (conv := None if missing else int(conv)) != current:
                    if state:
                        out.append(closed(*state))
                    current, state = conv, [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                said = unescape(text[start:end])
                state[1] += 1
                state[2].update(f"{role}\n{said}\n".encode())
                if learned:
                    state[3] += len(said)
                    state[4].update(said.encode())
                state[5] += len(text)
            yield pd.DataFrame(out, columns=columns).astype({"conv_id": "Int64"})
        if state:
            yield pd.DataFrame([closed(*state)], columns=columns).astype({"conv_id": "Int64"})

    return rendered.mapInPandas(digest, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")
