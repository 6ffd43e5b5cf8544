"""Conversations as training texts, with the place of every turn.

A template is any function from a list of (role, text) turns to one text; the
module knows nothing else about it. Each conversation is rendered again for
every further turn, and what the new output adds to the one before is the
span of that turn. Where its words stand in the span is found by rendering
the turn once more with a single rare character in place of its text. The
characters between are what a model should learn from an assistant's turn.

A template may rewrite history, for example drop earlier turns or number
them from the end. An output then doesn't start with the one before, no turn
has a lasting place, and the conversation gets the turn that did it in
``rewritten_at`` and null spans.

Long conversations go in blocks of turns. Inside a block only the turn before
it is kept as context; if the pieces found do not add up to the rendering of
the whole, the block is done again with all earlier turns.

Defined cases: a null role or text is empty; turns are ordered by number,
those without one first, ties by role and text; repeated turns stay; an empty
table gives an empty result; other columns are ignored. A conversation is one
row, as its text is, and must fit in memory.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

# Turns that are rendered one by one before the whole is compared.
BLOCK = 64
# Private-use characters, one of which stands in for a text to find its place.
STAND_INS = range(0xE000, 0xF900)

_PLACES = [StructField("role", StringType())] + [StructField(name, IntegerType()) for name in ("first", "text_first", "text_end", "end")]
FORMATTED = StructType([StructField("text", StringType()), StructField("spans", ArrayType(StructType(_PLACES))), StructField("rewritten_at", IntegerType())])
SAID = StructType([StructField("role", StringType()), StructField("text", StringType())])
READ = StructType([StructField("turns", ArrayType(SAID)), StructField("learned", StringType())])

# Strings that steer a model: <s> </s> [INST] [/INST] [ROLE] [/ROLE].
_STEERS = r"(?=/?(?:s>|INST\]|ROLE\]))"
_PLAIN, _ESCAPED = re.compile(r"([<\[])(\\*)" + _STEERS), re.compile(r"([<\[])\\(\\*)" + _STEERS)
_TURNS = re.compile(r"\[INST\] (.*?) \[/INST\]|\[ROLE\](.*?)\[/ROLE\](.*?)</s>|(.*?)</s>", re.DOTALL)


def escape(text: str) -> str:
    """A text in which no steering string is left: each gets a backslash after its bracket."""
    return _PLAIN.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def instruct(turns: list[Turn]) -> str:
    """The default template: requests in [INST] marks, answers up to </s>, other roles by name."""
    parts = ["<s>"]
    for role, text in turns:
        text = escape(text)
        if role == "user":
            parts.append(f"[INST] {text} [/INST]")
        elif role == "assistant":
            parts.append(f"{text}</s>")
        else:
            parts.append(f"[ROLE]{escape(role)}[/ROLE]{text}</s>")
    return "".join(parts)


def read_turns(text: str) -> list[Turn]:
    """The turns of a text that ``instruct`` made."""
    return [("user", unescape(m[1])) if m[1] is not None else (unescape(m[2]), unescape(m[3])) if m[2] is not None else ("assistant", unescape(m[4]))
            for m in _TURNS.finditer(text, len("<s>"))]


def _added(render: Template, before: list[Turn], turns: list[Turn]) -> tuple[list[tuple[str, int, int]], int | None]:
    """What each turn adds to the output, with the place of its text; and the first turn that changes earlier output."""
    shown, last, pieces = list(before), render(before), []
    for number, (role, text) in enumerate(turns):
        mark = next(c for c in map(chr, STAND_INS) if c not in role)
        probe = render([*shown, (role, mark)])[len(last):]
        shown.append((role, text))
        output = render(shown)
        if not output.startswith(last):
            return pieces, number
        piece, last = output[len(last):], output
        head, _, tail = probe.partition(mark)
        first, end = len(head), len(piece) - len(tail)
        if mark not in probe or first > end or not piece.startswith(head) or not piece.endswith(tail):
            first = end = len(piece)  # the template does not show this text
        pieces.append((piece, first, end))
    return pieces, None


def place_turns(render: Template, turns: list[Turn]) -> tuple[str, list[dict] | None, int | None]:
    """The rendered conversation, the spans of its turns, and the turn that rewrote history if one did."""
    whole, spans = render([]), []
    for start in range(0, len(turns), BLOCK):
        before, block = turns[:start], turns[start:start + BLOCK]
        grown = render(before + block)
        pieces, changed = _added(render, before[-1:], block)
        if before[:-1] and (changed is not None or whole + "".join(p for p, _, _ in pieces) != grown):
            pieces, changed = _added(render, before, block)
        if changed is not None or not grown.startswith(whole):
            return render(turns), None, start + (changed or 0)
        at = len(whole)
        for (role, _), (piece, first, end) in zip(block, pieces):
            spans.append({"role": role, "first": at, "text_first": at + first, "text_end": at + end, "end": at + len(piece)})
            at += len(piece)
        whole = grown
    return whole, spans, None


def conversations(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """(conv_id, turns) with the turns of each conversation in order, as (role, text)."""
    said = F.struct(F.col(turn).alias("n"), *[F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((role, "role"), (text, "text"))])
    ordered = turns.groupBy(F.col(key).cast("bigint").alias("conv_id")).agg(F.sort_array(F.collect_list(said)).alias("turns"))
    return ordered.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def format_conversations(turns: DataFrame, render: Template = instruct, **columns: str) -> DataFrame:
    """(conv_id, text, spans, rewritten_at) of every conversation; spans count characters from 0."""

    @F.arrow_udf(FORMATTED)
    def formatted(lists: pa.Array) -> pa.Array:
        made = (place_turns(render, [(t["role"], t["text"]) for t in said.as_py()]) for said in lists)
        return pa.array([{"text": text, "spans": spans, "rewritten_at": changed} for text, spans, changed in made], to_arrow_type(FORMATTED))

    return conversations(turns, **columns).select("conv_id", formatted("turns").alias("made")).select("conv_id", "made.*")


@F.arrow_udf(READ)
def read_back(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """What a formatted text and its spans say: its turns, and the words that a model learns."""
    rows = []
    for text, places in zip(texts.to_pylist(), spans):
        own = [s for s in places.as_py() or [] if s["role"] == "assistant"]
        rows.append({"turns": [{"role": role, "text": said} for role, said in read_turns(text)],
                     "learned": "".join(unescape(text[s["text_first"]:s["text_end"]]) for s in own)})
    return pa.array(rows, to_arrow_type(READ))
