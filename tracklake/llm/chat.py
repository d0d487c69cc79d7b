"""Conversations as training text, with typed content parts and a loss mask.

A message is a list of parts: text, image, audio or document.  A visitor turns
each part into text: a text part into its own words, any other part into a
numbered placeholder, with a record of the attachment and of how many tokens it
will take.  Turns stand between control strings.  Where a text contains such a
string itself, a backslash keeps it apart, and reading takes it out again.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS = "array<struct<type:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>>"
TURNS = (
    "conv_id long, turn long, formatted string, loss_start long, loss_end long, "
    "attachments array<struct<type:string,ref:string,placeholder:string,n_tokens:long>>, n_attached_tokens long"
)

BEGIN, END = "<|im_start|>", "<|im_end|>"
_CONTROL, _GUARDED = re.compile(r"<(\\*)\|"), re.compile(r"<(\\*)\\\|")


def guard(text: str) -> str:
    """Add a backslash inside every ``<|``, so that no control string is left; ``unguard`` takes it out."""
    return _CONTROL.sub(r"<\1\\|", text)


def unguard(text: str) -> str:
    return _GUARDED.sub(r"<\1|", text)


@dataclass
class PartVisitor:
    """Flattens the parts of one message, in order. A part of another type counts as text."""

    patch: int = 28  # an image takes a token for each square of so many pixels
    audio_tokens: float = 25.0  # for each second
    page_tokens: int = 1024  # for each page of a document
    attachments: list[dict] = field(default_factory=list)

    def visit(self, part: dict) -> str:
        return getattr(self, f"visit_{part['type']}", self.visit_text)(part)

    def visit_text(self, part: dict) -> str:
        return guard(part["text"] or "")

    def visit_image(self, part: dict) -> str:
        across, down = (max(1, -(-(part[side] or 0) // self.patch)) for side in ("width", "height"))
        return self._attach(part, across * down)

    def visit_audio(self, part: dict) -> str:
        return self._attach(part, max(1, round((part["seconds"] or 0) * self.audio_tokens)))

    def visit_document(self, part: dict) -> str:
        return self._attach(part, max(1, part["pages"] or 0) * self.page_tokens)

    def _attach(self, part: dict, tokens: int) -> str:
        placeholder = f"<|{part['type']}_{len(self.attachments) + 1}|>"
        self.attachments.append({"type": part["type"], "ref": part["ref"], "placeholder": placeholder, "n_tokens": tokens})
        return placeholder


def format_turn(role: str | None, parts: list[dict] | None) -> tuple[str, int, int, list[dict]]:
    """Text of a turn, where the loss mask begins and ends in it, and its attachments. Only an assistant's content bears loss."""
    visitor = PartVisitor()
    head = BEGIN + guard(role or "").replace("\\n", "\\\\n").replace("\n", "\\n") + "\n"
    content = "".join(visitor.visit(part) for part in parts or [] if part)
    start = len(head)
    return head + content + END + "\n", start, start + (len(content) if role == "assistant" else 0), visitor.attachments


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and content of a formatted turn; placeholders stay as they are."""
    role, _, content = formatted.removeprefix(BEGIN).removesuffix(END + "\n").partition("\n")
    role = re.sub(r"\\(\\n|n)", lambda m: "\n" if m[1] == "n" else "\\n", role)
    return unguard(role), unguard(content)


def format_conversations(messages: DataFrame) -> DataFrame:
    """Each message as a formatted turn. A conversation's training text is its turns in order, with nothing between.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``parts`` (see
    ``PARTS``).  ``loss_start`` and ``loss_end`` are offsets in code points.  A
    null role is an empty one, and null parts or texts are empty texts.  Every
    row gives one turn, also a repeated one.
    """

    def run(batches):
        import pyarrow as pa

        types = {"formatted": pa.string(), "attachments": pa.list_(pa.struct([("type", pa.string()), ("ref", pa.string()), ("placeholder", pa.string()), ("n_tokens", pa.int64())]))}
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                some = batch.slice(at, 1000)
                done = [format_turn(*x) for x in zip(some.column(2).to_pylist(), some.column(3).to_pylist())]
                made = {k: [d[i] for d in done] for i, k in enumerate(("formatted", "loss_start", "loss_end", "attachments"))}
                made["n_attached_tokens"] = [sum(a["n_tokens"] for a in found) for found in made["attachments"]]
                arrays = [pa.array(v, types.get(k, pa.int64())) for k, v in made.items()]
                yield pa.RecordBatch.from_arrays([some.column(0), some.column(1), *arrays], ["conv_id", "turn", *made])

    columns = [F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), F.col("role").cast("string").alias("role"), F.col("parts").cast(PARTS).alias("parts")]
    return messages.select(*columns).mapInArrow(run, TURNS)


def text_messages(conversations: DataFrame) -> DataFrame:
    """Plain messages (``text``) as messages of one text part."""
    part = F.struct(
        F.lit("text").alias("type"), F.coalesce("text", F.lit("")).alias("text"), F.lit(None).cast("string").alias("ref"),
        *[F.lit(None).cast(kind).alias(name) for name, kind in (("width", "int"), ("height", "int"), ("seconds", "double"), ("pages", "int"))],
    )
    return conversations.select("conv_id", "turn", "role", F.array(part).alias("parts"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Read formatted turns back and give checksums of each conversation and of its text under the loss mask.

    A digest needs a conversation's turns one after the other, so they pass
    through one task in order; none of them is kept in memory.  Turns of equal
    number are taken in the order of their text.
    """

    def run(batches):
        import pyarrow as pa

        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        here, n, chars, size, whole, loss, rows = None, 0, 0, 0, hashlib.sha256(), hashlib.sha256(), []

        def flush(rows):
            types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        for batch in batches:
            for conv, formatted, start, end in zip(*(c.to_pylist() for c in batch.columns)):
                if n and conv != here:
                    rows.append((here, n, whole.hexdigest(), chars, loss.hexdigest(), size))
                    n, chars, size, whole, loss = 0, 0, 0, hashlib.sha256(), hashlib.sha256()
                here, n, size = conv, n + 1, size + len(formatted)
                role, content = read_turn(formatted)
                whole.update(f"{role}\n{content}\n".encode())
                learned = unguard(formatted[start:end])
                loss.update(learned.encode())
                chars += len(learned)
            if rows:
                yield flush(rows)
                rows = []
        if n:
            yield flush([(here, n, whole.hexdigest(), chars, loss.hexdigest(), size)])

    in_order = turns.select("conv_id", "turn", "formatted", "loss_start", "loss_end").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    return in_order.select("conv_id", "formatted", "loss_start", "loss_end").mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
