"""Conversations as training text, and training text back as conversations."""

from __future__ import annotations

import functools
import itertools
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapwatch.llm.chat_template import Escaper, compile_template

#: Strings that steer common chat models; no text of a conversation may bring one in.
CONTROLS = ("<|", "<s>", "</s>", "[INST]", "[/INST]")
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
TEMPLATE = (
    "{% for m in messages %}" + TURN + "{{ m.role | escape }}" + TEXT
    + "{% if m.role == 'assistant' %}{% generation %}{{ m.text | escape }}{% endgeneration %}"
    "{% else %}{{ m.text | escape }}{% endif %}" + END + "\n{% endfor %}"
)
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_BATCH_CHARS = 1 << 22


@functools.cache
def renderer(template: str, controls: tuple[str, ...]) -> Callable:
    """This worker's compiled template."""
    return compile_template(template, {"escape": Escaper(controls).apply})


def format_conversations(turns: DataFrame, template: str = TEMPLATE, controls: tuple[str, ...] = CONTROLS) -> DataFrame:
    """One row for each conversation: ``conv_id``, ``formatted`` and ``generated``.

    ``turns`` has conv_id, turn, role and text.  The template gets ``messages`` by turn;
    equal turns follow by role and text, null ones come first, and null roles and texts are
    empty.  ``generated`` lists the spans of ``formatted``, in characters, that a model is
    to learn.  A task holds one conversation at a time, however long the others are.
    """
    order = ["conv_id", "turn", "role", "text"]

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, rows, held = renderer(template, controls), [], 0
        each = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for conv_id, own in itertools.groupby(each, key=lambda row: row[0]):
            text, spans = run(messages=[{"role": role or "", "text": text or ""} for _, role, text in own])
            rows.append((conv_id, text, [{"start": a, "end": b} for a, b in spans]))
            held += len(text)
            if held > _BATCH_CHARS:
                yield _batch(rows)
                rows, held = [], 0
        yield _batch(rows)

    sorted_turns = turns.select(F.col("conv_id").cast("long"), *order[1:]).repartition("conv_id").sortWithinPartitions(*order)
    return sorted_turns.select("conv_id", "role", "text").mapInArrow(
        render, "conv_id bigint, formatted string, generated array<struct<start:bigint,end:bigint>>")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 3
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), _SPANS))], ["conv_id", "formatted", "generated"])


def read_turns(formatted: Column, controls: tuple[str, ...] = CONTROLS) -> Column:
    """The turns of text made with :data:`TEMPLATE`: an array of role and text, as they were."""

    @F.arrow_udf("array<struct<role:string,text:string>>")
    def turns(texts: pa.Array) -> pa.Array:
        undo = Escaper(controls).undo
        found = []
        for text in texts.to_pylist():
            marked = (turn.partition(TEXT) for turn in (text or "").split(TURN)[1:])
            found.append([{"role": undo(role), "text": undo(rest.removesuffix(END + "\n"))} for role, _, rest in marked])
        return pa.array(found, pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))

    return turns(formatted)


def read_generated(formatted: Column, generated: Column, controls: tuple[str, ...] = CONTROLS) -> Column:
    """All text within the generated spans, in order, as it was before escaping."""

    @F.arrow_udf("string")
    def learned(texts: pa.Array, spans: pa.Array) -> pa.Array:
        undo = Escaper(controls).undo
        return pa.array(["".join(undo(text[s["start"]:s["end"]]) for s in own or ())
                         for text, own in zip(texts.to_pylist(), spans.to_pylist())], pa.string())

    return learned(formatted, generated)


def digest_conversations(turns: DataFrame) -> DataFrame:
    """Format all conversations, read them back from the text, and give digests of both."""
    formatted = format_conversations(turns)
    said = lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    read = formatted.withColumns({
        "turns": read_turns(F.col("formatted")), "learned": read_generated(F.col("formatted"), F.col("generated"))})
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", said), ""), 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
