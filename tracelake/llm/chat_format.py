"""Write conversations as training texts with a loss mask, column by column.

Template: `[INST]role\\ntext[/INST]` for what the model reads and `<s>role\\ntext</s>` for
what it learns to write (the assistant's turns). The four control strings inside a text
or role get a backslash after their first character, and one more if they have some
already, so they can't be taken for the template's and come back unchanged.

A batch of turns is assembled at once: the lengths of all openings, texts and closings
give cumulative offsets, and numpy copies the bytes of each column to its places in one
preallocated buffer. Turns are then joined for each conversation.

Defined results: turns go by number, null first; ties by role, then text. Null texts and
roles count as empty, and line breaks in a role become spaces. Repeated rows are turns of their own. An empty table gives no rows.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTROL = r"([<\[])(\\*)(/?s>|/?INST\])"
ESCAPED = re.compile(r"([<\[])\\(\\*)(/?s>|/?INST\])")
TURN = re.compile(r"(?s)(<s>|\[INST\])(.*?)\n(.*?)(</s>|\[/INST\])")
LEARNED = "assistant"


def _bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of a string column without nulls."""
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    return at, np.frombuffer(data or b"", dtype=np.uint8)


def assemble(columns: list[pa.Array]) -> pa.Array:
    """Join string columns row by row: all bytes are copied into one buffer at computed places."""
    read = [_bytes_of(c) for c in columns]
    lengths = np.stack([np.diff(at) for at, _ in read], axis=1) if len(columns[0]) else np.zeros((0, len(columns)), np.int64)
    ends = np.cumsum(lengths.ravel())
    starts = (ends - lengths.ravel()).reshape(lengths.shape)
    out = np.empty(int(ends[-1]) if len(ends) else 0, dtype=np.uint8)
    for k, (at, data) in enumerate(read):
        size = lengths[:, k]
        # Target of each byte: where its cell starts, plus its place within the cell.
        out[np.repeat(starts[:, k] - at[:-1], size) + np.arange(at[0], at[-1])] = data[at[0] : at[-1]]
    offsets = np.concatenate([[0], ends[len(columns) - 1 :: len(columns)]]).astype(np.int64)
    return pa.Array.from_buffers(pa.large_string(), len(columns[0]), [None, pa.py_buffer(offsets), pa.py_buffer(out)]).cast(pa.string())


def format_turns(role: Column, text: Column) -> Column:
    """The formatted turn of each row."""

    def run(roles: pa.Array, texts: pa.Array) -> pa.Array:
        escape = lambda x: pc.replace_substring_regex(pc.fill_null(x, ""), CONTROL, r"\1\2\\\3")
        learned = pc.equal(pc.fill_null(roles, ""), LEARNED)
        roles = pc.replace_substring(escape(roles), "\n", " ")
        line = pa.array(["\n"]).take(pa.array(np.zeros(len(roles), np.int64)))
        return assemble([pc.if_else(learned, "<s>", "[INST]"), roles, line, escape(texts), pc.if_else(learned, "</s>", "[/INST]")])

    return F.arrow_udf(run, "string")(role, text)


def format_conversations(turns: DataFrame, conversation: str = "conv_id", order: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: `formatted` and `loss_spans`, the start and end (code points) of each text to learn."""
    own = turns.select(F.col(conversation).alias("id"), F.col(order).alias("nth"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    made = own.select("id", "nth", "role", "text", format_turns(F.col("role"), F.col("text")).alias("made"))
    parts = made.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("nth", "role", "text", "made"))).alias("turns"))
    formatted = parts.select("id", F.array_join(F.expr("transform(turns, x -> x.made)"), "").alias("formatted"))
    return formatted.select(F.col("id").alias(conversation), "formatted", loss_spans(F.col("formatted")).alias("loss_spans"))


def loss_spans(formatted: Column) -> Column:
    """Where the texts under the loss mask stand."""

    def run(texts: pa.Array) -> pa.Array:
        found = [[{"start": m.start(3), "end": m.end(3)} for m in TURN.finditer(t) if m[1] == "<s>"] for t in texts.to_pylist()]
        return pa.array(found, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))

    return F.arrow_udf(run, "array<struct<start:bigint,end:bigint>>")(formatted)


def read_turns(formatted: Column) -> Column:
    """Roles and texts back from a formatted conversation."""

    def run(texts: pa.Array) -> pa.Array:
        plain = lambda x: ESCAPED.sub(r"\1\2\3", x)
        found = [[{"role": plain(m[2]), "text": plain(m[3])} for m in TURN.finditer(t)] for t in texts.to_pylist()]
        return pa.array(found, pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))

    return F.arrow_udf(run, "array<struct<role:string,text:string>>")(formatted)


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED.pattern, "$1$2$3")
