"""Conversations as training text, with the place of every turn found from the template's output.

A chat template is a black box that turns messages into one text.  Successive prefixes of a
conversation are rendered and compared: what a message adds to the output is its span.  If a longer
prefix changes earlier output, the template rewrites history and its spans can't be trusted, which
the result says.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Message = tuple[str, str]                 # role, text
Template = Callable[[list[Message]], str]

BEGIN, FINISH = "<|im_start|>", "<|im_end|>"
TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)
PROBE = "\ue000"                        # a private character that templates don't produce
FORMATTED = ("conv_id long, formatted string, rewrites_history boolean, "
             "turns array<struct<role:string,start:long,end:long,text_start:long,text_end:long>>")


def escape(text: str) -> str:
    """Take control strings apart: each ``<|`` gets a backslash inside, and so does ``<\\|``, and so on."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def escape_role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def turn_template(messages: list[Message]) -> str:
    """Each message between control strings, its role on the first line."""
    return "".join(f"{BEGIN}{escape_role(role)}\n{escape(text)}{FINISH}\n" for role, text in messages)


def common_prefix(a: str, b: str) -> int:
    """Length of the longest common prefix, by halving."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return low


def render_with_spans(messages: list[Message], template: Template) -> tuple[str, list[tuple], bool]:
    """The rendered text, (role, start, end, text start, text end) per turn, and whether history changed.

    Every prefix of the conversation is rendered whole, since a template may treat early turns
    differently once there are more; so the work grows with turns times length.
    """
    before, turns, rewrites = template([]), [], False
    for k, (role, text) in enumerate(messages):
        shown = messages[:k]
        after = template([*shown, (role, text)])
        kept = common_prefix(before, after)
        rewrites |= kept < len(before)
        empty = template([*shown, (role, "")])
        head = common_prefix(empty, template([*shown, (role, PROBE)]))
        turns.append((role, kept, len(after), head, head + len(after) - len(empty)))
        before = after
    return before, turns, rewrites


def _format(batches: Iterator[pa.RecordBatch], template: Template) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("conv_id", pa.int64()), ("formatted", pa.string()), ("rewrites_history", pa.bool_()),
                        ("turns", pa.list_(pa.struct([("role", pa.string()), *[(name, pa.int64()) for name in (
                            "start", "end", "text_start", "text_end")]])))])
    names = ("role", "start", "end", "text_start", "text_end")
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            rows = []
            for row in batch.slice(at, 500).to_pylist():
                messages = [(m["role"], m["text"]) for m in row["messages"]]
                text, turns, rewrites = render_with_spans(messages, template)
                rows.append({"conv_id": row["conv_id"], "formatted": text, "rewrites_history": rewrites,
                             "turns": [dict(zip(names, turn)) for turn in turns]})
            yield pa.RecordBatch.from_pylist(rows, schema)


def format_conversations(conversations: DataFrame, template: Template = turn_template) -> DataFrame:
    """One training text per conversation of ``conversations`` (conv_id, turn, role, text).

    Turns follow ``turn``, null first; equal turn numbers follow role and text, and repeated rows
    are repeated turns.  Null roles and texts are empty.  Returns conv_id, formatted,
    rewrites_history and turns: role and bounds of each turn and of its text, in code points.
    """
    message = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return (conversations.groupBy(F.col("conv_id").cast("long").alias("conv_id"))
                         .agg(F.sort_array(F.collect_list(message)).alias("messages"))
                         .mapInArrow(lambda batches: _format(batches, template), FORMATTED))


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns: list[list] = [[] for _ in range(5)]
        for text, turns in zip(batch["formatted"].to_pylist(), batch["turns"].to_pylist()):
            read = [(unescape_role(role), unescape(said)) for role, said in TURN.findall(text)]
            loss = "".join(unescape(text[turn["text_start"]:turn["text_end"]]) for turn in turns
                           if turn["role"] == "assistant")
            digest = hashlib.sha256("".join(f"{role}\n{said}\n" for role, said in read).encode()).hexdigest()
            for column, value in zip(columns, (len(read), digest, len(loss), hashlib.sha256(loss.encode()).hexdigest(),
                                               len(text))):
                column.append(value)
        yield pa.RecordBatch.from_arrays([batch["conv_id"], *map(pa.array, columns)], names=[
            "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])


def read_back(formatted: DataFrame) -> DataFrame:
    """What a reader gets from formatted texts: turns as the control strings part them, and loss text.

    Texts under the loss mask are those of assistant turns, at the bounds in ``turns``.
    """
    return formatted.select("conv_id", "formatted", "turns").mapInArrow(
        _read_back, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                    "formatted_chars long")
