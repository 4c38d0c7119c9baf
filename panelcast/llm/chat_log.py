"""Chat formatting from logs of events: folding them into final messages, and rendering these.

A log has a row per event: ``conv_id``, ``seq`` (its order within the conversation),
``message`` (which message it is about), ``kind``, ``role`` and ``text``. Kinds:

- ``message``: the whole text of a message;
- ``delta``: a piece of a streamed text, to go after what the message has;
- ``edit``: a new text in place of the old one;
- ``regenerate``: the text is dropped, and other deltas follow.

The template marks where a turn, its text and its end are. Strings that control a
model may also occur in what people write; an escape sign is put after their first
character there, which can be undone.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# The template's own marks, and control strings of common chat formats.
CONTROL = (
    TURN, TEXT, END, "<|endoftext|>", "<|startoftext|>", "<|im_start|>", "<|im_end|>",
    "<s>", "</s>", "<unk>", "<pad>", "[INST]", "[/INST]",
)
ESCAPE = "\\"


def control_pattern(least: int) -> str:
    """A control string with at least ``least`` escape signs after its first character, in three groups.

    No control string has ``<`` or ``[`` but at its start, so no two matches overlap.
    """
    rests = "|".join(sorted({re.escape(s[1:]) for s in CONTROL}, key=len, reverse=True))
    return rf"([<\[])({re.escape(ESCAPE)}{{{least},}})({rests})"


def escaped(text: Column) -> Column:
    """``text`` with one more escape sign in each control string, escaped or not."""
    return F.regexp_replace(text, control_pattern(0), r"$1$2\\$3")


def unescaped(text: str) -> str:
    """What ``escaped`` was given."""
    return re.sub(control_pattern(1), lambda m: m[1] + m[2][1:] + m[3], text)


def final_messages(events: DataFrame) -> DataFrame:
    """(conv_id, seq, message, role, text) of each message after all of its events.

    A conversation's log is split by message, so that the events of a very long
    conversation are shared by many tasks; a message's events are sorted by ``seq``
    and folded: the last event that isn't a delta sets the text, deltas after it are
    appended. ``seq`` of the result is the first event's, by which messages are
    ordered. The role is the first one given. An event delivered twice counts once;
    of different events with one ``seq``, deltas come last, in the order of their
    texts. A null text is empty, a null ``seq`` comes first, and an unknown kind sets
    the text.
    """
    seq = F.coalesce("seq", F.lit(-(2**63))).alias("seq")
    delta = F.col("kind").eqNullSafe("delta")
    text = F.when(F.col("kind") == "regenerate", "").otherwise(F.coalesce("text", F.lit(""))).alias("text")
    folded = events.groupBy("conv_id", "message").agg(
        F.min(seq).alias("seq"),
        F.min(F.when(F.col("role").isNotNull(), F.struct(seq, "role")))["role"].alias("role"),
        F.max(F.when(~delta, F.struct(seq, F.col("kind"), text))).alias("set"),
        F.sort_array(F.collect_set(F.when(delta, F.struct(seq, text)))).alias("deltas"),
    )
    later = F.filter("deltas", lambda e: F.col("set").isNull() | (e["seq"] >= F.col("set")["seq"]))
    final = F.concat(F.coalesce(F.col("set")["text"], F.lit("")), F.array_join(F.transform(later, lambda e: e["text"]), ""))
    return folded.select("conv_id", "seq", "message", "role", final.alias("text"))


def formatted_turns(messages: DataFrame) -> DataFrame:
    """Each message as the template writes it, with the part that counts for the loss.

    Adds ``formatted``, ``loss_start`` and ``loss_chars`` (code points within
    ``formatted``): the text of an assistant's message, nothing of any other. A
    conversation is its turns in the order of (seq, message), with nothing between.
    A null role is empty.
    """
    role, text = escaped(F.coalesce("role", F.lit(""))), escaped(F.coalesce("text", F.lit("")))
    head = F.concat(F.lit(TURN), role, F.lit(TEXT))
    return messages.withColumns({
        "formatted": F.concat(head, text, F.lit(END)),
        "loss_start": F.length(head).cast("bigint"),
        "loss_chars": F.when(F.col("role") == "assistant", F.length(text)).otherwise(0).cast("bigint"),
    })


def read_back(turns: DataFrame) -> DataFrame:
    """What each formatted conversation holds, read from ``formatted`` and the loss mask alone.

    Returns conv_id, n_turns, turns_sha256 (role, line feed, text, line feed of every
    turn), loss_chars and loss_sha256 (all text under the mask, unescaped) and
    formatted_chars. Each conversation's turns pass through one task in order, as a
    digest needs them, but only one turn is held at a time.
    """
    turn = re.compile(f"{re.escape(TURN)}(.*?){re.escape(TEXT)}(.*?){re.escape(END)}", re.DOTALL)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        done: list[tuple] = []
        state: list = []

        def finished() -> None:
            if state:
                conv, n, text, chars, loss, size = state
                done.append((conv, n, text.hexdigest(), chars, loss.hexdigest(), size))

        def emitted() -> pa.RecordBatch:
            types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array([row[i] for row in done], kind) for i, kind in enumerate(types)], names=names)

        for batch in batches:
            for conv, formatted, start, chars in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "formatted", "loss_start", "loss_chars"))):
                if not state or state[0] != conv:
                    finished()
                    state = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in turn.findall(formatted):
                    state[1] += 1
                    state[2].update(f"{unescaped(role)}\n{unescaped(text)}\n".encode())
                loss = unescaped(formatted[start : start + chars])
                state[3] += len(loss)
                state[4].update(loss.encode())
                state[5] += len(formatted)
            yield emitted()
            done = []
        finished()
        yield emitted()

    schema = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    columns = turns.select(F.col("conv_id").cast("bigint"), "seq", "message", "formatted", "loss_start", "loss_chars")
    ordered = columns.repartition("conv_id").sortWithinPartitions("conv_id", "seq", "message")
    return ordered.select("conv_id", "formatted", "loss_start", "loss_chars").mapInArrow(digest, schema)
