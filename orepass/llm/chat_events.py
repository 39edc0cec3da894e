"""Chat transcripts rebuilt from event logs and rendered for training, in DataFrame functions alone.

A chat service logs what happens to each message: `text` sets it, `delta`
appends a streamed part, `edit` replaces it and `regenerate` starts it anew. Logs are
partitioned by conversation and sorted by sequence number; each message is
folded to its final text, and the messages are rendered in the order in which they
began.

A turn of the assistant is written `<s>assistant`, a line break, its text and
`</s>`; other turns stand between `[INST]` and `[/INST]` instead. These four strings
inside texts and roles are escaped, so that no text can end its own turn, and
`parse` gives back exactly what was rendered.

Defined results: a NULL text counts as empty, a NULL role as an empty one; line
breaks in roles become spaces; NULL sequence numbers come first; events with equal
numbers are taken by message, kind and text; repeated events are applied
repeatedly; a conversation without events does not appear. Other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSISTANT = "assistant"
# Control strings of the template and how they look inside a text.
_ESCAPES = {"&": "&amp;", "<s>": "&lt;s>", "</s>": "&lt;/s>", "[INST]": "&#91;INST]", "[/INST]": "&#91;/INST]"}
_UNESCAPES = {"&lt;": "<", "&#91;": "[", "&amp;": "&"}


def _replaced(text: Column, table: dict[str, str]) -> Column:
    for old, new in table.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def escape(text: Column) -> Column:
    return _replaced(text, _ESCAPES)


def unescape(text: Column) -> Column:
    return _replaced(text, _UNESCAPES)


def fold_events(events: DataFrame) -> DataFrame:
    """`conv_id, turns`: the final messages (role, text) of each conversation, in order.

    `events` has `conv_id, seq, message_id, kind, role, text`.
    """
    e = events.select("conv_id", "seq", "message_id", "kind", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    logs = e.repartition("conv_id").groupBy("conv_id", "message_id").agg(
        F.sort_array(F.collect_list(F.struct("seq", "kind", "text", "role"))).alias("log"))
    # What counts is the last event that set the text, and the parts after it.
    start = F.greatest(F.lit(0), F.array_max(F.transform("log", lambda x, i: F.when(x["kind"] != "delta", i).otherwise(0))))
    text = F.array_join(F.transform(F.slice("log", start + 1, F.size("log")), lambda x: x["text"]), "")
    messages = logs.select("conv_id", F.struct(
        F.col("log")[0]["seq"].alias("seq"), "message_id", F.col("log")[0]["role"].alias("role"), text.alias("text")).alias("m"))
    return messages.groupBy("conv_id").agg(F.sort_array(F.collect_list("m")).alias("m")).select(
        "conv_id", F.transform("m", lambda x: F.struct(F.translate(x["role"], "\r\n", "  ").alias("role"), x["text"].alias("text"))).alias("turns"))


def render(conversations: DataFrame) -> DataFrame:
    """`conv_id, formatted, loss`: the training text and the spans (start, length) that are to be learnt.

    Spans count characters of `formatted` from 0 and cover the assistant's texts.
    """
    learnt = lambda t: t["role"] == ASSISTANT
    parts = F.transform("turns", lambda t: F.struct(
        F.concat(F.when(learnt(t), "<s>").otherwise("[INST]"), escape(t["role"]), F.lit("\n")).alias("head"), escape(t["text"]).alias("text"),
        F.when(learnt(t), "</s>").otherwise("[/INST]").alias("tail"), learnt(t).alias("learnt")))
    rows = conversations.select("conv_id", parts.alias("parts"))
    # Walk over the turns' lengths, noting where each learnt text begins.
    sizes = F.transform("parts", lambda p: F.struct(F.length(p["head"]).alias("head"), F.length(p["text"]).alias("text"),
                                                    F.length(p["tail"]).alias("tail"), p["learnt"].alias("learnt")))
    none = F.array().cast("array<struct<start:int,length:int>>")
    walked = F.aggregate(sizes, F.struct(F.lit(0).alias("at"), none.alias("loss")), lambda s, p: F.struct(
        (s["at"] + p["head"] + p["text"] + p["tail"]).alias("at"),
        F.when(p["learnt"], F.concat(s["loss"], F.array(F.struct((s["at"] + p["head"]).alias("start"), p["text"].alias("length")))))
        .otherwise(s["loss"]).alias("loss")))
    text = F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["text"], p["tail"])), "")
    return rows.select("conv_id", text.alias("formatted"), walked["loss"].alias("loss"))


def parse(rendered: DataFrame) -> DataFrame:
    """`conv_id, formatted, turns, learnt` read back from rendered rows; `learnt` is the unescaped text under the loss spans."""
    # Every turn ends with one of two strings that occur nowhere else.
    pieces = F.filter(F.split("formatted", r"</s>|\[/INST\]"), lambda x: x != "")
    turns = F.transform(pieces, lambda p: F.struct(
        unescape(F.regexp_replace(F.substring_index(p, "\n", 1), r"^(<s>|\[INST\])", "")).alias("role"),
        unescape(F.substring(p, F.instr(p, "\n") + 1, F.length(p))).alias("text")))
    learnt = F.array_join(F.transform("loss", lambda s: unescape(F.substring(F.col("formatted"), s["start"] + 1, s["length"]))), "")
    return rendered.select("conv_id", "formatted", turns.alias("turns"), learnt.alias("learnt"))
