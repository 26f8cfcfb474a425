"""Rebuild chat messages from event logs and render them with a reversible template.

A log row carries a conversation, the position of its message, a sequence
number, a role, a text and one of these events:

* ``message`` and ``edit`` set the whole text of the message,
* ``regenerate`` clears it,
* ``delta`` appends a streamed part.

The fold runs per message, so a long conversation is spread over tasks until
its text is put together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

START, END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Put one backslash more between ``<`` and ``|``, so that no control string is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages (conv_id, position, role, text) of a log (conv_id, position, sequence, event, role, text).

    Events apply by sequence; equal sequences apply by event, role and text.
    An unknown or null event counts as ``message``; null texts are empty.  The
    role is that of the last event that names one, else empty.
    """
    entry = F.struct("sequence", "event", "role", F.coalesce("text", F.lit("")).alias("text"))
    log = events.groupBy("conv_id", "position").agg(F.sort_array(F.collect_list(entry)).alias("log"))

    def last(matches) -> Column:
        """1-based place of the last entry for which ``matches`` holds, or null."""
        return F.array_max(F.transform("log", lambda e, i: F.when(matches(e), i + 1)))

    resets = last(lambda e: F.coalesce(e["event"], F.lit("message")) != "delta")
    kept = F.slice("log", F.coalesce("_reset", F.lit(1)), F.size("log"))
    text = F.array_join(F.transform(kept, lambda e: F.when(e["event"] == "regenerate", "").otherwise(e["text"])), "")
    role = F.coalesce(F.try_element_at("log", last(lambda e: e["role"].isNotNull()))["role"], F.lit(""))
    return log.withColumn("_reset", resets).select("conv_id", "position", role.alias("role"), text.alias("text"))


def render(messages: DataFrame, trained_role: str = TRAINED_ROLE) -> DataFrame:
    """One row per conversation: ``formatted`` text and ``loss_spans``, (start, length) in code points.

    The spans cover the escaped texts of ``trained_role``.  Line breaks in a
    role are escaped, so the first one of a turn always ends its role.
    """
    role = F.replace(F.replace(escape(F.col("role")), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))
    head = F.concat(F.lit(START), role, F.lit("\n"))
    turns = messages.select(
        "conv_id", "position", head.alias("head"), escape(F.col("text")).alias("body"),
        (F.col("role") == trained_role).alias("trained"),
    ).withColumn("turn", F.concat("head", "body", F.lit(f"{END}\n")))
    before = F.sum(F.length("turn")).over(Window.partitionBy("conv_id").orderBy("position").rowsBetween(Window.unboundedPreceding, -1))
    span = F.when(F.col("trained"), F.struct(
        (F.coalesce(before, F.lit(0)) + F.length("head")).alias("start"), F.length("body").alias("length")))
    turns = turns.select("conv_id", F.struct("position", "turn").alias("turn"), span.alias("span"))
    return turns.groupBy("conv_id").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list("turn")), lambda t: t["turn"]), "").alias("formatted"),
        F.sort_array(F.collect_list("span")).alias("loss_spans"),
    )


def parse(formatted: str | Column) -> Column:
    """The (role, text) turns of a formatted conversation."""
    turns = F.slice(F.split(formatted, r"<\|im_start\|>"), 2, 1 << 30)

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        text = F.substr(part, F.length(role) + 2, F.length(part) - F.length(role) - 2 - len(END))
        role = F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(turns, turn)


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Format conversations (conv_id, turn, role, text), one row per message, and digest what reads back.

    Rows of equal turn all stay, ordered by role and text.  The digests cover
    the parsed roles and texts, and the unescaped text under the loss mask.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    events = conversations.select(
        "conv_id", F.row_number().over(order).alias("position"), F.col("turn").alias("sequence"),
        F.lit("message").alias("event"), "role", "text",
    )
    read = render(fold_events(events)).select(
        "conv_id", "formatted", parse("formatted").alias("turns"),
        F.array_join(F.transform("loss_spans", lambda s: unescape(
            F.substr("formatted", s["start"].cast("int") + 1, s["length"]))), "").alias("loss"),
    )
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
