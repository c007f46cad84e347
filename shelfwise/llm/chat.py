r"""Chat formatting with a proven way back, in DataFrame operations only.

A turn is written as

    ### role:
    text
    </turn>

The parser begins a turn at every ``### `` and ends it at every ``</turn>``,
wherever they stand.  Text that could be read as markup gets a backslash inside
the control string (``<\/turn>``, ``#\## ``); text that already looks escaped
gets one more, so removing one backslash from each restores it exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START = "### "
END = "\n</turn>\n"
# The parser ends a turn at the mark wherever it stands, so a text that holds it conflicts.
END_PATTERN = r"\n?</turn>\n?"


def escaped(text: Column) -> Column:
    """The text with one backslash more inside each control string."""
    text = F.regexp_replace(text, r"<(\\*)/turn>", r"<\\$1/turn>")
    return F.regexp_replace(text, r"#(\\*)## ", r"#\\$1## ")


def unescaped(text: Column) -> Column:
    """The inverse of :func:`escaped`."""
    text = F.regexp_replace(text, r"#\\(\\*)## ", r"#$1## ")
    return F.regexp_replace(text, r"<\\(\\*)/turn>", r"<$1/turn>")


def escaped_role(role: Column) -> Column:
    """A role that holds the end of the header line gets a backslash inside it."""
    return F.regexp_replace(escaped(role), r":(\\*)\n", ":\\\\$1\n")


def unescaped_role(role: Column) -> Column:
    return unescaped(F.regexp_replace(role, r":\\(\\*)\n", ":$1\n"))


def rendered(turns: Column) -> Column:
    """The pieces of text of a conversation's turns."""
    return F.transform(turns, lambda t: F.concat(F.lit(START), t["role"], F.lit(":\n"), t["text"], F.lit(END)))


def parsed(formatted: Column) -> Column:
    """The turns (role, text) that a formatted conversation holds."""
    ended = F.split(formatted, END_PATTERN)
    # What comes before the first header of a piece belongs to no turn.
    begun = F.flatten(F.transform(F.slice(ended, 1, F.size(ended) - 1), lambda piece: F.slice(F.split(piece, START), 2, F.length(piece) + 1)))

    def turn(piece: Column) -> Column:
        at = F.instr(piece, ":\n")
        return F.struct(unescaped_role(F.substring(piece, F.lit(1), at - 1)).alias("role"), unescaped(F.substring(piece, at + 2, F.length(piece))).alias("text"))

    return F.transform(begun, turn)


def format_conversations(conversations: DataFrame) -> DataFrame:
    """One formatted text per conversation, with the spans that a model is trained to produce.

    Each conversation is first written as it is and parsed back.  If the turns
    that come back differ from the source, the conflicting text is escaped,
    which is reversible for every text; ``exact`` says that the final text was
    parsed back to identical turns.

    Turns are ordered by turn number (null first), ties by role and text.
    Null roles and texts are empty.  Repeated rows are repeated turns.  Rows
    without a conv_id form one conversation.  An empty table gives no rows, and
    extra columns are ignored.  A conversation is one value and so must fit
    into a task.

    Columns: conv_id, n_turns, formatted, loss_spans (array of start and
    length in characters of the assistant texts in ``formatted``), exact.
    """
    empty = F.lit("")
    turns = conversations.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text")))).alias("rows")
    )
    source = F.transform("rows", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    safe = F.transform("source", lambda t: F.struct(escaped_role(t["role"]).alias("role"), escaped(t["text"]).alias("text")))
    plain = turns.select("conv_id", source.alias("source")).withColumn("plain_exact", parsed(F.concat_ws("", rendered(F.col("source")))) == F.col("source"))
    written = plain.withColumn("written", F.when(F.col("plain_exact"), F.col("source")).otherwise(safe))
    spans = F.expr(
        """aggregate(written, struct(0 as at, cast(array() as array<struct<start: int, length: int>>) as spans),
        (a, t) -> struct(a.at + 6 + char_length(t.role) + char_length(t.text) + 9 as at,
        if(t.role = 'assistant', concat(a.spans, array(struct(a.at + 6 + char_length(t.role) as start, char_length(t.text) as length))), a.spans) as spans)).spans"""
    )
    return written.select(
        "conv_id",
        F.size("source").cast("long").alias("n_turns"),
        F.concat_ws("", rendered(F.col("written"))).alias("formatted"),
        spans.alias("loss_spans"),
        "source",
    ).select("conv_id", "n_turns", "formatted", "loss_spans", (parsed(F.col("formatted")) == F.col("source")).alias("exact"))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What the formatted texts hold, read back from them: digests of the turns and of the trained text."""
    turns = F.transform(parsed(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    loss = F.transform("loss_spans", lambda s: unescaped(F.substring(F.col("formatted"), s["start"] + 1, s["length"])))
    return formatted.select("conv_id", "n_turns", F.concat_ws("", turns).alias("turns"), F.concat_ws("", loss).alias("loss"), F.length("formatted").cast("long").alias("formatted_chars"), "exact").select(
        "conv_id",
        "n_turns",
        F.sha2("turns", 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
        "exact",
    )
