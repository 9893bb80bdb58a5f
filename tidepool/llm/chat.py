"""Formatting conversations as training text, with the parts a model learns from, and reading them back.

A block holds the successive turns of one role.  An assistant's block is its texts, parted by ``<s>``,
and ``</s>``; any other is ``[INST]``, the role and the texts, all parted by ``<s>``, and ``[/INST]``.
Inside roles and texts, a control string gets a backslash after its first character, and one that
has backslashes there already gets one more, so every text can be read back as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSISTANT = "assistant"
OPEN, CLOSE, NEXT, END = "[INST]", "[/INST]", "<s>", "</s>"


def escape(text: Column) -> Column:
    """``text`` without control strings."""
    return F.regexp_replace(text, r"([<\[])(\\*)(/?(?:s>|INST\]))", r"$1$2\\$3")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)(/?(?:s>|INST\]))", r"$1$2$3")


def _segments(block: Column) -> Column:
    """A block as pieces of formatted text, each with a flag that says if a model learns from it."""

    def piece(text: Column | str, learned: bool) -> Column:
        return F.struct((F.lit(text) if isinstance(text, str) else text).alias("text"), F.lit(learned).alias("learned"))

    last = F.size(block.texts) - 1
    spoken = F.flatten(F.transform(block.texts, lambda text, i: F.array(piece(text, True), piece(F.when(i == last, END).otherwise(NEXT), False))))
    given = F.concat(F.lit(OPEN), F.array_join(F.concat(F.array(block.role), block.texts), NEXT), F.lit(CLOSE))
    return F.when(block.role == ASSISTANT, spoken).otherwise(F.array(piece(given, False)))


def format_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: its id, ``segments`` (``text``, ``learned``) and their joined text ``formatted``.

    Turns are sorted by number, then role and text, null numbers first; successive turns of one role
    share a block.  A model learns from the assistant's texts and nothing between them.  Null roles
    and texts are empty, repeated rows are repeated turns, and rows with a null id are one
    conversation.  Other columns of ``turns`` are left out.
    """
    said = F.struct(F.col(turn_col).alias("turn"), escape(F.coalesce(role_col, F.lit(""))).alias("role"), escape(F.coalesce(text_col, F.lit(""))).alias("text"))
    ordered = turns.groupBy(id_col).agg(F.sort_array(F.collect_list(said)).alias("turns"))
    # A block starts wherever the role changes; each block is cut out once, so long conversations take linear time.
    starts = F.filter(F.transform("turns", lambda turn, i: F.when((i == 0) | (turn.role != F.get("turns", i - 1).role), i + 1)), lambda i: i.isNotNull())
    started = ordered.select(id_col, "turns", starts.alias("starts"))
    lengths = F.transform("starts", lambda start, i: F.coalesce(F.get("starts", i + 1), F.size("turns") + 1) - start)
    cut = F.transform(F.arrays_zip(F.col("starts"), lengths.alias("length")), lambda block: F.slice("turns", block.starts, block.length))
    blocks = F.transform(cut, lambda block: F.struct(F.get(block, F.lit(0)).role.alias("role"), F.transform(block, lambda turn: turn.text).alias("texts")))
    merged = started.select(id_col, blocks.alias("blocks"))
    written = merged.select(id_col, F.flatten(F.transform("blocks", _segments)).alias("segments"))
    return written.withColumn("formatted", F.array_join(F.transform("segments", lambda piece: piece.text), ""))


def parse_conversation(formatted: Column) -> Column:
    """The turns (``role``, ``text``) of a text that :func:`format_conversations` wrote."""
    blocks = F.filter(F.split(formatted, r"(?<=</s>|\[/INST\])"), lambda block: block != "")

    def turns(block: Column) -> Column:
        given = block.startswith(OPEN)
        parts = F.split(F.regexp_replace(block, r"^\[INST\]|(\[/INST\]|</s>)$", ""), NEXT)
        role = F.when(given, parts[0]).otherwise(ASSISTANT)
        texts = F.when(given, F.slice(parts, 2, F.size(parts) - 1)).otherwise(parts)
        return F.transform(texts, lambda text: F.struct(unescape(role).alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(blocks, turns))
