"""Chat turns as training text, with typed content parts and a loss mask.

A turn's content is a list of parts.  Parts of type ``text`` become escaped text.  Any other
part becomes a placeholder such as ``<|image|>``, and its reference and the number of tokens
it will expand to are recorded, in the order of the placeholders.

Control strings start with ``<|``.  In texts, ``<``, any number of backslashes and ``|``
get one more backslash, so no text holds a control string and taking one backslash away
restores it exactly.  Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.tables import quoted

START, CONTENT, PART_BREAK, END = "<|turn|>", "<|says|>", "<|part|>", "<|end|>"
TRAINED_ROLE = "assistant"
PART = "struct<type: string, text: string, ref: string, width: int, height: int, seconds: double, pages: int>"
EXPANDED_TOKENS = {
    "image": lambda part: F.ceil(part["width"] / 28) * F.ceil(part["height"] / 28),
    "audio": lambda part: F.ceil(part["seconds"] * 25),
    "document": lambda part: part["pages"].cast("long") * 256,
}
"""Tokens that an attachment expands to: patches of 28 by 28 pixels, 25 frames a second, 256 a page."""


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def text_content(text: Column) -> Column:
    """Content that consists of one text."""
    return F.array(F.from_json(F.lit("{}"), PART).withField("type", F.lit("text")).withField("text", text))


def _placeholder(part: Column) -> Column:
    return F.when(part["type"].isin(*EXPANDED_TOKENS), F.concat(F.lit("<|"), part["type"], F.lit("|>"))).otherwise(
        "<|attachment|>")


def _visit(parts: Column) -> Column:
    """The text of a content list: escaped texts and placeholders, in order."""
    return F.array_join(F.transform(parts, lambda part: F.when(
        part["type"] == "text", escape(F.coalesce(part["text"], F.lit("")))).otherwise(_placeholder(part))), PART_BREAK)


def _attachments(parts: Column) -> Column:
    def tokens(part: Column) -> Column:
        found = F.lit(None).cast("long")
        for kind, count in EXPANDED_TOKENS.items():
            found = F.when(part["type"] == kind, count(part)).otherwise(found)
        return F.coalesce(found, F.lit(1))

    return F.transform(F.filter(parts, lambda part: part["type"] != "text"), lambda part: F.struct(
        part["type"].alias("type"), part["ref"].alias("ref"), tokens(part).alias("tokens")))


def _stretch(text: Column, loss: Column) -> Column:
    return F.struct(text.alias("text"), loss.alias("loss"))


def format_chats(turns: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 content_col: str = "content") -> DataFrame:
    """``conversation, formatted, segments, attachments``, one row per conversation.

    Turns follow ``turn``, nulls first; equal ones follow role and content, and repeated
    rows stay.  ``content`` is a string or an array of ``PART``.  Null roles, texts and
    contents count as empty, a part without a type as text.  ``segments`` are the stretches
    of ``formatted``, with ``loss`` set for what the assistant says.  ``attachments`` has
    ``type, ref, tokens`` for every placeholder; sizes that are not known give one token.
    A conversation is one row and has to fit in one.
    """
    content = F.col(quoted(content_col))
    if turns.schema[content_col].dataType.typeName() == "string":
        content = text_content(content)
    parts = F.transform(F.coalesce(content, F.array().cast(f"array<{PART}>")),
                        lambda part: part.withField("type", F.coalesce(part["type"], F.lit("text"))))
    rows = turns.select(F.col(quoted(conversation_col)).alias("conversation"), F.struct(
        F.col(quoted(turn_col)).alias("turn"), F.coalesce(F.col(quoted(role_col)), F.lit("")).alias("role"),
        parts.alias("parts")).alias("turn"))
    return (rows.groupBy("conversation").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
            .withColumn("segments", F.flatten(F.transform("turns", lambda t: F.array(
                _stretch(F.concat(F.lit(START), escape(t["role"]), F.lit(CONTENT)), F.lit(False)),
                _stretch(_visit(t["parts"]), t["role"] == TRAINED_ROLE),
                _stretch(F.lit(END), F.lit(False))))))
            .select("conversation", F.array_join("segments.text", "").alias("formatted"), "segments",
                    F.flatten(F.transform("turns", lambda t: _attachments(t["parts"]))).alias("attachments")))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of ``role, text`` (text-only contents)."""
    turns = F.split(formatted, END.replace("|", r"\|"))
    halves = F.transform(F.slice(turns, 1, F.size(turns) - 1), lambda t: F.split(t, CONTENT.replace("|", r"\|")))
    return F.transform(halves, lambda t: F.struct(
        unescape(F.substring(t[0], len(START) + 1, 2**31 - 1)).alias("role"), unescape(t[1]).alias("text")))


def read_loss_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped and joined."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
