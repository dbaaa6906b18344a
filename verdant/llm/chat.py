"""Chat formatting with typed content parts.

A message is a list of parts: text, or an attachment such as an image, a sound
or a document. A visitor turns each part into text: text parts are escaped, and
attachments become numbered placeholders that also record what they refer to and
how many tokens they expand to. The template marks turns with control strings:

    <|turn|>role<|text|>content<|end|>

Inside roles and texts, backslashes and bars have a backslash before them. Control
strings hold a bare ``<|``, so no text can imitate one, not even across two parts, and
the original comes back exactly. A placeholder such as ``<|part 2 image|>`` gives the
attachment's place in its message.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"

# Tokens that one attachment expands to, from its size: an image by its pixels, a
# sound by its milliseconds, a document by its characters.
EXPANSIONS: Mapping[str, int] = {"image": 784, "audio": 40, "document": 4}

PART = "struct<kind:string,text:string,ref:string,size:bigint>"


def escape(text: Column) -> Column:
    """``text`` without any control string; null counts as empty."""
    return F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\")), F.lit("|"), F.lit("\\|"))


def unescape(text: Column) -> Column:
    """The inverse of ``escape``."""
    return F.regexp_replace(text, r"\\(.)", "$1")


def text_parts(messages: DataFrame) -> DataFrame:
    """Messages with a plain text column as messages of one text part."""
    return messages.select("conv_id", "turn", "role", F.array(F.struct(
        F.lit("text").alias("kind"), F.col("text"), F.lit(None).cast("string").alias("ref"),
        F.lit(None).cast("long").alias("size"))).alias("parts"))


def _visit(part: Column, place: Column) -> Column:
    """One part as text: escaped, or a placeholder with the attachment's place and kind."""
    kind = F.coalesce(part["kind"], F.lit("text"))
    return F.when(kind == "text", escape(part["text"])).otherwise(
        F.concat(F.lit("<|part "), (place + 1).cast("string"), F.lit(" "), F.regexp_replace(kind, r"[|\\<>]", ""), F.lit("|>")))


def _tokens(part: Column, expansions: Mapping[str, int]) -> Column:
    per_token = F.lit(None).cast("int")
    for kind, size in expansions.items():
        per_token = F.when(part["kind"] == kind, F.lit(size)).otherwise(per_token)
    return F.coalesce(F.ceil(part["size"] / per_token), F.lit(1)).cast("long")


def format_chats(messages: DataFrame, learnt_role: str = "assistant",
                 expansions: Mapping[str, int] = EXPANSIONS) -> DataFrame:
    """One formatted text per conversation.

    ``messages`` has conv_id, turn, role and parts (an array of ``PART``); other
    columns are ignored. Turns are ordered by ``turn``, nulls first, and equal
    turns by role and content; repeated rows stay. Null roles, texts and parts
    count as empty, rows without conv_id form one conversation, and an attachment
    of unknown kind or size counts as one token. Returns:

    - ``formatted``: the text, attachments standing where they were sent;
    - ``loss``: (start, length) in code points of what ``learnt_role`` wrote;
    - ``attachments``: turn, kind, ref and tokens of each placeholder, in order.
    """
    parts = F.coalesce("parts", F.array().cast(f"array<{PART}>"))
    visited = messages.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.array_join(F.transform(parts, _visit), "").alias("content"),
        F.transform(F.filter(parts, lambda p: F.coalesce(p["kind"], F.lit("text")) != "text"), lambda p: F.struct(
            F.col("turn").alias("turn"), p["kind"].alias("kind"), p["ref"].alias("ref"),
            _tokens(p, expansions).alias("tokens"))).alias("files"))
    turns = visited.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "content", "files"))).alias("turns"))
    # where each turn ends; the spans of learnt turns come with it
    head = len(TURN) + len(TEXT)
    spans = F.aggregate("turns", F.struct(
        F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start:bigint,length:bigint>>").alias("loss")),
        lambda acc, t: F.struct(
            (acc["at"] + head + len(END) + F.length(escape(t["role"])) + F.length(t["content"])).alias("at"),
            F.when(t["role"] == learnt_role, F.concat(acc["loss"], F.array(F.struct(
                (acc["at"] + head + F.length(escape(t["role"]))).alias("start"),
                F.length(t["content"]).cast("long").alias("length"))))).otherwise(acc["loss"]).alias("loss")))
    return turns.select(
        "conv_id",
        F.array_join(F.transform("turns", lambda t: F.concat(
            F.lit(TURN), escape(t["role"]), F.lit(TEXT), t["content"], F.lit(END))), "").alias("formatted"),
        spans["loss"].alias("loss"), F.flatten(F.transform("turns", lambda t: t["files"])).alias("attachments"))


def read_turns(formatted: Column) -> Column:
    """(role, text) of each turn of a formatted text without attachments."""
    pieces = F.filter(F.split(formatted, r"<\|turn\|>"), lambda _, i: i > 0)
    return F.transform(pieces, lambda p: F.struct(
        unescape(F.substring_index(p, TEXT, 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(p, TEXT, -1), END, 1)).alias("text")))


def chat_digests(formatted: DataFrame) -> DataFrame:
    """Digests of what a reader gets back from formatted texts, to verify an export."""
    learnt = F.array_join(F.transform("loss", lambda s: unescape(F.substring(
        F.col("formatted"), (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")
    return (formatted.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), learnt.alias("learnt"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(
                        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
                    F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
