r"""Chat formatting with typed content parts.

A turn's content is a list of parts: text, images, audio and documents.  Text is escaped and
kept; every other part leaves a placeholder in its place and an attachment record with the
number of tokens it will take.  Turns become ``<s>role``, a line break, the content and
``</s>``.  A control string inside a text gets one more backslash after its first character,
so it can't act as one, and taking one away gives back the text.

One row per turn comes out, never a whole conversation in one value, so a conversation may
have any number of turns.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<s>", "</s>"
#: Placeholder of each kind of part, and the tokens that one unit of it takes: a picture tile,
#: a second of sound, a page.
ATTACHMENTS = {"image": ("[IMAGE]", 256), "audio": ("[AUDIO]", 25), "document": ("[DOCUMENT]", 600)}
OTHER = "[FILE]"
PARTS = "array<struct<kind:string,text:string,ref:string,units:double>>"

_CONTROL = r"/?s>|/?INST\]|IMAGE\]|AUDIO\]|DOCUMENT\]|FILE\]"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*)({_CONTROL})", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({_CONTROL})", "$1$2$3")


def _placeholder(kind: Column) -> Column:
    out = F.lit(OTHER)
    for name, (mark, _) in ATTACHMENTS.items():
        out = F.when(kind == name, F.lit(mark)).otherwise(out)
    return out


def _tokens(part: Column) -> Column:
    out = F.lit(0)
    for name, (_, per_unit) in ATTACHMENTS.items():
        out = F.when(part["kind"] == name, F.ceil(F.coalesce(part["units"], F.lit(1.0)) * per_unit)).otherwise(out)
    return out.cast("long")


def text_part(text: Column) -> Column:
    """A plain text as a list of one part."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"),
                            F.lit(None).cast("string").alias("ref"), F.lit(None).cast("double").alias("units")))


def format_turns(turns: DataFrame) -> DataFrame:
    """Format ``conv_id``, ``turn``, ``role`` and ``parts`` (see ``PARTS``), one row per turn.

    Adds ``formatted``; ``loss_start`` and ``loss_length``, the characters of ``formatted``
    that a model learns from (an assistant's content, else none); ``attachments`` with kind,
    ref and token count in order of appearance.  Parts stand on lines of their own.  Null
    texts and lists are empty, parts of an unknown kind leave a file placeholder without
    tokens.
    """
    is_text = lambda p: F.coalesce(p["kind"], F.lit("text")) == "text"
    content = F.coalesce(F.array_join(F.transform("parts", lambda p: F.when(
        is_text(p), escape(F.coalesce(p["text"], F.lit("")))).otherwise(_placeholder(p["kind"]))), "\n"), F.lit(""))
    attachments = F.transform(F.filter("parts", lambda p: ~is_text(p)), lambda p: F.struct(
        p["kind"].alias("kind"), p["ref"].alias("ref"), _tokens(p).alias("tokens")))
    head = F.concat(F.lit(OPEN), F.url_encode(F.coalesce("role", F.lit(""))), F.lit("\n"))
    learnt = F.coalesce(F.col("role") == "assistant", F.lit(False))
    return turns.select("conv_id", "turn", "role", head.alias("head"), content.alias("content"),
                        attachments.alias("attachments")).select(
        "conv_id", "turn", F.concat("head", "content", F.lit(CLOSE)).alias("formatted"),
        F.when(learnt, F.length("head")).otherwise(0).alias("loss_start"),
        F.when(learnt, F.length("content")).otherwise(0).alias("loss_length"), "attachments")


def read_turns(formatted: DataFrame) -> DataFrame:
    """Role, text and learnt text of each formatted turn, read from the formatted string."""
    whole = rf"^{OPEN}([^\n]*)\n(?s:(.*)){CLOSE}$"
    return formatted.select(
        "conv_id", "turn", F.length("formatted").cast("long").alias("n_chars"),
        F.url_decode(F.regexp_extract("formatted", whole, 1)).alias("role"),
        unescape(F.regexp_extract("formatted", whole, 2)).alias("text"),
        F.when(F.col("loss_length") > 0, unescape(F.substring(
            "formatted", F.col("loss_start") + 1, F.col("loss_length")))).otherwise("").alias("learnt"))


def _digest(batches):
    """One row per conversation from turns sorted by conversation; keeps no text."""
    now, state = None, None
    row = lambda: (now, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4])
    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    for batch in batches:
        out = []
        for conv, role, text, learnt, n_chars in zip(batch.conv_id, batch.role, batch.text, batch.learnt,
                                                     batch.n_chars):
            if state is None or conv != now:
                if state is not None:
                    out.append(row())
                now, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            state[0] += 1
            state[1].update(f"{role}\n{text}\n".encode())
            state[2] += len(learnt)
            state[3].update(learnt.encode())
            state[4] += n_chars
        yield pd.DataFrame(out, columns=columns)
    if state is not None:
        yield pd.DataFrame([row()], columns=columns)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format plain-text conversations and describe each as it reads back.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Turns that share a
    number are ordered by role and text; repeated rows are separate turns.
    """
    turns = conversations.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts"))
    return (read_turns(format_turns(turns)).repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInPandas(_digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                  "loss_sha256 string, formatted_chars long"))
