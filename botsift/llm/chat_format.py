"""Chat conversations as training text, from typed content parts.

Every turn is written as ``<|turn|>role<|text|>body<|end|>``.  Text parts are
escaped, so no text can be read as a mark; image, audio and document parts leave a
placeholder in their place, and the attachment list says what each refers to and
how many tokens it will expand to.  All work is done by Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

PART = ("struct<type: string, text: string, ref: string, width: int, height: int, seconds: double, "
        "pages: int>")
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"

# Strings that chat templates use as marks: <|...|>, <s>, </s>, [INST] and [/INST].
_CONTROL = r"(\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """Put one more backslash after the first character of every control string."""
    return F.regexp_replace(text, rf"([<\[])(\\*){_CONTROL}", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Undo ``escape`` exactly."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*){_CONTROL}", "$1$2$3")


def text_content(text: Column) -> Column:
    """The content of a message that is plain text; null text is empty."""
    return F.array(F.struct(F.lit("text").alias("type"), F.coalesce(text, F.lit("")).alias("text"))).cast(
        "array<struct<type: string, text: string>>")


def _tokens(part: Column, patch: int, audio_rate: float, page_tokens: int) -> Column:
    side = lambda name: F.ceil(F.coalesce(part[name], F.lit(0)) / patch)
    return (F.when(part["type"] == "image", side("width") * side("height"))
            .when(part["type"] == "audio", F.ceil(F.coalesce(part["seconds"], F.lit(0.0)) * audio_rate))
            .when(part["type"] == "document", F.coalesce(part["pages"], F.lit(0)) * page_tokens)
            .otherwise(0).cast("long"))


def format_conversations(messages: DataFrame, conversation: str = "conv_id", order: str = "turn",
                         role: str = "role", content: str = "content", learned_role: str = "assistant",
                         patch: int = 14, audio_rate: float = 25.0, page_tokens: int = 800) -> DataFrame:
    """One row for each conversation, with its formatted text.

    ``content`` is an array of parts with the fields of ``PART`` (missing ones are
    null).  Returns ``conversation``, ``formatted``, ``segments`` (the same text in
    pieces, each with ``loss``: whether a model is trained on it) and ``attachments``
    (turn from 0, type, ref, tokens), in order.  A part of another type becomes a
    placeholder of 0 tokens.

    Turns are ordered by ``order`` (nulls first), then by role and content; repeated
    rows are repeated turns.  Null roles and texts are empty, null parts and null
    contents add nothing, and a null conversation is a conversation.  A conversation
    becomes one string, so it can hold 2 GB at most.
    """
    fields = [f.name for f in messages.schema[content].dataType.elementType]
    names = [f.split(":")[0].strip() for f in PART[7:-1].split(",")]
    kinds = dict(f.replace(" ", "").split(":") for f in PART[7:-1].split(","))
    part = lambda p: F.struct(*((p[n] if n in fields else F.lit(None)).cast(kinds[n]).alias(n) for n in names))
    parts = F.transform(F.filter(F.coalesce(F.col(content), F.array()), lambda p: p.isNotNull()), part)
    rows = messages.select(F.col(conversation).alias("c"), F.struct(
        F.col(order).alias("at"), F.coalesce(F.col(role), F.lit("")).alias("role"), parts.alias("parts")).alias("turn"))
    turns = rows.groupBy("c").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    is_text = lambda p: p["type"].eqNullSafe("text")
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))

    def written(turn: Column) -> Column:
        body = F.transform(turn["parts"], lambda p: segment(
            F.when(is_text(p), escape(F.coalesce(p["text"], F.lit("")))).otherwise(
                F.concat(F.lit("<|attached "), escape(F.coalesce(p["type"], F.lit(""))), F.lit("|>"))),
            is_text(p) & (turn["role"] == learned_role)))
        head = segment(F.concat(F.lit(TURN), escape(turn["role"]), F.lit(TEXT)), F.lit(False))
        return F.concat(F.array(head), body, F.array(segment(F.lit(END), F.lit(False))))

    attached = F.flatten(F.transform("turns", lambda turn, i: F.transform(
        F.filter(turn["parts"], lambda p: ~is_text(p)), lambda p: F.struct(
            i.alias("turn"), p["type"].alias("type"), p["ref"].alias("ref"),
            _tokens(p, patch, audio_rate, page_tokens).alias("tokens")))))
    formed = turns.select("c", F.flatten(F.transform("turns", written)).alias("segments"), attached.alias("attachments"))
    return formed.select(F.col("c").alias(conversation), F.array_join("segments.text", "").alias("formatted"),
                         "segments", "attachments")


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation, unescaped."""
    turns = F.split(formatted, r"<\|turn\|>")
    fields = F.transform(F.slice(turns, 2, F.greatest(F.size(turns) - 1, F.lit(0))),
                         lambda t: F.split(t, r"<\|text\|>|<\|end\|>"))
    return F.transform(fields, lambda f: F.struct(unescape(f[0]).alias("role"), unescape(f[1]).alias("text")))


def learned_text(segments: Column) -> Column:
    """All text that a model is trained on, unescaped and in order."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def conversation_digests(messages: DataFrame) -> DataFrame:
    """Format plain-text ``messages`` (conv_id, turn, role, text) and digest what can be read back.

    Returns conv_id, n_turns, turns_sha256 (role, newline, text, newline of each
    turn), loss_chars, loss_sha256 and formatted_chars.
    """
    written = format_conversations(messages.withColumn("content", text_content(F.col("text"))))
    read = written.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                          learned_text(F.col("segments")).alias("learned"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
