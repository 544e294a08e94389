"""Render conversations as training text, with typed content parts and a loss mask.

A rendered turn reads ``<|turn|>role<|says|>text<|end|>``. Control strings
inside roles and texts are escaped, so the rendered text always reads back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
TRAINED_ROLE = "assistant"

# Tokens that an attachment takes in the model's input: a fixed number for an
# image, and a number for each second of audio and page of a document.
IMAGE_TOKENS = 256
AUDIO_TOKENS_PER_SECOND = 25
DOCUMENT_TOKENS_PER_PAGE = 512

ATTACHMENTS = ("image", "audio", "document")
PARTS_TYPE = "array<struct<type:string,text:string,ref:string,units:double>>"


def escape(text: Column) -> Column:
    r"""Put one more backslash into every ``<|``, ``<\|``, ``<\\|`` and so on; no control string is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """Take out what ``escape`` put in."""
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def text_parts(text: Column) -> Column:
    """Content that is one part of text; a null text counts as empty."""
    part = F.struct(
        F.lit("text").alias("type"),
        F.coalesce(text, F.lit("")).alias("text"),
        F.lit(None).cast("string").alias("ref"),
        F.lit(None).cast("double").alias("units"),
    )
    return F.array(part)


def _tokens(part: Column) -> Column:
    """How many tokens an attachment expands to."""
    units = F.greatest(F.coalesce(part["units"], F.lit(1.0)), F.lit(0.0))
    return (
        F.when(part["type"] == "image", F.lit(IMAGE_TOKENS))
        .when(part["type"] == "audio", F.ceil(units * AUDIO_TOKENS_PER_SECOND))
        .when(part["type"] == "document", F.ceil(units * DOCUMENT_TOKENS_PER_PAGE))
        .otherwise(F.lit(0))
        .cast("bigint")
    )


def _visit(parts: Column) -> Column:
    """What a turn's parts leave in the rendered text: an array of ``text`` and ``said``, false for placeholders.

    Neighbouring texts become one before they are escaped, so that no control
    string can arise where two of them meet.
    """
    empty = F.array().cast("array<struct<text:string,said:boolean>>")

    def add(done: Column, part: Column) -> Column:
        placeholder = F.struct(F.concat(F.lit("<|"), part["type"], F.lit("|>")).alias("text"), F.lit(False).alias("said"))
        last, text = F.try_element_at(done, F.lit(-1)), F.coalesce(part["text"], F.lit(""))
        longer = F.struct(F.concat(last["text"], text).alias("text"), F.lit(True).alias("said"))
        own = F.struct(text.alias("text"), F.lit(True).alias("said"))
        return (
            F.when(F.coalesce(part["type"].isin(*ATTACHMENTS), F.lit(False)), F.concat(done, F.array(placeholder)))
            .when(last["said"], F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(longer)))
            .otherwise(F.concat(done, F.array(own)))
        )

    return F.transform(
        F.aggregate(parts, empty, add),
        lambda piece: F.struct(F.when(piece["said"], escape(piece["text"])).otherwise(piece["text"]).alias("text"), piece["said"].alias("said")),
    )


def format_conversations(
    turns: DataFrame,
    conversation_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    parts_col: str = "parts",
    trained_role: str = TRAINED_ROLE,
) -> DataFrame:
    """One row per conversation.

    ``parts_col`` is an array of parts with ``type`` (text, image, audio or
    document), ``text``, ``ref`` and ``units`` (seconds or pages). Returns
    ``conversation_col``; ``segments``, an array of ``text`` and ``in_loss``
    whose joined texts are the rendered conversation and whose flags are the
    loss mask; and ``attachments``, an array of ``type``, ``ref`` and
    ``tokens`` in the order of their placeholders.

    The loss covers what the trained role says, without the control strings
    around it and the placeholders in it. Turns go by number, then role and text; turns with equal numbers
    and repeated rows all stay. A null role, text or part type counts as empty,
    null, or text; null parts are skipped. All turns of a conversation meet in
    one row, as its rendered text must.
    """
    parts = F.filter(F.coalesce(F.col(parts_col), F.array().cast(PARTS_TYPE)), lambda part: part.isNotNull())
    role = F.coalesce(F.col(role_col), F.lit(""))
    attached = F.filter(parts, lambda part: part["type"].isin(*ATTACHMENTS))
    rendered = turns.select(
        conversation_col,
        F.struct(
            F.col(turn_col).alias("turn"),
            role.alias("role"),
            _visit(parts).alias("content"),
            F.transform(
                attached, lambda part: F.struct(part["type"].alias("type"), part["ref"].alias("ref"), _tokens(part).alias("tokens"))
            ).alias("attachments"),
        ).alias("said"),
    )

    def segments(said: Column) -> Column:
        head = F.concat(F.lit(TURN), escape(said["role"]), F.lit(SAYS))
        trained = said["role"] == trained_role
        first, last = (F.array(F.struct(text.alias("text"), F.lit(False).alias("in_loss"))) for text in (head, F.lit(END)))
        content = F.transform(said["content"], lambda c: F.struct(c["text"].alias("text"), (c["said"] & trained).alias("in_loss")))
        return F.concat(first, content, last)

    whole = rendered.groupBy(conversation_col).agg(F.sort_array(F.collect_list("said")).alias("said"))
    return whole.select(
        conversation_col,
        F.flatten(F.transform("said", segments)).alias("segments"),
        F.flatten("said.attachments").alias("attachments"),
    )


def rendered_text(segments: Column) -> Column:
    """The conversation as one string."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(text: Column) -> Column:
    """The turns of a rendered conversation: an array of ``role`` and ``text``, unescaped."""
    turns = F.filter(F.split(text, r"<\|end\|>"), lambda turn: turn != "")
    return F.transform(
        turns,
        lambda turn: F.struct(
            unescape(F.substring_index(F.substring(turn, len(TURN) + 1, 2_147_483_647), SAYS, 1)).alias("role"),
            unescape(F.get(F.split(turn, r"<\|says\|>", 2), F.lit(1))).alias("text"),
        ),
    )


def conversation_digest(conversations: DataFrame) -> DataFrame:
    """Render text-only conversations (``conv_id``, ``turn``, ``role``, ``text``) and digest what reads back."""
    formatted = format_conversations(conversations.withColumn("parts", text_parts(F.col("text"))))
    text = formatted.select("conv_id", "segments", rendered_text(F.col("segments")).alias("formatted"))
    trained = F.transform(F.filter("segments", lambda s: s["in_loss"]), lambda s: unescape(s["text"]))
    read = text.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), F.array_join(trained, "").alias("trained"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(told.cast("binary"), 256).alias("turns_sha256"),
        F.char_length("trained").cast("bigint").alias("loss_chars"),
        F.sha2(F.col("trained").cast("binary"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("bigint").alias("formatted_chars"),
    )
