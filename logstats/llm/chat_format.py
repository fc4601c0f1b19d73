"""Chat transcripts as training text, with typed content parts and a loss mask.

A turn is written as ``<|turn|>ROLE<|text|>CONTENT<|end|>``.  Inside roles and
texts a backslash is doubled and ``<|`` becomes ``<\\|``, so no text can forge a
marker and every text can be read back exactly.  Image, audio and document parts
become one placeholder each, in their place between the texts; their references
and the number of tokens a model expands them to are kept beside the text.

Only built-in column expressions are used.  Null roles, texts and part lists count
as empty; an empty table gives an empty result.  Rows with equal conversation and
turn follow each other by role, then content; repeated rows are repeated turns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
PART_TYPE = "array<struct<kind:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>>"


@dataclass(frozen=True)
class TokenRates:
    """How many tokens an attachment stands for once a model has encoded it."""

    image_patch: int = 28
    audio_per_second: int = 25
    document_per_page: int = 1024


def escape(text: Column) -> Column:
    """``text`` without any marker, reversibly."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def text_part(text: Column) -> Column:
    """A list of one text part, for transcripts whose turns are plain texts."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"))).cast(
        "array<struct<kind:string,text:string>>"
    )


def _field(part: Column, name: str, fields: list[str], kind: str) -> Column:
    return part[name].cast(kind) if name in fields else F.lit(None).cast(kind)


def _visit(part: Column, fields: list[str], rates: TokenRates) -> dict[str, tuple[Column, Column]]:
    """For each attachment kind: its placeholder and its expanded token count."""
    def per(name: str, size: int) -> Column:
        return F.ceil(F.coalesce(_field(part, name, fields, "double"), F.lit(0.0)) / size)

    return {
        "image": (F.lit("<|image|>"), per("width", rates.image_patch) * per("height", rates.image_patch)),
        "audio": (F.lit("<|audio|>"),
                  F.ceil(F.coalesce(_field(part, "seconds", fields, "double"), F.lit(0.0)) * rates.audio_per_second)),
        "document": (F.lit("<|document|>"), per("pages", 1) * rates.document_per_page),
    }


def _content(part: Column, fields: list[str], rates: TokenRates) -> Column:
    shown = escape(F.coalesce(_field(part, "text", fields, "string"), F.lit("")))
    for kind, (placeholder, _) in _visit(part, fields, rates).items():
        shown = F.when(part["kind"] == kind, placeholder).otherwise(shown)
    return shown


def _attachment(part: Column, fields: list[str], rates: TokenRates) -> Column:
    tokens = F.lit(0).cast("long")
    for kind, (_, expanded) in _visit(part, fields, rates).items():
        tokens = F.when(part["kind"] == kind, expanded.cast("long")).otherwise(tokens)
    return F.struct(part["kind"].alias("kind"), _field(part, "ref", fields, "string").alias("ref"), tokens.alias("tokens"))


def format_conversations(turns: DataFrame, rates: TokenRates = TokenRates(), learned_role: str = "assistant") -> DataFrame:
    """One row per ``conv_id`` from rows ``(conv_id, turn, role, parts)``.

    Returns ``formatted``, ``loss_spans`` (start and length in code points of the
    contents to learn), ``attachments`` in order, and ``attachment_tokens``.  A part
    of any kind but image, audio and document is a text.
    """
    fields = turns.schema["parts"].dataType.elementType.fieldNames()
    parts = F.coalesce(F.col("parts"), F.array().cast(turns.schema["parts"].dataType))
    kinds = ["image", "audio", "document"]
    rows = turns.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.array_join(F.transform(parts, lambda p: _content(p, fields, rates)), "").alias("content"),
        F.transform(F.filter(parts, lambda p: p["kind"].isin(kinds)), lambda p: _attachment(p, fields, rates)).alias("attached"),
    ).withColumn("head", F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT)))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "content")
    length = F.length("head") + F.length("content") + len(END)
    placed = rows.select(
        "conv_id",
        F.row_number().over(in_order).alias("at"),
        (F.sum(length).over(in_order.rowsBetween(Window.unboundedPreceding, 0)) - F.length("content") - len(END)).alias("start"),
        F.concat("head", "content", F.lit(END)).alias("block"),
        F.length("content").alias("length"),
        (F.col("role") == learned_role).alias("learned"),
        "attached",
    )
    turn = F.struct("at", "start", "block", "length", "learned", "attached")
    return placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns")).select(
        "conv_id",
        F.array_join(F.col("turns.block"), "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["learned"]),
                    lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length"))).alias("loss_spans"),
        F.flatten("turns.attached").alias("attachments"),
    ).withColumn("attachment_tokens", F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + a["tokens"]))


def read_turns(formatted: Column) -> Column:
    """The ``(role, text)`` list of a formatted transcript; placeholders stay as written."""
    pieces = F.split(formatted, r"<\|turn\|>")
    return F.transform(
        F.slice(pieces, 2, F.greatest(F.size(pieces), F.lit(1))),
        lambda p: F.struct(
            unescape(F.substring_index(p, TEXT, 1)).alias("role"),
            unescape(F.substring_index(F.substring_index(p, TEXT, -1), END, 1)).alias("text"),
        ),
    )


def learned_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped, in order, nothing between."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"]))), "")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format transcripts of plain texts and report what can be read back from each."""
    formatted = format_conversations(conversations.withColumn("parts", text_part(F.col("text"))))
    read = formatted.select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
        learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"),
    )
    written = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(written, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
