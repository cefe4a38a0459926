"""Format chat conversations whose messages hold text, images, audio and documents.

A message is a list of typed parts. Each part is visited in order: text is
written out with the template's control strings escaped, and any other part
becomes a placeholder whose attachment (kind, reference, number of tokens it
expands to) is recorded in the same order. One conversation becomes one
string::

    <|turn|>user<|text|>What is this? <|image|><|end|><|turn|>assistant<|text|>A cat.<|end|>

Every control string starts with ``<|``. In texts and roles, ``<|`` is
written ``<\\|`` and ``<\\|`` is written ``<\\\\|``, one more backslash each
time, so an escaped text never holds a control string and unescaping gives
back exactly what was there.

Defined results for odd rows: a null text or role counts as empty; a null
part list has no parts; turns with equal or null numbers are ordered by
role, then by text; repeated rows are repeated turns; a part of unknown kind
becomes an ``<|attachment|>`` placeholder.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PART_TYPE = "struct<kind:string,text:string,ref:string,units:bigint>"

#: Tokens that one unit of an attachment expands to: an image tile, a second
#: of audio, a page of a document.
TOKENS_PER_UNIT = {"image": 576, "audio": 25, "document": 800}

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"


def escape(text: Column) -> Column:
    """``text`` without any control string; see :func:`unescape`."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """What :func:`escape` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def text_part(text: Column) -> Column:
    """A part list that holds ``text`` alone."""
    part = F.struct(
        F.lit("text").alias("kind"),
        text.alias("text"),
        F.lit(None).cast("string").alias("ref"),
        F.lit(None).cast("bigint").alias("units"),
    )
    return F.array(part)


def format_conversations(
    messages: DataFrame, tokens_per_unit: Mapping[str, int] = TOKENS_PER_UNIT, loss_role: str = "assistant"
) -> DataFrame:
    """One row per conversation from rows ``conv_id, turn, role, parts``.

    ``parts`` is an array of :data:`PART_TYPE`. Returns ``conv_id, formatted,
    n_turns, loss_spans, attachments, attachment_tokens``: ``loss_spans`` are
    the code point ranges (end exclusive) of the texts that ``loss_role``
    wrote, which training learns from; ``attachments`` lists kind, reference
    and expanded tokens in the order of the placeholders.
    """
    costs = F.create_map(*[F.lit(x) for item in tokens_per_unit.items() for x in item])
    role = F.coalesce(F.col("role"), F.lit(""))
    parts = F.coalesce(F.col("parts"), F.array().cast(f"array<{PART_TYPE}>"))
    known = F.array(*[F.lit(kind) for kind in tokens_per_unit])

    def visit(part: Column) -> Column:
        kind = F.when(F.array_contains(known, part["kind"]), part["kind"]).otherwise("attachment")
        text = escape(F.coalesce(part["text"], F.lit("")))
        return F.when(part["kind"] == "text", text).otherwise(F.concat(F.lit("<|"), kind, F.lit("|>")))

    def attachment(part: Column) -> Column:
        tokens = F.coalesce(part["units"], F.lit(1)) * F.coalesce(F.try_element_at(costs, part["kind"]), F.lit(1))
        return F.struct(part["kind"].alias("kind"), part["ref"].alias("ref"), tokens.cast("bigint").alias("tokens"))

    is_text = F.transform("_parts", lambda p: F.coalesce(p["kind"] == "text", F.lit(False)))
    turns = (
        messages.select("conv_id", "turn", role.alias("role"), parts.alias("_parts"))
        .withColumn("pieces", F.transform("_parts", visit))
        .withColumn("is_text", is_text)
        .withColumn("head", F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT)))
        .withColumn("body", F.concat(F.col("head"), F.array_join("pieces", ""), F.lit(END)))
        .withColumn("attached", F.transform(F.filter("_parts", lambda p: ~(p["kind"].eqNullSafe("text"))), attachment))
    )
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "body")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    placed = turns.withColumn("place", F.row_number().over(order)).withColumn(
        "start", F.coalesce(F.sum(F.length("body")).over(before), F.lit(0)) + F.length("head")
    )
    piece_start = lambda i: F.col("start") + F.length(F.array_join(F.slice("pieces", 1, i), ""))
    spans = F.filter(
        F.transform(
            "pieces",
            lambda piece, i: F.when(
                F.get("is_text", i) & (F.col("role") == loss_role),
                F.struct(piece_start(i).alias("start"), (piece_start(i) + F.length(piece)).alias("end")),
            ),
        ),
        lambda span: span.isNotNull(),
    )
    turn = F.struct("place", "body", spans.alias("spans"), "attached")
    return (
        placed.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .select(
            "conv_id",
            F.array_join("turns.body", "").alias("formatted"),
            F.size("turns").cast("bigint").alias("n_turns"),
            F.flatten("turns.spans").alias("loss_spans"),
            F.flatten("turns.attached").alias("attachments"),
        )
        .withColumn("attachment_tokens", F.aggregate("attachments.tokens", F.lit(0).cast("bigint"), lambda a, b: a + b))
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of role and text.

    Placeholders of attachments stay in the text.
    """
    pieces = F.split(formatted, r"<\|end\|>")
    written = F.slice(pieces, 1, F.size(pieces) - 1)

    def turn(piece: Column) -> Column:
        sides = F.split(F.substring(piece, len(TURN) + 1, 2**31 - 1), r"<\|text\|>")
        return F.struct(unescape(sides[0]).alias("role"), unescape(sides[1]).alias("text"))

    return F.transform(written, turn)


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """The text under the loss mask, unescaped, its spans put together in order."""
    piece = lambda span: unescape(F.substring(formatted, span["start"] + 1, span["end"] - span["start"]))
    return F.array_join(F.transform(loss_spans, piece), "")


def digest_conversations(messages: DataFrame) -> DataFrame:
    """Format text messages ``conv_id, turn, role, text`` and digest what can be read back.

    Returns ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars``; the turns' digest covers role, line break, text and
    line break of every turn in order. Two corpora with equal digests train
    alike, whatever their template.
    """
    formatted = format_conversations(messages.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts")))
    turns = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (
        formatted.withColumn("turns", read_turns(F.col("formatted")))
        .withColumn("loss_text", read_loss_text(F.col("formatted"), F.col("loss_spans")))
        .select(
            "conv_id",
            F.size("turns").cast("bigint").alias("n_turns"),
            F.sha2(F.array_join(turns, "").cast("binary"), 256).alias("turns_sha256"),
            F.length("loss_text").cast("bigint").alias("loss_chars"),
            F.sha2(F.col("loss_text").cast("binary"), 256).alias("loss_sha256"),
            F.length("formatted").cast("bigint").alias("formatted_chars"),
        )
    )
