"""Chat turns of typed parts as one training text with a loss mask.

A turn is a list of parts: text, images, audio and documents. Every part is visited
in order; texts are joined, and each attachment leaves a numbered placeholder, a
reference and the number of tokens that a model puts in its place. Everything runs
as DataFrame expressions.

The text of a conversation is ``<s>`` and its turns. A user's turn reads
``[INST]text[/INST]``, an assistant's ``text</s>``, and any other role's
``[ROLE]name[AS]text[/ROLE]``. Placeholders read ``[IMAGE 1]``. Where a text itself
holds such a control string, a backslash after its first character marks it as plain
text, and one that already has backslashes there gets one more, so that reading back
takes away exactly what was added.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

PARTS = ("array<struct<type string, text string, uri string, width int, height int, seconds double, pages int>>")

_START = "<s>"
_KINDS = ("IMAGE", "AUDIO", "DOCUMENT")
# What follows the first character of a control string.
_CONTROL = rf"/?INST\]|/?ROLE\]|AS\]|/?s>|(?:{'|'.join(_KINDS)}) \d+\]"
_TURN = r"(?s)\[INST\].*?\[/INST\]|\[ROLE\].*?\[/ROLE\]|.*?</s>"


@dataclass(frozen=True)
class AttachmentSizes:
    """How many tokens a model reads for an attachment; at least one each."""

    image_patch: int = 28  # pixels on each side of the square that makes one token
    audio_per_second: float = 12.5
    document_page: int = 1024


def text_parts(text: Column) -> Column:
    """A plain text as the parts of a turn."""
    empty = {"uri": "string", "width": "int", "height": "int", "seconds": "double", "pages": "int"}
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"),
                            *(F.lit(None).cast(kind).alias(name) for name, kind in empty.items())))


def escaped(text: Column) -> Column:
    """``text`` with its control strings marked as plain text."""
    return F.regexp_replace(text, rf"([\[<])(\\*)({_CONTROL})", r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([\[<])\\(\\*)({_CONTROL})", "$1$2$3")


def _is_text(part: Column) -> Column:
    return F.coalesce(part["type"], F.lit("text")) == "text"


def _kind(part: Column) -> Column:
    """The placeholder name of an attachment; an unknown type counts as a document."""
    return F.when(F.upper(part["type"]).isin(*_KINDS), F.upper(part["type"])).otherwise("DOCUMENT")


def _tokens(part: Column, sizes: AttachmentSizes) -> Column:
    def patches(side: str) -> Column:
        return F.ceil(part[side] / sizes.image_patch)

    found = (F.when(_kind(part) == "IMAGE", patches("width") * patches("height"))
             .when(_kind(part) == "AUDIO", F.ceil(part["seconds"] * sizes.audio_per_second))
             .otherwise(part["pages"].cast("bigint") * sizes.document_page))
    return F.greatest(F.coalesce(found.cast("bigint"), F.lit(1)), F.lit(1))


def _flattened(content: Column, before: Column) -> Column:
    """The parts as one escaped text. ``before`` attachments precede it in the conversation.

    Neighbouring texts are joined before they are escaped, as a control string may
    begin in one part and end in the next.
    """
    def visit(seen: Column, part: Column) -> Column:
        number = seen["number"] + 1
        mark = F.concat(F.lit("["), _kind(part), F.lit(" "), number.cast("string"), F.lit("]"))
        return F.when(_is_text(part), F.struct(
            seen["done"].alias("done"), F.concat(seen["open"], F.coalesce(part["text"], F.lit(""))).alias("open"),
            seen["number"].alias("number"))).otherwise(F.struct(
                F.concat(seen["done"], escaped(seen["open"]), mark).alias("done"), F.lit("").alias("open"),
                number.alias("number")))

    start = F.struct(F.lit("").alias("done"), F.lit("").alias("open"), before.cast("bigint").alias("number"))
    return F.aggregate(content, start, visit, lambda seen: F.concat(seen["done"], escaped(seen["open"])))


def format_conversations(turns: DataFrame, sizes: AttachmentSizes = AttachmentSizes()) -> DataFrame:
    """One training text for each conversation of ``turns``.

    ``turns`` has ``conv_id``, ``turn`` (its place in the conversation), ``role`` and
    ``content``, an array of parts as in ``PARTS``; see ``text_parts`` for plain texts.
    Other columns are not read. Turns are ordered by ``turn`` (null first), then by role and
    content; repeated rows are repeated turns. A null role, content or text is an
    empty one, and a part without a type is a text. Rows without a conv_id are
    conversations of their own, equal ones together.

    Returns ``conv_id``; ``formatted``, the text; ``loss``, where in its UTF-8 bytes
    the assistant's texts lie (``start`` from 0, ``length``); ``attachments`` with their ``number``,
    ``kind``, ``uri``, ``turn`` and ``tokens``; and ``attachment_tokens``, their sum.
    """
    content = F.filter(F.coalesce("content", F.array().cast(PARTS)), lambda p: p.isNotNull())
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), content.alias("content"))
    rows = rows.withColumn("own", F.when(F.col("conv_id").isNull(), F.xxhash64("turn", "role", "content")))
    in_order = Window.partitionBy("conv_id", "own").orderBy("turn", "role", "content")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    files = F.filter("content", lambda p: ~_is_text(p))
    numbered = rows.withColumn("before", F.coalesce(F.sum(F.size(files)).over(earlier), F.lit(0)))
    texts = numbered.select("conv_id", "own", "turn", "role", "content", _flattened(F.col("content"), F.col("before")).alias("text"),
                            F.transform(files, lambda p, i: F.struct(
                                (F.col("before") + i + 1).alias("number"), F.lower(_kind(p)).alias("kind"), p["uri"].alias("uri"),
                                F.col("turn").alias("turn"), _tokens(p, sizes).alias("tokens"))).alias("attachments"))
    whole = (F.when(F.col("role") == "user", F.concat(F.lit("[INST]"), "text", F.lit("[/INST]")))
             .when(F.col("role") == "assistant", F.concat("text", F.lit("</s>")))
             .otherwise(F.concat(F.lit("[ROLE]"), escaped(F.col("role")), F.lit("[AS]"), "text", F.lit("[/ROLE]"))))
    placed = (texts.withColumn("whole", whole)
              .withColumn("start", F.coalesce(F.sum(F.octet_length("whole")).over(earlier), F.lit(0)) + len(_START)))
    span = F.when(F.col("role") == "assistant", F.struct(F.col("start").cast("int").alias("start"),
                                                         F.octet_length("text").alias("length")))
    return (placed.groupBy("conv_id", "own")
            .agg(F.sort_array(F.collect_list(F.struct("start", "whole", span.alias("span"), "attachments"))).alias("t"))
            .select("conv_id", F.concat(F.lit(_START), F.array_join("t.whole", "")).alias("formatted"),
                    F.array_compact("t.span").alias("loss"), F.flatten("t.attachments").alias("attachments"))
            .withColumn("attachment_tokens", F.aggregate("attachments.tokens", F.lit(0).cast("bigint"), lambda a, n: a + n)))


def read_conversations(formatted: DataFrame) -> DataFrame:
    """The turns in the texts made by ``format_conversations``, and what its mask covers.

    Returns ``conv_id``; ``turns``, an array of ``role`` and ``text``, with the
    placeholders of attachments left in; ``loss_text``, all text under the mask; and
    ``characters``, the length of the formatted text.
    """
    def between(turn: Column, start: str, end: str) -> Column:
        return F.substring(turn, len(start) + 1, F.length(turn) - len(start) - len(end))

    def read(turn: Column) -> Column:
        named = F.split(between(turn, "[ROLE]", "[/ROLE]"), r"\[AS\]", 2)
        role, text = (F.when(turn.startswith("[INST]"), user).when(turn.startswith("[ROLE]"), other).otherwise(assistant)
                      for user, other, assistant in [
                          (F.lit("user"), unescaped(F.get(named, F.lit(0))), F.lit("assistant")),
                          (between(turn, "[INST]", "[/INST]"), F.get(named, F.lit(1)), between(turn, "", "</s>"))])
        return F.struct(role.alias("role"), unescaped(text).alias("text"))

    whole = F.regexp_extract_all(F.substring("formatted", len(_START) + 1, F.length("formatted")), F.lit(_TURN), F.lit(0))
    # A list of one makes the bytes once for all spans.
    masked = F.transform(F.array(F.col("formatted").cast("binary")), lambda data: F.array_join(F.transform(
        "loss", lambda s: unescaped(F.substring(data, s["start"] + 1, s["length"]).cast("string"))), ""))
    return formatted.select("conv_id", F.length("formatted").alias("characters"), F.transform(whole, read).alias("turns"),
                            F.get(masked, F.lit(0)).alias("loss_text"))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Checksums of what can be read back from formatted conversations.

    They tell whether a stored table still holds the turns it was made from:
    ``turns_sha256`` covers role and text of each turn, each followed by a line end,
    and ``loss_sha256`` the text under the mask.
    """
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read_conversations(formatted).select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("bigint").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.col("characters").cast("bigint").alias("formatted_chars"))
