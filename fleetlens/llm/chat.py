"""Chats as training text: typed content parts, turn marks and a loss mask.

Each turn is a list of parts. One visitor per kind of part turns it into text or into a
placeholder; placeholders stand in the order of the chat's attachments. Marks begin with
``<``, which texts hold only as ``&lt;``, so a text can't end a turn and is read back unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Model tokens that a placeholder expands into, for each unit of a part's size:
#: image tiles of 28 by 28 pixels, seconds of audio, document pages.
TOKENS = {"image": 1.0, "audio": 25.0, "document": 800.0}
PART = "struct<kind: string, text: string, ref: string, size: double>"
#: Possessive, so that a turn's length and its number of placeholders are not bounded by the stack.
TURN = r'<turn role="([^"]*+)">([^<]*+(?:<(?:image|audio|document)/>[^<]*+)*+)</turn>'


def escaped(text: Column) -> Column:
    return F.replace(F.replace(F.replace(text, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;")), F.lit('"'), F.lit("&quot;"))


def unescaped(text: Column) -> Column:
    return F.replace(F.replace(F.replace(text, F.lit("&quot;"), F.lit('"')), F.lit("&lt;"), F.lit("<")), F.lit("&amp;"), F.lit("&"))


def text_part(text: Column) -> Column:
    """A turn's parts when it is one text."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), F.lit(None).cast("string").alias("ref"), F.lit(None).cast("double").alias("size")).cast(PART))


def _visit(part: Column) -> Column:
    """The text that stands for a part: a placeholder for attachments, else its escaped text."""
    return F.when(part["kind"].isin(*TOKENS), F.concat(F.lit("<"), part["kind"], F.lit("/>"))).otherwise(escaped(F.coalesce(part["text"], F.lit(""))))


def _expanded(part: Column) -> Column:
    tokens = F.lit(0.0)
    for kind, rate in TOKENS.items():
        tokens = F.when(part["kind"] == kind, F.greatest(F.lit(1.0), F.ceil(F.coalesce(part["size"], F.lit(1.0)) * rate).cast("double"))).otherwise(tokens)
    return tokens.cast("long")


def formatted_chats(turns: DataFrame) -> DataFrame:
    """One row for each chat of ``turns`` (conv_id, turn, role, parts).

    ``segments`` (text, loss) make up the training text in order; the loss covers the texts
    of assistant turns. ``attachments`` (kind, ref, tokens) are the placeholders' in order,
    ``attachment_tokens`` their sum. Turns are ordered by number, equal numbers by role and
    content, null first. Null roles, parts and texts count as empty.
    """
    role = F.coalesce("role", F.lit(""))
    parts = F.filter(F.coalesce("parts", F.expr(f"cast(array() as array<{PART}>)")), lambda p: p.isNotNull())

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    body = F.transform(parts, lambda p: segment(_visit(p), (role == "assistant") & ~F.coalesce(p["kind"].isin(*TOKENS), F.lit(False))))
    segments = F.concat(F.array(segment(F.concat(F.lit('<turn role="'), escaped(role), F.lit('">')), F.lit(False))), body,
                        F.array(segment(F.lit("</turn>\n"), F.lit(False))))
    attached = F.transform(F.filter(parts, lambda p: p["kind"].isin(*TOKENS)), lambda p: F.struct(p["kind"].alias("kind"), p["ref"].alias("ref"), _expanded(p).alias("tokens")))
    chats = (turns.select("conv_id", F.struct("turn", role.alias("role"), segments.alias("segments"), attached.alias("attached")).alias("row"))
             .groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows")))
    return chats.select(
        "conv_id", F.flatten("rows.segments").alias("segments"), F.flatten("rows.attached").alias("attachments"),
        F.aggregate(F.flatten("rows.attached"), F.lit(0).cast("long"), lambda n, a: n + a["tokens"]).alias("attachment_tokens"))


def training_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def loss_text(segments: Column) -> Column:
    """The text under the loss mask, as it was before it was escaped."""
    return unescaped(F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: s["text"]), ""))


def read_turns(formatted: Column) -> Column:
    """array<struct<role, text>> read back from a training text; placeholders stay in the text."""
    return F.zip_with(F.regexp_extract_all(formatted, F.lit(TURN), F.lit(1)), F.regexp_extract_all(formatted, F.lit(TURN), F.lit(2)),
                      lambda role, text: F.struct(unescaped(role).alias("role"), unescaped(text).alias("text")))


def chat_digests(chats: DataFrame) -> DataFrame:
    """Per chat, digests of its turns and of its loss text, read back from what ``formatted_chats`` returned."""
    read = chats.select("conv_id", training_text(F.col("segments")).alias("formatted"), loss_text(F.col("segments")).alias("loss"), "attachment_tokens")
    read = read.withColumn("turns", read_turns(F.col("formatted")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"), "attachment_tokens")
