"""Formatting conversations with typed content parts for training, and reading them back.

A message is a list of parts: text, or an image, audio clip or document given by
reference.  Text is kept in order; every attachment leaves a placeholder, its
reference and the number of tokens that it will expand to.  Turns are framed by
control strings.  Control strings inside a text or role are escaped, so formatted
text can always be split into its turns again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART = "struct<kind:string,text:string,ref:string,units:bigint>"
START, END = "<|im_start|>", "<|im_end|>\n"
# Tokens for each unit of an attachment: image tiles, seconds of audio, document pages.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 512}
TURNS_PER_CHUNK = 128  # turns that are gathered at once before a whole conversation is


def escaped(text: Column) -> Column:
    """Put one more ``~`` between each ``<`` and ``|`` that only tildes separate."""
    return F.regexp_replace(text, r"<(~*+)\|", r"<~$1|")


def unescaped(text: Column) -> Column:
    """Undo :func:`escaped`."""
    return F.regexp_replace(text, r"<~(~*+)\|", r"<$1|")


def _role_line(role: Column) -> Column:
    """A role as one line: line breaks and backslashes are spelled out."""
    return escaped(F.replace(F.replace(role, F.lit("\\"), F.lit("\\s")), F.lit("\n"), F.lit("\\n")))


def _role_of(line: Column) -> Column:
    return F.replace(F.replace(unescaped(line), F.lit("\\n"), F.lit("\n")), F.lit("\\s"), F.lit("\\"))


def text_part(text: Column) -> Column:
    """A message of one text part."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), F.lit(None).alias("ref"), F.lit(None).alias("units")).cast(PART))


def _is_text(part: Column) -> Column:
    return F.coalesce(part["kind"], F.lit("text")) == "text"


def flattened(parts: Column) -> Column:
    """Parts in order as one struct: escaped ``content``, ``attachments`` and their ``tokens``.

    Text parts and placeholders stand on lines of their own.  An unknown kind is
    shown as ``<|attachment|>`` and expands to no tokens.  Null parts give an empty message.
    """
    parts = F.coalesce(parts, F.array().cast(f"array<{PART}>"))

    def visit(part: Column) -> Column:
        kind = F.when(part["kind"].isin(*TOKENS_PER_UNIT), part["kind"]).otherwise("attachment")
        return F.when(_is_text(part), escaped(F.coalesce(part["text"], F.lit("")))).otherwise(F.concat(F.lit("<|"), kind, F.lit("|>")))

    def attachment(part: Column) -> Column:
        tokens = F.lit(0)
        for kind, rate in TOKENS_PER_UNIT.items():
            tokens = F.when(part["kind"] == kind, rate * F.coalesce(part["units"], F.lit(1))).otherwise(tokens)
        return F.struct(part["kind"].alias("kind"), part["ref"].alias("ref"), tokens.cast("long").alias("tokens"))

    attached = F.transform(F.filter(parts, lambda p: ~_is_text(p)), attachment)
    return F.struct(
        F.array_join(F.transform(parts, visit), "\n").alias("content"),
        attached.alias("attachments"),
        F.aggregate(attached, F.lit(0).cast("long"), lambda n, a: n + a["tokens"]).alias("tokens"),
    )


def formatted(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` from rows of ``conv_id, turn, role, parts``.

    ``segments`` holds the formatted text in order, each with ``loss``: true for
    what an assistant says.  ``attachments`` and ``attachment_tokens`` cover the
    whole conversation.  Null turns come first, repeated turns are ordered by role
    and content, a null role is empty, and other columns are ignored.  A long
    conversation is first gathered in chunks of turns; the result is one row, so a
    conversation must fit in memory.
    """
    said = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), flattened(F.col("parts")).alias("message")
    )
    chunk = F.floor(F.col("turn") / TURNS_PER_CHUNK)
    chunks = said.groupBy("conv_id", chunk.alias("chunk")).agg(F.collect_list(F.struct("turn", "role", "message")).alias("turns"))
    whole = chunks.groupBy("conv_id").agg(F.sort_array(F.flatten(F.collect_list("turns"))).alias("turns"))

    def segments(turn: Column) -> Column:
        head = F.concat(F.lit(START), _role_line(turn["role"]), F.lit("\n"))
        return F.array(
            F.struct(head.alias("text"), F.lit(False).alias("loss")),
            F.struct(turn["message"]["content"].alias("text"), (turn["role"] == "assistant").alias("loss")),
            F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")),
        )

    return whole.select(
        "conv_id",
        F.flatten(F.transform("turns", segments)).alias("segments"),
        F.flatten(F.transform("turns", lambda t: t["message"]["attachments"])).alias("attachments"),
        F.aggregate("turns", F.lit(0).cast("long"), lambda n, t: n + t["message"]["tokens"]).alias("attachment_tokens"),
    )


def formatted_text(segments: Column) -> Column:
    """The whole formatted text of a conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def loss_text(segments: Column) -> Column:
    """What the model learns to say: all text under the loss mask, unescaped."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")


def parsed_turns(text: Column) -> Column:
    """Read formatted text back as an array of ``role`` and ``text``."""
    blocks = F.split(text, r"<\|im_end\|>\n", -1)

    def turn(block: Column) -> Column:
        head = F.substring_index(block, "\n", 1)
        return F.struct(
            _role_of(F.substr(head, F.lit(len(START) + 1))).alias("role"),
            unescaped(F.substr(block, F.length(head) + 2)).alias("text"),
        )

    return F.transform(F.slice(blocks, F.lit(1), F.size(blocks) - 1), turn)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations of plain text and describe what can be read back from the output."""
    output = formatted(turns.withColumn("parts", text_part(F.col("text"))))
    read = output.select(
        "conv_id", formatted_text(F.col("segments")).alias("whole"), loss_text(F.col("segments")).alias("learned"), "attachment_tokens"
    ).withColumn("turns", parsed_turns(F.col("whole")))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("whole").cast("long").alias("formatted_chars"),
    )
