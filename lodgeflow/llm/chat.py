"""Formatting conversations as training text, and reading them back.

Turns of one conversation are sorted, adjacent turns of one role become one
block, and the blocks are joined with control strings.  Everything is a Spark
expression over arrays, linear in the number of turns.

    <|im_start|>user
    first text<|turn|>second text of the same role<|im_end|>
    <|im_start|>assistant
    answer<|im_end|>

Inside texts ``<|`` is written ``<||``, so no text can hold a control string, and
replacing ``<||`` by ``<|`` gives back the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END, TURN, LINE = "<|im_start|>", "<|im_end|>", "<|turn|>", "<|line|>"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def _piece(text: Column, loss: Column | bool) -> Column:
    loss = F.lit(loss) if isinstance(loss, bool) else loss
    return F.struct(text.alias("text"), loss.alias("loss"))


def _block_pieces(block: Column) -> Column:
    """A block's control strings, outside the loss, and its texts, inside for the learned role."""
    role = F.replace(escape(block["role"]), F.lit("\n"), F.lit(LINE))
    learned = block["role"] == LEARNED_ROLE
    texts = F.flatten(
        F.transform(
            block["texts"],
            lambda text, k: F.array(
                _piece(F.when(k == 0, F.concat(F.lit(START), role, F.lit("\n"))).otherwise(TURN), False),
                _piece(escape(text), learned),
            ),
        )
    )
    return F.concat(texts, F.array(_piece(F.lit(END + "\n"), False)))


def format_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, pieces, formatted) from rows of (conv_id, turn, role, text).

    ``pieces`` holds the formatted text in order, each piece with a flag ``loss``:
    true for the texts that a model should learn to write.  ``formatted`` joins
    them.  Rows are ordered by turn, null first, then by role and text; repeated
    rows stay.  Null role or text counts as empty.  A null conv_id is a
    conversation of its own.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))
    at = F.sequence(F.lit(0), F.size("turns") - 1)
    starts = sorted_turns.withColumn(
        "starts",
        F.filter(at, lambda i: (i == 0) | (F.get("turns", i)["role"] != F.get("turns", F.greatest(i - 1, F.lit(0)))["role"])),
    )

    def stop(k: Column) -> Column:
        return F.coalesce(F.get("starts", k + 1), F.size("turns"))

    blocks = starts.withColumn(
        "blocks",
        F.transform(
            "starts",
            lambda start, k: F.struct(
                F.get("turns", start)["role"].alias("role"),
                F.transform(F.slice("turns", start + 1, stop(k) - start), lambda t: t["text"]).alias("texts"),
            ),
        ),
    )
    pieces = blocks.select("conv_id", F.flatten(F.transform("blocks", _block_pieces)).alias("pieces"))
    return pieces.withColumn("formatted", F.array_join(F.col("pieces.text"), ""))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted conversation holds."""
    blocks = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda block: block != "")

    def turns(block: Column) -> Column:
        name = F.substring_index(block, "\n", 1)
        role = unescape(F.replace(name, F.lit(LINE), F.lit("\n")))
        body = F.substring(block, F.length(name) + 2, F.length(block) - F.length(name) - 2 - len(END))
        return F.transform(
            F.split(body, r"<\|turn\|>"), lambda text: F.struct(role.alias("role"), unescape(text).alias("text"))
        )

    return F.flatten(F.transform(blocks, turns))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Counts and SHA-256 digests of what formatted conversations hold, read back from them.

    conv_id, n_turns, turns_sha256 (of role, line feed, text, line feed for each
    turn), loss_chars and loss_sha256 (of the texts under the loss mask, joined)
    and formatted_chars.  They show whether formatting kept every turn whole.
    """
    read = conversations.select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
        F.array_join(F.transform(F.filter("pieces", lambda p: p["loss"]), lambda p: unescape(p["text"])), "").alias("loss"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
