"""Chat formatting: conversations as training strings with a loss mask.

Every speaker's message becomes ``<|im_start|>role<|im_sep|>text<|im_end|>``.
Adjacent turns of one role form one message, their texts divided by
``<|im_part|>``. Control strings that a text itself contains, of this template
or of other common ones, get a backslash after their first character, so a
tokenizer can't take them for real ones; ``unescape`` takes it out again, and
``read_turns`` gets the original turns back from the formatted string.

All steps are Spark expressions. A null role or text reads as empty. Turns are
ordered by number, null first, then by role and text; repeated rows are
repeated turns. A table without rows gives no conversations.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEP, PART, END = "<|im_start|>", "<|im_sep|>", "<|im_part|>", "<|im_end|>"

# Strings with a meaning in this template and in other public chat templates.
CONTROL = (START, SEP, PART, END, "<s>", "</s>", "[INST]", "[/INST]",
           "<<SYS>>", "<</SYS>>", "<|endoftext|>", "<|eot_id|>",
           "<|start_header_id|>", "<|end_header_id|>", "<|begin_of_text|>")

_TAILS = "|".join(re.escape(c[1:]) for c in CONTROL)


def escape(text: Column) -> Column:
    r"""``</s>`` becomes ``<\/s>``; one more backslash where there are some."""
    return F.regexp_replace(text, rf"([<\[])(\\*)(?={_TAILS})", r"$1$2\\")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, rf"([<\[])(\\*)\\(?={_TAILS})", "$1$2")


def format_chats(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                 role_col: str = "role", text_col: str = "text",
                 learned_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``formatted`` and its ``pieces`` in order.

    A piece is a struct of ``text`` and ``in_loss``; the pieces make up the
    formatted string, and only the learned role's texts are in the loss.
    """
    said = F.struct(F.col(turn_col).alias("turn"),
                    F.coalesce(F.col(role_col), F.lit("")).alias("role"),
                    F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    ordered = (turns.groupBy(F.col(conv_col).alias("conv"))
               .agg(F.sort_array(F.collect_list(said)).alias("turns")))

    # Positions at which another role begins to speak, and where each message ends.
    starts = F.filter(F.sequence(F.lit(1), F.size("turns")),
                      lambda i: (i == 1) | (F.get("turns", i - 1)["role"]
                                            != F.get("turns", i - 2)["role"]))
    grouped = ordered.withColumn("starts", starts).withColumn("messages", F.transform(
        "starts", lambda start, k: F.slice(
            "turns", start,
            F.coalesce(F.get("starts", k + 1), F.size("turns") + 1) - start)))

    def piece(text: Column, in_loss: Column) -> Column:
        return F.struct(text.alias("text"), in_loss.alias("in_loss"))

    def message(own: Column) -> Column:
        role = own[0]["role"]
        head = F.concat(F.lit(START), escape(role), F.lit(SEP))
        texts = F.flatten(F.transform(own, lambda t, k: F.array(
            piece(F.when(k == 0, head).otherwise(PART), F.lit(False)),
            piece(escape(t["text"]), role == learned_role))))
        return F.concat(texts, F.array(piece(F.lit(END), F.lit(False))))

    return (grouped.withColumn("pieces", F.flatten(F.transform("messages", message)))
            .select(F.col("conv").alias(conv_col),
                    F.array_join(F.col("pieces.text"), "").alias("formatted"), "pieces"))


def read_turns(formatted: Column) -> Column:
    """The original turns of a formatted string, as an array of role and text."""
    def parts(message: Column) -> Column:
        role = F.substring_index(message, SEP, 1)
        body = F.substring(message, F.length(role) + len(SEP) + 1, F.length(message))
        return F.transform(F.split(body, re.escape(PART)), lambda text: F.struct(
            unescape(F.substring(role, len(START) + 1, F.length(role))).alias("role"),
            unescape(text).alias("text")))

    messages = F.filter(F.split(formatted, re.escape(END)), lambda m: m != "")
    return F.flatten(F.transform(messages, parts))


def learned_text(pieces: Column) -> Column:
    """All text under the loss mask, as the conversation had it."""
    return F.array_join(F.transform(F.filter(pieces, lambda p: p["in_loss"]),
                                    lambda p: unescape(p["text"])), "")


def chat_digests(turns: DataFrame) -> DataFrame:
    """What each formatted conversation holds, read back from the output."""
    back = format_chats(turns).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
        learned_text(F.col("pieces")).alias("learned"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
