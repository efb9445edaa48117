"""Chat conversations as one training text each, with the parts to learn from marked.

Only DataFrame expressions run. The template:

    <|turn|>user<|text|>Hello<|more|>Anyone there?<|end|><|turn|>assistant<|text|>Yes.<|end|>

Neighbouring turns of one role share a header, and ``<|more|>`` separates their texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, MORE, END = "<|turn|>", "<|text|>", "<|more|>", "<|end|>"


def escape(text: Column) -> Column:
    r"""Put a backslash into every ``<|``, and one more where backslashes stand between the two.

    No escaped text contains ``<|``, so control strings occur only where the
    template puts them, and ``unescape`` restores any text.
    """
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def format_conversations(
    turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
    learned_role: str = "assistant",
) -> DataFrame:
    """One row per conversation: its id, ``segments`` and ``formatted``.

    ``segments`` lists the pieces of the formatted text in order, each with
    ``loss``: whether a model learns to write it. Exactly the texts of
    ``learned_role`` have it. ``formatted`` is the pieces joined.

    Turns are ordered by number, then role and text; null numbers come first,
    and repeated rows stay. Null roles and texts count as empty. Rows with a
    null conversation id form one conversation.
    """
    filled = lambda c: escape(F.coalesce(F.col(c), F.lit("")))
    rows = turns.select(
        F.col(conv_id), F.struct(F.col(turn).alias("turn"), filled(role).alias("role"), filled(text).alias("text")).alias("row")
    )
    talks = rows.groupBy(conv_id).agg(F.sort_array(F.array_agg("row")).alias("_turns"))

    def pieces(row: Column, i: Column) -> Column:
        joins = F.get("_turns", i - 1)["role"].eqNullSafe(row["role"]) & (i > 0)
        last = ~F.coalesce(F.get("_turns", i + 1)["role"] == row["role"], F.lit(False))
        piece = lambda s, loss: F.struct(s.alias("text"), loss.alias("loss"))
        head = F.when(joins, F.lit(MORE)).otherwise(F.concat(F.lit(TURN), row["role"], F.lit(TEXT)))
        return F.array(
            piece(head, F.lit(False)),
            piece(row["text"], row["role"] == learned_role),
            piece(F.when(last, F.lit(END)).otherwise(F.lit("")), F.lit(False)),
        )

    talks = talks.withColumn("segments", F.flatten(F.transform("_turns", pieces))).drop("_turns")
    return talks.withColumn("formatted", F.array_join("segments.text", ""))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of (role, text)."""
    blocks = F.filter(F.split(formatted, r"<\|end\|>"), lambda b: b != "")

    def turns(block: Column) -> Column:
        role = F.substring_index(F.substring_index(block, TEXT, 1), TURN, -1)
        texts = F.split(F.substring_index(block, TEXT, -1), r"<\|more\|>")
        return F.transform(texts, lambda t: F.struct(unescape(role).alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, what can be read back from its formatted text and loss marks."""
    out = format_conversations(turns)
    learned = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    out = out.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("_turns"), F.array_join(learned, "").alias("_loss"))
    written = F.array_join(F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return out.select(
        "conv_id",
        F.size("_turns").cast("long").alias("n_turns"),
        F.sha2(written, 256).alias("turns_sha256"),
        F.length("_loss").cast("long").alias("loss_chars"),
        F.sha2("_loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "formatted",
    )
