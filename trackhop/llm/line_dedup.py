"""Removal of lines that repeat an earlier line of the corpus, long ones up to a few edits.

Only DataFrame expressions run. Whole texts are not shuffled: lines travel as
hashes, and the text of a line is fetched only to verify a candidate pair.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackhop.llm.common import read_table
from trackhop.session import checkpointed

MAX_EDITS = 2
# Within a few edits, shorter lines can say something else. They repeat a line only if they equal it.
MIN_CHARS = 20
WHITESPACE = "".join(c for c in map(chr, range(0x3001)) if c.isspace())
# Frequent letters whose counts tell most unlike lines apart before their texts are read.
COUNTED_LETTERS = "eaniortshldcumpg"
# Tables of at most so many bytes are broadcast; larger ones are joined by shuffle.
BROADCAST_BYTES = 64_000_000


def _segment(line: Column, length: Column, i: int, edits: int, shift: int = 0) -> Column:
    """Hash of the ``i``-th of ``edits + 1`` even segments of a line of ``length``, read ``shift`` places off."""
    cut = lambda k: F.floor(length * k / (edits + 1)).cast("int")
    return F.xxhash64(F.lit(i), length, F.substring(line, cut(i) + (1 + shift), cut(i + 1) - cut(i)))


def own_segments(line: Column, edits: int) -> list[Column]:
    return [_segment(line, F.length(line), i, edits) for i in range(edits + 1)]


def probed_segments(line: Column, edits: int) -> list[Column]:
    """Where segments of a close line that is no longer than ``line`` may stand in it.

    With ``shorter`` characters less, segment ``i`` can have moved by ``i``
    places at most counted from the left, and by ``edits - i`` from the right.
    """
    return [
        _segment(line, F.length(line) - shorter, i, edits, shift)
        for shorter in range(edits + 1)
        for i in range(edits + 1)
        for shift in range(-i, i + 1)
        if abs(shift - shorter) <= edits - i
    ]


def _letter_counts(line: Column) -> Column:
    """How often each of the counted letters occurs, modulo 16, in four bits each.

    Letters are taken out one after the other, so each count reads a shorter text.
    """
    digits = []
    for i, letter in enumerate(COUNTED_LETTERS):
        rest = F.replace(line, F.lit(letter))
        count = (F.octet_length(line) - F.octet_length(rest)).bitwiseAND(F.lit(15)).cast("long")
        digits.append(F.shiftleft(count, 4 * i))
        line = rest
    return reduce(Column.bitwiseOR, digits)


def _letters_apart(a: Column, b: Column) -> Column:
    """By how much the counts of two lines differ at least; each edit adds two at most."""
    digit = lambda c, i: F.shiftrightunsigned(c, 4 * i).bitwiseAND(F.lit(15))
    apart = lambda i: (digit(a, i) - digit(b, i)).bitwiseAND(F.lit(15))
    return reduce(Column.__add__, (F.least(apart(i), 16 - apart(i)) for i in range(len(COUNTED_LETTERS))))


def _lines(docs: DataFrame, *columns: Column, min_chars: int = 1) -> DataFrame:
    """One row per line that is not blank and long enough: its hashes, its place and ``columns`` of it."""
    lines = docs.where("id IS NOT NULL").select("id", F.posexplode(F.split("text", "\n")).alias("at", "line"))
    lines = lines.where((F.length("line") >= min_chars) & (F.ltrim("line", F.lit(WHITESPACE)) != ""))
    place = F.struct("id", "at").alias("place")
    return lines.select(F.xxhash64("line").alias("h"), F.xxhash64(F.lit(1), "line").alias("h2"), place, *columns)


def _sized(df: DataFrame, row_bytes: str = "64L") -> DataFrame:
    """``df``, computed, and marked for broadcast if it is small."""
    df = checkpointed(df)
    size = df.agg(F.sum(F.expr(row_bytes))).first()[0] or 0
    return F.broadcast(df) if size <= BROADCAST_BYTES else df


def _candidates(docs: DataFrame, edits: int) -> DataFrame:
    """Pairs of different long lines that share a segment and have similar letters, as hashes."""
    line = F.col("line")
    keys = own_segments(line, edits) + probed_segments(line, edits)
    columns = F.array(*keys).alias("keys"), _letter_counts(line).alias("letters"), F.length("line").alias("size")
    found = _lines(docs, *columns, min_chars=MIN_CHARS)
    once = found.groupBy("h").agg(*(F.first(c).alias(c) for c in ("keys", "letters", "size")))
    n = edits + 1
    own = once.select("h", "letters", "size", F.explode(F.slice("keys", 1, n)).alias("key"))
    probes = once.select("h", "letters", "size", F.explode(F.slice("keys", n + 1, len(keys) - n)).alias("key"))
    probes = probes.toDF("h_b", "letters_b", "size_b", "key")
    alike = (_letters_apart(F.col("letters"), F.col("letters_b")) <= 2 * edits) & (
        (F.col("size") < F.col("size_b")) | (F.col("h") < F.col("h_b"))
    )
    pairs = own.join(probes, (own.key == probes.key) & (F.col("h") != F.col("h_b")) & alike)
    return pairs.select(F.col("h").alias("a"), F.col("h_b").alias("b")).distinct()


def _close_to_earlier(docs: DataFrame, lines: DataFrame, edits: int) -> DataFrame:
    """Hashes of the lines within ``edits`` of a line that first occurs before them."""
    pairs = checkpointed(_candidates(docs, edits))
    needed = pairs.select(F.explode(F.array("a", "b")).alias("h")).distinct()
    places = _sized(lines.join(needed, "h").select("h", "h2", "first", F.col("first.id").alias("id")))
    texts = docs.join(places, "id").select("h", "h2", "first", F.get(F.split("text", "\n"), F.col("first.at")).alias("line"))
    texts = checkpointed(texts)
    a, b = (texts.select(*(F.col(c).alias(f"{c}_{side}") for c in texts.columns)) for side in "ab")
    close = pairs.join(a, F.col("a") == F.col("h_a")).join(b, F.col("b") == F.col("h_b"))
    close = close.where(F.levenshtein("line_a", "line_b", edits) >= 0)
    later = lambda c: F.when(F.col("first_a") < F.col("first_b"), F.col(f"{c}_b")).otherwise(F.col(f"{c}_a")).alias(c)
    return close.select(later("h"), later("h2")).distinct()


def repeated_lines(docs: DataFrame, edits: int = MAX_EDITS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document, the numbers (from 0) of its lines that repeat an earlier line.

    Lines are taken in order of document id and place. A line repeats another
    if it equals it or, where both have ``MIN_CHARS`` characters or more, is at
    most ``edits`` insertions, deletions or substitutions away. Blank lines
    never count, nor do documents with a null id or text. Rows that share an id
    are one document. Returns the id and ``repeats``.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    lines = _lines(docs).groupBy("h", "h2").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    close = _close_to_earlier(docs, lines, edits).withColumn("close", F.lit(True))
    judged = lines.join(close, ["h", "h2"], "left").where("n > 1 OR close")
    stays = F.when(F.col("close").isNull(), F.col("first"))
    dropped = _lines(docs).join(_sized(judged.select("h", "h2", stays.alias("stays"))), ["h", "h2"])
    dropped = dropped.where("stays IS NULL OR place != stays")
    return dropped.groupBy(F.col("place.id").alias(id_col)).agg(F.collect_set("place.at").alias("repeats"))


def drop_repeated_lines(
    docs: DataFrame, edits: int = MAX_EDITS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The documents without their repeated lines, plus ``n_lines`` and ``n_removed``.

    All documents stay, also those left empty. A null text stays null and has
    no lines. Columns named ``n_lines`` and ``n_removed`` are replaced, all others kept.
    """
    repeats = repeated_lines(docs, edits, id_col, text_col).toDF("id", "repeats")
    held = docs.select(F.struct("*").alias("doc"), F.split(text_col, "\n").alias("lines"))
    out = held.join(_sized(repeats, "64L + 4 * size(repeats)"), F.col("doc")[id_col] == F.col("id"), "left")
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "repeats")
    text = F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n")
    added = {
        text_col: F.when(F.col("repeats").isNull(), F.col("doc")[text_col]).otherwise(text),
        "n_lines": F.coalesce(F.size("lines"), F.lit(0)).cast("long"),
        "n_removed": F.coalesce(F.size("repeats"), F.lit(0)).cast("long"),
    }
    columns = {c: F.col("doc")[c] for c in docs.columns} | added
    return out.select(*(c.alias(name) for name, c in columns.items()))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its text after line deduplication."""
    return drop_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
