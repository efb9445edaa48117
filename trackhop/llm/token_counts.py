"""The number of tokens of every prefix of a text, stored once.

How many tokens do the first 2,000 characters have? How much of a text fits 512
tokens? The stored counts answer such questions without encoding again.

A word's counts come from dynamic programming over its prefixes. The tokens of
a prefix end in the one token that may follow the tokens of what is left
without it, so each count is that of a shorter prefix plus one.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from trackhop.llm import bpe
from trackhop.llm.common import read_table

LIMIT = 512
# How far each character moves the count, as stored.
STEP = np.dtype("<i2")
# Words, but white space before a word's own comes in one piece with that word: where
# the text is cut decides whether such a run is one word or two.
_ENDINGS = "'s|'t|'re|'ve|'m|'ll|'d"
PIECES = (
    "[{s}]+(?![^{s}])(?: [{l}]+| [{n}]+| [^{s}{l}{n}]+|[{s}](?:" + _ENDINGS + "|[{l}]+|[{n}]+|[^{s}{l}{n}]+))?|" + bpe.WORD_PATTERN
)


class PrefixCounter:
    """Counts the tokens of all prefixes of a text, as a byte-level BPE vocabulary cuts them."""

    def __init__(self, tokenizer: bpe.Tokenizer):
        self.tokenizer, self.automaton = tokenizer, tokenizer.automaton
        self.ends = {label[i:]: None for label in self.automaton.arcs for i in range(1, len(label))} | self.automaton.arcs
        self.pieces = bpe.Splitter(PIECES)
        self.steps = bpe.Remembered(lambda piece: np.diff(self._piece(piece), prepend=0).astype(STEP).tobytes())

    def _word(self, word: str) -> list[int]:
        """The number of tokens of each prefix of a word, one character longer each time."""
        if re.fullmatch("'(re|ve|ll)", word):
            return [1, 2, self._spelled(word.encode())[-1]]  # without its last letter it is two words
        spelled = self._spelled(word.encode())
        if word.isascii():
            return spelled[1:]
        return [spelled[end] for end in np.cumsum([len(c.encode()) for c in word])]

    def _spelled(self, word: bytes) -> list[int]:
        """The number of tokens of each prefix of ``word``, from the empty one on."""
        counts, last = [0] * (len(word) + 1), [0] * (len(word) + 1)
        ends, joins = self.ends, self.automaton.joins
        for end in range(1, len(word) + 1):
            for start in range(end - 1, -1, -1):
                token = ends.get(word[start:end], -1)
                if token is None:
                    continue
                if not start or joins(last[start], token):
                    last[end], counts[end] = token, counts[start] + 1
                    break
        return counts

    def _piece(self, piece: str) -> list[int]:
        words, counts, before = self.tokenizer.words(piece), [], 0
        for word in words:
            counts += [before + n for n in self._word(word)]
            before = counts[-1]
        if len(words) > 1:  # cut within the white space, all of it is one word
            space = len(piece) - len(re.sub(r"^\s+", "", piece))
            counts[:space] = self._word(piece[:space])
        return counts

    def count(self, text: str) -> bytes:
        """The steps of the text's count, one per character. Strings of special tokens count as these tokens."""
        parts = self.tokenizer.split(text)
        found = list(map(self.steps.__getitem__, self.pieces(parts[0])))
        for special, after in zip(parts[1::2], parts[2::2]):
            found += [self._within_special(found, text, special), *map(self.steps.__getitem__, self.pieces(after))]
        return b"".join(found)

    def _within_special(self, found: list[bytes], text: str, special: str) -> bytes:
        """Steps of a special token's string, which is ordinary text until it is complete."""
        start = sum(map(len, found)) // STEP.itemsize
        piece = found[-1] if found else b""
        held = text[start - len(piece) // STEP.itemsize : start]
        whole = int(np.frombuffer(piece, STEP).sum())
        if self.tokenizer.split(held) != [held]:
            held, whole = "", 0
        cut = [sum(int(np.frombuffer(self.steps[p], STEP).sum()) for p in self.pieces(held + special[:n])) for n in range(1, len(special))]
        return np.diff([whole, *cut, whole + 1]).astype(STEP).tobytes()


@lru_cache(maxsize=2)
def _counter(definition: str) -> PrefixCounter:
    return PrefixCounter(bpe.Tokenizer(definition))


def prefix_counts(text: Column, definition) -> Column:
    """The token counts of all prefixes of a text column, in binary form; ``definition`` is a broadcast tokenizer file.

    Null counts as empty. The functions below read the result.
    """

    @F.arrow_udf("binary")
    def counts(texts: pa.Array) -> pa.Array:
        count = _counter(definition.value).count
        return pa.array((count(t.as_py() or "") for t in texts), pa.binary())

    return counts(text)


@F.arrow_udf(LongType())
def total_tokens(counts: pa.Array) -> pa.Array:
    """The number of tokens of the whole text."""
    return pa.array((int(np.frombuffer(c.as_buffer(), STEP).sum(dtype=np.int64)) if c.is_valid else 0 for c in counts), pa.int64())


@F.arrow_udf(LongType())
def tokens_before(counts: pa.Array, position: pa.Array) -> pa.Array:
    """The number of tokens of the text's first ``position`` characters."""
    cut = lambda c, n: int(np.frombuffer(c.as_buffer(), STEP)[: max(n, 0)].sum(dtype=np.int64)) if c.is_valid else 0
    return pa.array((cut(c, n.as_py() or 0) for c, n in zip(counts, position)), pa.int64())


@F.arrow_udf(LongType())
def longest_within(counts: pa.Array, budget: pa.Array) -> pa.Array:
    """The length in characters of the text's longest prefix of at most ``budget`` tokens."""

    def length(c, most: int) -> int:
        fits = np.flatnonzero(np.frombuffer(c.as_buffer(), STEP).cumsum(dtype=np.int64) <= most) if c.is_valid else ()
        return int(fits[-1]) + 1 if len(fits) else 0

    return pa.array((length(c, b.as_py() or 0) for c, b in zip(counts, budget)), pa.int64())


def with_token_counts(docs: DataFrame, text_col: str = "text", path: str | None = None) -> DataFrame:
    """Add ``token_counts``, the counts of all prefixes of each whole text. A column of this name is replaced.

    ``path`` names the tokenizer file, by default the byte-level one in ``$TOKENIZER_DIR``.
    """
    definition = docs.sparkSession.sparkContext.broadcast(bpe.read_definition(path))
    return docs.withColumn("token_counts", prefix_counts(F.col(text_col), definition))


def counted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``LIMIT`` tokens."""
    docs = with_token_counts(read_table(spark, folder, "documents").select("doc_id", "text"))
    return docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        total_tokens("token_counts").alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > LIMIT)
