"""Byte-pair encoding and decoding with an automaton compiled from the merge list.

The automaton reads tokens and accepts exactly the sequences that byte-pair
merging produces. It is built by one gadget per merge, in merge order: after
``u``, the arc for ``v`` goes, and an arc for ``uv`` comes wherever ``u`` and
then ``v`` could be read (Berglund et al., 2024). As the state a token leads to
depends on the token alone, a new state is kept as what it was copied from and
when, and the arcs that merges removed are kept in one table.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackhop.llm.common import read_table

BYTE_LEVEL_BPE = "byte_bpe_50k.json"

# How byte-level vocabularies split a text into words. ``{s}``, ``{l}`` and ``{n}`` stand for white space, letters and numbers.
WORD_PATTERN = "'s|'t|'re|'ve|'m|'ll|'d| ?[{l}]+| ?[{n}]+| ?[^{s}{l}{n}]+|[{s}]+(?![^{s}])|[{s}]+"
UNICODE = {"s": r"\s", "l": r"\p{L}", "n": r"\p{N}"}
# The same classes among the first 256 characters, for the faster matcher that knows no Unicode properties.
LATIN = {"s": r"\t-\r \x85\xa0", "l": "A-Za-zªµºÀ-ÖØ-öø-ÿ", "n": "0-9²³¹¼-¾"}
# Words remembered by a Python worker since it last started afresh.
REMEMBERED_WORDS = 500_000


class Splitter:
    """Finds the matches of a word pattern written with the classes above."""

    def __init__(self, pattern: str = WORD_PATTERN):
        spelled = lambda classes: re.sub(r"\{([sln])\}", lambda m: classes[m[1]], pattern)
        self.any, self.latin = regex.compile(spelled(UNICODE)).findall, re.compile(spelled(LATIN)).findall

    def __call__(self, text: str) -> list[str]:
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return self.any(text)
        return self.latin(text)


class Remembered(dict):
    """What ``compute`` gives for each word. When full, words not asked for since it was last full are forgotten."""

    def __init__(self, compute: Callable[[str], bytes]):
        super().__init__()
        self.compute, self.before = compute, {}

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.before = dict(self)
            self.clear()
        found = self.before.get(word)
        if found is None:
            found = self.compute(word)
        if len(word) < 100:
            self[word] = found
        return found


def _byte_characters() -> dict[str, int]:
    """The printable characters byte-level vocabularies write bytes as."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class MergeAutomaton:
    """Encodes words by the arcs left after all merges; decodes by their labels."""

    def __init__(self, labels: dict[int, bytes], merges: list[tuple[int, int, int]]):
        """``merges``: (left, right, merged token) in order of priority."""
        self.labels = labels
        self.made_of = {merged: (rank, left, right) for rank, (left, right, merged) in enumerate(merges)}
        self.removed: dict[tuple[int, int], int] = {}
        if len(self.made_of) < len(merges):
            raise ValueError("two merges make the same token")
        self.arcs = {label: t for t, label in labels.items() if t not in self.made_of and len(label) == 1}
        for rank, (left, right, merged) in enumerate(merges):
            if labels[left] in self.arcs and labels[right] in self.arcs and self.follows(left, right, rank):
                self.removed[left, right] = rank
                self.arcs[labels[merged]] = merged
        # Beginnings of labels are entries too, without a token, so that a search can stop early.
        self.spelled = {label[:n]: None for label in self.arcs for n in range(1, len(label))} | self.arcs
        self.lengths = {token: len(label) for label, token in self.arcs.items()}
        self.shorter = {token: self._shorter(label) for label, token in self.arcs.items()}
        self.known: dict[int, bool] = {}

    def follows(self, token: int, following: int, before: float = float("inf")) -> bool:
        """Whether ``following`` can be read after ``token``, counting merges ranked below ``before``.

        A merged token's state is that of its right part at the time of the
        merge, and its arcs are where those of its left part were.
        """
        while True:
            if self.removed.get((token, following), before) < before:
                return False
            a, b = self.made_of.get(token), self.made_of.get(following)
            if a and (not b or a[0] > b[0]):
                before, token = a[0], a[2]
            elif b:
                before, following = b[0] + 1, b[1]
            else:
                return True

    def joins(self, token: int, following: int) -> bool:
        """``follows`` after all merges, remembered."""
        key = token << 32 | following
        if (joins := self.known.get(key)) is None:
            if len(self.known) >= REMEMBERED_WORDS:
                self.known.clear()
            joins = self.known[key] = self.follows(token, following)
        return joins

    def _shorter(self, label: bytes) -> int | None:
        """The token with the longest label that ``label`` begins with, itself left out."""
        return next((t for n in range(len(label) - 1, 0, -1) if (t := self.arcs.get(label[:n])) is not None), None)

    def _longest_at(self, word: bytes, start: int) -> int:
        """The token with the longest label that ``word`` has at ``start``."""
        longest, spelled = -1, self.spelled
        for end in range(start + 1, len(word) + 1):
            token = spelled.get(word[start:end], -1)
            if token is None:
                continue
            if token < 0:
                break
            longest = token
        return longest

    def encode(self, word: bytes) -> list[int]:
        """The one path of tokens that spells ``word``.

        Longer arcs are tried first. Every prefix has a single path, so a place
        from which no path leads on is never visited again.
        """
        if (whole := self.arcs.get(word)) is not None:
            return [whole]
        path: list[int] = []
        start, dead, lengths = 0, set(), self.lengths
        token = self._longest_at(word, 0)
        while start < len(word):
            end = start + lengths[token]
            if end not in dead and (not path or self.joins(path[-1], token)):
                path.append(token)
                start = end
                token = self._longest_at(word, start)
                continue
            while (token := self.shorter[token]) is None:
                dead.add(start)
                token = path.pop()
                start -= lengths[token]
        return path


class Tokenizer:
    """A byte-level BPE vocabulary in the JSON form of the ``tokenizers`` library."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        byte_of = _byte_characters()
        vocabulary = spec["model"]["vocab"]
        labels = {i: bytes(map(byte_of.__getitem__, t)) for t, i in vocabulary.items()}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        self.automaton = MergeAutomaton(labels, [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.labels = labels | {i: t.encode() for t, i in self.special.items()}
        self.label_table = pa.array(map(self.labels.get, range(max(self.labels) + 1)), pa.large_binary())
        longest_first = sorted(self.special, key=len, reverse=True)
        self.split = regex.compile(f"({'|'.join(map(regex.escape, longest_first))})").split if self.special else lambda t: [t]
        self.words = Splitter()
        self.tokens = Remembered(lambda word: _packed(self.automaton.encode(word.encode())))

    def encode(self, text: str) -> np.ndarray:
        """Token ids. The strings of special tokens in the text become those tokens."""
        found = []
        for i, part in enumerate(self.split(text)):
            if i % 2:
                found.append(_packed([self.special[part]]))
            else:
                found.extend(map(self.tokens.__getitem__, self.words(part)))
        return np.frombuffer(b"".join(found), "<i4")

    def decode(self, ids: list[int]) -> str:
        """The labels of the tokens, one after the other; bytes that are not UTF-8 become U+FFFD."""
        return b"".join(map(self.labels.__getitem__, ids)).decode("utf-8", "replace")

    def decode_all(self, rows: pa.ListArray) -> pa.StringArray:
        """``decode`` of many lists of ids: all labels are written in one piece, which is then cut."""
        written = self.label_table.take(rows.flatten())
        starts = np.frombuffer(written.buffers()[1], np.int64)[written.offset :]
        ends = np.cumsum([0, *rows.value_lengths().fill_null(0).to_numpy()])
        texts = pa.LargeStringArray.from_buffers(len(rows), pa.py_buffer(starts[ends]), written.buffers()[2]) if len(written) else pa.array([""] * len(rows))
        try:
            texts.validate(full=True)
        except pa.ArrowInvalid:
            texts = pa.array([self.decode(r or []) for r in rows.to_pylist()])
        return texts.cast(pa.string())


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}i", *ids)


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> Tokenizer:
    return Tokenizer(definition)


def read_definition(path: str | None = None) -> str:
    """The tokenizer file at ``path``, by default the byte-level one in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], BYTE_LEVEL_BPE), encoding="utf-8") as f:
        return f.read()


def encode(text: Column, definition) -> Column:
    """Token ids of a text column; ``definition`` is a broadcast tokenizer file. Null counts as empty."""

    @F.arrow_udf("array<int>")
    def tokens(texts: pa.Array) -> pa.Array:
        tokenizer = _tokenizer(definition.value)
        ids = [tokenizer.encode(t.as_py() or "") for t in texts]
        offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([np.empty(0, np.int32), *ids]), pa.int32()))

    return tokens(text)


def decode(ids: Column, definition) -> Column:
    """The text of a column of token ids. Null counts as no tokens."""

    @F.arrow_udf("string")
    def texts(rows: pa.Array) -> pa.Array:
        return _tokenizer(definition.value).decode_all(rows)

    return texts(ids)


def with_tokens(docs: DataFrame, text_col: str = "text", path: str | None = None) -> DataFrame:
    """Add ``token_ids`` and ``decoded_text``, the text the tokens spell.

    Texts are encoded whole. Columns of these names are replaced.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(path))
    out = docs.withColumn("token_ids", encode(F.col(text_col), definition))
    return out.withColumn("decoded_text", decode(F.col("token_ids"), definition))


def token_digests(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Per document, the number of tokens and digests of the ids and of the decoded text."""
    return with_tokens(docs.select("doc_id", "text"), path=path).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document."""
    return token_digests(read_table(spark, folder, "documents"))
