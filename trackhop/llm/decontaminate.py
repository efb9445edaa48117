"""Benchmark passages in training documents, found with positional inverted indexes.

The index is spread by document: each task stores the word positions of the
documents it holds and answers all benchmark windows from them. Postings of
frequent words therefore never meet in one place, and no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackhop.llm.common import read_table

WINDOW = 10
SLACK = 2
# Benchmark words held by a task at once, and text bytes indexed at once.
BLOCK_WORDS = 1_000_000
SHARD_BYTES = 8_000_000

# Letters, digits and everything beyond ASCII belong to words.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
MATCH = pa.struct([("item_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64()), ("exact", pa.bool_())])
FOUND = pa.struct([("n_words", pa.int64()), ("matches", pa.list_(MATCH))])
FOUND_SQL = "n_words bigint, matches array<struct<item_id: bigint, start: bigint, end: bigint, exact: boolean>>"


def words_of(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text, A-Z as a-z."""
    return (text or b"").lower().translate(WORD_BYTES).split()


class Phrases:
    """All windows of a block of benchmark items, as rows of term numbers."""

    def __init__(self, items: list[tuple[int, bytes | None]], window: int):
        self.terms: dict[bytes, int] = {}
        by_size: dict[int, list[tuple[int, tuple[int, ...]]]] = {}
        for item, text in items:
            ids = [self.terms.setdefault(w, len(self.terms)) for w in words_of(text)]
            size = min(window, len(ids))
            for i in range(len(ids) - size + 1 if size else 0):
                by_size.setdefault(size, []).append((item, tuple(ids[i : i + size])))
        self.windows = [
            (np.array([i for i, _ in rows]), np.array([w for _, w in rows])) for rows in map(sorted, map(set, by_size.values()))
        ]


class PositionalIndex:
    """The places of each benchmark term in a run of documents laid end to end."""

    def __init__(self, docs: list[list[bytes]], phrases: Phrases, gap: int):
        self.sizes = np.array([len(d) for d in docs])
        # The gap keeps a window from reaching into the next document.
        self.first = np.concatenate([[0], np.cumsum(self.sizes + gap)[:-1]]).astype(np.int64)
        found = np.fromiter(map(phrases.terms.get, chain.from_iterable(docs), repeat(-1)), np.int64, self.sizes.sum())
        at = np.flatnonzero(found >= 0)
        doc = np.repeat(np.arange(len(docs)), self.sizes)[at]
        by_term = np.argsort(found[at], kind="stable")
        self.counts = np.bincount(found[at], minlength=len(phrases.terms))
        self.ends = np.cumsum(self.counts)
        self.places = (at + doc * gap)[by_term]

    def postings(self, term: int) -> np.ndarray:
        return self.places[self.ends[term] - self.counts[term] : self.ends[term]]

    def find(self, window: np.ndarray, slack: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts of a window's matches, places of its rarest term, and whether every word is in its exact place.

        Lists are intersected from the rarest term on, each shifted by the
        term's offset in the window. A word may be up to ``slack`` places off,
        so a start can lie before the document that holds the match.
        """
        offsets = np.argsort(self.counts[window], kind="stable")
        starts = self.postings(window[offsets[0]]) - offsets[0]
        exact = np.ones(len(starts), bool)
        for k in offsets[1:]:
            other = self.postings(window[k]) - k
            right = np.searchsorted(other, starts)
            off = np.minimum(
                np.abs(other[np.minimum(right, len(other) - 1)] - starts), np.abs(starts - other[np.maximum(right - 1, 0)])
            )
            near = off <= slack
            starts, exact = starts[near], (exact & (off == 0))[near]
            if not len(starts):
                break
        return starts, starts + offsets[0], exact

    def matches(self, phrases: Phrases, slack: int) -> Iterator[tuple[int, int, int, int, bool]]:
        """(document, item, start, end, exact) of every window found, in words of the document."""
        for items, windows in phrases.windows:
            for row in np.flatnonzero((self.counts[windows] > 0).all(axis=1)):
                starts, places, exact = self.find(windows[row], slack)
                doc = np.searchsorted(self.first, places, "right") - 1
                start = starts - self.first[doc]
                end = np.minimum(start + windows.shape[1], self.sizes[doc])
                yield from zip(doc.tolist(), repeat(int(items[row])), np.maximum(start, 0).tolist(), end.tolist(), exact.tolist())


def _merged(matches: list[tuple[int, int, int, bool]]) -> list[dict]:
    """Overlapping windows of one item and kind, joined into spans."""
    spans: list[dict] = []
    for item, start, end, exact in sorted(matches, key=lambda m: (m[0], not m[3], m[1])):
        last = spans[-1] if spans else None
        if last and (last["item_id"], last["exact"]) == (item, exact) and start <= last["end"]:
            last["end"] = max(last["end"], end)
        else:
            spans.append({"item_id": item, "start": start, "end": end, "exact": exact})
    return spans


def _shards(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    docs, size = [], 0
    for text in texts:
        text = text.as_py()
        docs.append(words_of(text))
        size += len(text or b"")
        if size >= SHARD_BYTES:
            yield docs
            docs, size = [], 0
    if docs:
        yield docs


def _search(text: Column, phrases, slack: int, window: int) -> Column:
    @F.arrow_udf(FOUND_SQL)
    def search(texts: pa.Array) -> pa.Array:
        rows = []
        for docs in _shards(texts.cast(pa.binary())):
            found: list[list] = [[] for _ in docs]
            for doc, *match in PositionalIndex(docs, phrases.value, window + slack + 1).matches(phrases.value, slack):
                found[doc].append(tuple(match))
            rows += ({"n_words": len(d), "matches": _merged(m)} for d, m in zip(docs, found))
        return pa.array(rows, FOUND)

    return search(text)


def _benchmark_blocks(items: DataFrame, id_col: str, text_col: str, window: int) -> Iterator[Phrases]:
    """The benchmark in blocks of about ``BLOCK_WORDS`` words; one block for an empty benchmark."""
    size = items.agg(F.sum(F.length(text_col))).first()[0] or 0
    blocks = 1 + size // (5 * BLOCK_WORDS)
    rows = items.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    for b in range(blocks):
        block = rows.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == b).where("id IS NOT NULL")
        yield Phrases([(r.id, r.text and bytes(r.text)) for r in block.collect()], window)


def with_benchmark_matches(
    docs: DataFrame, items: DataFrame, window: int = WINDOW, slack: int = SLACK,
    text_col: str = "text", item_id: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """Add ``n_words``, ``n_hit`` and ``matches``.

    A match is a run of ``window`` words of an item, or a shorter item as a
    whole, in the document: an exact phrase, or (``exact`` false) the same words
    each within ``slack`` places of its position. ``start`` and ``end`` count
    words; overlapping matches of an item are joined. ``n_hit`` is the number of
    words inside exact matches. Null texts and items have no words.

    The benchmark is read in blocks of bounded size, each searched for in turn.
    """
    session = docs.sparkSession
    found: list[str] = []
    out = docs
    for i, phrases in enumerate(_benchmark_blocks(items, item_id, item_text, window)):
        found.append(f"_found{i}")
        out = out.withColumn(found[-1], _search(F.col(text_col), session.sparkContext.broadcast(phrases), slack, window))
    out = out.withColumns(
        {"n_words": F.col(found[0])["n_words"], "matches": F.concat(*(F.col(f)["matches"] for f in found))}
    ).drop(*found)
    spans = F.sort_array(F.transform(F.filter("matches", lambda m: m["exact"]), lambda m: F.struct(m["start"], m["end"])))
    start = F.struct(F.lit(0).cast("long").alias("hit"), F.lit(0).cast("long").alias("end"))
    covered = F.aggregate(
        spans,
        start,
        lambda s, m: F.struct(
            (s["hit"] + F.greatest(m["end"] - F.greatest(m["start"], s["end"]), F.lit(0))).alias("hit"),
            F.greatest(s["end"], m["end"]).alias("end"),
        ),
        lambda s: s["hit"],
    )
    return out.withColumn("n_hit", covered)


def drop_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """The documents without an exact benchmark phrase, with their columns as they are."""
    text = options.pop("text_col", "text")
    row = F.struct(*(F.col(c) for c in docs.columns))
    found = with_benchmark_matches(docs.select(row.alias("_row"), F.col(text).alias("_text")), items, text_col="_text", **options)
    return found.where("n_hit = 0").select("_row.*")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the benchmark items whose phrases it contains."""
    found = with_benchmark_matches(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    exact = F.filter("matches", lambda m: m["exact"])
    ids = F.sort_array(F.array_distinct(F.transform(exact, lambda m: m["item_id"].cast("string"))))
    return found.withColumn("items", ids).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "matches",
    )
