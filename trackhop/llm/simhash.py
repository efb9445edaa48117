"""Near-duplicate documents by SimHash fingerprints of their word shingles."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackhop.llm.common import read_table
from trackhop.operators.components import connected_components
from trackhop.session import checkpointed

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42

# Row b holds the eight bits of byte b, lowest first.
BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8)) & 1


def simhash(text: bytes | None, size: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a UTF-8 text, as a signed integer.

    A-Z count as a-z, and words end at ASCII white space. A bit is set if more
    than half of the shingle hashes have it. A text of fewer than ``size``
    words is one shingle; one without words, or null, has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    size = min(size, len(words))
    shingles = zip(*(words[i:] for i in range(size)))
    n = len(words) - size + 1
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles), "<u8", n)
    by_byte = hashes.view(np.uint8).reshape(n, 8)
    ones = np.concatenate([np.bincount(by_byte[:, k], minlength=256) @ BITS_OF_BYTE for k in range(8)])
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, size: int = SHINGLE_WORDS) -> Column:
    @F.arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array((simhash(t.as_py(), size) for t in texts.cast(pa.binary())), pa.int64())

    return of(text)


def _block_keys(value: Column, max_bits: int) -> Column:
    """One key per choice of blocks that a close pair may share.

    Of ``max_bits + 2`` blocks, a pair within ``max_bits`` bits agrees on two
    at least, so each key is the value of two blocks and which they are.
    """
    edges = [round(i * 64 / (max_bits + 2)) for i in range(max_bits + 3)]
    masks = [((1 << hi) - (1 << lo)) for lo, hi in zip(edges, edges[1:])]
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    return F.array(
        *(
            F.struct(F.lit(i).alias("blocks"), value.bitwiseAND(F.lit(signed(a | b))).alias("bits"))
            for i, (a, b) in enumerate(combinations(masks, 2))
        )
    )


def close_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs of rows of (``fingerprint``, ``node``) at most ``max_bits`` bits apart, ``a < b``.

    The distance is tested inside the join on blocks, so only true links leave it.
    """
    keyed = prints.select("fingerprint", "node", F.explode(_block_keys(F.col("fingerprint"), max_bits)).alias("key"))
    keyed = keyed.select("fingerprint", "node", "key.blocks", "key.bits")
    other = keyed.toDF("fingerprint_b", "b", "blocks", "bits")
    near = (F.col("node") < F.col("b")) & (
        F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("fingerprint_b"))) <= max_bits
    )
    return (
        keyed.join(other, (keyed.blocks == other.blocks) & (keyed.bits == other.bits) & near)
        .select(F.col("node").alias("a"), "b")
        .distinct()
    )


def near_duplicate_groups(
    docs: DataFrame, size: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: its id, ``fingerprint`` and ``component_id``.

    Documents link if their fingerprints differ in ``max_bits`` bits or fewer;
    ``component_id`` is the smallest id reachable over links. Equal
    fingerprints are one node, so a group of copies costs one row per task.

    Null texts and texts without words share fingerprint 0 and link to each
    other. Rows with a null id get the component of their fingerprint, or null
    if no row with an id shares it. Repeated rows are returned as often as given.
    """
    prints = checkpointed(docs.select(F.col(id_col), fingerprint(F.col(text_col), size).alias("fingerprint")))
    nodes = prints.groupBy("fingerprint").agg(F.min(id_col).alias("node"))
    roots = connected_components(close_fingerprints(nodes.where("node IS NOT NULL"), max_bits))
    found = nodes.join(roots, "node", "left").select(
        F.col("fingerprint"), F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(found, "fingerprint").select(id_col, "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, size: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The documents with one left of each near-duplicate group, that with the smallest id.

    Columns stay as they are. Rows with a null id stay; rows that share an id
    count as one document.
    """
    groups = near_duplicate_groups(docs, size, max_bits, id_col, text_col)
    extra = groups.where(F.col(id_col) != F.col("component_id")).select(id_col).distinct()
    return docs.join(extra, id_col, "left_anti").select(docs.columns)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and its near-duplicate group."""
    return near_duplicate_groups(read_table(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
