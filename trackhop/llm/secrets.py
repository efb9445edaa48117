"""Secrets in texts: keywords find the places, patterns and checksums confirm them."""

from __future__ import annotations

import re
import string
import zlib
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackhop.llm.common import read_table

# Kinds in the order in which spans with the same start are listed. The first
# three are general; the others are tokens that end in a checksum.
BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "github", "npm")

KEYWORDS = {
    "assign": ("password", "passwd", "secret", "token", "api_key", "apikey"),
    "access": ("akia",),
    "github": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
    "npm": ("npm_",),
}
CHECKED_TOKEN = re.compile(r"[a-z]{3}_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
PATTERNS = {
    "assign": re.compile(
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
    ),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "github": CHECKED_TOKEN,
    "npm": CHECKED_TOKEN,
}
HEX = re.compile(r"[0-9a-f]{24,}")
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase

SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])


def checksum(token: str) -> str:
    """CRC-32 of a token's random part in six base-62 digits."""
    n, digits = zlib.crc32(token.encode()), ""
    for _ in range(6):
        n, digit = divmod(n, 62)
        digits = BASE62[digit] + digits
    return digits


CONFIRMED = {
    "assign": lambda m: len(m[2]) >= 6,
    "access": lambda m: len(m[0]) >= 20,
    "github": lambda m: checksum(m[1]) == m[2],
    "npm": lambda m: checksum(m[1]) == m[2],
}


@cache
def _keywords() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, words in KEYWORDS.items():
        for word in words:
            automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of each secret, in code points.

    Matches of a kind are taken from the left and do not overlap; a match that
    is not confirmed still uses up its characters.
    """
    if not text:
        return []
    # Only A-Z change, so that places stay the same.
    lower = text.encode().lower().decode()
    spans = [("hex", m.start(), m.end()) for m in HEX.finditer(text)]
    used = dict.fromkeys(KINDS, 0)
    for start, kind in sorted((last + 1 - size, kind) for last, (kind, size) in _keywords().iter(lower)):
        if start >= used[kind] and (m := PATTERNS[kind].match(text, start)):
            used[kind] = m.end()
            if CONFIRMED[kind](m):
                spans.append((kind, start, m.end()))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def secret_spans(text: Column) -> Column:
    """The secrets of a text column as an array of (kind, start, end). Null has none."""

    @F.arrow_udf("array<struct<kind: string, start: bigint, end: bigint>>")
    def spans(texts: pa.Array) -> pa.Array:
        found = ([dict(zip(("kind", "start", "end"), s)) for s in find_secrets(t.as_py())] for t in texts)
        return pa.array(found, pa.list_(SPAN))

    return spans(text)


def scan_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``secrets``, the spans found in each whole text. A column of that name is replaced."""
    return docs.withColumn("secrets", secret_spans(F.col(text_col)))


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, counts of the general kinds of secrets and all spans as text."""
    found = scan_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    of = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id",
        *(of(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(written(base), 256).alias("base_sha256"),
        written(F.col("secrets")).alias("spans"),
    )
