"""Licence notices in texts, by the Dice coefficient of word bigrams with known templates."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackhop.llm.common import read_table
from trackhop.llm.license_templates import TEMPLATES

MIN_DICE = 0.8
WORD = re.compile(r"[^\W_]+")

NOTICE = pa.struct([("license", pa.string()), ("dice", pa.float64()), ("line", pa.int64()), ("n_lines", pa.int64())])
NOTICE_SQL = "array<struct<license: string, dice: double, line: bigint, n_lines: bigint>>"


def _words(text: str) -> list[str]:
    return WORD.findall(text.lower().replace("licence", "license"))


def bigrams(text: str) -> set[tuple[str, str]]:
    """Word pairs of the text in lower case, without punctuation, ``licence`` spelled ``license``."""
    words = _words(text)
    return set(zip(words, words[1:]))


@cache
def _templates() -> tuple[list[tuple[str, set, int]], set]:
    """Each template's licence, word pairs and their number with repeats; and the pairs of all."""
    known = [(name, bigrams(text), len(_words(text)) - 1) for name, texts in TEMPLATES.items() for text in texts]
    return known, set().union(*(pairs for _, pairs, _ in known))


@cache
def _telling_pairs(least: float) -> dict[tuple[str, str], list[int]]:
    """Templates by so many of their word pairs that a passage as similar as ``least`` has one of them.

    Such a passage lacks at most ``1 - least / (2 - least)`` of a template's
    pairs. Those with the longest words are taken, as they are rare elsewhere.
    """
    telling = defaultdict(list)
    for k, (_, pairs, _) in enumerate(_templates()[0]):
        lacking = int(len(pairs) * (1 - least / (2 - least)) + 1e-9)
        for pair in sorted(pairs, key=lambda p: (-len(p[0] + p[1]), p))[: lacking + 1]:
            telling[pair].append(k)
    return dict(telling)


def _best_template(found: set, least: float) -> tuple[int, float] | None:
    """The most similar template and its coefficient, if that is ``least`` or more.

    Two sets can reach ``least`` only if neither is larger than the other by
    more than a factor of ``(2 - least) / least``; other templates are skipped.
    """
    known, common = _templates()
    shared = found & common
    if not shared:
        return None
    ratio = (2 - least) / least + 1e-9  # for rounding
    best = None
    for k, (_, template, _) in enumerate(known):
        n, m = len(found), len(template)
        if m <= ratio * len(shared) and n <= ratio * m:
            dice = 2 * len(shared & template) / (n + m)
            if dice >= least and (best is None or dice > best[1]):
                best = k, dice
    return best


def best_license(text: str, least: float = MIN_DICE) -> tuple[str, float] | None:
    """The most similar template's licence and coefficient, if that is ``least`` or more."""
    best = _best_template(bigrams(text), least)
    return best and (_templates()[0][best[0]][0], best[1])


def _passages(lines: list[str]) -> Iterator[tuple[int, int]]:
    """Each line, and each paragraph of several lines, as its first line and the line after it."""
    first = 0
    for i, line in enumerate([*lines, ""]):
        if line.strip():
            yield i, i + 1
        else:
            if i - first > 1:
                yield first, i
            first = i + 1


def _similar_windows(pairs: list[tuple[str, str]], least: float) -> Iterator[tuple[int, float, int, int]]:
    """(template, coefficient, start, end) of all runs of a template's size that are similar to it."""
    telling = _telling_pairs(least)
    if telling.keys().isdisjoint(pairs):
        return
    known, _ = _templates()
    starts: dict[int, set[int]] = defaultdict(set)
    for at, pair in enumerate(pairs):
        for k in telling.get(pair, ()):
            starts[k].update(range(max(at - known[k][2] + 1, 0), at + 1))
    for k, places in starts.items():
        _, template, size = known[k]
        for start in places:
            window = set(pairs[start : start + size])
            dice = 2 * len(window & template) / (len(window) + len(template))
            if dice >= least:
                yield k, dice, start, min(start + size, len(pairs))


def find_licenses(text: str | None, least: float = MIN_DICE) -> list[dict]:
    """Licence notices of the text in order, wherever they stand in a line or paragraph.

    Lines, paragraphs and all runs of as many words as a template has are
    compared. Of overlapping notices, that with the most word pairs of its
    template counts, then the most similar one.
    """
    lines = (text or "").split("\n")
    by_line = [_words(line) for line in lines]
    words = [w for line in by_line for w in line]
    first_word = list(accumulate(map(len, by_line), initial=0))
    pairs = list(zip(words, words[1:]))
    similar = list(_similar_windows(pairs, least))
    for line, end in _passages(lines):
        start, stop = first_word[line], max(first_word[end] - 1, first_word[line])
        if best := _best_template(set(pairs[start:stop]), least):
            similar.append((*best, start, stop))
    notices = []
    for k, dice, start, stop in similar:
        name, template, _ = _templates()[0][k]
        at = [i for i in range(start, stop) if pairs[i] in template]
        notices.append((-len({pairs[i] for i in at}), -dice, at[0], at[-1] + 2, k, name))
    taken, found = bytearray(len(words)), []
    for _, dice, start, stop, _, name in sorted(notices):
        if 1 not in taken[start:stop]:
            taken[start:stop] = b"\1" * (stop - start)
            line, last = (bisect_right(first_word, i) - 1 for i in (start, stop - 1))
            found.append((start, {"license": name, "dice": round(-dice, 4), "line": line, "n_lines": last - line + 1}))
    return [notice for _, notice in sorted(found, key=lambda f: f[0])]


def licenses(text: Column, least: float = MIN_DICE) -> Column:
    @F.arrow_udf(NOTICE_SQL)
    def notices(texts: pa.Array) -> pa.Array:
        return pa.array((find_licenses(t.as_py(), least) for t in texts), pa.list_(NOTICE))

    return notices(text)


def scan_licenses(docs: DataFrame, text_col: str = "text", least: float = MIN_DICE) -> DataFrame:
    """Add ``licenses``: each notice with its licence, coefficient, first line (from 0) and number of lines.

    Whole texts are read. Null and empty texts have none; of equally similar
    templates the first counts. A column named ``licenses`` is replaced.
    """
    return docs.withColumn("licenses", licenses(F.col(text_col), least))


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the licences it states."""
    found = scan_licenses(read_table(spark, folder, "documents").select("doc_id", "text"))
    names = F.sort_array(F.array_distinct("licenses.license"))
    return found.select("doc_id", F.size("licenses").cast("long").alias("n_notices"), names.alias("license_ids"), "licenses")
