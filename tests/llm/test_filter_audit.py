"""The filter audit equals filters that are really applied one after the other."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import permutations

import re

import pytest

from trackhop.llm.filter_audit import audit_orders, count_failures

DOCS = "doc_id long, text string, lang string, part string, mask int, n long"
LABELS = "doc_id long, quality int, toxic int, text string"


def _fails(doc_id, text, firsts):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    capitals = len(re.findall("[A-Z]", text))
    return {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * capitals > 10 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
        "E": (doc_id is not None and (firsts[text] is None or firsts[text] < doc_id)),
    }


def _applied(docs, labels):
    """Per part, order and step, the counts that applying the filters to every document gives."""
    first = {}
    for i, text, *_ in sorted(docs, key=lambda d: (d[0] is not None, d[0])):
        first.setdefault(text or "", i)
    good = {i for i, q, _, _ in labels if q == 1}
    toxic = {i for i, _, t, _ in labels if t == 1}
    parts = defaultdict(list)
    for i, text, lang, *_ in docs:
        parts[lang or ""].append((i, _fails(i, text or "", first)))
    out = {}
    for part, members in parts.items():
        removed_by = Counter()
        for order in map("".join, permutations("ABCDE")):
            left = members
            for step, f in enumerate(order, 1):
                gone = [m for m in left if m[1][f]]
                left = [m for m in left if not m[1][f]]
                removed_by[f] += len(gone)
                failing = [m for m in members if m[1][f]]
                out[part, order, step] = [
                    len(left), len(gone), len(failing) - len(gone), sum(sum(m[1].values()) == 1 for m in failing),
                    sum(m[0] in good for m in gone), sum(m[0] in toxic for m in gone),
                ]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(removed_by[order[step - 1]])
    return out


# Made up for the test: nulls, empty and repeated texts, rows that occur twice, odd white space, a very long text.
LONG = " ".join(f"w{i}" for i in range(120))
MADE = [
    (1, LONG, "en"), (2, LONG, "de"), (2, LONG, "de"), (3, "SHOUT #1", "en"), (4, None, None), (5, "", ""), (6, "a b a b", "en"),
    (7, "w " * 50_000, "en"), (8, LONG + " 100%", None), (9, LONG.upper(), "en"), (10, "x y z\x0bw", "de"),
    (None, "SHOUT #1", "en"), (11, LONG, "en"), (12, "é" * 20 + "AB", "en"), (13, "é" * 17 + "AB", "en"),
]
MARKS = [(1, 1, 0), (2, 0, 1), (2, 1, 0), (3, None, 1), (11, 1, 1), (99, 1, 1), (4, 1, None)]


def test_equals_filters_applied_in_turn(spark):
    docs = [(*row, "clash", 0, 0) for row in MADE]
    labels = [(*row, "clash") for row in MARKS]
    got = audit_orders(count_failures(spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, LABELS)))
    rows = {(r.part, r.filter_order, r.step): list(r[3:]) for r in got.collect()}
    assert rows == _applied(docs, labels)
    assert len(rows) == 3 * 120 * 5


@pytest.mark.parametrize("filters", ["A", "AB", "ABCD"])
def test_any_number_of_filters(spark, filters):
    counts = spark.createDataFrame([("", m, m + 1, 0, 0) for m in range(1 << len(filters))], "part string, mask int, n long, good long, toxic long")
    rows = audit_orders(counts, filters).collect()
    for r in rows:
        earlier = [filters.index(f) for f in r.filter_order[: r.step]]
        kept = sum(m + 1 for m in range(1 << len(filters)) if not any(m >> f & 1 for f in earlier))
        assert r.kept == kept


def test_no_documents_no_rows(spark):
    assert audit_orders(count_failures(spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS))).count() == 0
