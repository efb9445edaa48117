"""Line deduplication against a comparison of every pair of lines."""

import random

from trackhop.llm import line_dedup


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def slow_dedup(docs):
    seen, out = [], {}
    for i, text in sorted(docs.items()):
        kept = []
        for line in (text or "").split("\n"):
            close = lambda s: min(len(line), len(s)) >= 20 and abs(len(line) - len(s)) <= 2 and distance(line, s) <= 2
            if not line.strip() or not any(line == s or close(s) for s in seen):
                kept.append(line)
            if line.strip():
                seen.append(line)
        out[i] = text if text is None else "\n".join(kept)
    return out


def edited(rng, line, n):
    for _ in range(n):
        at = rng.randrange(len(line) + 1)
        line = line[:at] + rng.choice(["", "x", "é"]) + line[at + rng.choice([0, 1]) :]
    return line


def test_result_matches_all_pairs(spark):
    rng = random.Random(11)
    base = ["".join(rng.choices("abé ", k=rng.choice([5, 19, 20, 21, 22, 23, 40, 90]))) for _ in range(25)]
    docs = {1000: None, 1001: "", 1002: "\n\n", 1003: " " * 30 + "\n" + " " * 30, 1004: "z" * 30_000}
    for i in range(60):
        docs[i] = "\n".join(edited(rng, rng.choice(base), rng.choice([0, 1, 2, 3, 4])) for _ in range(rng.randint(1, 5)))
    table = spark.createDataFrame([(i, t, *"xyzxyz") for i, t in docs.items()], "doc_id long, text string, h string, id string, _id string, _lines string, repeats string, doc string")
    got = line_dedup.drop_repeated_lines(table).collect()
    assert {r.doc_id: r.text for r in got} == slow_dedup(docs)
    assert {r[2:8] for r in got} == {tuple("xyzxyz")}
    assert all(r.n_lines - r.n_removed >= 0 for r in got) and sum(r.n_removed for r in got) > 50


def test_short_lines_repeat_only_if_equal(spark):
    rows = [(1, "Menu\nfirst\n\t\n\r"), (2, "Menu\nMenus\n\t\n\r\n}"), (3, "second\nMenu\n\n}")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(table).collect()}
    assert got == {1: "Menu\nfirst\n\t\n\r", 2: "Menus\n\t\n\r\n}", 3: "second\n"}


def test_large_tables_join_by_shuffle_with_the_same_result(spark, monkeypatch):
    line = "a line that many documents share"
    rows = [(i, f"{line}\nown text of document number {i * 1117:010d}") for i in range(20)] + [(None, line), (3, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    small = sorted(map(str, line_dedup.drop_repeated_lines(table).collect()))
    monkeypatch.setattr(line_dedup, "BROADCAST_BYTES", -1)
    assert sorted(map(str, line_dedup.drop_repeated_lines(table).collect())) == small
    assert sum(line in row for row in small) == 2
    assert line_dedup.drop_repeated_lines(table.limit(0)).count() == 0
