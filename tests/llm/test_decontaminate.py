"""Benchmark phrases against a word-by-word search."""

import random
import re

from trackhop.llm import decontaminate


def slow_words(text):
    text = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def slow_hits(text, items, window=10):
    words, hit, found = slow_words(text), set(), set()
    for item, passage in items:
        terms = slow_words(passage)
        n = min(window, len(terms))
        for i in range(len(terms) - n + 1 if n else 0):
            for at in range(len(words) - n + 1):
                if words[at : at + n] == terms[i : i + n]:
                    hit |= set(range(at, at + n))
                    found.add(item)
    return len(words), len(hit), found


def made_up_rows(rng):
    word = lambda: rng.choice(["the", "of", "A1", "é", "Ünd", "x_y", "rare" + str(rng.randrange(50))])
    items = [(i, " ".join(word() for _ in range(rng.choice([4, 10, 11, 30])))) for i in range(30)]
    items += [(100, None), (101, ""), (102, " - "), (103, items[3][1])]
    docs = [(900, None), (901, ""), (902, "!"), (903, "the " * 3000)]
    for i in range(80):
        part = items[rng.randrange(30)][1].split()
        cut = part[rng.randrange(3) :][: rng.choice([9, 10, 12, 40])]
        words = [word() for _ in range(rng.randrange(60))]
        at = rng.randrange(len(words) + 1)
        docs.append((i, rng.choice([" ", "-", "\n"]).join(words[:at] + [w.upper() if w.isascii() else w for w in cut] + words[at:])))
    return docs, items


def test_matches_equal_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "BLOCK_WORDS", 100)
    docs, items = made_up_rows(random.Random(8))
    table = spark.createDataFrame(docs, "doc_id long, text string")
    passages = spark.createDataFrame(items, "item_id long, text string")
    rows = decontaminate.with_benchmark_matches(table, passages).collect()
    n_found = 0
    for r in rows:
        found = {m["item_id"] for m in r.matches if m["exact"]}
        n_found += len(found)
        assert (r.n_words, r.n_hit, found) == slow_hits(r.text, items)
    assert len(rows) == len(docs) and n_found > 20
    clean = decontaminate.drop_contaminated(table, passages)
    assert clean.columns == table.columns
    assert {r.doc_id for r in clean.collect()} == {r.doc_id for r in rows if not r.n_hit}


def test_words_a_little_out_of_place_are_a_near_match(spark):
    passage = "alpha beta gamma delta epsilon zeta eta theta iota kappa"
    texts = [passage.replace("gamma", "gamma so"), passage.replace("gamma", "so"), "x " + passage]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, passage)], "item_id long, text string")
    rows = {r.doc_id: r for r in decontaminate.with_benchmark_matches(docs, items).collect()}
    assert [m["exact"] for m in rows[0].matches] == [False] and rows[0].n_hit == 0
    assert rows[1].matches == []
    assert [(m["start"], m["end"], m["exact"]) for m in rows[2].matches] == [(1, 11, True)]


def test_a_near_match_at_the_start_belongs_to_its_own_document(spark):
    texts = ["beta alpha gamma delta", "alpha gamma delta", "beta alpha gamma delta", "alpha gamma delta"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    items = spark.createDataFrame([(1, "alpha beta gamma delta")], "item_id long, text string")
    rows = decontaminate.with_benchmark_matches(docs, items).collect()
    assert {r.doc_id: [m["exact"] for m in r.matches] for r in rows} == {0: [False], 1: [], 2: [False], 3: []}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.with_benchmark_matches(docs, items).first().n_hit == 0
    assert decontaminate.drop_contaminated(docs.limit(0), items).count() == 0
