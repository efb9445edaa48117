"""Licence notices against a comparison with every template."""

import random

from trackhop.llm import licenses
from trackhop.llm.license_templates import TEMPLATES


def slow_best(text):
    found = licenses.bigrams(text)
    scores = [
        (2 * len(found & licenses.bigrams(t)) / (len(found) + len(licenses.bigrams(t))), name)
        for name, texts in TEMPLATES.items()
        for t in texts
    ]
    top = max(s for s, _ in scores)
    return next((name, s) for s, name in scores if s == top) if top >= 0.8 else None


def test_pruning_loses_no_template():
    rng = random.Random(7)
    n_found = 0
    for texts in TEMPLATES.values():
        for text in texts:
            for _ in range(30):
                words = text.split()
                for _ in range(rng.randrange(5)):
                    words[rng.randrange(len(words))] = rng.choice(["", "other", "the other"])
                changed = " ".join(words)
                assert licenses.best_license(changed) == slow_best(changed)
                n_found += slow_best(changed) is not None
    assert n_found > 200
    assert licenses.best_license("") is None and licenses.best_license("word") is None


def test_notices_in_documents(spark):
    mit = TEMPLATES["MIT"][1]
    texts = [f"Some text.\nreleased under the MIT LICENCE\n\n{mit}\n\nmore", None, "", "\n\n", "prose " * 20_000, "Licensed under CC BY-NC 4.0."]
    table = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, licenses int")
    rows = {r.doc_id: [(x.license, x.line, x.n_lines) for x in r.licenses] for r in licenses.scan_licenses(table).collect()}
    assert rows == {0: [("MIT", 1, 1), ("MIT", 3, 5)], 1: [], 2: [], 3: [], 4: [], 5: [("CC-BY-NC-4.0", 0, 1)]}
    assert licenses.scan_licenses(table.limit(0)).count() == 0


def names(text):
    return [(x["license"], x["line"], x["n_lines"]) for x in licenses.find_licenses(text)]


def test_notices_inside_longer_lines_and_paragraphs():
    assert names("Copyright (c) 2021 Jane Doe. Released under the MIT License.") == [("MIT", 0, 1)]
    assert names("This project is released under the MIT License.") == [("MIT", 0, 1)]
    both = "Our parser is licensed under the MIT License, its\ntables are, as agreed, licensed under CC BY-SA\n4.0. Write to us."
    assert names(both) == [("MIT", 0, 1), ("CC-BY-SA-4.0", 1, 2)]
    assert names("The court released the file under the usual license.") == []


def test_each_template_is_found_inside_prose():
    for name, texts in TEMPLATES.items():
        for text in texts:
            assert [x[0] for x in names(f"{'some words before it ' * 20}{text} {'and more after ' * 20}")] == [name]


def test_no_similar_window_is_lost():
    rng = random.Random(3)
    known, _ = licenses._templates()
    for name, texts in TEMPLATES.items():
        for text in texts:
            words = f"one two three {text} four five six".lower().split()
            for _ in range(len(words) // 8):
                words[rng.randrange(len(words))] = "other"
            words = licenses.WORD.findall(" ".join(words))
            pairs = list(zip(words, words[1:]))
            slow = set()
            for k, (_, template, size) in enumerate(known):
                for i in range(len(pairs)):
                    window = set(pairs[i : i + size])
                    if 2 * len(window & template) / (len(window) + len(template)) >= 0.8:
                        slow.add((k, i))
            assert {(k, i) for k, _, i, _ in licenses._similar_windows(pairs, 0.8)} == slow
