"""The ordinal model: held-out accuracy on made-up ratings, and odd rows."""

import random

import numpy as np

from trackhop.llm import quality_model as model


def made_up_documents(rng, n):
    rows = []
    for i in range(n):
        grade = rng.choice([0, 1, 2, 2])
        words = [f"w{rng.randrange(3000)}" for _ in range(rng.randrange(20, 200))]
        for mark, when in (("awful", grade == 0), ("&&&", grade == 1)):
            if when:
                words[rng.randrange(len(words))] = mark
        rows.append((i, " ".join(words), grade))
    return rows


def test_held_out_accuracy(spark):
    rows = made_up_documents(random.Random(12), 2800)
    table = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, grade int, kept int")
    fitted = model.train(table.where("doc_id < 2400"))
    assert (np.diff(fitted.thresholds) > 0).all()
    held_out = model.grade_documents(table.where("doc_id >= 2400"), fitted).collect()
    assert len(held_out) == 400
    assert np.mean([r.kept == (r.grade == 2) for r in held_out]) > 0.95
    assert np.mean([round(r.expected_grade) == r.grade for r in held_out]) > 0.9
    bounded = model.train(table, max_rows=50)
    assert bounded.weights.shape == fitted.weights.shape


def test_odd_rows(spark):
    rows = [(1, None, 0), (1, None, 0), (2, "", 1), (3, "good " * 50_000, 2), (None, "x", None), (4, "#", 2)]
    table = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    graded = model.grade_documents(table, model.train(table)).collect()
    assert len(graded) == len(rows) and all(0 <= r.p_best <= 1 and 0 <= r.expected_grade <= 2 for r in graded)
    nothing = model.train(table.limit(0))
    assert model.grade_documents(table, nothing).count() == len(rows)
    assert model.grade_documents(table.limit(0), nothing).count() == 0
