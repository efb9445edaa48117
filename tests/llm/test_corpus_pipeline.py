"""The pipeline's stages, each on the output of the one before."""

import random

import corpus_pipeline


def test_every_stage_takes_effect(spark, tmp_dir):
    rng = random.Random(9)
    words = lambda n: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))
    passage, shared, text = words(20), words(12), words(80)
    rows = [(i, f"{words(40)}\n{words(40)}", "en", "s", 0) for i in range(20)]
    rows += [(100, text, "en", "s", 0), (101, f"{text} end", "en", "s", 0)]
    rows += [(110, "too short", "en", "s", 0), (111, None, None, None, None)]
    rows += [(120 + i, f"{shared}\n{words(60)}", "en", "s", 0) for i in range(3)]
    rows += [(130, f"{words(30)} {passage} {words(30)}", "en", "s", 0)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, _id long, _lines string, h long, token_ids string"
    clashing = (7, "x", 8, "y")
    spark.createDataFrame([r + clashing for r in rows], schema).write.parquet(f"{tmp_dir}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_dir}/benchmark.parquet")
    out = {r.doc_id: r for r in corpus_pipeline.run(spark, tmp_dir).collect()}
    assert set(out) == {*range(20), 100, 120, 121, 122}
    assert all(r.decodes_to_text and r.n_tokens == len(r.token_ids) > 50 for r in out.values())
    assert out[120].n_tokens > out[121].n_tokens * 1.1
