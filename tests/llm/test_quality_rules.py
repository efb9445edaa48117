"""Quality counts against plain Python, and limits that follow the source."""

import random
import re
from collections import Counter

from trackhop.llm import quality_rules

SCHEMA = "doc_id long, text string, lang string, source string"


def slow_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines, n_dup = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            n_dup += line in lines
            lines.add(line)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    repeated = {i + k for i, w in enumerate(windows) if w in often for k in range(5)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), n_dup, len(repeated)


def test_counts_match_plain_python(spark):
    rng = random.Random(3)
    texts = [None, "", " \n\t", "a", "x\x0by\x0cz", "é ü #1", "a a a a a a a", "same\nsame\n \n \nsame ", "z" * 50_000]
    for _ in range(60):
        texts.append("".join(rng.choice(["a ", "b ", "c\n", "d", "# ", "é ", "\r\n"]) for _ in range(rng.randrange(200))))
    docs = spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate(texts)], SCHEMA)
    rows = quality_rules.judge_documents(docs).collect()
    for r in rows:
        want = slow_counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, texts[r.doc_id]
        assert r.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert not (r.base_failed and r.kept)
    assert len(rows) == len(texts)


def test_limits_follow_the_source(spark):
    """Symbols are usual in one source and reject a text in another."""
    rng = random.Random(4)
    plain = lambda: " ".join("".join(rng.choices("abcdef", k=5)) for _ in range(40))
    coded = lambda: plain().replace("a", "#")
    rows = [(i, plain(), "en", "prose") for i in range(150)] + [(1000 + i, coded(), "en", "code") for i in range(150)]
    rows += [(9000, coded(), "en", "prose"), (9001, coded(), "en", "code"), (9002, plain(), None, None), (None, "x", "en", None)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], SCHEMA + ", n_words int")
    kept = quality_rules.keep_good_documents(docs)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert 9000 not in ids and ids >= {9001, 9002, None, *range(150), *range(1000, 1150)}


def test_empty_table(spark):
    assert quality_rules.judge_documents(spark.createDataFrame([], SCHEMA)).count() == 0
