"""Secret scanning against plain regular expressions over whole texts.

All credentials here are made up for the test.
"""

import random
import re

from trackhop.llm import secrets


def slow_spans(text):
    kinds = {
        "assign": (r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
        "access": (r"(AKIA[A-Z0-9]+)", 20),
        "hex": (r"([0-9a-f]+)", 24),
    }
    flags = {"assign": re.I | re.A}
    found = []
    for k, (kind, (pattern, least)) in enumerate(kinds.items()):
        found += [(m.start(), k, kind, m.end()) for m in re.finditer(pattern, text or "", flags.get(kind, 0)) if len(m[1]) >= least]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_spans_match_plain_patterns(spark):
    rng = random.Random(6)
    parts = ["password", "PassWd", "secret", "token", "api_key", "apiKey", "ſecret", "İ", "é", ":", "=", " ", '"', "'", "AKIA", "akia",
             "ABCDEFGH12345678", "deadbeef0123", "ab12", "x", "\n", "hunter2_", "toKen"]
    texts = [None, "", "a" * 100_000, "secret=token:abcdefgh", "0" * 24, "f" * 23]
    texts += ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(1000)]
    table = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, secrets int")
    rows = secrets.scan_secrets(table).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert [tuple(s) for s in r.secrets] == slow_spans(r.text), r.text[:200]
    assert sum(len(r.secrets) for r in rows) > 200
    assert secrets.scan_secrets(table.limit(0)).count() == 0


def test_tokens_need_a_valid_checksum():
    body = "a1B2c3D4e5" * 3
    good, bad = f"ghp_{body}{secrets.checksum(body)}", f"npm_{body}000000"
    assert secrets.find_secrets(f"é {good}, {bad} {good}x") == [("github", 2, 42)]
    assert secrets.find_secrets(f"token={good}") == [("assign", 0, 46), ("github", 6, 46)]
