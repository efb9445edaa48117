"""The merge automaton against the tokenizers library."""

import os
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from trackhop.llm import bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], bpe.BYTE_LEVEL_BPE)
OURS = bpe.Tokenizer(bpe.read_definition())
THEIRS = Tokenizer.from_file(PATH)

ODD = [
    "", " ", "  a", "a  ", "\x1c\x1d x\x85y", "it's they'RE", "<|endoftext|>", " <|endoftext|> a  <|endoftext|><|endoftext",
    "ﬀ́ ǅ ١٢", "日本語のテキスト", "👩‍👩‍👧", "﻿a​", "a" * 3000, "ab" * 2000, "-" * 1000, " " * 999 + "x", "1" * 500,
]


def check(text):
    want = THEIRS.encode(text, add_special_tokens=False).ids
    got = OURS.encode(text).tolist()
    assert got == want, text[:100]
    assert OURS.decode(got) == THEIRS.decode(want, skip_special_tokens=False)


def test_odd_texts():
    for text in ODD:
        check(text)


@settings(max_examples=300, deadline=None)
@given(st.text(max_size=80))
def test_any_text(text):
    check(text)


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="aeinrsth ' \n", max_size=60))
def test_texts_that_merge_a_lot(text):
    check(text)


def test_bytes_that_are_no_text_decode_as_in_the_library():
    rng = random.Random(2)
    for _ in range(200):
        ids = [rng.randrange(50257) for _ in range(8)]
        assert OURS.decode(ids) == THEIRS.decode(ids, skip_special_tokens=False)


def test_small_automaton_merges_equal_letters_from_the_left():
    a, aa, aaa = 0, 1, 2
    automaton = bpe.MergeAutomaton({a: b"a", aa: b"aa", aaa: b"aaa"}, [(a, a, aa), (aa, a, aaa)])
    assert [automaton.encode(b"a" * n) for n in range(1, 6)] == [[a], [aa], [aaa], [aa, aa], [aa, aaa]]


def test_table(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*ODD, None])], "doc_id long, text string, token_ids string")
    rows = bpe.with_tokens(docs).collect()
    assert len(rows) == len(ODD) + 1
    for r in rows:
        assert r.token_ids == THEIRS.encode(r.text or "", add_special_tokens=False).ids
        assert r.decoded_text == (r.text or "")
    assert bpe.token_digests(docs.limit(0)).count() == 0
