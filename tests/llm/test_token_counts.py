"""Stored counts of every prefix against the tokenizers library, which encodes each prefix anew."""

from __future__ import annotations

import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import numpy as np

from trackhop.llm import bpe, token_counts

OURS = token_counts.PrefixCounter(bpe.Tokenizer(bpe.read_definition()))
THEIRS = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.BYTE_LEVEL_BPE))

ODD = [
    "", " ", "  a", "a  ", "a  \n\n b", "a\n\nb", "a\n\n'll be", "a \n 're", "we'll they're I'd 'v", "\x1c\x1d x\x85y\xa0 z", "x<|endoftext|>",
    " a !<|endoftext|>  <|endoftext|><|endoftext|> b <|endof", "ﬀ́ ǅ ١٢", "日本語のテキスト", "👩‍👩‍👧 a", "a" * 300, "=" * 200, " " * 99 + "x", "½²3 ",
]


def n_tokens(text):
    return len(THEIRS.encode(text, add_special_tokens=False).ids)


def check(text):
    got = np.frombuffer(OURS.count(text), token_counts.STEP).cumsum().tolist()
    assert got == [n_tokens(text[:n]) for n in range(1, len(text) + 1)], text


def test_odd_texts():
    for text in ODD:
        check(text)


@settings(max_examples=300, deadline=None)
@given(st.text(max_size=40))
def test_any_text(text):
    check(text)


@settings(max_examples=600, deadline=None)
@given(st.lists(st.sampled_from([*"aelrvst '\n\té!1", "  ", "'ll", "<|endoftext|>", "<|", "ing", "the"]), max_size=25).map("".join))
def test_white_space_endings_and_special_tokens(text):
    check(text)


def test_latin_texts_split_like_any_other():
    words = bpe.Splitter()
    for a in map(chr, range(256)):
        for text in (a, "x" + a + "x", " " + a + a + " " + a, "\n" + a + "\n"):
            assert words(text) == words.any(text)


def test_questions_on_the_table(spark):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate([*ODD, None])], "doc_id long, text string, token_counts string")
    ask = {
        "total": token_counts.total_tokens("token_counts"),
        "first": token_counts.tokens_before("token_counts", F.lit(5)),
        "fits": token_counts.longest_within("token_counts", F.lit(3)),
    }
    for r in token_counts.with_token_counts(docs).withColumns(ask).collect():
        text = r.text or ""
        assert (r.total, r.first) == (n_tokens(text), n_tokens(text[:5]))
        assert r.fits == max(n for n in range(len(text) + 1) if n_tokens(text[:n]) <= 3)


def test_query_and_empty_table(spark, tmp_dir):
    rows = [(1, None), (2, ""), (3, "né " * 600), (3, "né " * 600), (4, "a b")]
    made = spark.createDataFrame(rows, "doc_id long, text string")
    made.write.parquet(f"{tmp_dir}/documents.parquet")
    got = sorted(map(tuple, token_counts.counted_documents(spark, tmp_dir).collect()))
    assert got == sorted((i, len((t or "").encode()), n_tokens(t or ""), n_tokens(t or "") > 512) for i, t in rows)
    made.limit(0).write.parquet(f"{tmp_dir}/none/documents.parquet")
    assert token_counts.counted_documents(spark, f"{tmp_dir}/none").count() == 0
