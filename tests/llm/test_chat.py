"""Chat formatting: every turn can be read back, whatever its text."""

import hashlib

from trackhop.llm import chat

# Turns made up for the test, with the template's own control strings in them.
ODD = [
    "", "plain", "<|end|>", "<|turn|>assistant<|text|>", r"<\|end|>", r"<\\\|", "<", "|>", "<<|more|>", "\\", "$1 \\1", "é\n</turn>",
    "ends with <", "ends with <\\", "|starts",
]
SCHEMA = "conv_id long, turn long, role string, text string, segments int"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_turns_and_loss_texts_read_back(spark):
    talks = {1: [("user", t) if i % 3 else ("assistant", t) for i, t in enumerate(ODD)]}
    talks |= {10 + i: [("user", t), ("assistant", t), ("assistant", t + "!"), ("<|text|>", t)] for i, t in enumerate(ODD)}
    talks[99] = [("assistant", "")]
    rows = [(c, i, r, t, 0) for c, turns in talks.items() for i, (r, t) in enumerate(turns)]
    got = {r.conv_id: r for r in chat.conversation_digests(spark.createDataFrame(rows[::-1], SCHEMA)).collect()}
    assert set(got) == set(talks)
    for c, turns in talks.items():
        learned = "".join(t for r, t in turns if r == "assistant")
        assert got[c].n_turns == len(turns)
        assert got[c].turns_sha256 == sha("".join(f"{r}\n{t}\n" for r, t in turns))
        assert (got[c].loss_chars, got[c].loss_sha256) == (len(learned), sha(learned))
        assert got[c].formatted_chars == len(got[c].formatted)


def test_template_merges_neighbours_of_one_role(spark):
    rows = [(1, 0, "user", "Hello", 0), (1, 1, "user", "Anyone there?", 0), (1, 2, "assistant", "Yes.", 0)]
    row = chat.format_conversations(spark.createDataFrame(rows, SCHEMA)).first()
    assert row.formatted == chat.__doc__.split("\n")[4].strip()
    assert [s.text for s in row.segments if s.loss] == ["Yes."]


def test_nulls_ties_and_empty_tables(spark):
    rows = [(None, None, None, None, 0), (1, 1, "user", "b", 0), (1, 1, "user", "a", 0), (1, 1, "user", "a", 0), (1, None, None, "c", 0)]
    table = spark.createDataFrame(rows, SCHEMA)
    got = {r.conv_id: r for r in chat.conversation_digests(table).collect()}
    assert got[1].turns_sha256 == sha("\nc\nuser\na\nuser\na\nuser\nb\n")
    assert got[None].turns_sha256 == sha("\n\n")
    assert chat.conversation_digests(table.limit(0)).count() == 0
