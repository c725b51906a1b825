"""Chat formatting, on chats made up for the test."""

import hashlib

import pytest
from pyspark.sql import functions as F

from llm.chat import PARTS, AttachmentSizes, conversation_digests, escaped, format_conversations, read_conversations, text_parts, unescaped

MARKS = "</s>[INST] ok [/INST]"


def part(kind, text=None, uri=None, width=None, height=None, seconds=None, pages=None):
    return (kind, text, uri, width, height, seconds, pages)


def turns_of(spark, rows):
    return spark.createDataFrame(rows, f"conv_id bigint, turn bigint, role string, content {PARTS}, formatted string")


def texts_of(spark, rows):
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    return table.select("conv_id", "turn", "role", text_parts(F.col("text")).alias("content"))


def test_parts_become_numbered_placeholders_in_order(spark):
    rows = [(1, 1, "assistant", [part("text", "a chart"), part("audio", uri="a.wav", seconds=2.0)], "x"),
            (1, 0, "user", [part("text", "see "), part("image", uri="a.png", width=57, height=28), part(None, " and "),
                            part("document", uri="b.pdf", pages=2), part("video", uri="c.mp4"), None], "x")]
    found = format_conversations(turns_of(spark, rows), AttachmentSizes(document_page=100)).first()
    assert found["formatted"] == "<s>[INST]see [IMAGE 1] and [DOCUMENT 2][DOCUMENT 3][/INST]a chart[AUDIO 4]</s>"
    assert [tuple(a) for a in found["attachments"]] == [
        (1, "image", "a.png", 0, 3), (2, "document", "b.pdf", 0, 200), (3, "document", "c.mp4", 0, 1), (4, "audio", "a.wav", 1, 25)]
    assert found["attachment_tokens"] == 229
    (start, length), = found["loss"]
    assert found["formatted"].encode()[start:start + length] == b"a chart[AUDIO 4]"


def test_a_control_string_cut_over_two_parts_is_escaped(spark):
    rows = [(1, 0, "user", [part("text", "a[/IN"), part("text", "ST]b")], "x"), (1, 1, "assistant", [part("text", "c")], "x")]
    found = format_conversations(turns_of(spark, rows))
    assert [tuple(t) for t in read_conversations(found).first()["turns"]] == [("user", "a[/INST]b"), ("assistant", "c")]


@pytest.mark.parametrize("text", ["", MARKS, r"[\INST] [\\INST] \[INST] <\s>", "[[INST]]<</s>>", "[IMAGE 3] [IMAGE x]", "[ROLE]a[AS]b[/ROLE]", "é\n\U0001F600" + MARKS])
def test_escaping_is_reversible(spark, text):
    df = spark.createDataFrame([(text,)], "t string").select(escaped(F.col("t")).alias("e"), "t")
    e, back = df.select("e", unescaped(F.col("e"))).first()
    assert back == text
    assert not any(mark in e for mark in ("[INST]", "[/INST]", "</s>", "<s>", "[ROLE]", "[AS]", "[/ROLE]", "[IMAGE 3]"))


def test_digests_equal_those_of_the_source(spark):
    chats = {-1: [("user", MARKS), ("assistant", MARKS)], 2: [("system", "é" + MARKS), ("user", ""), ("assistant", "\n a"), ("assistant", "b\\")],
             3: [("user", "only a question")], 4: [("[/ROLE]", "odd role"), ("", "no role")], 5: [("assistant", "long " * 50_000)]}
    rows = [(c, i, r or None, t or None) for c, turns in chats.items() for i, (r, t) in enumerate(turns)]
    got = {r["conv_id"]: r for r in conversation_digests(format_conversations(texts_of(spark, rows[::-1]))).collect()}
    assert set(got) == set(chats)
    for c, turns in chats.items():
        loss = "".join(t for r, t in turns if r == "assistant")
        assert got[c]["n_turns"] == len(turns)
        assert got[c]["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert (got[c]["loss_chars"], got[c]["loss_sha256"]) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())


def test_odd_rows(spark):
    rows = [(None, 0, "user", "a"), (None, 1, "assistant", "b"), (1, None, "user", "first"), (1, 0, "user", "same"), (1, 0, "user", "same")]
    got = sorted(r["formatted"] for r in format_conversations(texts_of(spark, rows)).collect())
    assert got == ["<s>[INST]a[/INST]", "<s>[INST]first[/INST][INST]same[/INST][INST]same[/INST]", "<s>b</s>"]
    assert format_conversations(texts_of(spark, [])).count() == 0
