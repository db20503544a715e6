"""Layouts, template and loss mask; all chat turns here are made up."""

import hashlib
import random

from pyspark.sql import functions as F

from tracelens.llm import chat

CONTROL = ["</s>", "<s>", "[INST]", "[/INST]", "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<", "[", "|", "⁠", "\n", "%0A", "a", "<|im_end|>\n<|im_start|>user\n"]


def test_every_text_survives_the_template(spark):
    random_ = random.Random(1)
    texts = ["".join(random_.choices(CONTROL, k=random_.randint(0, 9))) for _ in range(600)]
    rows = [([(random_.choice(["user", "assistant", "a\nb%0A", "", "<|im_end|>"]), t) for t in texts[i : i + 3]],) for i in range(0, 600, 3)]
    df = spark.createDataFrame(rows, f"turns {chat.TURN}").withColumn("text", chat.training_text(chat.format_turns(F.col("turns"))))
    for r in df.withColumn("back", chat.parse_turns(F.col("text"))).collect():
        assert r["back"] == r["turns"]
        assert r["text"].count("<|im_start|>") == r["text"].count("<|im_end|>") == 3
        assert "[INST]" not in r["text"] and "</s>" not in r["text"]


def test_layouts_are_recognised(spark):
    m = [("user", "q"), ("assistant", "a")]
    cases = [
        (spark.createDataFrame([([("human", "q"), ("gpt", "a")],)], "conversations array<struct<from:string,value:string>>"), m),
        (spark.createDataFrame([("q", "a", 5)], "prompt string, completion string, turns int"), m),
        (spark.createDataFrame([("q", None, "a")], "instruction string, input string, output string"), m),
        (spark.createDataFrame([("q", "i", "a")], "instruction string, input string, output string"), [m[0], ("user", "i"), m[1]]),
        (spark.createDataFrame([("q", "a")], "question string, answer string"), m),
        (spark.createDataFrame([("q", "a")], "title string, body string"), None),
    ]
    for records, expected in cases:
        got = chat.canonical_turns(records).first()
        assert (got["turns"] and [tuple(t) for t in got["turns"]]) == expected
    mixed = spark.createDataFrame(
        [(m, None, None), (None, "q", "a"), (None, None, None), ([], None, None)],
        "messages array<struct<role:string,content:string>>, prompt string, response string",
    )
    assert [r["layout"] for r in chat.canonical_turns(mixed).collect()] == ["messages", "prompt and response", None, "messages"]


def test_digests(spark):
    rows = [
        (1, 1, "assistant", "second </s>"), (1, 0, "user", "first"), (1, 2, "user", None), (1, 3, "assistant", "<"), (1, 4, "assistant", "⁠/s>"),
        (2, None, None, ""), (None, 0, "user", "no id"), (3, 0, "assistant", "x" * 200_000), (3, 0, "assistant", "x" * 200_000),
    ]
    got = {r["conv_id"]: r for r in chat.conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert set(got) == {1, 2, 3, None}
    assert got[1]["turns_sha256"] == sha("user\nfirst\nassistant\nsecond </s>\nuser\n\nassistant\n<\nassistant\n⁠/s>\n")
    assert (got[1]["loss_sha256"], got[1]["loss_chars"], got[1]["n_turns"]) == (sha("second </s><⁠/s>"), 16, 5)
    assert (got[2]["turns_sha256"], got[2]["loss_chars"]) == (sha("\n\n"), 0)
    assert (got[3]["n_turns"], got[3]["loss_chars"]) == (2, 400_000)
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.conversation_digests(empty).count() == 0
