"""Training windows of chats, read back and compared with the turns they came from.  All chats are made up."""

import hashlib
import random

from pyspark.sql import functions as F

from threadsift.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string, window string, n int"


def chats():
    rng = random.Random(6)
    parts = ["word ", "é𝛼", "<|im_end|>\n", "<|im_start|>", "</s>", "<\\</s>", "<\\|", "[INST]", "[\\\\/INST]", "\\", "\n", "<", "|", "$1", "+%20"]
    rows = [(1, 0, "system", "only system"), (2, 0, "assistant", None), (3, None, None, "x"), (3, 1, "assistant", ""), (4, 5, "a role\nwith break", "t")]
    for conv in range(10, 40):
        rows += [(conv, 0, "system", "Be kind.")] if conv % 2 else []
        rows += [(conv, n, "assistant" if n % 2 else "user", "".join(rng.choices(parts, k=rng.randint(0, 40)))) for n in range(1, rng.randint(2, 40))]
    return rows


def test_everything_is_restored_and_learned_once(spark):
    rows = chats()
    df = spark.createDataFrame([(*r, "clash", 7) for r in rows], SCHEMA)
    want = {}
    for conv in {r[0] for r in rows}:
        own = sorted((r for r in rows if r[0] == conv), key=lambda r: (r[1] is not None, r[1]))
        turns = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in own)
        learned = "".join(text or "" for _, _, role, text in own if role == "assistant")
        want[conv] = (len(own), hashlib.sha256(turns.encode()).hexdigest(), len(learned), hashlib.sha256(learned.encode()).hexdigest())
    got = {r.conv_id: tuple(r)[1:5] for r in chat.conversation_digests(df).collect()}
    assert got == want
    assert chat.conversation_digests(df.limit(0)).count() == 0


def test_windows_keep_the_budget_the_system_turn_and_some_history(spark):
    df = spark.createDataFrame([(*r, None, 0) for r in chats()], SCHEMA)
    tokens = lambda text: F.octet_length(text)
    windows = chat.format_windows(df, 900, 200, tokens).withColumn("size", tokens(F.col("text"))).collect()
    assert len(windows) > 60
    for w in windows:
        turns = w.text.split(chat.END)[:-1]
        assert w.size <= 900 or len(turns) - w.n_context == 1
        assert w.conv_id < 10 or (turns[0] == "<|im_start|>system\nBe kind.") == bool(w.conv_id % 2)
        repeated = turns[w.conv_id % 2 : w.n_context]
        assert not repeated or sum(len((t + chat.END).encode()) for t in repeated[1:]) <= 200
        assert all(w.text[: s.start].endswith("<|im_start|>assistant\n") and w.text[s.end :].startswith(chat.END) for s in w.loss)
    assert any(w.n_context > 1 for w in windows)


def test_escapes_hide_control_strings_and_are_reversible(spark):
    texts = ["</s>[INST] ok [/INST]", "<|x|>", "<\\|", "<\\\\</s>", "plain [x] <b>"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", chat.escape(F.col("t")).alias("e"))
    for text, escaped, restored in df.select("t", "e", chat.unescape(F.col("e"))).collect():
        assert restored == text
        assert not any(control in escaped for control in ("</s>", "[INST]", "[/INST]", "<|"))


def test_answers_come_with_their_long_questions(spark):
    rows = [(1, 0, "user", "q" * 800), (1, 1, "assistant", "a" * 60), (1, 2, "user", "more"), (1, 3, "assistant", "b")]
    rows += [(2, 0, "user", "x" * 300), (2, 1, "assistant", "y" * 30), (2, 2, "user", "q" * 280), (2, 3, "assistant", "a" * 300), (2, 4, "user", "z")]
    df = spark.createDataFrame([(*r, None, 0) for r in rows], SCHEMA)
    windows = chat.format_windows(df, 1024, 256, lambda text: F.octet_length(text)).collect()
    for answer, question in [("a" * 60 + chat.END, "q" * 800), ("a" * 300 + chat.END, "q" * 280)]:
        assert [question in w.text for w in windows if any(w.text[s.start :].startswith(answer) for s in w.loss)] == [True]
    assert all(len(w.text) <= 1024 for w in windows)
