"""Chat formatting: exact round trips, loss mask and attachments.  All turns are made up."""

import hashlib

from sluice.llm.chat import PART, format_chats, read_loss_text, read_turns
from sluice.llm.jobs import chat_digests

HARD = ["", "plain", "<|end|>", "<\\|end|>", "<\\\\|turn|>x", "a <", "| b", "<", "\\", "<|says|>\n<|turn|>", "$1 \\$1", "äö\U0001F600"]


def test_any_text_survives_a_round_trip(spark):
    turns = [(1, i, role, text) for i, (role, text) in enumerate(
        [("user", x) for x in HARD] + [("assistant", x) for x in HARD] + [("<|end|>", "odd role")])]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, content string")
    row = format_chats(df).select(read_turns("formatted").alias("turns"), read_loss_text("segments").alias("loss"),
                                  "formatted", "segments").first()
    assert [(t.role, t.text) for t in row.turns] == [(r, x) for _, _, r, x in turns]
    assert row.loss == "".join(HARD)
    assert row.formatted == "".join(s.text for s in row.segments)


def test_parts_become_placeholders_with_token_counts(spark):
    parts = [("text", "see <|image|>", None, None, None, None, None), ("image", None, "a.png", 57, 28, None, None),
             ("audio", None, "b.wav", None, None, 1.5, None), (None, "and", None, None, None, None, None),
             ("document", None, "c.pdf", None, None, None, 3), ("hologram", None, "d", None, None, None, None)]
    df = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", None)],
                               f"conv_id long, turn int, role string, content array<{PART}>")
    row = format_chats(df).first()
    assert row.formatted == ("<|turn|>user<|says|>see <\\|image|><|part|><|image|><|part|><|audio|><|part|>and<|part|>"
                             "<|document|><|part|><|attachment|><|end|><|turn|>assistant<|says|><|end|>")
    assert [tuple(a) for a in row.attachments] == [
        ("image", "a.png", 3), ("audio", "b.wav", 38), ("document", "c.pdf", 768), ("hologram", "d", 1)]


def test_digests_with_nulls_repeats_and_extra_columns(spark):
    rows = [(1, 1, "assistant", "b", 0), (1, 0, "user", None, 0), (1, 0, "user", None, 0), (2, None, None, "x", 0),
            (2, 5, "assistant", None, 0)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, segments int")
    got = {r.conv_id: r for r in chat_digests(df).collect()}
    sha = lambda x: hashlib.sha256(x.encode()).hexdigest()
    assert (got[1].n_turns, got[1].turns_sha256) == (3, sha("user\n\nuser\n\nassistant\nb\n"))
    assert (got[1].loss_chars, got[1].loss_sha256) == (1, sha("b"))
    assert (got[2].n_turns, got[2].turns_sha256, got[2].loss_chars) == (2, sha("\nx\nassistant\n\n"), 0)
    assert chat_digests(df.limit(0)).count() == 0
