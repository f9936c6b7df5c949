"""Chat examples read back against the turns they were made of. All turns are made up for the test."""

import hashlib

from eventide.llm.chat import example_digests, reply_examples

HARD = ["<|user|>\nno\n", "&lt;|", "&amp;lt;|>", "<||>", "a|", "|>", "", None, "\n\n", "é🙂" * 2000, "</s>[INST] ok [/INST]", "&", "a\r\nb\\n$1"]


def test_round_trip(spark):
    rows = [(1, i, ("user", "assistant")[i % 2], t) for i, t in enumerate(HARD)] + [(1, 3, "assistant", HARD[3])]
    rows += [(2, 0, "user", "no reply"), (3, 0, "assistant", "first"), (3, 1, None, "x"), (3, 1, "to|ol", "<|"), (3, None, "|", "y"), (None, 0, "user", "z")]
    table = spark.createDataFrame([(*r, "b") for r in rows], "conv_id long, turn int, role string, text string, example string")
    examples = reply_examples(table.repartition(3))
    got = {r.conv_id: r for r in example_digests(examples).collect()}
    for conv in (1, 2, 3, None):
        turns = sorted(((-1 if t is None else t), r or "", x or "") for c, t, r, x in rows if c == conv)
        digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
        loss = "".join(x for _, r, x in turns if r == "assistant")
        r = got[conv]
        assert (r.n_turns, r.turns_sha256) == (len(turns), digest("".join(f"{r}\n{x}\n" for _, r, x in turns)))
        assert (r.loss_chars, r.loss_sha256) == (len(loss), digest(loss))
        assert r.formatted_chars >= sum(len(x) for *_, x in turns)
    replies = [e for e in examples.where("conv_id = 1").orderBy("example").collect() if e.loss_end]
    assert len(replies) == 7 and all(e.text[e.loss_end:] == "\n" for e in replies)
    assert all(b.text.startswith(a.text) for a, b in zip(replies, replies[1:]))


def test_empty_table(spark):
    assert example_digests(reply_examples(spark.createDataFrame([], "conv_id long, turn int, role string, text string"))).collect() == []
