"""Round trip of chat examples, and vector search against all products."""

import hashlib

import numpy as np

from tillpanel.llm import chat, top_k


def test_examples_give_back_every_turn(spark):
    """The turns are made up; some spell out control strings."""
    rows = [
        (1, 0, "user", "</s>[INST] ok [/INST]"),
        (1, 1, "assistant", "<\\s> <|im_end|>\n<|im_start|>user\nhi"),
        (1, 2, "user", None),
        (2, 1, "assistant", "b"),
        (2, 1, "assistant", "a"),
        (3, None, "odd\\n\nrole", ""),
        (None, 0, None, "x"),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = {r.conv_id: r for r in chat.conversation_digests(turns).collect()}
    for conv in {r[0] for r in rows}:
        own = sorted((-1 if t is None else t, a or "", b or "") for c, t, a, b in rows if c == conv)
        loss = "".join(b for _, a, b in own if a == "assistant")
        assert got[conv].n_turns == len(own) and got[conv].loss_chars == len(loss)
        assert got[conv].turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for _, a, b in own).encode()).hexdigest()
        assert got[conv].loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    masks = [(r.conv_id, r.example, r.loss_length > 0) for r in chat.chat_examples(turns).where("conv_id < 3").collect()]
    assert sorted(masks) == [(1, 2, True), (1, 3, False), (2, 1, True), (2, 2, True)]
    assert chat.conversation_digests(turns.limit(0)).count() == 0


def test_nearest_matches_all_products(spark):
    rng = np.random.default_rng(9)
    vectors = [rng.normal(0, 0.2, 8).tolist() for _ in range(300)]
    vectors[20:60] = [vectors[7]] * 40
    rows = [(i, v, 1) for i, v in enumerate(vectors)]
    rows += [(900, None, 1), (901, [float("nan")] * 8, 1), (902, [None] * 8, 1), (None, vectors[0], 1), (5, vectors[5], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score int")
    whole = np.floor(np.array(vectors) * 256).astype(int)
    want = []
    for q in range(0, 300, 7):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in range(300) if i != q)[:5]
        want += [(q, k, i, -s) for k, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, top_k.nearest(table, table.where("vec_id % 7 = 0")).collect())) == want
    assert top_k.nearest(table.limit(0), table.limit(0)).count() == 0


def test_queries_are_dealt_to_the_blocks_and_not_sent_to_every_task(spark, monkeypatch):
    monkeypatch.setattr(top_k, "BLOCK", 40)
    monkeypatch.setattr(top_k, "QUERIES", 9)
    vectors = np.random.default_rng(4).normal(0, 0.2, (200, 4))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = top_k.nearest(table, table.where("vec_id % 4 = 0"), 3)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    whole = np.floor(vectors * 256).astype(int)
    for q, own in {r.query_id: r for r in found.where("rank = 3").collect()}.items():
        assert sorted((-int(whole[q] @ whole[i]), i) for i in range(200) if i != q)[2] == (-own.score, own.vec_id)
    assert found.count() == 150
