"""The stages from raw documents to token sequences, on small tables made up here."""

import collections
import os

import numpy as np

import corpus_pipeline

SCHEMA = "doc_id long, text string, source string, lang string, `n chars` int, dropped int"


def _save(spark, folder, docs, labels):
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")


def test_sequences_decode_to_the_documents_that_stay(spark, scratch):
    from tokenizers import Tokenizer

    rng = np.random.default_rng(4)
    good = [" ".join(f"word{x}" for x in rng.integers(0, 300, 60)) for _ in range(60)]
    bad = [" ".join(f"spam{x}" for x in rng.integers(0, 20, 60)) for _ in range(60)]
    texts = good + bad + good[:5] + [t + " end" for t in good[5:10]]
    docs = [(i, t, "ab"[i % 2], None, len(t), 0) for i, t in enumerate(texts)] + [(999, None, None, None, None, None)]
    _save(spark, scratch, docs, [(i, int(i < 60 or i >= 120)) for i in range(len(texts))])
    rows = corpus_pipeline.run(spark, scratch).collect()
    coder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    sequences = collections.defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert len(sequences[r.sequence_id]) == r.offset
        sequences[r.sequence_id] += r.ids
        if r.doc_id != 999:
            assert r.ids == [*coder.encode(texts[r.doc_id], add_special_tokens=False).ids, 0]
    assert max(map(len, sequences.values())) <= 2048
    kept = {r.doc_id for r in rows} - {999}
    assert kept and not kept & set(range(60, 120))
    assert all(len({i, 120 + i} & kept) <= 1 for i in range(10))


def test_empty_tables_give_an_empty_result(spark, scratch):
    _save(spark, scratch, [], [])
    assert corpus_pipeline.run(spark, scratch).count() == 0
