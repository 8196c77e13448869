"""Quality of texts by logistic regression on hashed word n-grams.

Single words and pairs of words, with their case and with runs of punctuation
as words of their own, are hashed to a fixed number of weights.  The weights
are learned with follow-the-regularised-leader updates on a bounded number of
labelled documents, in parallel on shards whose models are averaged.  A score
is a sparse dot product, so all documents are scored in one pass without a
shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tillpanel.llm.text import WITH_PUNCTUATION, blocks, ngram_hashes, read_documents, word_hashes
from tillpanel.sources.files import checkpoint_table

BITS = 18
BIAS = 1 << BITS
#: The feature of a word that follows itself, whatever the word.
REPEATED = np.uint64(0x5DEECE66D1234567)
SCALE = 5.0
THRESHOLD = 0.3


def _features(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Weight indices and values of each text of a block, and where each text's begin.

    A value is the number of times an n-gram occurs; each text's values are
    scaled to one length, whatever its number of words.
    """
    for _, data, offsets in blocks(column):
        words, first = word_hashes(data, offsets, WITH_PUNCTUATION, lower=False)
        pairs, second = ngram_hashes(words, first, 2)
        begin = np.arange(len(pairs)) + np.repeat(first[:-1] - second[:-1], np.diff(second))
        pairs[words[begin] == words[begin + 1]] = REPEATED
        texts = len(offsets) - 1
        text = np.concatenate([np.repeat(np.arange(texts), np.diff(x)) for x in (first, second)])
        key = np.sort((text << BITS) | (np.concatenate([words, pairs]) >> np.uint64(64 - BITS)).astype(np.int64))
        start = np.flatnonzero(np.append(True, key[1:] != key[:-1])[: len(key)])
        n, text = np.diff(np.append(start, len(key))), key[start] >> BITS
        length = np.sqrt(np.bincount(text, n.astype(float) ** 2, texts))
        yield key[start] & (BIAS - 1), n * (SCALE / length[text]), np.searchsorted(text, np.arange(texts + 1))


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row = 0
        for index, value, at in _features(batch["text"]):
            part = batch.slice(row, len(at) - 1)
            row += len(part)
            ends = pa.array(at.astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [
                    *[part[n] for n in ("shard", "draw", "label")],
                    pa.ListArray.from_arrays(ends, pa.array(index.astype(np.int32))),
                    pa.ListArray.from_arrays(ends, pa.array(value.astype(np.float32))),
                ],
                names=["shard", "draw", "label", "index", "value"],
            )


def follow_the_leader(
    rows: list[tuple[float, np.ndarray, np.ndarray]], epochs: int, alpha: float = 1.0, beta: float = 1.0, l1: float = 1e-3, l2: float = 1e-3
) -> np.ndarray:
    """Weights, the bias last, after passes over rows of (label, indices, values)."""
    z, n = np.zeros(BIAS + 1), np.zeros(BIAS + 1)

    def weights(i):
        return np.where(np.abs(z[i]) <= l1, 0.0, (np.sign(z[i]) * l1 - z[i]) / ((beta + np.sqrt(n[i])) / alpha + l2))

    for _ in range(epochs):
        for label, index, value in rows:
            i, x = np.append(index, BIAS), np.append(value, 1.0)
            w = weights(i)
            g = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label) * x
            z[i] += g - (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / alpha * w
            n[i] += g * g
    return weights(np.arange(BIAS + 1)).astype(np.float32)


def _fit_shard(epochs: int) -> Callable[[pa.Table], pa.Table]:
    def fit(table: pa.Table) -> pa.Table:
        table = table.sort_by([("draw", "ascending"), ("label", "ascending")])
        rows = [
            (y, np.asarray(i.values), np.asarray(x.values))
            for y, i, x in zip(table["label"].to_pylist(), table["index"], table["value"], strict=True)
        ]
        return pa.table({"weights": pa.array([follow_the_leader(rows, epochs).tobytes()], pa.binary())})

    return fit


def quality_weights(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000, shards: int = 8, epochs: int = 8) -> np.ndarray:
    """Weights learned from ``labels`` (doc_id, label) of ``docs``.

    At most ``most_rows`` labelled documents take part, those with the
    smallest hashes of their id; rows with a null id or label don't.  Without
    any, all weights are 0 and every text scores 0.5.
    """
    draw = F.xxhash64(F.col("doc_id").cast("string"), F.lit("quality"))
    chosen = labels.where("doc_id is not null and label is not null").select("doc_id", F.col("label").cast("double"), draw.alias("draw"))
    chosen = checkpoint_table(chosen.orderBy("draw", "label").limit(most_rows), "labels")
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    vectors = rows.select("text", "label", "draw", F.pmod("draw", F.lit(shards)).alias("shard")).mapInArrow(
        _vectors, "shard long, draw long, label double, index array<int>, value array<float>"
    )
    models = vectors.groupBy("shard").applyInArrow(_fit_shard(epochs), "weights binary").collect()  # one for each shard
    if not models:
        return np.zeros(BIAS + 1, np.float32)
    return np.mean([np.frombuffer(m[0], np.float32) for m in models], axis=0, dtype=np.float64).astype(np.float32)


def _scores(weights: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [np.zeros(0)]
            for index, value, at in _features(batch["text"]):
                product = np.bincount(np.repeat(np.arange(len(at) - 1), np.diff(at)), weights[index] * value, len(at) - 1)
                out.append(1 / (1 + np.exp(-np.clip(product + weights[BIAS], -30, 30))))
            names = [n for n in batch.schema.names if n != "text"]
            yield pa.RecordBatch.from_arrays([*[batch[n] for n in names], pa.array(np.concatenate(out))], names=[*names, "score"])

    return scores


def with_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Every row of ``docs`` as ``row``, with its ``score`` from 0 to 1.

    Null and empty texts get the score of the bias alone.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    rows = docs.select(row, "text")
    return rows.mapInArrow(_scores(weights), StructType([StructField("row", rows.schema["row"].dataType), StructField("score", DoubleType())]))


def held_out(parts: int, part: int):
    """Whether a document is kept from training, by the CRC-32 of its id; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % parts == part


def read_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The quality labels that may be learned from."""
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    return labels.where(~held_out(5, 0)).select("doc_id", F.col("quality").alias("label"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document; a fifth of the labels is held out."""
    docs = read_documents(spark, folder)
    weights = quality_weights(docs, read_labels(spark, folder))
    return with_quality(docs.select("doc_id", "text"), weights).select(
        "row.doc_id", "score"
    ).select("doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def drop_low_quality(docs: DataFrame, weights: np.ndarray, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score at least ``threshold``, unchanged."""
    return with_quality(docs, weights).where(F.col("score") >= threshold).select("row.*")
