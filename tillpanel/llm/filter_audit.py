"""What each filter removes, keeps and costs, in every order in which filters can run.

One pass over the texts gives each document a mask with one bit for each
filter that it fails.  Repeated texts are found with a counting Bloom filter:
sketches of all texts are merged, a text that no other one can equal is cleared
at once, and only possible repeats are shuffled, as whole texts, to find the
smallest id of each.  Documents are then counted by mask.  Counts of masks can
be added, so every order of the filters is worked out from them alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from tillpanel.llm.text import blocks, read_documents, word_hashes
from tillpanel.sources.files import checkpoint_table

#: The filters, in the order of their bits: too short, repetitive, shouting, odd characters, repeated text.
FILTERS = "ABCDE"
REPEATED = 1 << FILTERS.index("E")
ODD = b"#$%&*|"

#: Cells of the sketch for each text, how many of them a text counts in, and the limits of their number.
CELLS_PER_TEXT, HASHES, LEAST_CELLS, MOST_CELLS = 16, 3, 1 << 20, 1 << 30
#: Cells are merged in chunks of this many.
CHUNK = 1 << 20

_KINDS = np.zeros(256, np.uint8)
_KINDS[65:91] = 1
_KINDS[list(ODD)] = 2


def _sums(found: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many of the ``found`` places lie in each text."""
    return np.diff(np.searchsorted(found, offsets))


def text_masks(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each text of a block, the bits of the first four filters that it fails."""
    words, first = word_hashes(data, offsets, lower=False)
    total, of = np.diff(first), np.repeat(np.arange(len(first) - 1), np.diff(first))
    order = np.lexsort((words, of))
    words, of = words[order], of[order]
    new = np.append(True, (words[1:] != words[:-1]) | (of[1:] != of[:-1]))[: len(words)]
    distinct = np.bincount(of[new], minlength=len(total))
    chars = _sums(np.flatnonzero((data & 0xC0) != 0x80), offsets)
    kinds = _KINDS[data]
    failed = (
        total < 200,
        100 * distinct < 50 * total,
        100 * _sums(np.flatnonzero(kinds == 1), offsets) > 3 * chars,
        _sums(np.flatnonzero(kinds == 2), offsets) > 0,
    )
    return sum(f.astype(np.int32) << bit for bit, f in enumerate(failed))


def _masks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [text_masks(data, offsets) for _, data, offsets in blocks(batch["text"])]
        columns = [batch["doc_id"], batch["part"], batch["hash"], pa.array(np.concatenate([np.zeros(0, np.int32), *found]), pa.int32())]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "part", "hash", "mask"])


def _cells(hashes: np.ndarray, size: int) -> np.ndarray:
    """The cells that each hash counts in, one row for each of ``HASHES``."""
    h = hashes.view(np.uint64)
    step = (h >> np.uint64(32)) | np.uint64(1)
    return np.stack([(h + np.uint64(k) * step) & np.uint64(size - 1) for k in range(HASHES)]).astype(np.int64)


def _count(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The cells that the texts of a task use once, and those they use more often, by chunks."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            # A text that meets itself in two of its cells counts there once.
            own = np.sort(_cells(batch["hash"].to_numpy(), size), axis=0)
            own = own[np.concatenate([np.ones((1, own.shape[1]), bool), own[1:] != own[:-1]])]
            cells, times = np.unique(own, return_counts=True)
            chunk = cells // CHUNK
            starts = np.flatnonzero(np.append(True, chunk[1:] != chunk[:-1]))
            parts = [(np.split(x, starts[1:])) for x in (cells % CHUNK, times > 1)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(chunk[starts]),
                    pa.array([c.astype(np.uint32).tobytes() for c in parts[0]], pa.binary()),
                    pa.array([np.packbits(t).tobytes() for t in parts[1]], pa.binary()),
                ],
                names=["chunk", "cells", "more"],
            )

    return count


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each chunk, with the bits of the cells that were used more than once; rows come sorted by chunk."""

    def closed(chunk: int, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([chunk]), pa.array([np.packbits(counts > 1).tobytes()], pa.binary())], names=["chunk", "bits"])

    chunk, counts = None, np.zeros(CHUNK, np.uint8)
    for batch in batches:
        for own, cells, more in zip(*[batch[c].to_pylist() for c in ("chunk", "cells", "more")], strict=True):
            if own != chunk:
                if chunk is not None:
                    yield closed(chunk, counts)
                chunk, counts = own, np.zeros(CHUNK, np.uint8)
            at = np.frombuffer(cells, np.uint32)
            times = 1 + np.unpackbits(np.frombuffer(more, np.uint8), count=len(at))
            counts[at] = np.minimum(counts[at] + times, 2)
    if chunk is not None:
        yield closed(chunk, counts)


def sketch(hashes: DataFrame, texts: int) -> np.ndarray:
    """The merged sketch of all text hashes: one bit for each cell that more than one text counts in.

    It grows with the number of texts up to ``MOST_CELLS`` bits (128 MB).  A
    fuller sketch clears fewer texts, and results stay the same.
    """
    size = min(MOST_CELLS, max(LEAST_CELLS, 1 << (CELLS_PER_TEXT * texts - 1).bit_length())) if texts else LEAST_CELLS
    counted = hashes.select("hash").mapInArrow(_count(size), "chunk long, cells binary, more binary")
    merged = counted.repartition("chunk").sortWithinPartitions("chunk").mapInArrow(_merge, "chunk long, bits binary")
    bits = np.zeros((size // CHUNK, CHUNK // 8), np.uint8)
    for row in merged.toLocalIterator():
        bits[row["chunk"]] = np.frombuffer(row["bits"], np.uint8)
    return bits.reshape(-1)


def may_repeat(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which texts may equal another one; the rest is certain to be unique."""
    cells = _cells(hashes, len(bits) * 8)
    return ((bits[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8)) & 1).all(axis=0)


def repeats(docs: DataFrame, hashes: DataFrame, texts: int) -> tuple[DataFrame, DataFrame]:
    """(possible repeats, first ones), both as (doc_id, hash).

    A document repeats an earlier one if it is a possible repeat and not the
    first of its text.
    """
    sent = docs.sparkSession.sparkContext.broadcast(sketch(hashes, texts))

    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(may_repeat(sent.value, batch["hash"].to_numpy())))

    kept = hashes.select("doc_id", "hash").mapInArrow(possible, hashes.select("doc_id", "hash").schema)
    texts_left = docs.select("doc_id", "hash", "text").mapInArrow(possible, docs.select("doc_id", "hash", "text").schema)
    first = texts_left.groupBy("text").agg(F.min("doc_id").alias("doc_id"), F.first("hash").alias("hash"))
    return kept, first.select("doc_id", "hash")


def failed_filters(docs: DataFrame) -> DataFrame:
    """(doc_id, part, mask) of every row of ``docs``: its language and the filters that it fails.

    Null counts as an empty text or language.  A text fails as repeated if a
    smaller ``doc_id`` has the same one; rows without an id never do.
    """
    text = F.coalesce("text", F.lit(""))
    docs = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.xxhash64(text).alias("hash"), text.alias("text"))
    masks = checkpoint_table(docs.mapInArrow(_masks, docs.select("doc_id", "part", "hash").schema.add("mask", IntegerType())), "filter-masks")
    possible, first = repeats(docs, masks, masks.count())
    later = checkpoint_table(possible.where("doc_id IS NOT NULL").distinct().join(first, ["doc_id", "hash"], "left_anti"), "repeated-texts")
    later = later.withColumn("repeated", F.lit(REPEATED))
    found = masks.join(later, ["doc_id", "hash"], "left")
    return found.select("doc_id", "part", F.col("mask").bitwiseOR(F.coalesce("repeated", F.lit(0))).alias("mask"))


def mask_counts(failed: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents, good and toxic ones for each part and mask; a document labelled twice counts by its highest labels."""
    labels = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    return failed.join(labels, "doc_id", "left").groupBy("part", "mask").agg(
        F.count("*").alias("documents"), F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("toxic") == 1).alias("toxic")
    )


def filter_orders(counts: DataFrame) -> DataFrame:
    """One row for each part, order of the filters and step, worked out from :func:`mask_counts`.

    A filter removes what it fails and no earlier filter has removed.
    """
    steps = []
    for order in permutations(FILTERS):
        earlier = 0
        for step, name in enumerate(order, 1):
            steps.append(("".join(order), step, earlier, 1 << FILTERS.index(name)))
            earlier |= steps[-1][3]
    steps = counts.sparkSession.createDataFrame(steps, "filter_order string, step int, earlier int, own int")

    everything = F.sequence(F.lit(0), F.lit(2 ** len(FILTERS) - 1))
    own = F.array(*[F.lit(1 << bit) for bit in range(len(FILTERS))])
    cases = counts.withColumn("earlier", F.explode(everything)).withColumn("own", F.explode(own)).where("earlier & own = 0")
    fails, gone = F.expr("mask & own <> 0"), F.expr("mask & earlier <> 0")

    def total(condition: Column, of: str = "documents") -> Column:
        return F.sum(F.when(condition, F.col(of)).otherwise(0))

    cases = cases.groupBy("part", "earlier", "own").agg(
        total(~fails & ~gone).alias("kept"),
        total(fails & ~gone).alias("removed"),
        total(fails & gone).alias("redundant"),
        total(F.col("mask") == F.col("own")).alias("unique_fails"),
        total(fails & ~gone, "good").alias("good_lost"),
        total(fails & ~gone, "toxic").alias("toxic_lost"),
    )
    found = checkpoint_table(cases.join(steps, ["earlier", "own"]), "filter-orders")
    shapley = found.groupBy("part", "own").agg(F.sum("removed").alias("shapley"))
    columns = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    return found.join(shapley, ["part", "own"]).select("part", "filter_order", "step", *columns)


def document_filters(spark: SparkSession, folder: str) -> DataFrame:
    """The five filters over all documents, in all 120 orders, for each language.

    An empty table gives an empty result; rows equal in id and text count each.
    """
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    return filter_orders(mask_counts(failed_filters(read_documents(spark, folder)), labels))
