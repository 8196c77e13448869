"""Best-fit packing of documents into sequences of a fixed number of tokens.

Documents are tokenized on the executors and cut only if they are longer than
a sequence.  What is left to decide depends on the number of pieces of each
length alone, a table of at most ``capacity`` rows: the longest pieces are
completed by lengths whose single, pair or triple sums fill the gap exactly,
as often as the counts allow, and the rest goes by best fit.  The outcome says
which ranks of each length go to which sequences, so every piece finds its
place by its rank, without a shuffle of the corpus through one task.
"""

from __future__ import annotations

import json
import os
import zlib
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillpanel.llm.text import read_documents
from tillpanel.sources.files import checkpoint_table

CAPACITY = 2048
END = 0
#: How byte-level vocabularies split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def vocabulary_path(folder: str | None = None) -> str:
    """The byte-level vocabulary in ``folder``, by default the folder in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encoder(path: str) -> Callable[[str], np.ndarray]:
    """A function from a text to its ids in the byte-level vocabulary file ``path``.

    The ids are those of the tokenizers library without added special tokens;
    special tokens that a text spells out are recognised, as that library does.
    """
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    shown = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(shown[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
    coding = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
    return lambda text: coding.encode_to_numpy(text, allowed_special="all")


def _pieces(path: str, capacity: int, with_ids: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task, seen = encoder(path), TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            rows, where, ids_of = [], [], []
            for row, text in enumerate(batch["text"]):
                ids = np.append(encode(text.as_py() or ""), END).astype("<u4")
                start, piece = 0, 0
                end = (len(ids) - 1) % capacity + 1
                while start < len(ids):
                    part = ids[start:end]
                    rows.append((piece, start, len(part), zlib.crc32(part.tobytes()), seen[len(part)]))
                    where.append(row)
                    if with_ids:
                        ids_of.append(part.astype(np.int32))
                    seen[len(part)] += 1
                    start, end, piece = end, end + capacity, piece + 1
            columns = np.array(rows, np.int64).reshape(-1, 5).T
            out = [batch["doc_id"].take(pa.array(where, pa.int64())), pa.array(columns[0].astype(np.int32))]
            out += [pa.array(np.ascontiguousarray(c)) for c in columns[1:]] + [pa.array(np.full(len(where), task))]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "rank", "task"]
            if with_ids:
                out.append(pa.array(ids_of, pa.list_(pa.int32())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(out, names=names)

    return pieces


def _completion(counts: np.ndarray, gap: int) -> tuple[int, ...] | None:
    """One, two or three available lengths that add up to ``gap``."""
    if counts[gap]:
        return (gap,)

    def pair(total: int, left: np.ndarray) -> tuple[int, int] | None:
        low = np.arange(1, total // 2 + 1)
        ways = np.minimum(left[low], left[total - low])
        if total % 2 == 0 and total:
            ways[-1] = left[total // 2] // 2
        best = int(np.argmax(ways)) if len(ways) else 0
        return (total - best - 1, best + 1) if len(ways) and ways[best] else None

    if found := pair(gap, counts):
        return found
    for longest in np.flatnonzero(counts[: gap - 1])[::-1]:
        if 3 * longest < gap:
            break
        counts[longest] -= 1
        found = pair(gap - int(longest), counts)
        counts[longest] += 1
        if found:
            return (int(longest), *found)
    return None


def packing_plan(lengths: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, tuple[int, ...]]]:
    """(how many sequences, lengths of the pieces in each) for the given number of pieces by length."""
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in lengths.items():
        counts[length] = n
    plan: list[tuple[int, tuple[int, ...]]] = [(int(counts[capacity]), (capacity,))] if counts[capacity] else []
    counts[capacity] = 0
    for longest in range(capacity - 1, 0, -1):
        while counts[longest]:
            counts[longest] -= 1
            rest = _completion(counts, capacity - longest)
            counts[longest] += 1
            if not rest:
                break
            need = Counter((longest, *rest))
            times = min(int(counts[x]) // k for x, k in need.items())
            for x, k in need.items():
                counts[x] -= times * k
            plan.append((times, (longest, *rest)))
    return plan + _best_fit(counts, capacity)


def _best_fit(counts: np.ndarray, capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """The longest pieces first, each into the sequence with the smallest gap that holds it."""
    unfilled: dict[int, list[tuple[int, tuple[int, ...]]]] = defaultdict(list)
    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        while left and (gaps := [g for g in unfilled if g >= length and unfilled[g]]):
            gap = min(gaps)
            n, held = unfilled[gap].pop()
            times = min(n, left)
            if n > times:
                unfilled[gap].append((n - times, held))
            unfilled[gap - length].append((times, (*held, length)))
            left -= times
        each = capacity // length
        for times, k in ((left // each, each), (1, left % each)):
            if times and k:
                unfilled[capacity - k * length].append((times, (length,) * k))
    return [x for group in unfilled.values() for x in group]


def _places(plan: list[tuple[int, tuple[int, ...]]], capacity: int) -> Callable:
    """A function that gives each piece, by its length and rank, a sequence and an offset."""
    begin, sequence, offset = [], [], []
    used, sequences = np.zeros(capacity + 1, np.int64), 0
    for times, lengths in plan:
        at = 0
        for length in lengths:
            begin.append((length << 48) + int(used[length]))
            sequence.append(sequences)
            offset.append(at)
            used[length] += times
            at += length
        sequences += times
    order = np.argsort(np.array(begin, np.int64))
    begin, sequence, offset = (np.array(x, np.int64)[order] for x in (begin, sequence, offset))

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = (batch["length"].to_numpy() << 48) + batch["rank"].to_numpy()
            slot = np.searchsorted(begin, key, "right") - 1
            names = [n for n in batch.schema.names if n != "rank"]
            yield pa.RecordBatch.from_arrays(
                [*[batch[n] for n in names], pa.array(sequence[slot] + key - begin[slot]), pa.array(offset[slot])],
                names=[*names, "sequence_id", "offset"],
            )

    return places


def packed(docs: DataFrame, vocabulary: str | None = None, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """One row per piece of each row of ``docs``: which sequence holds it, and where.

    A document is its ids and one end id (0); null and empty texts are the end
    id alone.  Only documents longer than ``capacity`` are cut, into pieces of
    that length after a first one that may be shorter.  ``with_ids`` adds the
    ids themselves.  Repeated rows are packed as often as they occur.  An
    empty table gives an empty result; other columns are ignored.
    """
    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, piece int, start long, length long, ids_crc32 long, rank long, task long"
    pieces = checkpoint_table(
        docs.select("doc_id", "text").mapInArrow(
            _pieces(vocabulary or vocabulary_path(), capacity, with_ids), schema + ", ids array<int>" * with_ids
        ),
        "pieces",
    )
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ranks = checkpoint_table(by_task.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))), "ranks")
    lengths = {r[0]: r[1] for r in ranks.groupBy("length").agg(F.sum("n")).collect()}  # capacity rows at most
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]
    ranked = pieces.join(ranks, ["length", "task"]).select(*columns, (F.col("rank") + F.col("before")).alias("rank"))
    out = schema.split(", rank")[0] + ", ids array<int>" * with_ids + ", sequence_id long, offset long"
    return ranked.mapInArrow(_places(packing_plan(lengths, capacity), capacity), out)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packed(read_documents(spark, folder))
