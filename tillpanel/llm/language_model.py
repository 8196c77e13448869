"""Scores of texts by an interpolated modified Kneser-Ney model of word pairs.

The corpus is counted in Spark.  Tasks reduce the words and pairs they read to
counted, sorted blocks, which are merged by ranges of the words' hashes; the
pairs before and after very frequent words are spread over all ranges.  The
model is a set of files of sorted hashes with their values, as many as the
corpus needs, and holds every pair that was seen.  Workers map the files into
memory and look up a block's words in one sorted sweep, so what a worker holds
doesn't depend on the size of the model.
"""

from __future__ import annotations

import mmap
import os
import tempfile
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpanel.llm.quality import held_out
from tillpanel.llm.text import blocks, mixed, read_documents, word_hashes
from tillpanel.session import new_work_path
from tillpanel.sources.files import checkpoint_table

#: The end of a text, a word like any other; it also comes before each first word.
END = np.uint64(0x2545F4914F6CDD1D)
#: Words that make up more than this share of all words have their pairs spread over all ranges.
FREQUENT = 1 / 1000
#: A worker counts this many words at a time; its memory depends on this number, not on the corpus.
FLUSH = 1_000_000
#: Ranges of the model for each partition of the corpus; the more, the less one task merges at a time.
RANGES_PER_PARTITION = 3

U8, F4 = np.dtype("<u8"), np.dtype("<f4")
_LEFT, _RIGHT = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def tokens(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All words of a block of texts, each text closed by its end, and where each text begins."""
    for _, data, offsets in blocks(column):
        words, first = word_hashes(data, offsets)
        yield np.insert(words, first[1:], END), first + np.arange(len(first))


def pair_hashes(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mixed(before * _LEFT + words * _RIGHT)


def summed(keys: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    """Sorted different keys and the sums of their values."""
    order = np.argsort(keys)
    keys = keys[order]
    start = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return [keys[start], *[np.add.reduceat(v[order], start) if len(start) else v for v in values]]


def _range_of(hashes: np.ndarray, ranges: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)


def _among(words: np.ndarray, some: np.ndarray) -> np.ndarray:
    """Which words are in ``some``, a short sorted array."""
    return some[np.minimum(np.searchsorted(some, words), len(some) - 1)] == words if len(some) else np.zeros(len(words), bool)


def _pair_range(before: np.ndarray, hashes: np.ndarray, ranges: int, frequent: np.ndarray) -> np.ndarray:
    """The range that stores a pair: that of its first word, or of its own hash if the first word is very frequent."""
    return _range_of(np.where(_among(before, frequent), hashes, before), ranges)


def _blocks_by(part: np.ndarray, kind: str, *columns: np.ndarray) -> pa.RecordBatch:
    """One row (part, kind, data) for each part that has rows; ``data`` is the columns one after the other.

    Rows are sorted by the first column, whose repeated values then take little room when compressed.
    """
    order = np.lexsort((columns[0], part))
    part = part[order]
    start = np.flatnonzero(np.append(True, part[1:] != part[:-1])[: len(part)])
    ids, ends = part[start], np.append(start, len(order))[1:]
    del part
    offsets = np.append(0, ends) * sum(c.itemsize for c in columns)
    data, at = np.empty(offsets[-1], np.uint8), 0
    for first, end in zip(start, ends, strict=True):
        for c in columns:
            piece = c[order[first:end]].view(np.uint8)
            data[at : at + len(piece)] = piece
            at += len(piece)
    joined = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)])
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, pa.int64()), pa.array([kind] * len(ids), pa.string()), joined.cast(pa.binary())], names=["part", "kind", "data"]
    )


def _columns(table: pa.Table, kind: str, *types: np.dtype) -> list[np.ndarray]:
    """The columns of all blocks of one kind, joined."""
    width, found = sum(t.itemsize for t in types), [[np.zeros(0, t)] for t in types]
    for k, data in zip(table["kind"].to_pylist(), table["data"], strict=True):
        if k == kind:
            raw, at = data.as_buffer(), 0
            n = raw.size // width
            for column, t in zip(found, types, strict=True):
                column.append(np.frombuffer(raw, t, n, at))
                at += n * t.itemsize
    return [np.concatenate(c) for c in found]


BLOCK = "part long, kind string, data binary"


def _count_words(ranges: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0

        def flush() -> pa.RecordBatch:
            words, counts = np.unique(np.concatenate(held), return_counts=True)
            return _blocks_by(_range_of(words, ranges), "words", words, counts.astype(U8))

        for batch in batches:
            for seq, _ in tokens(batch["text"]):
                held.append(seq)
                n += len(seq)
                if n >= FLUSH:
                    yield flush()
                    held, n = [], 0
        if held:
            yield flush()

    return count


def _merge_words(table: pa.Table) -> pa.Table:
    words, counts = summed(*_columns(table, "words", U8, U8))
    return pa.table(
        {
            "part": table["part"].slice(0, 1),
            "kind": ["words"],
            "data": pa.array([words.tobytes() + counts.tobytes()], pa.binary()),
            "distinct": [len(words)],
            "total": [int(counts.sum())],
        }
    )


def _above(least: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def above(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, counts = _columns(pa.Table.from_batches([batch]), "words", U8, U8)
            often = counts > least
            yield pa.RecordBatch.from_arrays([pa.array(x[often].view(np.int64)) for x in (words, counts)], names=["word", "times"])

    return above


def _count_pairs(ranges: int, frequent: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0

        def flush() -> pa.RecordBatch:
            seq = np.concatenate([[END], *held])  # every held run closes with an end, which comes before the next one
            held.clear()
            hashes = pair_hashes(seq[:-1], seq[1:])
            order = np.argsort(hashes)
            hashes = hashes[order]
            start = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
            counts = np.diff(np.append(start, len(hashes))).astype(F4)
            hashes, order = hashes[start], order[start]
            before, word = seq[order], seq[order + 1]
            del seq, order, start
            hashes = np.where(_among(word, frequent), hashes, word)
            part = _range_of(hashes, ranges).astype(np.int32)
            del hashes
            return _blocks_by(part, "pairs", word, before, counts)

        for batch in batches:
            for seq, _ in tokens(batch["text"]):
                held.append(seq)
                n += len(seq)
                if n >= FLUSH:
                    yield flush()
                    n = 0
        if held:
            yield flush()

    return count


def _merge_pairs(ranges: int, frequent: np.ndarray) -> Callable[[pa.Table], pa.Table]:
    def merge(table: pa.Table) -> pa.Table:
        word, before, counts = _columns(table, "pairs", U8, U8, F4)
        hashes = pair_hashes(before, word)
        order = np.argsort(hashes)
        hashes = hashes[order]
        start = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
        counts = np.add.reduceat(counts[order], start, dtype=np.float64)
        hashes, order = hashes[start], order[start]
        word, before = word[order], before[order]
        del order, start
        seen = [int((counts == k).sum()) for k in (1, 2, 3, 4)]
        words, after = np.unique(word, return_counts=True)
        del word
        spread = _among(before, frequent)
        leading, at = np.unique(before[spread], return_inverse=True)
        level = np.minimum(counts[spread], 3)
        times = [np.bincount(at[level == k], minlength=len(leading)).astype(U8) for k in (1, 2, 3)]
        out = pa.Table.from_batches(
            [
                _blocks_by(_range_of(words, ranges), "after", words, after.astype(U8)),
                _blocks_by(_range_of(leading, ranges), "leading", leading, *times),
                _blocks_by(_pair_range(before, hashes, ranges, frequent), "pairs", before, hashes, counts.astype(F4)),
            ]
        )
        return out.append_column("seen", pa.array([seen] + [[0] * 4] * (len(out) - 1), pa.list_(pa.int64())))

    return merge


def discounts(seen: list[int]) -> np.ndarray:
    """What is taken from counts of 0, 1, 2 and 3 or more, from how many items were seen 1 to 4 times."""
    n = [max(x, 1) for x in seen]
    y = n[0] / (n[0] + 2 * n[1])
    found = [k - (k + 1) * y * n[k] / n[k - 1] for k in (1, 2, 3)]
    return np.array([0.0, *[min(max(d, 0.1 * k), 0.95 * k) for k, d in enumerate(found, 1)]])


def _taken(counts: np.ndarray, d: np.ndarray) -> np.ndarray:
    return d[np.minimum(counts, 3).astype(np.int64)]


def _continuations(table: pa.Table) -> pa.Table:
    """How many different words come before each word."""
    words, after = summed(*_columns(table, "after", U8, U8))
    seen = [[int((after == k).sum()) for k in (1, 2, 3, 4)] + [int(after.sum()), int((after > 2).sum())]]
    data = pa.array([words.tobytes() + after.tobytes()], pa.binary())
    return pa.table({"part": table["part"].slice(0, 1), "kind": ["after"], "data": data, "seen": pa.array(seen, pa.list_(pa.int64()))})


#: Names that Spark gives to stores, with those under which Arrow knows them.
STORES = {"s3a://": "s3://", "s3n://": "s3://", "wasbs://": "abfss://", "wasb://": "abfs://", "dbfs:/": "/dbfs/"}


def open_folder(uri: str) -> tuple[pafs.FileSystem, str]:
    for name, known in STORES.items():
        if uri.startswith(name):
            uri = known + uri.removeprefix(name).lstrip("/")
    return pafs.FileSystem.from_uri(uri) if "://" in uri or uri.startswith("file:") else (pafs.LocalFileSystem(), uri)


#: The files that this process has mapped, by folder and name; those of one model at a time.
_mapped: dict[str, dict[str, tuple[mmap.mmap | None, list[np.ndarray]]]] = {}


def _store(folder: str, name: str, *columns: np.ndarray) -> None:
    """Write columns to one file; a repeated task replaces it by the same content."""
    fs, path = open_folder(folder)
    fs.create_dir(path, recursive=True)
    own = f"{path}/.{name}-{os.urandom(8).hex()}"
    with fs.open_output_stream(own) as out:
        for c in columns:
            out.write(c.tobytes())
    fs.move(own, f"{path}/{name}")


def _write_range(
    folder: str, of_pairs: np.ndarray, of_words: np.ndarray, seen: list[int], vocabulary: int, frequent: np.ndarray, frequent_counts: np.ndarray
) -> Callable[[pa.Table], pa.Table]:
    def write(table: pa.Table) -> pa.Table:
        part = table["part"][0].as_py()
        words, counts = summed(*_columns(table, "words", U8, U8))
        known, after = summed(*_columns(table, "after", U8, U8))
        leading, *levels = summed(*_columns(table, "leading", U8, U8, U8, U8))
        before, hashes, times = _columns(table, "pairs", U8, U8, F4)
        different = np.zeros(len(words))
        different[np.searchsorted(words, known)] = after
        total = max(seen[4], 1)
        rest = (of_words[1] * seen[0] + of_words[2] * seen[1] + of_words[3] * seen[5]) / total
        lower = (different - _taken(different, of_words)) / total + rest / (vocabulary + 1)
        spread, taken = _among(before, frequent), _taken(times, of_pairs)
        own = np.searchsorted(words, before[~spread])
        of = np.zeros(len(before))
        of[~spread] = counts[own]
        of[spread] = frequent_counts[np.searchsorted(frequent, before[spread])]
        share = (times - taken) / of
        left = np.bincount(own, taken[~spread], len(words))
        left[np.searchsorted(words, leading)] = sum(d * n for d, n in zip(of_pairs[1:], levels, strict=True))
        left /= counts
        del before, spread, taken, own, of
        _store(folder, f"words-{part}", words, counts, lower.astype(F4), left.astype(F4))
        order = np.argsort(hashes)
        _store(folder, f"pairs-{part}", hashes[order], share[order].astype(F4))
        return pa.table({"part": [part], "words": [len(words)], "pairs": [len(hashes)]})

    return write


@dataclass
class LanguageModel:
    """Where the files of a model are, and its totals.  Small enough to be sent to every task."""

    folder: str
    ranges: int
    total: int
    vocabulary: int
    unseen: float
    frequent: np.ndarray

    def _files(self) -> dict[str, tuple[mmap.mmap | None, list[np.ndarray]]]:
        if self.folder not in _mapped:
            _mapped.clear()
        return _mapped.setdefault(self.folder, {})

    def _file(self, name: str, *types: np.dtype) -> list[np.ndarray]:
        """The columns of one file, mapped into memory once for all tasks of a worker."""
        files = self._files()
        if name not in files:
            fs, path = open_folder(self.folder)
            path = f"{path}/{name}"
            with open(path, "rb") if isinstance(fs, pafs.LocalFileSystem) else tempfile.TemporaryFile() as file:
                if not isinstance(fs, pafs.LocalFileSystem):  # a copy that vanishes with the process
                    with fs.open_input_stream(path) as source:
                        while chunk := source.read(1 << 24):
                            file.write(chunk)
                    file.flush()
                size = os.fstat(file.fileno()).st_size
                mapped = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ) if size else None
            n, at, columns = size // sum(t.itemsize for t in types), 0, []
            for t in types:
                columns.append(np.frombuffer(mapped, t, n, at) if n else np.zeros(0, t))
                at += n * t.itemsize
            files[name] = mapped, columns
        return files[name][1]

    def _let_go(self, name: str) -> None:
        """Give back the memory of a file's pages; they are read again when needed."""
        if mapped := self._files()[name][0]:
            mapped.madvise(mmap.MADV_DONTNEED)

    def _find(self, kind: str, parts: np.ndarray, hashes: np.ndarray, *types: np.dtype) -> list[np.ndarray]:
        """The values stored for each hash, 0 where there are none."""
        out = [np.zeros(len(hashes), t) for t in types]
        order = np.lexsort((hashes, parts))
        ends = np.searchsorted(parts[order], np.arange(self.ranges + 1))
        for part in range(self.ranges):
            mine = order[ends[part] : ends[part + 1]]
            if len(mine):
                keys, *values = self._file(f"{kind}-{part}", U8, *types)
                if len(keys):
                    at = np.minimum(np.searchsorted(keys, hashes[mine]), len(keys) - 1)
                    hit = keys[at] == hashes[mine]
                    for o, v in zip(out, values, strict=True):
                        o[mine[hit]] = v[at[hit]]
                self._let_go(f"{kind}-{part}")
        return out

    def pair_shares(self, before: np.ndarray, words: np.ndarray) -> np.ndarray:
        """What the pairs themselves add to the probability of each word after the one before it."""
        hashes = pair_hashes(before, words)
        return self._find("pairs", _pair_range(before, hashes, self.ranges, self.frequent), hashes, F4)[0]

    def scores(self, column: pa.Array) -> Iterator[np.ndarray]:
        """Of each text: tokens, known tokens, log10 probabilities by single words and by the model."""
        for seq, first in tokens(column):
            words, code = np.unique(np.append(END, seq), return_inverse=True)
            counts, lower, left = self._find("words", _range_of(words, self.ranges), words, U8, F4, F4)
            lower = np.where(counts > 0, lower, self.unseen).astype(np.float64)
            left = np.where(counts > 0, left, 1.0).astype(np.float64)
            end = code[0]
            code = code[1:]
            before = np.append(end, code[:-1])
            pairs, of = np.unique(code * len(words) + before, return_inverse=True)
            word, previous = pairs // len(words), pairs % len(words)
            share = self.pair_shares(words[previous], words[word])
            model = np.log10(share + left[previous] * lower[word])[of]
            base = np.log10((counts.astype(np.float64) + 1) / (self.total + self.vocabulary + 1))[code]
            sums = [np.add.reduceat(x, first[:-1]) for x in ((counts > 0).astype(np.int64)[code], base, model)]
            yield [np.diff(first), *sums]


def language_model(docs: DataFrame) -> LanguageModel:
    """Count the texts of ``docs`` and write their model to the shared folder.

    The case of A-Z is ignored and null counts as an empty text, which is just
    an end.  Without any rows every word is unseen.
    """
    spark, texts = docs.sparkSession, docs.select("text")
    ranges = RANGES_PER_PARTITION * max(1, texts.rdd.getNumPartitions())
    merged = texts.mapInArrow(_count_words(ranges), BLOCK).groupBy("part")
    words = checkpoint_table(merged.applyInArrow(_merge_words, BLOCK + ", distinct long, total long"), "words")
    total, vocabulary = (x or 0 for x in words.agg(F.sum("total"), F.sum("distinct")).first())
    often = words.select("part", "kind", "data").mapInArrow(_above(total * FREQUENT), "word long, times long").collect()  # at most 1 / FREQUENT
    frequent, frequent_counts = summed(*np.array(often, np.int64).reshape(-1, 2).T.copy().view(U8))
    merged = texts.mapInArrow(_count_pairs(ranges, frequent), BLOCK).groupBy("part")
    pairs = checkpoint_table(merged.applyInArrow(_merge_pairs(ranges, frequent), BLOCK + ", seen array<long>"), "pairs")
    seen = F.array(*[F.coalesce(F.sum(F.get("seen", F.lit(k))), F.lit(0)) for k in range(6)])
    of_pairs = discounts(pairs.agg(seen).first()[0][:4])
    after = pairs.where("kind = 'after'").drop("seen").groupBy("part").applyInArrow(_continuations, BLOCK + ", seen array<long>")
    after = checkpoint_table(after, "continuations")
    counts = after.agg(seen).first()[0]
    of_words = discounts(counts[:4])
    folder = new_work_path(spark, "language-model")
    everything = words.select("part", "kind", "data").union(after.drop("seen")).union(pairs.where("kind != 'after'").drop("seen"))
    write = _write_range(folder, of_pairs, of_words, counts, vocabulary, frequent, frequent_counts)
    written = everything.groupBy("part").applyInArrow(write, "part long, words long, pairs long").select("part").collect()
    for part in set(range(ranges)) - {r[0] for r in written}:
        _store(folder, f"words-{part}")
        _store(folder, f"pairs-{part}")
    rest = of_words[1] * counts[0] + of_words[2] * counts[1] + of_words[3] * counts[5]
    unseen = rest / max(counts[4], 1) / (vocabulary + 1) if total else 1.0
    return LanguageModel(folder, ranges, total, vocabulary, unseen, frequent)


def scored(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id`` of every row of ``docs`` with the figures of its text.

    ``perplexity`` is that of the model for each token, the end included.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for found in model.scores(batch["text"]):
                ids = batch["doc_id"].slice(row, len(found[0]))
                row += len(ids)
                found.append(10 ** (-found[3] / found[0]))
                yield pa.RecordBatch.from_arrays(
                    [ids, *[pa.array(x) for x in found]], names=["doc_id", "n_tokens", "n_known", "base_score", "score", "perplexity"]
                )

    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, n_tokens long, n_known long, base_score double, score double, perplexity double"
    return docs.select("doc_id", "text").mapInArrow(score, schema)


def document_perplexity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document scored by a model of six sevenths of them."""
    docs = read_documents(spark, folder)
    held = held_out(7, 2)
    model = language_model(docs.where(~held))
    return scored(docs, model).select(
        "doc_id", held.alias("held_out"), "n_tokens", "n_known", F.lit(model.total).cast("long").alias("train_tokens"), "base_score", "score", "perplexity"
    )
