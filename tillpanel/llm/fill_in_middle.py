"""Documents rearranged so that a model learns to fill in their middle.

A document is a piece table: descriptors (buffer, begin, end) over two buffers
that never change, the text and the marks.  Cutting a document splits
descriptors, an arrangement permutes them, and the inverse permutation gives
the document back.  Digests and outputs are streamed from the descriptors, so
that no text is built up from parts before it is written.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillpanel.llm.text import blocks, read_documents

#: The marks of the three parts, in the order in which the parts stand in the text.
MARKS = (b"<P>", b"<S>", b"<M>")
PREFIX, SUFFIX, MIDDLE = range(3)
#: The parts of each form in the order in which they are written, each after its mark.
FORMS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
TEXT_ORDER = (PREFIX, MIDDLE, SUFFIX)

Piece = tuple[memoryview, int, int]


@dataclass(frozen=True)
class Recipe:
    """How documents are cut: the seed, and of 100 documents how many are rearranged and how many of those in spm form."""

    seed: int = 7
    rearranged: int = 100
    spm: int = 50


def split(piece: Piece, *cuts: int) -> list[Piece]:
    """A descriptor as several that follow each other, cut at places within it."""
    buffer, begin, end = piece
    places = [begin, *[begin + c for c in cuts], end]
    return [(buffer, a, b) for a, b in zip(places, places[1:], strict=False)]


def arranged(parts: list[Piece], form: str) -> list[Piece]:
    """The descriptors of prefix, suffix and middle, each after that of its mark, in the order of ``form``."""
    marks = [(memoryview(m), 0, len(m)) for m in MARKS]
    return [piece for part in FORMS[form] for piece in (marks[part], parts[part])]


def restored(output: memoryview, form: str) -> list[Piece]:
    """The descriptors of the text that ``output`` was made from, over ``output`` itself."""
    whole = (output, 0, len(output))
    if form == "plain":
        return [whole]
    data, places, at = bytes(output), [], 0
    for part in FORMS[form]:  # no mark occurs in a text that was cut, so the first one found is the real one
        at = data.index(MARKS[part], at)
        places += [at, at + len(MARKS[part])]
        at = places[-1]
    pieces = split(whole, *places)[2::2]
    return [pieces[FORMS[form].index(part)] for part in TEXT_ORDER]


def streamed(pieces: list[Piece]) -> Iterator[memoryview]:
    for buffer, begin, end in pieces:
        yield buffer[begin:end]


def digest(pieces: list[Piece]) -> str:
    found = hashlib.sha256()
    for part in streamed(pieces):
        found.update(part)
    return found.hexdigest()


def _draws(seed: int, doc_id: object) -> tuple[int, ...]:
    """Four numbers below 2**32 that depend on the seed and the document's id alone."""
    found = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return tuple(int.from_bytes(found[4 * i : 4 * i + 4]) for i in range(4))


def _cut(text: memoryview, ends: np.ndarray, doc_id: object, recipe: Recipe) -> tuple[str, list[Piece]]:
    """The form of a document and its descriptors: the whole text, or prefix, suffix and middle.

    ``ends`` is where each of its lines ends.
    """
    whole, data = (text, 0, len(text)), bytes(text)
    first, second, share, kind = _draws(recipe.seed, doc_id)
    if not data or share % 100 >= recipe.rearranged or any(mark in data for mark in MARKS):
        return "plain", [whole]
    n = len(ends)
    a, b = sorted(int(ends[k - 1]) if k else 0 for k in (first % (n + 1), second % (n + 1)))
    prefix, middle, suffix = split(whole, a, b)
    return "spm" if kind % 100 < recipe.spm else "psm", [prefix, suffix, middle]


def _chars(piece: Piece) -> int:
    """Code points of a descriptor: the bytes that begin one."""
    buffer, begin, end = piece
    return int(np.count_nonzero((np.frombuffer(buffer, np.uint8, end - begin, begin) & 0xC0) != 0x80)) if end > begin else 0


SCHEMA = "n long, form string, prefix_chars long, middle_chars long, output string, output_sha256 string"


def fill_in_middle(docs: DataFrame, recipe: Recipe = Recipe()) -> DataFrame:
    """One row per row of ``docs``: its lines, form, cuts and output text.

    The two cuts lie between lines and depend on the seed and ``doc_id`` alone,
    so reruns agree and equal ids are cut by the same numbers; a null id counts
    as an empty one.  Null counts as an empty text.  Empty texts, and texts that
    hold a mark themselves, stay ``plain``: output and text are the same, and
    the numbers of characters are null.  Very long texts are handled whole, an
    empty table gives an empty result, other columns are ignored.
    """

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in blocks(batch["text"]):
                ids, found = batch["doc_id"].slice(row, len(offsets) - 1), []
                breaks, buffer = np.flatnonzero(data == 10) + 1, memoryview(data)
                lines = np.searchsorted(breaks, offsets, "right")
                for i, doc_id in enumerate(ids.to_pylist()):
                    begin, end = int(offsets[i]), int(offsets[i + 1])
                    ends = breaks[lines[i] : lines[i + 1]] - begin
                    if end > begin and (not len(ends) or ends[-1] < end - begin):
                        ends = np.append(ends, end - begin)
                    form, parts = _cut(buffer[begin:end], ends, doc_id, recipe)
                    pieces = parts if form == "plain" else arranged(parts, form)
                    sizes = [None, None] if form == "plain" else [_chars(parts[PREFIX]), _chars(parts[MIDDLE])]
                    found.append((len(ends), form, *sizes, b"".join(streamed(pieces)), digest(pieces)))
                types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary(), pa.string()]
                columns = [pa.array(c, t) for c, t in zip(zip(*found, strict=True), types, strict=True)]
                columns[4] = columns[4].cast(pa.string())
                yield pa.RecordBatch.from_arrays([ids, *columns], names=["doc_id", *[c.split()[0] for c in SCHEMA.split(", ")]])

    return docs.select("doc_id", "text").mapInArrow(rearrange, f"doc_id {dict(docs.dtypes)['doc_id']}, {SCHEMA}")


@F.arrow_udf(StringType())
def restored_sha256(output: pa.Array, form: pa.Array) -> pa.Array:
    """Digest of the text that an output and its form stand for."""
    return pa.array([digest(restored(memoryview(o.as_buffer()), f)) for o, f in zip(output, form.to_pylist(), strict=True)], pa.string())


def document_middles(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged, with digests of the output and of the text given back."""
    found = fill_in_middle(read_documents(spark, folder))
    return found.withColumn("restored_sha256", restored_sha256("output", "form")).drop("output")
