"""From raw documents to packed training sequences, one stage after another.

Each stage takes the documents that the one before kept, and its result is
written before the next begins, so a lost executor costs no more than the
stage it worked on.

All stages but the last keep the columns of the documents, whatever their names.
Null texts count as empty, repeated rows as copies of one text, long texts are
read whole, and empty tables give empty results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillpanel.llm.exact_duplicates import drop_exact_duplicates
from tillpanel.llm.mixing import mixed_documents
from tillpanel.llm.near_duplicates import drop_near_duplicates
from tillpanel.llm.packing import packed
from tillpanel.llm.quality import drop_low_quality, quality_weights, read_labels
from tillpanel.llm.text import read_documents
from tillpanel.sources.files import checkpoint_table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that a classifier learned from the labels accepts."""
    return drop_low_quality(docs, quality_weights(docs, read_labels(spark, sf_dir)))


def different_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each exact text."""
    return drop_exact_duplicates(docs)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def balanced_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of all sources, each as often as its source's share asks for."""
    return mixed_documents(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The tokens of every document and their place in sequences of 2048.

    A sequence is the ``ids`` of the rows with its ``sequence_id``, in the order of ``offset``.
    """
    return packed(docs, with_ids=True)


STAGES = [
    ("quality", good_documents),
    ("exact duplicates", different_documents),
    ("near-duplicates", dissimilar_documents),
    ("mixture", balanced_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = checkpoint_table(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
