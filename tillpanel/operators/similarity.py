"""Pairs of similar names, found by the rare pieces that they share.

Two names are compared by their pieces, the strings of three characters in
them.  Names that are alike enough must share one of their rarest pieces, so
each name is only looked up under a few of those: common pieces, which would
bring most names together, are never joined on.  No pair is lost by this.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LENGTH = 3


def words_only(name: Column | str) -> Column:
    """``name`` in lower case, its words of letters and digits with one space between them."""
    return F.trim(F.regexp_replace(F.lower(name), r"[^\p{L}\p{Nd}]+", " "))


def name_pieces(name: Column | str, length: int = LENGTH) -> Column:
    """The distinct strings of ``length`` successive characters; a shorter name is one piece, an empty or missing one has none."""
    name = F.col(name) if isinstance(name, str) else name
    size = F.length(name)
    starts = F.sequence(F.lit(1), F.greatest(size - length + 1, F.lit(1)))
    pieces = F.array_distinct(F.transform(starts, lambda i: F.substring(name, i, length)))
    return F.when(size > 0, pieces).otherwise(F.array().cast("array<string>"))


def rarest_pieces(names: DataFrame, least: float) -> DataFrame:
    """(id, piece): for each name as many of its rarest pieces as must hold one that every similar name has too.

    Names with n pieces that share a part ``least`` of all have ``least`` * n or
    more in common, so they can't miss all of the other n - ``least`` * n + 1.
    """
    pieces = names.select("id", F.size("pieces").alias("n"), F.explode("pieces").alias("piece"))
    common = pieces.groupBy("piece").agg(F.count("*").alias("names"))
    ranked = pieces.join(common, "piece").groupBy("id").agg(
        F.array_sort(F.collect_list(F.struct("names", "piece"))).alias("ranked"), F.first("n").alias("n")
    )
    needed = F.col("n") - F.ceil(F.col("n") * least - 1e-9) + 1
    return ranked.select("id", F.explode(F.slice("ranked", F.lit(1), needed.cast("int"))).alias("ranked")).select("id", "ranked.piece")


def similar_names(df: DataFrame, id_col: str, name_col: str, least: float) -> DataFrame:
    """(id, other_id, similarity) of every two rows whose names share a part of at least ``least`` of their pieces.

    ``id`` is the lower of the two; ids must be unique.
    """
    names = df.select(F.col(id_col).alias("id"), name_pieces(words_only(name_col)).alias("pieces"))
    keys = rarest_pieces(names, least)
    others = keys.select(F.col("id").alias("other_id"), "piece")
    met = keys.join(others, "piece").where(F.col("id") < F.col("other_id")).select("id", "other_id").distinct()
    both = met.join(names, "id").join(names.select(F.col("id").alias("other_id"), F.col("pieces").alias("others")), "other_id")
    shared = F.size(F.array_intersect("pieces", "others"))
    similarity = shared / (F.size("pieces") + F.size("others") - shared)
    return both.select("id", "other_id", similarity.alias("similarity")).where(F.col("similarity") >= least)
