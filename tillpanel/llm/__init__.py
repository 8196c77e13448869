"""Preparation of training corpora: deduplication, filtering, mixing, formatting and packing.

Every module holds one operator on Spark DataFrames and a function of
``(spark, folder)`` that applies it to the whole table it is meant for.
Nothing outside this subpackage depends on it.
"""
