"""Exact substring matching between two sets of texts without a nested loop.

A pattern of at least ``GRAM`` characters occurs in a text only if every
``GRAM``-character piece of the pattern occurs there, so texts are indexed by
every piece they contain and each pattern by its rarest piece among the texts;
an equi-join on the piece finds all candidates and ``contains`` confirms them.
Choosing the rarest piece keeps a common piece (one that most names share)
from pairing every such name with every pattern.
Shorter patterns are joined on pieces of their own length. Both inputs should
be distinct vocabularies (names, filter texts); the index grows with the total
length of the names, never with the product of both sets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM = 3


def _pieces(text: Column, size: int) -> Column:
    """Every substring of ``size`` characters of ``text`` (the text itself if shorter)."""
    return F.transform(
        F.sequence(F.lit(1), F.greatest(F.char_length(text) - F.lit(size - 1), F.lit(1))),
        lambda i: F.substring(text, i, size),
    )


def substring_pairs(texts: DataFrame, text_col: str, patterns: DataFrame, pattern_col: str, gram: int = GRAM) -> DataFrame:
    """All (text, pattern) rows where ``pattern`` occurs in ``text``, comparing code points.

    NULL and empty patterns and NULL texts match nothing. Other columns of
    ``patterns`` are carried along.
    """
    names = texts.select(text_col).where(F.col(text_col).isNotNull()).distinct()
    wanted = patterns.where(F.col(pattern_col).isNotNull() & (F.char_length(F.col(pattern_col)) > F.lit(0)))
    length = F.char_length(F.col(pattern_col))
    matches = []
    for size in range(1, gram):
        keyed = wanted.where(length == F.lit(size)).withColumn("_piece", F.col(pattern_col))
        index = names.select(text_col, F.explode(F.array_distinct(_pieces(F.col(text_col), size))).alias("_piece"))
        matches.append(index.join(keyed, "_piece").where(F.col(text_col).contains(F.col(pattern_col))).drop("_piece"))

    index = names.select(text_col, F.explode(F.array_distinct(_pieces(F.col(text_col), gram))).alias("_piece"))
    frequency = index.groupBy("_piece").agg(F.count(F.lit(1)).alias("_texts"))
    long_patterns = wanted.where(length >= F.lit(gram))
    pattern_cols = long_patterns.columns
    candidates = long_patterns.select(
        *pattern_cols, F.explode(F.array_distinct(_pieces(F.col(pattern_col), gram))).alias("_piece")
    ).join(frequency, "_piece", "left")
    # A piece no text holds rules the pattern out; otherwise key on the rarest piece.
    texts_with_piece = F.coalesce(F.col("_texts"), F.lit(0))
    rarest = (
        candidates.groupBy(*pattern_cols)
        .agg(F.min_by("_piece", texts_with_piece).alias("_piece"), F.min(texts_with_piece).alias("_n"))
        .where(F.col("_n") > F.lit(0))
        .drop("_n")
    )
    matches.append(index.join(rarest, "_piece").where(F.col(text_col).contains(F.col(pattern_col))).drop("_piece"))
    result = matches[0]
    for found in matches[1:]:
        result = result.unionByName(found)
    return result
