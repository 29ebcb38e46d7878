"""The nearest of many texts by edit distance, without comparing all pairs.

With up to ``most`` edits, one of ``most`` + 1 pieces of a text is left unchanged in the other,
moved by ``most`` places at most. So only texts that share a piece are compared, and each text
has a fixed number of pieces however long it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _edge(piece: Column, length: Column, pieces: int) -> Column:
    """Where a piece of a text of this length begins."""
    return F.floor(piece * length / pieces).cast("int")


def _pieces(text: Column, most: int) -> Column:
    """Each piece of a text with its number and the text's length."""
    n = F.length(text)
    cut = lambda i: F.substring(text, _edge(i, n, most + 1) + 1, _edge(i + 1, n, most + 1) - _edge(i, n, most + 1))
    return F.transform(F.sequence(F.lit(0), F.lit(most)), lambda i: F.struct(n.alias("length"), i.alias("nth"), cut(i).alias("piece")))


def _possible_pieces(text: Column, most: int) -> Column:
    """Every piece that a text within ``most`` edits can share with this one."""
    n, moves = F.length(text), F.sequence(F.lit(-most), F.lit(most))

    def of(length: Column, i: Column) -> Column:
        begin, size = _edge(i, length, most + 1), _edge(i + 1, length, most + 1) - _edge(i, length, most + 1)
        starts = F.filter(F.transform(moves, lambda m: begin + m), lambda s: (s >= 0) & (s + size <= n))
        return F.transform(starts, lambda s: F.struct(length.alias("length"), i.alias("nth"), F.substring(text, s + 1, size).alias("piece")))

    lengths = F.filter(F.transform(moves, lambda m: n + m), lambda length: length >= 0)
    numbers = F.sequence(F.lit(0), F.lit(most))
    return F.array_distinct(F.flatten(F.flatten(F.transform(lengths, lambda length: F.transform(numbers, lambda i: of(length, i))))))


def nearest_texts(left: DataFrame, text: str, right: DataFrame, other: str, most: int) -> DataFrame:
    """``(text, other, distance)``: for each distinct text of ``left`` the nearest one of
    ``right`` within ``most`` edits, of equally near ones the first by code point. A text
    without one, and a null, gives no row."""
    asked = left.select(text).where(F.col(text).isNotNull()).distinct()
    given = right.select(other).where(F.col(other).isNotNull()).distinct()
    met = (asked.select(text, F.explode(_possible_pieces(F.col(text), most)).alias("piece"))
           .join(given.select(other, F.explode(_pieces(F.col(other), most)).alias("piece")), "piece").select(text, other).distinct())
    distance = F.levenshtein(text, other, most)
    return (met.withColumn("distance", distance).where("distance >= 0").groupBy(text)
            .agg(F.min(F.struct("distance", other)).alias("best")).select(text, f"best.{other}", "best.distance"))
