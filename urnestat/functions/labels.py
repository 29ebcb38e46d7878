"""Political blocs and label expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four political blocs, in alphabetical order (the order ties are broken in).
BLOCS = ["CENTRE", "DIVERS", "DROITE", "GAUCHE"]
# Fallback party and bloc for unknown or missing candidates.
UNKNOWN = "DIVERS"
# Integer code of each bloc in the model dataset.
BLOC_CODES = {"GAUCHE": 0, "CENTRE": 1, "DROITE": 2, "DIVERS": 3}


def map_values(col: Column, mapping: Mapping[str, object]) -> Column:
    """Literal lookup; values outside ``mapping`` give null."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), col)


def encode_bloc(col: Column) -> Column:
    return map_values(col, BLOC_CODES).cast("int")


def argmax_label(values: Mapping[str, Column]) -> Column:
    """Name of the largest value, nulls counting as 0, ties to the alphabetically first."""
    items = [F.struct((-F.coalesce(v.cast("double"), F.lit(0.0))).alias("neg"),
                      F.lit(name).alias("name"))
             for name, v in sorted(values.items())]
    return F.array_min(F.array(*items)).getField("name")
