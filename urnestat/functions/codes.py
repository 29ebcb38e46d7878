"""Geographic codes: padding and the ``code_geo`` join key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from urnestat.functions.text import remove_ws


def pad_code(col: Column, width: int) -> Column:
    """Left-pad with zeros to ``width``; a longer code is kept whole, never truncated."""
    return F.lpad(col, F.greatest(F.length(col), F.lit(width)), "0")


def strip_leading_zeros(col: Column) -> Column:
    return F.regexp_replace(col, "^0+", "")


def padded_commune(code_commune: Column, width: int = 5) -> Column:
    """Commune number as typed in a ballot sheet, without white space, padded to 5."""
    return pad_code(remove_ws(code_commune), width)


def ballot_code_geo(code_departement: Column, code_commune: Column) -> Column:
    """``code_geo`` of a ballot line: department without white space padded to 2, then
    the commune number without white space and leading zeros padded to 3."""
    dept = pad_code(remove_ws(code_departement), 2)
    commune = pad_code(strip_leading_zeros(remove_ws(code_commune)), 3)
    return F.concat(dept, commune)
