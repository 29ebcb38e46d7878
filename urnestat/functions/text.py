"""Text normalisation: white space, accent folding and column slugs."""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.isspace() treats as white space, as a Java regex class.
WS_CLASS = ("[\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f \\x85\\xa0\\u1680\\u2000-\\u200a"
            "\\u2028\\u2029\\u202f\\u205f\\u3000]")
# ASCII white space left after non-ASCII characters have been removed.
ASCII_WS_CLASS = "[\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f ]"


def remove_ws(col: Column) -> Column:
    """Remove every white-space character, inner ones included."""
    return F.regexp_replace(col, WS_CLASS, "")


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space (Unicode-aware, unlike ``trim``)."""
    return F.regexp_replace(col, f"^{WS_CLASS}+|{WS_CLASS}+$", "")


def collapse_ws(col: Column) -> Column:
    """Strip, then turn every inner run of white space into one space."""
    return F.regexp_replace(strip_ws(col), f"{WS_CLASS}+", " ")


def tidy_header_national(col: Column) -> Column:
    """Header cell of a national census sheet: strip, LF -> space, CR dropped."""
    return F.regexp_replace(F.regexp_replace(strip_ws(col), "\n", " "), "\r", "")


@lru_cache(maxsize=1)
def _ascii_fold_table() -> tuple[str, str]:
    """(source, target) strings for ``translate``: each non-ASCII character whose
    canonical decomposition (NFD) keeps an ASCII base letter maps to that letter.

    Derived from the Unicode database at import time, so the table follows the rule
    "decompose, then keep the ASCII part" for every code point.
    """
    src, dst = [], []
    for cp in range(0x80, 0x30000):
        ch = chr(cp)
        ascii_part = "".join(c for c in unicodedata.normalize("NFD", ch) if ord(c) < 128)
        if len(ascii_part) == 1:
            src.append(ch)
            dst.append(ascii_part)
    return "".join(src), "".join(dst)


def fold_name(col: Column) -> Column:
    """Accent- and case-insensitive key of a name.

    NFD decomposition, removal of every non-ASCII character, upper case, outer white
    space removed. Letters without a decomposition (``œ``) are deleted, so
    ``Annœullin`` folds to ``ANNULLIN``; a null name stays null.
    """
    src, dst = _ascii_fold_table()
    ascii_only = F.regexp_replace(F.translate(col, src, dst), "[^\\x00-\\x7f]", "")
    return F.regexp_replace(F.upper(ascii_only), f"^{ASCII_WS_CLASS}+|{ASCII_WS_CLASS}+$", "")


def _windows_1252() -> tuple[str, str]:
    """Its characters that Latin-1 lacks, and those with the same bytes in Latin-1."""
    pairs = [(bytes([b]).decode("cp1252", "ignore"), chr(b)) for b in range(0x80, 0xA0)]
    return "".join(c for c, _ in pairs if c), "".join(b for c, b in pairs if c)


def repair_decoding(col: Column) -> Column:
    """Text whose UTF-8 bytes were once read as Latin-1 or Windows-1252 (``Ã©`` for ``é``) as
    it was before; any other text is returned as it is."""
    special, same_byte = _windows_1252()
    as_utf8 = lambda latin: F.try_validate_utf8(F.encode(latin, "ISO-8859-1").cast("string"))
    latin = F.when(col.rlike(r"\A[\x00-\xFF]*\z"), as_utf8(col))
    windows = F.when(col.rlike(rf"\A[\x00-\x7F\xA0-\xFF{special}]*\z"), as_utf8(F.translate(col, special, same_byte)))
    return F.coalesce(latin, windows, col)


def slugify(col: Column) -> Column:
    """Column name for a label: strip, lower case, every character outside
    ``[a-z0-9_]`` becomes ``_``, runs of ``_`` collapse, outer ``_`` are removed."""
    s = F.lower(strip_ws(col))
    s = F.regexp_replace(s, "[^a-z0-9_]", "_")
    s = F.regexp_replace(s, "_+", "_")
    return F.regexp_replace(s, "^_|_$", "")
