"""Column expressions. Everything here is a built-in Spark expression (no Python UDF)."""

from urnestat.functions.codes import ballot_code_geo, pad_code, padded_commune, strip_leading_zeros
from urnestat.functions.labels import BLOCS, argmax_label, encode_bloc
from urnestat.functions.numbers import parse_decimal, rate, round_half_even, truncate_to_long
from urnestat.functions.text import (collapse_ws, fold_name, remove_ws, slugify, strip_ws,
                                     tidy_header_national)

__all__ = [
    "BLOCS", "argmax_label", "ballot_code_geo", "collapse_ws", "encode_bloc", "fold_name",
    "pad_code", "padded_commune", "parse_decimal", "rate", "remove_ws", "round_half_even",
    "slugify", "strip_leading_zeros", "strip_ws", "tidy_header_national", "truncate_to_long",
]
