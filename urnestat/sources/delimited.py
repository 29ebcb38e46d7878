"""Raw delimited files that differ in encoding and column names, read as one typed table.

Each file's header is resolved first; files that are written alike are then read together in
one scan. Records that don't fit the schema are kept with their text instead of failing the
load or turning into nulls.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urnestat.sources.files import peek_columns, resolve_alias, written

SOURCE, BROKEN = "source_file", "broken_line"
HEADERS_AT_ONCE = 16


def column_names(header: Sequence[str], schema: Mapping[str, str], aliases: Mapping[str, Sequence[str]]) -> list[str]:
    """The names in ``schema`` of a file's columns.

    A column in ``aliases`` is the first one whose header contains one of the given strings,
    and a file without it is refused; others have the same name in any case. Columns that
    ``schema`` lacks keep their own name.
    """
    names = {c: name for name in schema for c in header if c.lower() == name.lower() and name not in aliases}
    names |= {resolve_alias(header, any_of, name): name for name, any_of in aliases.items()}
    return [names.get(c, c) for c in header]


def _scan(spark: SparkSession, paths: list[str], encoding: str, columns: list[str], schema: Mapping[str, str],
          sep: str, multi_line: bool) -> DataFrame:
    """Files with one encoding and header. What a file lacks is null."""
    rows = (spark.read.schema(", ".join(f"`{c}` {schema.get(c, 'string')}" for c in [*columns, BROKEN]))
            .options(header=True, sep=sep, encoding=encoding, escape='"', lineSep="\n", multiLine=multi_line,
                     mode="PERMISSIVE", columnNameOfCorruptRecord=BROKEN).csv(paths))
    # The parser judges only the fields that a query reads. This condition always holds and
    # names them all, so that a record is broken or not whichever columns are selected.
    rows = rows.where(F.hash(*columns, BROKEN) >= -2**31)

    def value(name: str, kind: str) -> Column:
        none = F.lit(None).cast(kind)
        found = F.col(name) if name in columns else none
        return (F.nanvl(found, none) if kind in ("double", "float") else found).alias(name)

    return rows.select(F.col("_metadata.file_name").alias(SOURCE), *[value(*field) for field in schema.items()], BROKEN)


def read_records(spark: SparkSession, files: Mapping[str, str], schema: Mapping[str, str], aliases: Mapping[str, Sequence[str]] = {},
                 sep: str = ";", multi_line: bool = True) -> DataFrame:
    """``(source_file, ..., broken_line)``: every record of ``files``, a map from path to encoding,
    with the columns of ``schema``, a map from name to type.

    A record with too few or too many fields, or with text where a number belongs, has its
    text in ``broken_line``; its other fields hold what could be read. Texts return exactly,
    but empty ones and NaN are null. Filters on the result reach the scan.

    Texts may hold line breaks, which needs one task per file; without ``multi_line`` they
    may not, and large files are split among tasks.
    """
    def header(file: tuple[str, str]) -> tuple[str, ...]:
        return tuple(peek_columns(spark, file[0], sep, file[1]))

    with ThreadPoolExecutor(HEADERS_AT_ONCE) as pool:
        headers = list(pool.map(header, files.items()))
    alike: dict[tuple, list[str]] = {}
    for (path, encoding), columns in zip(files.items(), headers):
        alike.setdefault((encoding, columns), []).append(path)
    return reduce(DataFrame.unionByName, [_scan(spark, paths, encoding, column_names(columns, schema, aliases), schema, sep, multi_line)
                                          for (encoding, columns), paths in alike.items()])


def good_records(records: DataFrame) -> DataFrame:
    """The records that fit the schema."""
    return records.where(F.col(BROKEN).isNull()).drop(BROKEN)


def load_records(records: DataFrame, path: str) -> DataFrame:
    """Write ``records``, parsed once, to ``<path>/records`` and the broken ones also to
    ``<path>/quarantine`` as ``(source_file, broken_line)``; the written records. A broken
    record has no other fields."""
    fields = [c for c in records.columns if c not in (SOURCE, BROKEN)]
    whole = records.withColumns({c: F.when(F.col(BROKEN).isNull(), F.col(c)) for c in fields})
    loaded = written(whole, f"{path}/records")
    written(loaded.where(F.col(BROKEN).isNotNull()).select(SOURCE, BROKEN), f"{path}/quarantine")
    return loaded
