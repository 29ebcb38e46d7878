"""Licence detection with a positional index of rare licence words.

For each document and notice, the notice's words with the highest inverse document frequency
are looked up in an index of licence notices. Each hit votes for a notice at the place where it would
have to start; votes that agree on notice and place show that the words stand as they do in
the notice. A licence is reported when enough of its rare words agree and its key phrase is
there as well. Everything is a column expression of one row: no text is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urnestat.sources.tables import Tables

# label: (key phrase, notice)
NOTICES = {
    "agpl": ("affero general public license", "licensed under the gnu affero general public license"),
    "apache": ("apache license", "licensed under the apache license version 2 0"),
    "bsd": ("redistribution and use in source and binary forms",
            "redistribution and use in source and binary forms with or without modification are permitted"),
    "cc-by": ("creative commons attribution", "licensed under a creative commons attribution 4 0 international license"),
    "cc-by-nc": ("cc by nc", "licensed under cc by nc 4 0"),
    "gpl": ("general public license", "this work is licensed under the gnu general public license version 3"),
    "isc": ("permission to use copy modify and or distribute",
            "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    "mit": ("permission is hereby granted free of charge",
            "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    "mpl": ("mozilla public license", "subject to the terms of the mozilla public license v 2 0"),
}
# Phrases that are labelled wherever they stand.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
# Words looked up for each notice.
RARE_WORDS = 8
LEAST_AGREEMENT = 0.5

# Letters and digits of ASCII and everything beyond it make words.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def phrase_pattern(phrases) -> str:
    """Whole words of the phrases with any gaps between them; (?i) folds only A-Z."""
    return f"(?i)(?<!{WORD})(?:{'|'.join(GAP.join(p.split()) for p in phrases)})(?!{WORD})"


def _literal(values) -> str:
    return "array(" + ", ".join(f"'{v}'" for v in values) + ")"


def _let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def document_frequencies(docs: DataFrame) -> dict[str, int]:
    """In how many of ``docs(text)`` each word of the notices occurs: one count per word."""
    vocabulary = sorted({w for _, notice in NOTICES.values() for w in notice.split()})
    words = F.array_intersect(F.expr(_literal(vocabulary)), F.split(F.lower("text"), "[^a-z0-9]+"))
    counts = docs.select(F.explode(words).alias("word")).groupBy("word").count().collect()
    return {w: 0 for w in vocabulary} | {r["word"]: r["count"] for r in counts}


def _agreements(text: Column, frequencies: dict[str, int]) -> Column:
    """Array of (label, agreement), one entry per notice: the largest share of its looked-up
    words that stand at the places a single start of the notice gives them."""
    rarest = sorted(frequencies, key=lambda w: (frequencies[w], w))
    entries = {w: [f"named_struct('label', '{label}', 'at', {i})" for label, (_, notice) in NOTICES.items()
                   for i, word in enumerate(notice.split()) if word == w] for w in rarest}
    index = F.expr("map(" + ", ".join(f"'{w}', array({', '.join(e)})" for w, e in entries.items()) + ")")
    notices = F.expr("array(" + ", ".join(
        f"named_struct('label', '{label}', 'words', {_literal(notice.split())}, 'rarest', "
        f"{_literal(w for w in rarest if w in notice.split())})" for label, (_, notice) in NOTICES.items()) + ")")

    def votes(words: Column, rare: Column) -> Column:
        places = F.transform(words, lambda w, i: F.when(F.array_contains(rare, w), F.transform(
            F.try_element_at(index, w), lambda p: F.struct(p["label"].alias("label"), (i - p["at"]).alias("place"), w.alias("word")))))
        return F.array_sort(F.flatten(F.filter(places, lambda p: p.isNotNull())))

    def longest_run(sorted_votes: Column, notice: Column) -> Column:
        start = F.struct(F.lit(None).cast("int").alias("place"), F.lit(0).alias("run"), F.lit(0).alias("best"))

        def step(state: Column, vote: Column) -> Column:
            run = F.when(state["place"] == vote["place"], state["run"] + 1).otherwise(1)
            return F.struct(vote["place"].alias("place"), run.alias("run"), F.greatest(state["best"], run).alias("best"))

        return F.aggregate(F.filter(sorted_votes, lambda v: (
            v["label"] == notice["label"]) & F.array_contains(notice["rare"], v["word"])), start, step, lambda state: state["best"])

    def agreed(words: Column, looked_up: Column) -> Column:
        every = F.array_distinct(F.flatten(looked_up["rare"]))
        return _let(votes(words, every), lambda found: F.transform(looked_up, lambda n: F.struct(
            n["label"].alias("label"),
            (longest_run(found, n) / F.greatest(F.lit(1), F.size(F.filter(
                n["words"], lambda w: F.array_contains(n["rare"], w))))).alias("agreement"))))

    words = F.transform(F.regexp_extract_all(text, F.lit(f"{WORD}+"), F.lit(0)), lambda w: F.lower(w))
    return _let(words, lambda w: _let(F.transform(notices, lambda n: F.struct(
        n["label"].alias("label"), n["words"].alias("words"),
        F.slice(F.array_intersect(n["rarest"], w), 1, RARE_WORDS).alias("rare"))), lambda looked_up: agreed(w, looked_up)))


def scan_licences(docs: DataFrame, frequencies: dict[str, int] | None = None) -> DataFrame:
    """The licences of every row of ``docs(doc_id, text)``.

    n_words counts the words, n_base the places of the ``PHRASES``; first_word and last_word
    are their first and last start in words from 0. base_labels are the labels of the
    phrases, labels those and the notices found through the index. score is 1 where a phrase
    stands, else the best agreement of a notice whose key phrase stands too, else 0.
    Null and empty texts have no words; repeated rows are returned as often as they occur.
    ``frequencies`` are counted over ``docs`` unless given.
    """
    frequencies = frequencies or document_frequencies(docs)
    text, pattern = F.col("text"), phrase_pattern(PHRASES)
    count = lambda value: F.regexp_count(value, F.lit(f"{WORD}+"))
    keys = {label: phrase_pattern([key]) for label, (key, _) in NOTICES.items()}
    none = F.array().cast("array<struct<label:string,agreement:double>>")
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    is_key = F.array_compact(F.array(*[F.when(text.rlike(p), F.lit(label)) for label, p in keys.items()]))
    rows = (rows.withColumn("n_words", count(text).cast("long"))
            .withColumn("parts", F.when(text.rlike(pattern), F.split("text", pattern, -1)))
            .withColumn("keys", F.when(text.rlike(phrase_pattern([k for k, _ in NOTICES.values()])), is_key)))
    found = F.when(F.size("keys") > 0, F.filter(_agreements(text, frequencies), lambda n: (
        n["agreement"] >= LEAST_AGREEMENT) & F.array_contains("keys", n["label"]))).otherwise(none)
    last = F.element_at(F.regexp_extract_all("text", F.lit(pattern), F.lit(0)), -1)
    base = F.array_compact(F.array(*[F.when(F.col("parts").isNotNull() & text.rlike(phrase_pattern([p])), F.lit(label))
                                     for p, label in PHRASES.items()]))
    rows = rows.select(
        "doc_id", "n_words", F.coalesce(F.size("parts") - 1, F.lit(0)).cast("long").alias("n_base"),
        count(F.element_at("parts", 1)).cast("long").alias("first_word"),
        F.when(F.col("parts").isNotNull(), F.col("n_words") - count(F.element_at("parts", -1)) - count(last))
        .cast("long").alias("last_word"),
        F.array_sort(F.array_distinct(base)).alias("base"), found.alias("found"))
    return rows.select(
        "doc_id", "n_words", F.greatest("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
        F.array_join("base", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base", F.col("found.label"))), ",").alias("labels"),
        F.when(F.size("base") > 0, 1.0).otherwise(F.coalesce(F.array_max("found.agreement"), F.lit(0.0))).alias("score"))


def licences_job(spark: SparkSession, root: str) -> DataFrame:
    """Licences of all documents."""
    return scan_licences(Tables(spark, root).read("documents").select("doc_id", "text"))
