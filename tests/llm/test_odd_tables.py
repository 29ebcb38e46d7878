"""Empty tables, all-null rows, repeated rows and columns with clashing names."""

import pytest

from urnestat.llm import embedding_groups, licences, mixing, neighbours, packing, quality, secrets, simhash, url_reputation, warc
from urnestat.session import fresh_dir

# Names that the operators use for columns of their own.
CLASHING = ["doc", "key", "block", "size", "shards", "length", "place", "width", "window", "nth", "fingerprint", "component_id",
            "candidates", "secrets", "parts", "path", "score", "top_probability", "base", "found", "upper", "rule", "host"]
SCHEMA = "doc_id long, text string, source string, lang string, " + ", ".join(f"{c} string" for c in CLASHING)
RATINGS = "doc_id long, grade int"


def docs(spark, *rows):
    return spark.createDataFrame([(*r, "en", *["clash"] * len(CLASHING)) for r in rows], SCHEMA)


def archived(pages):
    path = fresh_dir(pages.sparkSession, "warc-test")
    warc.write_archives(warc.records_of_pages(pages), path)
    return warc.resolve_revisits(warc.read_archives(pages.sparkSession, path))


def graded(table):
    ratings = table.sparkSession.createDataFrame([(1, 0), (2, 1), (2, 1)], RATINGS)
    return quality.fit_on_ratings(table, ratings).score(table)


def judged(pages):
    return url_reputation.judge_urls(pages, url_reputation.host_reputation(url_reputation.page_outcomes(pages)))


ON_DOCUMENTS = {"pack": packing.pack_texts, "mix": mixing.mix, "grade": graded, "groups": simhash.near_duplicates,
                "licences": licences.scan_licences, "secrets": secrets.redact}


@pytest.mark.parametrize("name", ON_DOCUMENTS)
def test_documents(spark, name):
    assert ON_DOCUMENTS[name](docs(spark)).count() == 0
    rows = [(None, None, None), (None, None, None), (1, "a b c", "s"), (1, "a b c", "s"), (2, "", None)]
    found = ON_DOCUMENTS[name](docs(spark, *rows)).collect()
    if name == "mix":  # 1.5 times the six words, taken in whole documents
        assert sum(len((r["text"] or "").split()) for r in found) in (6, 12)
    else:
        assert sorted((r["doc_id"] for r in found), key=str) == [1, 1, 2, None, None]


@pytest.mark.parametrize("operator", [archived, judged])
def test_pages(spark, operator):
    schema = "page_id long, url string, html string, host string, refers_to long, payload string"
    assert operator(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, None, None, "x", 5, "x"), (1, "http://a.b/", None, "x", 5, "x"), (2, None, "y" * 2000, None, None, None)]
    assert sorted((r["page_id"] for r in operator(spark.createDataFrame(rows, schema)).collect()), key=str) == [1, 2, None]


def test_vectors(spark):
    schema = "vec_id long, vector array<float>, dims string, block string, signs string, copies string"
    rows = spark.createDataFrame([(i, v, "x", "x", "x", "x") for i, v in [(1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.0, 1.0]),
                                                                       (4, [1.0, 0.0, 0.0]), (5, None), (None, [1.0, 0.0])]], schema)
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in embedding_groups.near_duplicate_vectors(rows).collect()}
    assert found == {1: (1, 1), 2: (1, 1), 3: (0, 3), 4: (0, 4), 5: (0, 5), None: (0, None)}
    near = neighbours.nearest(rows, rows.where("vec_id = 1")).orderBy("rank").collect()
    assert [(r["vec_id"], r["score"]) for r in near] == [(2, 1.0), (3, 0.0)]
