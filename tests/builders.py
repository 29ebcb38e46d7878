"""Small raw tables built by the tests, with the schemas of the stored tables."""

from __future__ import annotations

from tests.conftest import data_dir

_SCHEMAS = {}


def schema(spark, table: str):
    if table not in _SCHEMAS:
        _SCHEMAS[table] = spark.read.parquet(f"{data_dir('sf0.001')}/{table}.parquet").schema
    return _SCHEMAS[table]


def frame(spark, table: str, rows: list[dict]):
    s = schema(spark, table)
    full = [tuple(r.get(f.name) for f in s.fields) for r in rows]
    return spark.createDataFrame(full, s)


def cand(nom, voix, panel=None, prenom="X", sexe="M"):
    return {"numero_panneau": panel, "sexe": sexe, "nom": nom, "prenom": prenom, "voix": voix,
            "pct_voix_ins": None, "pct_voix_exp": None}


def line(annee, commune, candidats, row_idx=1, dept="59", inscrits=100, votants=100, exprimes=100,
         sheet=None, source="f.xlsx", station=None, circ=None, **extra):
    sheet = sheet or {2012: "Tour 1", 2017: "Feuil1", 2022: "Tour1"}[annee]
    r = {"source_file": source, "sheet": sheet, "row_idx": row_idx, "annee": annee,
         "code_departement": dept, "libelle_departement": "Nord", "code_commune": commune,
         "libelle_commune": f"C{commune}", "code_bvote": station, "code_circonscription": circ,
         "libelle_circonscription": circ, "inscrits": inscrits, "abstentions": inscrits - votants,
         "votants": votants, "exprimes": exprimes, "candidats": candidats}
    r.update(extra)
    return r
