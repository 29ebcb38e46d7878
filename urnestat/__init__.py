"""urnestat: commune-level election, census, labour and crime analytics on Spark.

The package turns raw ballot sheets, census workbooks, a labour statistics cube and
recorded-offence facts into one feature table per commune and election, profiles and
imputes it, and compares classifiers that predict the winning political bloc.

Layout:
    functions/  Column-level expressions (codes, text folding, rates, labels).
    sources/    Readers and writers: Parquet tables, CSV, workbook decoding, keyed upserts.
    operators/  DataFrame -> DataFrame building blocks (reshaping, ranking, statistics).
    plans/      The cleaning, feature, dataset and audit jobs built from the operators.
    ml/         Feature preparation, classifiers and evaluation on MLlib.
    streaming/  Structured Streaming jobs over the election-night feed and crime facts.
"""

__version__ = "0.1.0"
