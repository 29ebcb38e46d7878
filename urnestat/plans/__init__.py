"""Jobs: each public ``*_job(spark, root)`` reads the raw tables under ``root`` and
returns the job's result DataFrame; the functions they call take DataFrames."""
