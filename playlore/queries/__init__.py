"""Predefined queries over a folder of ``<table>.parquet`` inputs: ``query(spark, sf_dir)``.

Queries that run a write job direct its output to a scratch location and return the written data.
Where the result can be expressed in SQL, the query has a brute-force DuckDB reference statement,
and the tests compare the two.
"""
