"""Named queries over a directory of tables.

A query is a function that takes a SparkSession and the data directory and returns a DataFrame.
Intermediate files are written to scratch space. Each query module has a matching ``*_sql`` module
that computes the same results in DuckDB SQL, as an independent check.
"""
