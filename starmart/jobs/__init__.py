"""Runnable jobs: each takes a SparkSession and a folder of source tables and returns a DataFrame.

Modules group the jobs by purpose. ``*_SQL`` constants beside a job state the
same result in DuckDB SQL over the raw tables, for tests.
"""
