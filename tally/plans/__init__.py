"""Runnable jobs: each reads the ledger tables from a folder and returns a DataFrame.

Every job has the signature ``job(spark, tables_dir, **params)``. Where a job's
result can be stated in plain SQL, the module carries that SQL as a constant
named after what it computes; the test suite runs it in DuckDB over the same
Parquet files and compares.
"""
