"""Batch jobs and reports, grouped by subject.

Most come in two forms: a DataFrame transformation for reuse in other jobs, and a named query that
takes `(spark, data_dir)` and runs it on the tables in a data directory. Named queries that write
output use a new scratch directory.
"""
