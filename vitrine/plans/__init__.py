"""Batch jobs and reports over the service's tables, one module per domain.

A *job* takes DataFrames and an output folder, writes its tables there and returns its result. A
*report* takes ``(spark, data_dir)``, reads tables from that folder and applies an operator or a
job with the service's default settings. Each module has a companion ``<module>_sql`` with equivalent
DuckDB queries, which the tests use as a reference.
"""
