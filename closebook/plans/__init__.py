"""Predefined queries over a directory of Parquet tables, each a function of ``(spark, data_dir)``.

Queries expressible in SQL have a matching ``*_SQL`` constant with a DuckDB reference implementation,
written for clarity rather than performance. The tests compare the two results.
"""
