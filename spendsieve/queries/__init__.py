"""Predefined queries over a dataset directory, each a function of ``(spark, data_dir)``.

Queries that can be expressed in SQL have a reference statement, ``<NAME>_SQL``, next to the function. It is written
for DuckDB and shares no code with the Spark job. The tests compare the two results.
"""
