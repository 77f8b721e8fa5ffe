"""Named queries over a directory of CRM tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Each module has a companion ``*_sql`` module with equivalent queries in DuckDB SQL. These reference queries
are handwritten from the rule definitions, and the tests compare the results of both implementations.
"""
