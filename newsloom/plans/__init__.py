"""Jobs and reports that run against a directory of tables.

Each takes ``(spark, tables_dir, settings)`` and returns a DataFrame. Reports are read-only. Jobs commit
their changes to ``settings.state_dir`` before returning, and are safe to interrupt and rerun at any point.
Modules ending in ``_sql`` compute the same results in plain DuckDB SQL, as an independent check.
"""
