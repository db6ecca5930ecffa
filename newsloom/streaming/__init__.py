"""Structured Streaming jobs that process files as they arrive in a table's directory.

Each job takes ``(spark, tables_dir, settings, pace)``, processes the available input and returns the table
it maintains. Checkpoints are stored in ``settings.state_dir``, so the next call resumes where the last one stopped.
"""
