"""Batch jobs that run on a directory of tables (see ``sources.tables``).

Each job takes ``(spark, data_dir)`` plus options and returns its result. Jobs that persist tables also take an
``output_dir`` (see ``sources.store``); without it, the tables last only for the application's lifetime. The ``*_sql``
modules contain equivalent DuckDB queries, which the tests use as reference implementations.
"""
