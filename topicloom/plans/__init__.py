"""Ready-to-run queries and jobs: functions that take ``(spark, source)`` and return a DataFrame.

``source`` is the location of the input tables (see :func:`topicloom.sources.tables.read_table`). Jobs that write
results also take ``output``, which defaults to a new folder under ``spark.checkpoint.dir``.

Each ``*_sql`` module provides DuckDB SQL reference versions of its sibling module's queries, for use in tests.
"""
