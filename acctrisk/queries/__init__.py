"""Predefined queries that take ``(spark, data_dir)`` and read a folder of Parquet tables; see ``Tables`` for its layout.

Queries that run a job write to a new output folder under ``spark.checkpoint.dir``. Each ``*_sql`` module expresses
the matching module's queries in DuckDB SQL, as an independent reference implementation for tests.
"""
