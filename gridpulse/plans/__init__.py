"""One function per named query: ``(spark, folder) -> DataFrame``.

``folder`` holds the input tables as ``<name>.parquet``. Queries that run a
streaming job write their checkpoint and outputs under the session's shared
checkpoint folder and return the written output read back.
"""
