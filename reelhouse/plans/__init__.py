"""Runnable jobs of ``(spark, data_dir)`` and the composite loads.

``data_dir`` is a folder holding the inputs as ``movie_catalog.parquet``,
``user_ratings.parquet``, ``lookup_cache.parquet`` and
``lookup_responses.parquet``.  Jobs that write (the lookup log, the warehouse,
quarantine tables, exports) do so in a new folder under the session's shared
``spark.checkpoint.dir`` and never modify the inputs.
"""
