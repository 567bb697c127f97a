"""reelhouse: a Spark-native loader and report engine for a film catalogue and its ratings.

The package reads a film catalogue and user rating events, enriches the
catalogue from an external metadata provider under a per-run request budget
with an append-only lookup log, normalises genres into a dimension and a bridge
table, loads four warehouse tables idempotently, audits their quality and
answers a set of reports.  Every step is a DataFrame transformation, so Spark
plans, partitions and shuffles the work.

Layout:

* ``reelhouse.functions``  column expressions (titles, responses, numbers)
* ``reelhouse.sources``    inputs, CSV ingest and export, lookup log, warehouse
* ``reelhouse.operators``  DataFrame -> DataFrame building blocks
* ``reelhouse.plans``      runnable jobs of ``(spark, data_dir)`` and composite loads
* ``reelhouse.streaming``  Structured Streaming variants of ingest and reports
"""

__version__ = "0.1.0"
