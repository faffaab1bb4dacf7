"""barspark: open/high/low/close/volume bars and market-data jobs on Apache Spark.

The package turns trade ticks, futures ticks, exchange, split, contract and listing tables, recorded feed
responses and symbol searches into bar stores, history answers, quotes and
data-quality reports, using the DataFrame and Structured Streaming APIs.

Layout:

* ``functions``  column expressions (bar grids, local time, symbol rules)
* ``sources``    declared schemas and readers for tables and raw files
* ``operators``  DataFrame-to-DataFrame building blocks
* ``plans``      end-to-end jobs that read tables and write stores
* ``streaming``  Structured Streaming versions of the ingest and bar jobs
"""

__version__ = "0.1.0"
