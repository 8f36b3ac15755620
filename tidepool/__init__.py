"""tidepool: batch and streaming data jobs for sales, payments, telemetry, channels and school data.

Every job is written against the public DataFrame, Spark SQL and Structured Streaming APIs, so
that Catalyst plans it and the cluster scales it. The package is organised by role:

- ``sources``    readers for tables, files, objects, topics and JDBC databases
- ``sinks``      writers: Parquet/CSV/JSON/text, month layouts, compressed files, JDBC, catalog tables
- ``functions``  column expressions: payload decoding, JSON checks, time handling, glob matching
- ``operators``  DataFrame -> DataFrame building blocks: merging tables, ordered sequences,
                 integrity checks, table changes, partition routing, channel routing
- ``streaming``  Structured Streaming jobs built from the same operators
- ``plans``      the named jobs, each a function of ``(spark, data_dir)`` returning a DataFrame
"""

__version__ = "0.1.0"
