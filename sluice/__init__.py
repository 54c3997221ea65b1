"""sluice: metadata-driven ingest, routing, document and keyed-table jobs on Spark.

The library turns raw topic messages and loosely structured documents into clean,
typed tables.  Every job is a function from DataFrames to DataFrames built from
native Spark expressions, so Catalyst plans it and the same code serves batch
and Structured Streaming.

Subpackages:

* ``sources``   - readers for envelopes, specs, document collections, keyed dumps
* ``operators`` - the table-level operators (ingest, routing, changes, paging, ...)
* ``functions`` - column functions (per-row-scale rounding, ids, digests, ...)
* ``streaming`` - micro-batch jobs and idempotent sinks
* ``plans``     - ready-made jobs over a folder of tables, one per named query
"""

__version__ = "0.1.0"
