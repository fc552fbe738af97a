"""feedline: contract-driven ingestion of drifting CSV feeds, and verified file copies, on Spark.

Layers:

* ``feedline.functions`` -- Column -> Column expressions: header-name normalisation,
  text cleansing and the contract casts.  All run inside the JVM (no Python UDFs).
* ``feedline.sources``   -- landed record tables, CSV folders with differing headers,
  storage listings and table writes.
* ``feedline.operators`` -- DataFrame -> DataFrame transforms: conform (silver), gold
  aggregates, quality rules, reconciliation, history, upserts, profiling.
* ``feedline.streaming`` -- incremental ingestion with Structured Streaming.
* ``feedline.plans``     -- job entry points that read a folder of landed tables and
  chain the operators above.
"""

__all__ = ["contracts"]
