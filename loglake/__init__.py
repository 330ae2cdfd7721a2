"""loglake: encrypted web-activity logs turned into compact, hourly Spark tables.

The package is organised by the kind of work each module does:

* ``functions`` -- column expressions (Fernet tokens, payload parsing, the
  compact field codecs, time handling).  Everything is a built-in Spark
  expression except the Python-literal reader, an Arrow-batched helper.
* ``sources`` -- readers for the landed tables, JSON arrays, archive texts,
  staged Parquet datasets and HTTP endpoints.
* ``operators`` -- DataFrame-to-DataFrame steps: decoding envelopes,
  order-dependent batch logic, lake de-duplication and sessions.
* ``sinks`` -- partitioned, replay-safe writers.
* ``plans`` -- the end-to-end jobs and reports, each a function of
  ``(spark, root)`` that reads the tables under ``root``.
* ``streaming`` -- Structured Streaming versions of the ingest jobs.
"""

__version__ = "0.1.0"
