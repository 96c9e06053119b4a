"""snapcast: a Spark-native warehouse for periodic JSON snapshots of live broadcasts.

Landed snapshot files (one JSON array per capture and feed) are parsed, flattened,
typed and de-duplicated into staging relations, folded into type 1 dimensions and a
periodic snapshot fact, checked, and reported on. Every step is a DataFrame
transformation, so Catalyst plans it and Spark distributes it.

Subpackages:

* ``functions`` - column expressions: JSON reading, keys, time stamps.
* ``operators`` - generic DataFrame operators: flatten, de-duplication, merges,
  ordered scans that survive hot keys, data checks.
* ``sources`` - landed files and raw tables, and the capture job that produces them.
* ``plans`` - the models and reports built from those operators.
* ``streaming`` - Structured Streaming ingest and continuously maintained results.
* ``jobs`` - one function per job, taking a SparkSession and the folder of tables.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "jobs", "session"]
