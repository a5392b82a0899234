"""podium: a PySpark engine that turns a wide, all-text medal feed into a tested star schema.

The package is layered the way a Spark job is written:

* ``sources``   reading and writing tables (Parquet, CSV text, staged days).
* ``functions`` column expressions (cleaning, safe casts, keys, dates, labels).
* ``operators`` reusable DataFrame operators (quarantine, best row per key,
  dimensions and hierarchies, data checks, ranking, graph closure, spatial
  nearest neighbour, measures, history).
* ``plans``     the bronze, silver and gold tables, checks and report queries
  composed from the operators, plus runnable jobs taking ``(spark, data_dir)``.
* ``streaming`` Structured Streaming versions of the feed jobs.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
