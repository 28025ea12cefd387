"""hexagone: a Spark-native warehouse for regional healthcare data.

The package lands operational snapshots and file feeds, cleans them, builds a
star schema of seven dimensions and one health-event fact, checks it, and
answers the reporting questions asked of it.  Every step is a DataFrame
function built from Spark expressions, so the same code runs on a laptop or on
a cluster.

Sub-packages:

* ``functions`` - column expressions (text folding, tolerant parsing, calendar
  parts, age bands, regions, exact rounding).
* ``sources``   - readers and writers: the source tables, CSV feeds, JDBC
  snapshots, landing, profiling and JSON export.
* ``operators`` - reusable relational building blocks (latest version per key,
  gapless surrogate ids, lookups, top-k, shares).
* ``plans``     - the warehouse builds, integrity checks, refresh and reports.
* ``streaming`` - incremental upserts and running counts on Structured
  Streaming.
* ``jobs``      - one function per named query, taking ``(spark, source_dir)``.
"""

__version__ = "0.1.0"
