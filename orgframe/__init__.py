"""orgframe: workforce data loading, checking and reporting on Apache Spark.

The package reads department and staff CSV feeds (as files or as tables of
lines), turns them into typed ``department`` and ``employee`` tables, checks
their integrity, migrates older schema versions, and computes the workforce
report and its companion analyses.  Every job is expressed with the Spark
DataFrame / SQL API so that Catalyst plans it and the work is partitioned
across the cluster.

Layout:

* ``orgframe.sources``   -- reading line tables, CSV files, JDBC, writing sinks
* ``orgframe.functions`` -- column expressions (names, cities, strict casts)
* ``orgframe.operators`` -- DataFrame -> DataFrame building blocks
* ``orgframe.plans``     -- end-to-end jobs taking ``(spark, data_dir)``
* ``orgframe.streaming`` -- Structured Streaming versions of the feed jobs
"""

__version__ = "0.1.0"
