"""tillflow: point-of-sale analytics for a chain of coffee shops, built on PySpark.

Hourly till exports (one CSV per shop and opening hour) are ingested into a
month-partitioned columnar store; reports on best sellers and revenue are
computed with the DataFrame API or Spark SQL, reconciled, written as CSV
report directories and published to JDBC databases.

Sub-packages:

* ``functions`` - column expressions: order-id decoding, line revenue, file names.
* ``sources``   - readers: stored tables, CSV sales files, landing file bodies, reports.
* ``sinks``     - writers: CSV reports, JDBC tables.
* ``operators`` - reusable DataFrame operators: top-k, ranking, reconciliation,
  duplicate detection, replace-by-file merge, k-means.
* ``plans``     - the queries themselves, one function per question.
* ``streaming`` - Structured Streaming ingest and live aggregates.
* ``jobs``      - one entry point per query taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
