"""metricforge: customer value analytics, statistical data-quality monitoring,
declared data tests and engineering activity metrics, built on Spark DataFrames.

Subpackages:

* ``sources``   declared table schemas, table catalog, CSV loading and sinks
* ``functions`` column expressions (dates, money, codes, scores)
* ``operators`` reusable DataFrame operators (ranks, latest versions, data
  tests, rolling windows, cohorts, type-2 history, upserts, anomaly scoring)
* ``plans``     the jobs: staging, rollups, marts, QC, tests, engineering
  metrics, maintenance
* ``streaming`` Structured Streaming ingest jobs
"""

__version__ = "0.1.0"
