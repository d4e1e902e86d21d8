"""threadline: forum-thread analytics on Spark.

The library collects exported forum posts and comments day by day, scores
their sentiment, joins posts to comments behind a data-quality gate, upserts
each batch into a consolidated history table and reports on that history.
A small side job fills missing numeric values with their upper median.

Layout:

* ``sources``   -- readers and writers (exports, landing, run state, CSV, catalog)
* ``functions`` -- column expressions (times, field normalisation, sentiment)
* ``operators`` -- DataFrame -> DataFrame building blocks (versions, threads,
  listings, enrichment, quality checks, merge, imputation, reports)
* ``plans``     -- whole jobs that read tables by path and return results
* ``streaming`` -- Structured Streaming variants of the landing and merge jobs
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
