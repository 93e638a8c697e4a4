"""shoplens: shop event analytics and product recommendations on Apache Spark.

The package turns raw shop event messages into a date-partitioned event fact
table, rebuilds rolling feature tables from it, trains a matrix-factorization
recommender with MLlib and serves personalized, blended and similar-item
recommendations for whole tables of users and products.

Layout:

* ``sources``    -- table schemas, readers and writers (Parquet tables).
* ``functions``  -- column expressions shared by the jobs.
* ``operators``  -- DataFrame -> DataFrame building blocks (features,
  co-visitation, ranking, serving, model, evaluation, quality, dimensions).
* ``streaming``  -- Structured Streaming ingest and live aggregates.
* ``plans``      -- runnable jobs of ``(spark, root)`` that read the stored
  tables under ``root``, run one operator chain and write where the job
  stores a table.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
