"""orderlens: order, delivery and review analytics for a marketplace, as Spark DataFrame jobs.

Layout:
  functions/  reusable Column expressions (delay, bands, eligibility, statistics helpers)
  sources/    readers, loaders and sinks (Parquet tables, typed CSV, manifests, reports)
  operators/  DataFrame -> DataFrame building blocks (reviews, roll-ups, datasets, metrics, audits)
  plans/      named jobs that read a data directory and return a result DataFrame
  streaming/  Structured Streaming variants of the batch operators
"""

__version__ = "0.1.0"
