"""Named jobs: each reads a data directory of source tables and returns one result DataFrame.

Every job takes ``(spark, data_dir)``; the result columns and types are fixed per job.
"""
