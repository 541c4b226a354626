"""Predefined queries over a data folder. Each is a function of ``(spark, data_dir)``.

The folder contains the tables defined in :mod:`candleflow.sources.tables` and is treated as
read-only. A query that stores, stages or logs data writes to a new workspace under
``spark.checkpoint.dir`` and returns the result read back from there.
"""
