"""Entry points for all jobs and reports, each run on a shop data directory as ``query(spark, data_dir)``.

Queries that persist tables write them to a new directory under ``spark.checkpoint.dir`` and read results from there.
"""
