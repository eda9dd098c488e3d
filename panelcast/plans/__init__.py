"""Batch jobs over the fund and factor panels.

Each job takes a Spark session and the input table directory, and returns its result as a
DataFrame. Jobs that write output also take ``out_dir``. Rerunning a job with the same directory
overwrites or resumes its output; if omitted, the job writes to a new directory under
``spark.checkpoint.dir``.

The ``*_sql`` modules hold the DuckDB reference queries that tests compare job results against.
"""
