"""Batch jobs.

A job takes ``(spark, data_dir)``, reads its input tables from ``data_dir`` and returns a
DataFrame. Jobs that write output also take ``output_dir``, which defaults to a new folder
under the session's ``spark.checkpoint.dir``. The ``sql`` folder contains DuckDB reference queries
for the results that SQL can express, and the tests validate the jobs against them.
"""
