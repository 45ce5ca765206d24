"""Runnable jobs: each reads the raw tables from a folder and runs the mart's operators.

Every job is a function ``(spark, data_dir, **params) -> DataFrame``. Jobs whose purpose
is to produce a table also write it, under the shared folder named by
``spark.checkpoint.dir``, and return the table as read back.
"""
