"""cardmart: a Spark-native data mart for credit-card holders, transactions and loans.

The package is a set of functions from DataFrames to DataFrames:

* ``cardmart.functions``  column expressions used for cleaning and validation
* ``cardmart.sources``    readers and writers: raw tables, JSON, HTTP, JDBC, snapshots
* ``cardmart.operators``  the mart's operators (current records, lookups, bills, reports...)
* ``cardmart.plans``      runnable jobs that read raw tables from a folder and run operators
* ``cardmart.streaming``  Structured Streaming jobs that keep stores current as data lands
"""

__version__ = "0.1.0"
