"""Parking-citation analytics on Spark DataFrames and Structured Streaming.

Subpackages:

* ``sources``   -- readers and writers: citation CSV files, captured or live
  Kafka topics, watched folders of CSV and text files, report folders.
* ``functions`` -- column expressions shared by the operators: numeric fines,
  positional line fields, JVM-style token splitting, record parsing.
* ``operators`` -- DataFrame -> DataFrame building blocks: filters, counts,
  top-k, heat maps, data-quality checks, sketches and sliding windows.
* ``plans``     -- the jobs a data team runs: each reads the named tables from a
  folder and returns (or writes) a result.
* ``streaming`` -- long-running Structured Streaming jobs with checkpoints.
"""

__version__ = "0.1.0"
