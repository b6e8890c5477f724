"""Jobs over a folder of tables: each function takes ``(spark, data_dir)`` and returns a DataFrame.

Batch jobs read the tables directly.  Streaming jobs read a table as a stream,
run the Structured Streaming query to the end of its input with a checkpoint
in the session's shared folder, and return the resulting table.
"""
