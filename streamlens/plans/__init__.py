"""Ready-made jobs.  Each takes ``(spark, folder)``, where ``folder`` holds
the stored tables (``flight_feed``, ``state_vectors``, ``text_lines``,
``ticks``, ``topic_records``, ``progress_log``), and returns a DataFrame.

Jobs whose module says so run as bounded streaming queries with their own
checkpoint and durable output under ``spark.checkpoint.dir``; the returned
DataFrame reads that output.  Module-level ``*_SQL`` constants state the
same results in plain SQL over the stored tables; the test suite runs them
in DuckDB and compares.
"""
