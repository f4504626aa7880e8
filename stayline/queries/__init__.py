"""Built-in queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that also write results do so under ``plans.workspace.get_job_output_dir``. The ``sql``
directory contains plain SQL equivalents of many of them, which the tests run on DuckDB.
"""
