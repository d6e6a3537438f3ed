"""Batch jobs. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains tables as ``<name>.parquet``, or is the output directory of an earlier job. Jobs that write also
take an ``out_dir``, which defaults to a new scratch directory. Passing ``data_dir`` as ``out_dir`` updates the
catalogue in place, and a job whose ``out_dir`` already has commits resumes from them.

Most jobs have a ``<job>.sql`` file next to them: an equivalent DuckDB query that the tests compare the job against.
"""
