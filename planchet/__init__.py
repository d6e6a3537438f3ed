"""Planchet: ingestion, maintenance and analysis of a coin catalogue on Apache Spark.

Every job is a function of ``(spark, data_dir)`` that returns a DataFrame; :mod:`planchet.jobs` lists them all.
"""

__version__ = "0.1.0"
