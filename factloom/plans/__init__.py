"""Batch jobs: ``games`` for box scores, ``graph`` for the property graph, ``web`` for the event log.

Each job takes a SparkSession and ``data_dir``, the source data directory, and returns a DataFrame.
Jobs that write tables also take ``output_dir``. If it is omitted, they write to a new scratch directory under
the session's ``spark.checkpoint.dir``, leaving existing tables untouched.

Reports on those tables take ``tables_dir``, an upstream job's ``output_dir``. If it is omitted, they compute
their inputs from the source data.
"""
