"""Entry points for all jobs and reports, each as ``query(spark, data_dir) -> DataFrame``.

The data directory is never modified. Queries that write data use a temporary store in the cluster's
shared scratch space, with tables initialized from copies of the directory's datasets.

The ``sql`` directory contains reference DuckDB SQL for each query with a deterministic result. The
tests compare the Spark and DuckDB outputs.
"""
