"""Storage layer for job outputs: keyed Parquet tables under a single root directory."""
