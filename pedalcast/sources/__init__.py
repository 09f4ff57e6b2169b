"""Source data readers for zipped trip archives, CSV directories and Parquet datasets."""
