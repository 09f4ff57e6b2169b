"""Read corpus tables and deduplicate them by id."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    pmod,
    regexp_replace,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from pedalcast.sources.datasets import dataset_path

WHITE_SPACE = " \t\n\v\f\r"

# Matches any whitespace run except a single space, the most common case, which needs no change.
_IRREGULAR_SPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the named Parquet table in ``data_dir``."""
    return spark.read.parquet(dataset_path(data_dir, name))


def deduplicate_by_key(df: DataFrame, key_col: str, order_col: str) -> DataFrame:
    """Drop rows with a null key and keep the row with the greatest ``order_col`` for each key.

    Keys are nearly always unique, so checking the key column first avoids shuffling full rows.
    """
    df = df.filter(col(key_col).isNotNull())
    if not df.groupBy(key_col).count().filter("count > 1").count():
        return df
    window = Window.partitionBy(key_col).orderBy(desc(order_col), to_json("row"))
    return (
        df.select(key_col, order_col, struct("*").alias("row"))
        .withColumn("place", row_number().over(window))
        .filter("place = 1")
        .select("row.*")
    )


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, preserving all columns."""
    casts = {"doc_id": col("doc_id").cast("long"), "text": col("text").cast("string")}
    return deduplicate_by_key(docs.withColumns(casts), "doc_id", "text")


def select_texts(docs: DataFrame) -> DataFrame:
    """Return each unique, non-null ``doc_id`` with its ``text``, treating null text as empty."""
    return deduplicate_by_doc_id(docs.select("doc_id", "text")).fillna({"text": ""})


def bounded_sample(df: DataFrame, key_col: str, n_rows: int, limit: int) -> DataFrame:
    """Deterministically sample at most ``limit`` of the ``n_rows`` input rows for model fitting."""
    key_hash = xxhash64(key_col, lit("sample"))
    return (
        df.filter(pmod(key_hash, max(n_rows, 1)) < limit).orderBy(key_hash).limit(limit)
    )


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse each run of ASCII whitespace into a single space."""
    return regexp_replace(text, _IRREGULAR_SPACE_PATTERN, " ")
