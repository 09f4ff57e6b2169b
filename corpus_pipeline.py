"""Turn raw documents into packed training sequences: quality filtering, deduplication, packing.

Each stage is a function ``(spark, docs, sf_dir)`` applied to the full output of the previous stage.
All stages except the last preserve the input columns. Every stage drops rows with a null id,
deduplicates by id, treats null text as empty, and returns no rows for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from pedalcast.cli import SESSION_SETTINGS
from pedalcast.llm import corpus
from pedalcast.llm.exact_dedup import find_exact_duplicates
from pedalcast.llm.near_dedup import find_near_duplicates
from pedalcast.llm.quality import fit_quality
from pedalcast.llm.queries import build_packing_plan
from pedalcast.llm.substring_dedup import remove_repeated_passages
from pedalcast.runtime import broadcast_if_small, checkpoint_reliably, new_scratch_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on ``docs`` and drop those it rejects, including any without words."""
    return _unpack_columns(
        fit_quality(docs).score(_pack_columns(docs)).filter("kept"), docs.columns
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the smallest id."""
    return _filter_kept_documents(docs, find_exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates."""
    return _filter_kept_documents(docs, find_near_duplicates(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document, and drop documents that lose all their words.

    ``n_chars`` is recomputed for modified texts.
    """
    deduped = remove_repeated_passages(_pack_columns(docs)).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    if "n_chars" in docs.columns:
        n_chars = when(col("n_removed") > 0, length("text")).otherwise(
            col("row.n_chars")
        )
        deduped = deduped.withColumn("row", col("row").withField("n_chars", n_chars))
    return _unpack_columns(deduped, docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its position in a training sequence."""
    return build_packing_plan(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage's output is written as Parquet to ``<output_dir>/<stage name>`` and read back.
    ``output_dir`` defaults to a new directory in the cluster's shared scratch space.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = corpus.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="folder for the result of each stage"
    )
    args = parser.parse_args()
    builder = SparkSession.builder.appName("corpus pipeline").config(
        map=SESSION_SETTINGS
    )
    run(builder.getOrCreate(), args.data, args.output)


def _pack_columns(docs: DataFrame) -> DataFrame:
    """Id and text beside a ``row`` of the other columns, safe from the names of any results."""
    return docs.select("doc_id", "text", struct("*").dropFields("text").alias("row"))


def _unpack_columns(packed_docs: DataFrame, columns: list[str]) -> DataFrame:
    row = col("row").withField("text", col("text"))
    return packed_docs.select(*(row[name].alias(name) for name in columns))


def _filter_kept_documents(docs: DataFrame, dedup_results: DataFrame) -> DataFrame:
    duplicate_ids = checkpoint_reliably(
        dedup_results.filter("NOT kept").select("doc_id")
    )
    duplicate_ids = broadcast_if_small(duplicate_ids, duplicate_ids.count())
    deduped = corpus.deduplicate_by_doc_id(_pack_columns(docs)).join(
        duplicate_ids, "doc_id", "left_anti"
    )
    return _unpack_columns(deduped, docs.columns)


if __name__ == "__main__":
    main()
