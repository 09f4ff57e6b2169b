"""Queries that run the corpus operators with default settings on a data directory's tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    sha2,
    size,
    trim,
)

from pedalcast.errors import MissingInputError
from pedalcast.llm import bpe, corpus
from pedalcast.llm.corpus import read_table
from pedalcast.llm.embedding_dedup import find_embedding_duplicates
from pedalcast.llm.exact_dedup import find_exact_duplicates
from pedalcast.llm.licenses import scan_licenses
from pedalcast.llm.line_dedup import remove_repeated_lines
from pedalcast.llm.near_dedup import find_near_duplicates
from pedalcast.llm.packing import pack_pieces
from pedalcast.llm.pieces import tokenize_into_pieces
from pedalcast.llm.quality import fit_quality
from pedalcast.llm.substring_dedup import remove_repeated_passages
from pedalcast.llm.toxicity import fit_toxicity

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2
TOXIC_SCORE = 0.7


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise MissingInputError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by five-word shingles, at Jaccard similarity >= 0.75."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents; return word counts and a text hash."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    normalized_text = trim(corpus.normalize_whitespace(coalesce("text", lit(""))))
    return remove_repeated_passages(docs).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove blocks of lines that also appear in earlier documents."""
    deduplicated = remove_repeated_lines(read_table(spark, data_dir, "documents"))
    return deduplicated.select("doc_id", "n_lines", "n_removed", "text")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded text."""
    ranks = bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir))
    round_tripped = bpe.Codec(spark, ranks).round_trip(
        read_table(spark, data_dir, "documents")
    )
    return round_tripped.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses and rights statements mentioned in each document."""
    return scan_licenses(read_table(spark, data_dir, "documents")).drop("detections")


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document piece a position in a 1,024-token training sequence."""
    return build_packing_plan(read_table(spark, data_dir, "documents"))


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack ``docs``, replacing each piece's token ids with a checksum."""
    tokenizer_path = tokenizer_file("byte_bpe_50k.json", tokenizer_dir)
    pieces = tokenize_into_pieces(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate vectors that share a label, at cosine similarity >= 0.93."""
    return find_embedding_duplicates(read_table(spark, data_dir, "embeddings"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity, holding out a third of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~_is_held_out())
    )
    return model.score(docs).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
        size("passages").alias("n_passages"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained without labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return fit_quality(docs).score(docs).drop("text")


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical after whitespace normalization, and add the text hash."""
    docs = read_table(spark, data_dir, "documents")
    digest = sha2(corpus.normalize_whitespace("text"), 256).alias("text_sha256")
    return find_exact_duplicates(docs).join(
        corpus.select_texts(docs).select("doc_id", digest), "doc_id"
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 3 == 1
