"""Builders for small synthetic corpora. All words, including profanity, are invented for tests."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

SYLLABLES = "ba be bo da di du fa fe ka ké ko la li lü ma mi mo na ne ra ri ro sa so ta ti".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "ONE",
    " one ",
    "two  words\n",
    "Two words",
    "Éa b c d e",
    "éa b c d e",
    "no\xa0break\x1cnor\x85here \0 nul",
    "😀 日本語のテキスト it's <|endoftext|> 12,345",
]


def generate_words(n_words, seed):
    """Generate ``n_words`` random words whose bigrams are unlikely to occur elsewhere."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def text(n_words, seed):
    return " ".join(generate_words(n_words, seed))


def generate_prose(n_words, seed):
    """Generate capitalized nine-word sentences, each ending in a period."""
    words = generate_words(n_words, seed)
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, n_words, 9)
    )


def make_documents_table(texts):
    """Build an Arrow table of documents, using dict keys or zero-based positions as IDs."""
    texts = texts if isinstance(texts, dict) else dict(enumerate(texts))
    ids = pa.array(list(texts), pa.int64())
    values = pa.array(texts.values(), pa.string())
    return pa.table({"doc_id": ids, "text": values})


def make_documents_df(spark, texts):
    return spark.createDataFrame(make_documents_table(texts)).repartition(3, "doc_id")


def write_tables(data_dir, **tables):
    """Write each table round-robin across three Parquet files and return the data directory."""
    for name, table in tables.items():
        path = Path(data_dir, f"{name}.parquet")
        path.mkdir(parents=True)
        for part in range(3):
            row_indices = pa.array(range(part, table.num_rows, 3), pa.int64())
            pq.write_table(table.take(row_indices), path / f"{part}.parquet")
    return str(data_dir)


def read_sample_table(sample_dir, name, scale="sf0.001"):
    return pq.read_table(Path(sample_dir).with_name(scale) / f"{name}.parquet")


def read_sample_texts(sample_dir):
    return read_sample_table(sample_dir, "documents")["text"].to_pylist()


def run_sql(sql, **tables):
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(name, table)
        return pa.table(connection.sql(sql))


def collect_by_id(df, id_col="doc_id"):
    rows = df.collect()
    assert len({row[id_col] for row in rows}) == len(rows)
    return {row[id_col]: row for row in sorted(rows, key=lambda row: row[id_col])}
