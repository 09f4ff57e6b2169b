import random
import zlib
from itertools import accumulate, combinations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pedalcast.llm import queries
from pedalcast.llm.segments import Segment, find_maximal_segments
from pedalcast.llm.toxicity import fit_toxicity
from tests.llm.builders import (
    collect_by_id,
    make_documents_df,
    read_sample_table,
    text,
    generate_words,
    write_tables,
)

# Synthetic stand-ins for toxic words.
TOXIC_WORDS = ["grumph", "zzorkish", "zzorked"]


def find_max_scoring_segments(prefix_sums, start, end):
    """Find the highest-scoring segment (shortest on ties), then recurse on both sides of it."""
    spans = combinations(range(start, end + 1), 2)
    best_score, _, a, b = max(
        ((prefix_sums[b] - prefix_sums[a], a - b, a, b) for a, b in spans),
        default=[0] * 4,
    )
    if best_score <= 0:
        return []
    return [
        *find_max_scoring_segments(prefix_sums, start, a),
        (a, b),
        *find_max_scoring_segments(prefix_sums, b, end),
    ]


@settings(deadline=None, max_examples=500, database=None, derandomize=True)
@given(st.lists(st.integers(-5, 5), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    prefix_sums = list(accumulate(scores, initial=0))
    positive_segments = [
        Segment(n, n + 1, *prefix_sums[n : n + 2])
        for n, score in enumerate(scores)
        if score > 0
    ]
    assert [
        segment[:2] for segment in find_maximal_segments(positive_segments)
    ] == find_max_scoring_segments(prefix_sums, 0, len(scores))


def test_detects_each_short_toxic_passage_in_long_document(spark):
    texts = [generate_words(60, n) for n in range(300)]
    for n in range(0, 300, 5):
        texts[n][10:50:13] = random.Random(n).choices(TOXIC_WORDS, k=4)
    labels_df = spark.range(300).selectExpr("id AS doc_id", "int(id % 5 = 0) AS toxic")
    model = fit_toxicity(make_documents_df(spark, map(" ".join, texts)), labels_df)

    clean_text = text(20_000, "calm")
    toxic_text = (
        f"{clean_text} Grumph, «grumph» zzorked! {clean_text} zzorking ZZORKERS grumph"
    )
    clean, toxic, empty = collect_by_id(
        model.score(make_documents_df(spark, [clean_text, toxic_text, None]))
    ).values()
    assert [passage[:2] for passage in toxic.passages] == [
        (20_000, 20_003),
        (40_003, 40_006),
    ]
    assert clean.passages == empty.passages == []
    assert 0 < empty.score == clean.score < 0.1 and toxic.score > 0.7


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    documents, labels = (
        read_sample_table(sample_dir, name, "sf0.01")
        for name in ("documents", "labels")
    )
    true_labels = dict(zip(labels["doc_id"].to_pylist(), labels["toxic"].to_pylist()))
    held_out_ids = {n for n in true_labels if zlib.crc32(str(n).encode()) % 3 == 1}
    corrupted_labels = {
        "doc_id": list(true_labels),
        "toxic": [true_labels[n] ^ (n in held_out_ids) for n in true_labels],
    }
    data_dir = write_tables(
        tmp_path, documents=documents, labels=pa.table(corrupted_labels)
    )

    predictions = collect_by_id(queries.toxicity_scores(spark, data_dir))
    assert len(predictions) == documents.num_rows
    assert {n for n in true_labels if predictions[n].held_out} == held_out_ids
    assert all(row.predicted == (row.score >= 0.7) for row in predictions.values())
    toxic_ids = {n for n in held_out_ids if true_labels[n]}
    flagged_ids = {n for n in held_out_ids if predictions[n].predicted}
    assert len(toxic_ids & flagged_ids) >= max(
        0.7 * len(toxic_ids), 0.9 * len(flagged_ids)
    )
