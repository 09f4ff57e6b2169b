import random

import pytest

from pedalcast.llm import queries
from pedalcast.llm.count_min import CountMin
from pedalcast.llm.statements import SUBSTRING_DEDUP_SQL
from pedalcast.llm.substring_dedup import remove_repeated_passages
from tests.builders import collect_sorted_tuples
from tests.comparison import assert_same_table
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    run_sql,
    read_sample_texts,
    make_documents_table,
    text,
    write_tables,
)


def test_removed_words_match_brute_force(spark, sample_dir, tmp_path):
    boundary_texts = [
        f"a{n}-{m} {text(n, n)} z{n}-{m}" for n in (49, 50, 51) for m in range(2)
    ]
    intra_doc_repeats = [f"{text(60, 'own')} " * 3, "same " * 200, "same " * 60]
    shared_suffix_texts = [
        f"{text(n, n + 0.5)}\n{text(70, 'common')}" for n in range(80)
    ]
    long_texts = [
        text(30_000, "long"),
        "x " + text(29_000, "long").replace(" ", "\r\n"),
    ]
    texts = [
        *boundary_texts,
        *intra_doc_repeats,
        *shared_suffix_texts,
        *long_texts,
        *EDGE_CASE_TEXTS,
        *read_sample_texts(sample_dir),
    ]
    documents = make_documents_table(texts)

    actual = queries.substring_dedup(
        spark, write_tables(tmp_path, documents=documents)
    ).toArrow()
    assert_same_table(actual, run_sql(SUBSTRING_DEDUP_SQL, documents=documents))
    assert actual.sort_by("doc_id")["n_removed"].to_pylist()[:9] == [
        0,
        0,
        0,
        50,
        0,
        51,
        0,
        0,
        60,
    ]


@pytest.mark.parametrize(
    ("window", "sketch"), [(1, None), (7, None), (8, CountMin(2, 3))]
)
def test_results_are_exact_across_window_sizes_and_with_saturated_sketch(
    spark, window, sketch
):
    rng = random.Random(window)
    texts = [rng.choices("abc", k=rng.randrange(40)) for _ in range(90)]
    docs_df = make_documents_df(spark, map(" ".join, texts))
    seen = set()
    for words, row in zip(
        texts, collect_by_id(remove_repeated_passages(docs_df, window, sketch)).values()
    ):
        windows = {
            idx: tuple(words[idx : idx + window])
            for idx in range(len(words) - window + 1)
        }
        expected_removed = {
            idx + n for idx in windows if windows[idx] in seen for n in range(window)
        }
        assert row.text.split() == [
            word for idx, word in enumerate(words) if idx not in expected_removed
        ]
        assert {
            start + n for start, length in row.removed for n in range(length)
        } == expected_removed
        seen.update(windows.values())


def test_preserves_whitespace_in_remaining_text(spark):
    texts = {
        -5: "a b c",
        1: " x\n\na b\tc\ny  z\n",
        2: "x a b c ",
        3: None,
        4: " u  v ",
    }
    assert collect_sorted_tuples(
        remove_repeated_passages(make_documents_df(spark, texts), window=3)
    ) == [
        (-5, "a b c", 3, 0, []),
        (1, " x\n\ny  z\n", 6, 3, [(1, 3)]),
        (2, "", 4, 4, [(0, 4)]),
        (3, None, 0, 0, []),
        (4, " u  v ", 2, 0, []),
    ]
