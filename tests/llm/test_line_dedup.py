import random
from collections import Counter, defaultdict
from itertools import combinations

from hypothesis import given, settings
from hypothesis import strategies as st

from pedalcast.llm import queries
from pedalcast.llm.line_dedup import OverlapConfig, remove_repeated_lines
from pedalcast.llm.patience import find_common_blocks
from tests.builders import collect_sorted_tuples
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    read_sample_texts,
    make_documents_table,
    text,
    write_tables,
)

A, B, C, D, E = (text(20, seed) for seed in "ABCDE")


def is_subsequence(candidate, sequence):
    remaining = iter(sequence)
    return all(item in remaining for item in candidate)


def find_duplicate_lines_brute_force(documents, boilerplate_min_docs=10):
    """Yield the line indices to remove from each document, checking all matches in earlier ones."""
    doc_frequency = Counter(line for lines in documents for line in set(lines) if line)
    occurrences = defaultdict(list)
    for doc_id, lines in enumerate(documents):
        removed, starts = set(), {}
        for idx, line in enumerate(lines):
            starts = {
                (other_id, n): starts.get((other_id, n - 1), idx)
                for other_id, n in occurrences[line]
            }
            block = range(min(starts.values(), default=idx + 1), idx + 1)
            if sum(len(lines[n]) for n in block) >= 50:
                removed.update(block)
            elif block and doc_frequency[line] >= boilerplate_min_docs:
                removed.add(idx)
        for idx, line in enumerate(lines):
            occurrences[line].append((doc_id, idx))
        yield removed


@settings(deadline=None, database=None, derandomize=True)
@given(st.permutations("abcdefg"), st.permutations("cdefghi"))
def test_unique_lines_align_as_longest_common_subsequence(earlier, later):
    aligned = [
        later[idx] for block in find_common_blocks(earlier, later) for idx in block
    ]
    assert is_subsequence(aligned, earlier)
    assert not any(
        is_subsequence(candidate, earlier)
        for candidate in combinations(later, len(aligned) + 1)
    )


@settings(deadline=None, database=None, derandomize=True)
@given(st.text("abcde"), st.text("abcde"))
def test_common_blocks_occur_in_order_in_earlier_sequence(earlier, later):
    end = 0
    for block in find_common_blocks(earlier, later):
        end = earlier.index(later[block.start : block.stop], end) + len(block)


def test_repeated_lines_align_only_when_adjacent_to_unique_line():
    assert find_common_blocks("x}}a}y}z", "p}}a}q}}r") == [range(1, 5)]


def test_removes_aligned_blocks_from_later_document(spark):
    documents = [
        [A, "", "ok", B, C],
        ["new", f"  {A}\r", "", "ok", B, D, "ok"],
        [D, "own", C],
        ["ok", "a line too short for a block"],
        ["a line too short for a block"],
    ]
    deduped_df = remove_repeated_lines(
        make_documents_df(spark, map("\n".join, documents))
    )
    assert collect_sorted_tuples(
        deduped_df, "doc_id", "removed_lines", "earlier_ids"
    ) == [
        (0, [], []),
        (1, [1, 2, 3, 4], [0]),
        (2, [0, 2], [0, 1]),
        (3, [], []),
        (4, [], []),
    ]


def test_keeps_only_first_occurrence_of_frequent_block(spark):
    texts = [E, *(f"own {n}\n{E}\n{A}\n{B}" for n in range(30))]
    deduped_df = remove_repeated_lines(make_documents_df(spark, texts))
    expected = [E, f"own 0\n{A}\n{B}", *(f"own {n}" for n in range(1, 30))]
    assert collect_sorted_tuples(deduped_df, "doc_id", "text") == list(
        enumerate(expected)
    )


def test_removes_adjacent_frequent_and_rare_lines_with_different_sources(spark):
    texts = [A, B, *(f"own {n}\n{A}" for n in range(120)), f"last\n{A}\n{B}"]
    deduped_df = remove_repeated_lines(make_documents_df(spark, texts))
    assert collect_sorted_tuples(deduped_df, "doc_id", "text", "earlier_ids")[-1] == (
        122,
        "last",
        [0, 1],
    )


def test_removes_short_line_shared_by_at_least_ten_documents(spark):
    texts = [f"Log in\nown {n}\nLog in\nend {n}" for n in range(10)]
    texts += [f"Maybe\nother {n}\nMaybe" for n in range(9)]
    deduped_df = remove_repeated_lines(make_documents_df(spark, texts))
    expected = [texts[0], *(f"own {n}\nend {n}" for n in range(1, 10)), *texts[10:]]
    assert collect_sorted_tuples(deduped_df, "doc_id", "text") == list(
        enumerate(expected)
    )


def test_removes_blank_lines_only_within_aligned_blocks(spark):
    texts = [f"\nown {n}\n\nmore {n}\n\nLog in\n" for n in range(12)]
    deduped_df = remove_repeated_lines(make_documents_df(spark, texts))
    expected = [texts[0], *(f"\nown {n}\n\nmore {n}" for n in range(1, 12))]
    assert collect_sorted_tuples(deduped_df, "doc_id", "text") == list(
        enumerate(expected)
    )


def test_removes_duplicate_block_of_short_lines(spark):
    menu = "\n".join(f"item {n}" for n in range(12))
    deduped_df = remove_repeated_lines(
        make_documents_df(spark, [f"one\n{menu}", f"two\n{menu}\nend"])
    )
    assert collect_sorted_tuples(deduped_df, "doc_id", "text") == [
        (0, f"one\n{menu}"),
        (1, "two\nend"),
    ]


def test_removes_entire_block_whose_lines_first_appeared_separately(spark):
    head = "a line too short for a block"
    tail = "and one more of that kind"
    texts = [head, tail, A, "ok", f"{head}\n{tail}", f"{A}\nok"]
    texts += [f"one\n{head}\n{tail}\ntwo", f"three\n{A}\nok\nfour"]
    deduped_df = remove_repeated_lines(make_documents_df(spark, texts))
    assert collect_sorted_tuples(deduped_df, "doc_id", "text", "earlier_ids")[-2:] == [
        (6, "one\ntwo", [4]),
        (7, "three\nfour", [2, 5]),
    ]


def test_removes_all_duplicates_found_by_pairwise_alignment(spark):
    rng = random.Random(0)
    line_pool = [
        "",
        *(f"{n:02}".ljust(rng.choice([2, 19, 25, 31, 49, 50]), "x") for n in range(90)),
    ]
    documents = [rng.choices(line_pool, k=6) for _ in range(20)]
    for _ in range(80):
        excerpts = [
            lines[rng.randrange(5) :][:3] for lines in rng.choices(documents, k=2)
        ]
        documents.append([*excerpts[0], *rng.choices(line_pool, k=2), *excerpts[1]])
    no_boilerplate = OverlapConfig(boilerplate_holders=len(documents) + 1)
    deduped_df = remove_repeated_lines(
        make_documents_df(spark, map("\n".join, documents)), no_boilerplate
    )
    removed = [
        set(indices)
        for _, indices in collect_sorted_tuples(deduped_df, "doc_id", "removed_lines")
    ]
    assert removed == list(
        find_duplicate_lines_brute_force(documents, no_boilerplate.boilerplate_holders)
    )
    for (_, earlier), (doc_id, lines) in combinations(enumerate(documents), 2):
        for block in find_common_blocks(earlier, lines):
            assert sum(len(lines[idx]) for idx in block) < 50 or removed[
                doc_id
            ].issuperset(block)


def test_null_and_empty_documents_return_empty_text(spark):
    deduped_df = remove_repeated_lines(make_documents_df(spark, [None, ""]))
    assert collect_sorted_tuples(deduped_df, "doc_id", "text", "n_lines") == [
        (0, "", 0),
        (1, "", 0),
    ]


def test_line_dedup_matches_brute_force_on_sample_data(spark, sample_dir, tmp_path):
    long_doc_lines = [text(12, f"line {n}") for n in range(5000)]
    texts = [
        *read_sample_texts(sample_dir),
        *EDGE_CASE_TEXTS,
        "\n".join(long_doc_lines),
        "\n".join(long_doc_lines[::2]),
    ]
    documents = [
        [line.strip(" \t\v\f\r") for line in (t or "").split("\n")] for t in texts
    ]
    expected = []
    for doc_id, removed in enumerate(find_duplicate_lines_brute_force(documents)):
        raw_lines = texts[doc_id].split("\n") if texts[doc_id] else []
        deduped_text = "\n".join(
            line for idx, line in enumerate(raw_lines) if idx not in removed
        )
        expected.append((doc_id, len(raw_lines), len(removed), deduped_text))
    data_dir = write_tables(tmp_path, documents=make_documents_table(texts))
    assert collect_sorted_tuples(queries.line_dedup(spark, data_dir)) == expected
