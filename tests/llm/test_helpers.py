import random
import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pedalcast.llm.components import connected_components
from pedalcast.llm.corpus import bounded_sample
from pedalcast.llm.count_min import CountMin
from pedalcast.llm.words import Words, rolling_hashes
from tests.builders import collect_sorted_tuples


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.none() | st.text("aaaaaaaab é\n\x1c\0", max_size=40)))
def test_words_are_tokenized_and_hashed_without_collisions(texts):
    words = Words(pa.array(["cut off", *texts], pa.string())[1:])
    expected = [re.findall(r"[^ \t-\r]+", text or "") for text in texts]
    tokens = words.strings().to_pylist()
    hashes = words.hashes().tolist()
    assert words.counts.tolist() == list(map(len, expected))
    assert tokens == sum(expected, [])
    assert len({*zip(tokens, hashes)}) == len({*tokens}) == len({*hashes})


def test_rolling_hashes_match_only_for_equal_windows():
    values = np.random.default_rng(0).integers(2, size=3000).astype(np.uint64)
    for width in (1, 5, 8, 11):
        windows = [
            values[start : start + width].tobytes()
            for start in range(len(values) - width + 1)
        ]
        hashes = rolling_hashes(values, width).tolist()
        assert (
            len({*zip(windows, hashes, strict=True)})
            == len({*windows})
            == len({*hashes})
        )


def test_connected_components_handles_path_and_star_graphs_across_tasks(spark):
    path = random.Random(0).sample(range(-40, 40), 80)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(400, 480)),
        (7000, 7000),
    ]
    edges_df = spark.createDataFrame(edges * 2, "node long, parent long").repartition(4)
    assert collect_sorted_tuples(connected_components(edges_df, links_per_task=80)) == [
        *((node, -40) for node in range(-39, 40)),
        *((node, 400) for node in (*range(401, 480), 500)),
    ]


def test_count_min_finds_all_duplicate_keys_with_few_false_positives(
    spark, many_partitions
):
    key_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 300 = 1 THEN id % 15000 ELSE id END AS key"
    df = spark.range(0, 30_000, 1, 4).selectExpr(key_expr, "id")
    duplicate_ids = {n for n in range(30_000) if n % 3 == 0 or n % 300 == 1}
    sketch = CountMin.sized_for(20_000, 5)
    candidate_ids = [
        n
        for (n,) in collect_sorted_tuples(sketch.estimated_repeats(df, iter, "id long"))
    ]
    assert len(candidate_ids) == len({*candidate_ids}) < len(duplicate_ids) + 100
    assert duplicate_ids <= {*candidate_ids}


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        collect_sorted_tuples(bounded_sample(spark.range(0, 900, 1, n), "id", 900, 100))
        for n in (1, 7)
    ]
    assert samples[0] == samples[1] and 70 < len(samples[0]) <= 100
    assert bounded_sample(spark.range(50), "id", 50, 100).count() == 50
