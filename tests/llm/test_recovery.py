"""Stages that Spark recomputes must be consistent with the output of their first attempt."""

from concurrent.futures import ThreadPoolExecutor

import corpus_pipeline
from pedalcast.llm import queries
from tests.comparison import assert_same_table
from tests.llm.losses import losing_shuffle_outputs

JOBS = [corpus_pipeline.run, queries.exact_dedup, queries.line_dedup]


def test_results_are_unchanged_after_shuffle_output_loss(
    spark, sample_dir, many_partitions
):
    def run_jobs():
        with ThreadPoolExecutor() as pool:
            return list(pool.map(lambda job: job(spark, sample_dir).toArrow(), JOBS))

    baseline = run_jobs()
    with losing_shuffle_outputs(spark) as injected_failures:
        recovered = run_jobs()
    assert len(injected_failures) > 20
    for actual, expected in zip(recovered, baseline, strict=True):
        assert expected.num_rows
        assert_same_table(actual, expected)
