import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pedalcast.llm import queries
from pedalcast.llm.license_rules import RULES, Rule
from pedalcast.llm.licenses import scan_licenses
from pedalcast.llm.statements import BASE_LICENSE_SCAN_SQL
from tests.builders import collect_sorted_tuples
from tests.comparison import assert_same_table
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    run_sql,
    read_sample_texts,
    make_documents_table,
    write_tables,
)
from tests.physical_plans import get_physical_plan

NOTICES = {
    "Licensed under CC BY-NC 4.0.": ("cc-by,cc-by-nc", ["cc-by-nc"], 1.0),
    "GNU Lesser General Public License, version 2.1": (
        "gpl,lgpl-2.1",
        ["lgpl-2.1"],
        1.0,
    ),
    "Apache License,\nVersion 2.0 / MIT licence": (
        "apache-2.0,mit",
        ["apache-2.0", "mit"],
        1.0,
    ),
    "SPDX-License-Identifier: GPL-2.0-or-later": (
        "gpl-2.0-or-later,spdx",
        ["spdx", "gpl-2.0-or-later"],
        1.0,
    ),
    "Tous droits réservés.": ("reserved", ["reserved"], 0.6),
    "ALL RIGHTS RESERVED": ("reserved", ["reserved"], 0.7),
    "Er kam mit der Bahn; the general public has a driving license": ("", [], 0.0),
}


def test_base_matches_equal_reference_sql_without_python_udfs(
    spark, sample_dir, tmp_path
):
    phrases = [
        "cc by cc_by CC-BY",
        "acc by",
        "cc byé",
        "cc\xa0by",
        "general public licenſe",
    ]
    phrases += [
        "ALL RİGHTS RESERVED",
        "é General--Public\nLicense",
        "x y cc by. " * 20_000,
    ]
    documents = make_documents_table(
        [*read_sample_texts(sample_dir), *EDGE_CASE_TEXTS, *NOTICES, *phrases]
    )
    result_df = queries.license_scan(spark, write_tables(tmp_path, documents=documents))
    expected = run_sql(BASE_LICENSE_SCAN_SQL, documents=documents)
    assert_same_table(result_df.toArrow().select(expected.column_names), expected)
    assert not re.search("Python|Pandas|Arrow|RDD", get_physical_plan(result_df))


def test_specific_licenses_suppress_nested_matches_but_keep_base_labels(spark):
    rows = collect_by_id(
        scan_licenses(make_documents_df(spark, list(NOTICES)))
    ).values()
    summaries = [
        (row.labels, [detection.label for detection in row.detections], row.score)
        for row in rows
    ]
    assert summaries == list(NOTICES.values())


def test_containment_takes_precedence_over_rule_priority(spark):
    patterns = {
        "inner": "b",
        "first": "c d",
        "twin": "c d",
        "outer": "a b c",
        "tail": "d e",
    }
    rules = [
        Rule(label, (pattern[0],), pattern, 0.5) for label, pattern in patterns.items()
    ]
    result_df = scan_licenses(
        make_documents_df(spark, ["a b c", "x a b c d e", "b d e b"]), rules
    )
    assert collect_sorted_tuples(result_df, "doc_id", "detections") == [
        (0, [(0, 3, "outer")]),
        (1, [(3, 5, "first")]),
        (2, [(0, 1, "inner"), (1, 3, "tail"), (3, 4, "inner")]),
    ]


@pytest.fixture(scope="module")
def examples():
    """Generate ``(rule, text)`` pairs in which the text matches the rule's regex."""
    rule_examples = []
    for rule in RULES:

        @settings(
            max_examples=8,
            deadline=None,
            database=None,
            derandomize=True,
            suppress_health_check=list(HealthCheck),
        )
        @given(st.from_regex(rule.pattern.replace(r"\S+", "word"), fullmatch=True))
        def collect(example):
            rule_examples.append((rule, example))

        collect()
    return rule_examples


def test_keyword_prefilter_has_no_false_negatives(examples):
    assert len({rule for rule, _ in examples}) == len(RULES) > 200
    for rule, example in examples:
        assert {*rule.keywords} & {*example.split()}, rule


def test_detects_generated_examples_for_every_rule(spark, examples):
    texts = [example for _, example in examples]
    for text, row in zip(
        texts, collect_by_id(scan_licenses(make_documents_df(spark, texts))).values()
    ):
        expected_rule = next(rule for rule in RULES if re.fullmatch(rule.pattern, text))
        assert row.detections == [(0, len(text.split()), expected_rule.label)], text


def test_rule_tables_are_not_parsed_per_row(spark):
    assert "from_json" not in get_physical_plan(
        scan_licenses(make_documents_df(spark, ["cc by"]))
    )
