"""License detection with prioritized regex rules, using only built-in Spark SQL functions.

Each document is matched only against rules whose keywords it contains. Text is never shuffled:
matches are reduced to word intervals in the task that reads the text.
"""

import json
from collections import defaultdict
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    arrays_zip,
    bool_and,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    desc,
    explode_outer,
    flatten,
    from_json,
    length,
    lit,
    map_keys,
    posexplode_outer,
    regexp_extract_all,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from pedalcast.llm import corpus
from pedalcast.llm.license_rules import RULES, Rule

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_RULE_SCHEMA = (
    "struct<label: string, pattern: string, confidence: double, base: boolean>"
)


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Detect the license statements in each document. Earlier ``rules`` take priority.

    Words are runs of digits, letters and non-ASCII characters, indexed from 0. Output columns:

    - ``doc_id`` and ``n_words``;
    - ``n_base``, ``first_word``, ``last_word`` and ``base_labels``: the number of base rule
      matches, their minimum and maximum start, and their labels, all before suppression;
    - ``detections``: the matches that survive suppression. A match is suppressed if it is nested
      in another match, or if it overlaps a higher-priority match that is not itself nested;
    - ``labels``: the labels of both the base matches and the detections;
    - ``score``: the highest confidence among the detections.

    Labels are distinct, sorted and comma-separated. A text that is null or has no matches gets
    empty labels, null starts and score 0. Rows with a null id are dropped, and the rest are
    deduplicated by id.
    """
    flagged_matches = _flag_surviving_matches(
        _find_matches(_prefilter_by_keyword(corpus.select_texts(docs), rules))
    )
    is_base_match = col("base") & col("start").isNotNull()
    is_detection = col("stands")

    def collect_labels(condition: Column) -> Column:
        return array_join(sort_array(collect_set(when(condition, col("label")))), ",")

    return flagged_matches.groupBy("doc_id", "n_words").agg(
        count_if(is_base_match).alias("n_base"),
        F.min(when(is_base_match, col("start"))).alias("first_word"),
        F.max(when(is_base_match, col("start"))).alias("last_word"),
        collect_labels(is_base_match).alias("base_labels"),
        collect_labels(is_base_match | is_detection).alias("labels"),
        F.max(when(is_detection, col("confidence")).otherwise(0.0)).alias("score"),
        sort_array(
            collect_list(when(is_detection, struct("start", "end", "label")))
        ).alias("detections"),
    )


def _prefilter_by_keyword(texts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Pair each document's ``spaced`` words with each rule its keywords trigger, or a null rule."""
    priorities_by_keyword = defaultdict(list)
    for priority, rule in enumerate(rules):
        for keyword in rule.keywords:
            priorities_by_keyword[keyword].append(priority)
    # Every word is preceded by one space. A match includes the space before its first word.
    anchored_rules = [
        rule._replace(pattern=f" (?:{rule.pattern})(?= )")._asdict() for rule in rules
    ]
    rule_table = from_json(lit(json.dumps(anchored_rules)), f"array<{_RULE_SCHEMA}>")
    keyword_index = from_json(
        lit(json.dumps(priorities_by_keyword)), "map<string, array<int>>"
    )

    lowercased = translate("text", ascii_uppercase, ascii_lowercase)
    keywords = array_intersect("words", map_keys(keyword_index))
    candidate_priorities = array_distinct(
        flatten(transform("keywords", lambda word: keyword_index[word]))
    )
    spaced_text = concat(lit(" "), array_join("words", " "), lit(" "))
    return (
        texts.select(
            "doc_id",
            regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0).alias("words"),
        )
        .withColumns({"n_words": size("words").cast("long"), "keywords": keywords})
        .withColumn("spaced", when(size("keywords") > 0, spaced_text))
        .select(
            "doc_id",
            "n_words",
            "spaced",
            explode_outer(candidate_priorities).alias("priority"),
        )
        .withColumn("rule", rule_table[col("priority")])
        .select("doc_id", "n_words", "spaced", "priority", "rule.*")
    )


def _find_matches(candidates: DataFrame) -> DataFrame:
    """Return one row per match with its word interval ``[start, end)``, or nulls if none match."""

    def count_words(segments: Column) -> Column:
        return transform(segments, lambda s: length(s) - length(replace(s, lit(" "))))

    match_sizes = count_words(regexp_extract_all("spaced", col("pattern"), 0))
    gap_sizes = F.slice(count_words(split("spaced", col("pattern"))), 1, size("sizes"))
    steps = when(size("sizes") > 0, arrays_zip(gap_sizes.alias("gaps"), "sizes"))
    cumulative_window = Window.partitionBy("doc_id", "priority").orderBy("number")
    return (
        candidates.withColumn("sizes", match_sizes)
        .select("*", posexplode_outer(steps).alias("number", "step"))
        .drop("spaced", "pattern", "sizes")
        .repartition("doc_id")
        .withColumn(
            "end", F.sum(col("step.gaps") + col("step.sizes")).over(cumulative_window)
        )
        .withColumn("start", col("end") - col("step.sizes"))
    )


def _flag_surviving_matches(matches: DataFrame) -> DataFrame:
    """Add a ``stands`` column that flags the matches that survive overlap suppression."""
    outer_first_window = Window.partitionBy("doc_id").orderBy(
        "start", desc("end"), "priority"
    )
    max_previous_end = F.max("end").over(
        outer_first_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    eligible_priority = when(
        col("end") > coalesce(max_previous_end, lit(0)), col("priority")
    )
    best_priority = F.min("claim").over(Window.partitionBy("doc_id", "word"))
    match_window = Window.partitionBy("doc_id", "priority", "start")
    return (
        matches.withColumn("claim", eligible_priority)
        .withColumn("word", explode_outer(sequence("start", col("end") - 1)))
        .withColumn("wins", col("claim") == best_priority)
        .withColumn("stands", bool_and("wins").over(match_window))
        .filter(col("word").eqNullSafe(col("start")))
    )
