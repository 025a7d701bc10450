"""Tests for text statistics against a pure-Python reference, and for decision list learning."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit

from lakegauge.llm.examples import LabelledDocuments
from lakegauge.llm.queries import is_held_out, rule_verdicts
from lakegauge.llm.rules import (
    RATIOS,
    Condition,
    DecisionList,
    apply_rules,
    fit_sequential_covering,
    learn_rules,
)
from lakegauge.llm.text_statistics import text_counts
from lakegauge.sources.tables import load_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_clashing_columns_preserved,
    make_documents,
    prose,
    with_clashing_columns,
    with_symbols,
    words_of,
)
from tests.support import assert_rows, get_executed_plan


def reference_counts(text: str | None) -> dict[str, int]:
    text, words = text or "", words_of(text)
    lines = [line for line in text.split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "n_distinct_words": len(set(words)),
        "n_lines": len(lines),
        "n_capitals": sum(map(str.isupper, text)),
        "n_digits": sum(char in "0123456789" for char in text),
    }


def make_numbered_words(start: int, end: int) -> str:
    return " ".join(f"w{i}" for i in range(start, end))


def rejected(rules: DecisionList, ratios: np.ndarray) -> np.ndarray:
    return np.any(
        [
            np.all([condition.holds(ratios) for condition in rule], axis=0)
            for rule in rules.rules
        ],
        axis=0,
    )


def test_text_counts_match_reference(spark):
    rng = random.Random(0)
    texts = [text for _, text in EDGE_CASE_ROWS] + [
        "a " * 8,
        "a " * 9,
        "x\n\nx\n \n \nx \nx\r",
        "<#|>",
        "ab c " * 20_000,
    ]
    texts += [
        "".join(rng.choices(["a ", "a ", "b ", "a\n", "ab\t"], k=rng.randrange(80)))
        for _ in range(300)
    ]
    rows = (
        make_documents(spark, enumerate(texts))
        .select(text_counts(col("text")))
        .collect()
    )
    assert [counts.asDict() for (counts,) in rows] == [
        reference_counts(text) for text in texts
    ]


def test_base_rule_boundary_values(spark):
    repeated_phrase = f"{make_numbered_words(0, 9)} {make_numbered_words(0, 9)}"
    texts = [
        None,
        make_numbered_words(0, 19),
        make_numbered_words(0, 20),
        f"{repeated_phrase} {make_numbered_words(9, 51)}",
        f"{repeated_phrase} {make_numbered_words(9, 50)}",
    ]
    verdicts = (
        apply_rules(make_documents(spark, enumerate(texts)), DecisionList())
        .select("base_failed", "kept")
        .collect()
    )
    assert verdicts == [
        (True, False),
        (True, False),
        (False, True),
        (False, True),
        (True, False),
    ]


def test_first_matching_rule_takes_precedence(spark):
    symbol_ratio_idx, uppercase_ratio_idx = (
        RATIOS.index(ratio)
        for ratio in [("n_symbols", "n_words"), ("n_capitals", "word_chars")]
    )
    high_symbol_ratio = Condition(symbol_ratio_idx, True, 1.0)
    rules = DecisionList(
        (
            (high_symbol_ratio, Condition(uppercase_ratio_idx, False, 1e-05)),
            (high_symbol_ratio,),
        )
    )
    noisy_text = with_symbols(prose(0, 50))
    verdicts_df = apply_rules(
        make_documents(
            spark, enumerate([prose(0, 50), noisy_text, noisy_text.upper(), "## ##"])
        ),
        rules,
    )
    assert verdicts_df.select("rejected_by", "kept").collect() == [
        (None, True),
        (1, False),
        (2, False),
        (0, False),
    ]


@pytest.mark.parametrize("noise", [0.0, 0.05])
def test_sequential_covering_recovers_true_rules_despite_label_noise(noise):
    rng = np.random.default_rng(0)
    ratios = rng.random((8000, len(RATIOS)))
    is_low_quality = (ratios[:, 0] > 0.85) | (
        (ratios[:, 2] > 0.6) & (ratios[:, 3] <= 0.3)
    )
    rules = fit_sequential_covering(
        ratios[:4000],
        is_low_quality[:4000] ^ (rng.random(4000) < noise),
        min_precision=0.8,
        min_support=10,
    )
    assert (rejected(rules, ratios[4000:]) == is_low_quality[4000:]).mean() > 0.99
    assert sorted(
        sorted({condition.ratio for condition in rule}) for rule in rules.rules[:2]
    ) == [[0], [2, 3]]


def test_learns_no_rules_from_random_labels():
    rng = np.random.default_rng(0)
    assert (
        fit_sequential_covering(
            rng.random((3000, len(RATIOS))), rng.random(3000) < 0.2, 0.8, 2
        )
        == DecisionList()
    )


@pytest.mark.parametrize(
    "labels", [[], [(6, 1)], [(6, 0), (-(2**63), 0)], [(None, 0), (6, None)]]
)
def test_falls_back_to_base_rule_when_a_class_is_missing(spark, labels):
    labels_df = spark.createDataFrame(labels, "doc_id bigint, quality int")
    assert (
        learn_rules(LabelledDocuments(make_documents(spark, EDGE_CASE_ROWS), labels_df))
        == DecisionList()
    )


def test_handles_edge_cases_without_python_udfs_or_shuffles(spark):
    docs_df = with_clashing_columns(make_documents(spark, EDGE_CASE_ROWS)).withColumns(
        {"N_WORDS": lit("x"), "kept": lit(1)}
    )
    accepted_df = apply_rules(docs_df, DecisionList()).filter("kept")
    assert_rows(accepted_df.select("doc_id"), [(6,), (6,), (6,), (None,), (-(2**63),)])
    assert_clashing_columns_preserved(accepted_df)
    plan = get_executed_plan(accepted_df)
    assert (
        plan.count("xxhash64") == 1 and "Python" not in plan and "Exchange" not in plan
    )
    assert apply_rules(make_documents(spark, []), DecisionList()).collect() == []


def test_learned_rules_generalize_to_held_out_documents(spark, medium_dir):
    verdicts_df = rule_verdicts(spark, medium_dir).filter(
        is_held_out(col("doc_id")) & ~col("base_failed")
    )
    labelled_df = verdicts_df.join(load_table(spark, medium_dir, "labels"), "doc_id")
    pass_rate = dict(
        labelled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rate[1] > 0.97 and pass_rate[0] < 0.2
