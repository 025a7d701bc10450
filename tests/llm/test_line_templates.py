"""Tests for line deduplication on synthetic boilerplate and against a pure-Python reference."""

import math
import random
from collections import Counter, defaultdict

import pytest

from lakegauge.llm.line_templates import (
    TemplateTreeConfig,
    drop_recurring_lines,
    find_recurring_templates,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_clashing_columns_preserved,
    make_documents,
    prose,
    with_clashing_columns,
    words_of,
)
from tests.support import assert_rows


def reference_line_shape(line: str) -> tuple[tuple, tuple]:
    tokens = words_of(line)
    masked = ["<*>" if any(map(str.isdigit, token)) else token for token in tokens]
    return (len(tokens), *masked[:2]), tuple(
        tokens if set(masked) == {"<*>"} else masked
    )


def reference_drop_recurring_lines(texts: list[str], min_documents: int) -> list[str]:
    shapes = {reference_line_shape(line) for text in texts for line in text.split("\n")}
    field_counts = Counter(
        (leaf, field) for leaf, tokens in shapes for field in enumerate(tokens)
    )

    def get_template(line: str) -> tuple:
        leaf, tokens = reference_line_shape(line)
        ranked_fields = sorted(
            enumerate(tokens), key=lambda field: -field_counts[leaf, field]
        )
        return leaf, frozenset(ranked_fields[: math.ceil(len(tokens) * 70 / 100)])

    texts_by_template = defaultdict(set)
    for text in texts:
        for line in filter(words_of, text.split("\n")):
            texts_by_template[get_template(line)].add(text)
    return [
        "\n".join(
            line
            for line in text.split("\n")
            if len(texts_by_template[get_template(line)]) < min_documents
        )
        for text in texts
    ]


def collect_cleaned_texts(spark, texts: list[str], **options) -> list[str]:
    return [
        row.text
        for row in sorted(
            drop_recurring_lines(
                make_documents(spark, enumerate(texts)), **options
            ).collect()
        )
    ]


def test_masks_variable_fields_and_preserves_other_lines(spark):
    bodies = [f"{prose(seed, 30)}\n\n  indented {'abcd'[seed]}\r" for seed in range(4)]
    texts = [
        f"Posted by {name} in the news on {day}.5.2024\n{body}\n{day}7 readers  liked https://{name}.example/"
        for day, (name, body) in enumerate(zip(["ann", "bo", "cy", "di"], bodies))
    ]
    assert collect_cleaned_texts(spark, texts) == bodies
    templates_df = find_recurring_templates(make_documents(spark, enumerate(texts)))
    assert_rows(
        templates_df,
        [("Posted by <*> in the news on <*>", 4), ("<*> readers liked <*>", 4)],
    )


def test_template_frequency_counts_distinct_texts_only(spark):
    texts = [
        "copied\ncopied\ncopied",
        *["copied\ntwice"] * 5,
        "twice\n1 2 3",
        "4 5 6",
        "7 8 9",
    ]
    assert (
        collect_cleaned_texts(spark, texts, tree=TemplateTreeConfig(min_documents=3))
        == texts
    )
    assert collect_cleaned_texts(
        spark, texts, tree=TemplateTreeConfig(min_documents=2)
    ) == [*[""] * 6, "1 2 3", "4 5 6", "7 8 9"]


def test_drops_lines_of_any_length_shared_by_two_distinct_texts(spark):
    passage = prose(0, 150, line_words=150)
    duplicate_text = f"{prose(1, 30)}\nrefrain\nrefrain"
    texts = [
        f"{passage}\nfirst\nThanks\nPage 1",
        *[f"Page 2\nThanks\nsecond\n{passage}"] * 3,
        duplicate_text,
        duplicate_text,
    ]
    assert collect_cleaned_texts(spark, texts) == [
        "first",
        *["second"] * 3,
        duplicate_text,
        duplicate_text,
    ]


def test_keep_first_retains_shared_lines_in_text_with_lowest_doc_id(spark):
    rows = [
        (doc_id, f"shared by all\n{body}")
        for doc_id, body in [(None, "a"), (9, "b"), (4, "c"), (7, "c")]
    ]
    result_df = drop_recurring_lines(make_documents(spark, rows), keep_first=True)
    assert_rows(result_df, [(None, "a", 1), (9, "b", 1), (*rows[2], 0), (*rows[3], 0)])


@pytest.mark.usefixtures("at_scale")
@pytest.mark.parametrize("max_ordinary_leaf", [5, 10_000])
@pytest.mark.parametrize("min_documents", [2, 3])
def test_skewed_and_regular_leaves_match_reference(
    spark, monkeypatch, max_ordinary_leaf, min_documents
):
    monkeypatch.setattr(
        "lakegauge.llm.line_templates.MAX_ORDINARY_LEAF", max_ordinary_leaf
    )
    rng = random.Random(0)

    def make_random_line() -> str:
        suffix_tokens = rng.choices(
            ["a", "b", "c", "d", "e", "f", "1", "22"],
            [9, 5, 3, 2, 2, 2, 1, 1],
            k=rng.choice([0, 2, 9]),
        )
        return " ".join(
            rng.choice([["hot", "leaf"], ["hot", "leaf"], []]) + suffix_tokens
        )

    texts = ["\n".join(make_random_line() for _ in range(4)) for _ in range(300)]
    expected = reference_drop_recurring_lines(texts, min_documents)
    assert 0.2 < sum(map(len, expected)) / sum(map(len, texts)) < 0.8
    assert (
        collect_cleaned_texts(
            spark, texts, tree=TemplateTreeConfig(min_documents=min_documents)
        )
        == expected
    )


@pytest.mark.usefixtures("at_scale")
def test_preserves_edge_case_rows_and_input_columns(spark):
    rows_with_footer = [
        (doc_id, text and f"{text}\nthe footer") for doc_id, text in EDGE_CASE_ROWS
    ]
    result_df = drop_recurring_lines(
        with_clashing_columns(make_documents(spark, rows_with_footer))
    )
    expected = [(doc_id, text, int(bool(text))) for doc_id, text in EDGE_CASE_ROWS]
    assert_rows(result_df.select("doc_id", "text", "n_dropped_lines"), expected)
    assert_clashing_columns_preserved(result_df)


def test_rejects_min_documents_below_two():
    with pytest.raises(ValueError, match="two documents"):
        TemplateTreeConfig(min_documents=1)
