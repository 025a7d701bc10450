"""Tests for the k-NN quality classifier: parity with brute-force search and held-out accuracy."""

import numpy as np
import pytest
from pyspark.sql.functions import col, length, lit, when

from lakegauge.llm.classifier import fit_classifier, with_quality_score
from lakegauge.llm.examples import LabelledDocuments
from lakegauge.llm.queries import is_held_out, quality_scores
from lakegauge.sources.tables import load_table, table_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_clashing_columns_preserved,
    make_documents,
    prose,
    with_clashing_columns,
    with_symbols,
)
from tests.support import assert_rows, get_executed_plan


def make_labelled_documents(
    spark, texts: list[str | None], labels: list[int | None]
) -> LabelledDocuments:
    labels_df = spark.createDataFrame(
        list(enumerate(labels)), "doc_id bigint, quality int"
    )
    return LabelledDocuments(
        with_clashing_columns(make_documents(spark, enumerate(texts))),
        with_clashing_columns(labels_df),
    )


def collect_quality_scores(
    spark, texts: list[str | None], model, **options
) -> list[float]:
    return [
        row.score
        for row in with_quality_score(
            make_documents(spark, enumerate(texts)), model, **options
        ).collect()
    ]


@pytest.fixture(scope="module")
def model(spark):
    clean_texts = [prose(seed, 50 + 5 * seed) for seed in range(100, 130)]
    noisy_texts = [
        *map(with_symbols, clean_texts[:15]),
        *(text[:60] * 30 for text in clean_texts[15:]),
    ]
    return fit_classifier(
        make_labelled_documents(
            spark, [*clean_texts, *noisy_texts, None], [1] * 30 + [0] * 30 + [1]
        )
    )


def test_scores_match_brute_force_knn(spark):
    texts = [prose(seed, 30) for seed in range(300)]
    labels = [seed % 2 for seed in range(300)]
    examples = make_labelled_documents(spark, texts, labels)
    model = fit_classifier(examples, dimensions=16)
    expected = {}
    for example, vector in zip(examples.sample(length, 300), model.vectors):
        nearest = sorted(
            (
                (float(vector @ other), label)
                for other, label in zip(model.vectors, model.labels)
            )
        )[-5:]
        expected[example.id] = sum(
            cosine**2 * label for cosine, label in nearest
        ) / sum(c**2 for c, _ in nearest)
    scores = collect_quality_scores(spark, texts, model, neighbours=5, sharpness=2)
    assert scores == pytest.approx(
        [expected[doc_id] for doc_id in range(300)], abs=1e-6
    )


def test_score_uses_full_text(spark, model):
    clean_text = prose(1, 3000)
    scores = collect_quality_scores(
        spark,
        [clean_text, clean_text + with_symbols(prose(2, 20_000)), prose(3, 12) * 40],
        model,
    )
    assert scores[0] > 0.9 and max(scores[1:]) < 0.1


def test_vote_includes_all_tied_neighbours(spark):
    text = prose(0, 40)
    model = fit_classifier(
        make_labelled_documents(spark, [text] * 4 + [prose(1, 40)], [1, 0, 0, 0, 1])
    )
    assert collect_quality_scores(spark, [text], model, neighbours=1) == [0.25]


def test_sample_limits_size_drops_nulls_and_deduplicates(spark):
    labels_df = spark.createDataFrame(
        [(6, 1), (6, 0), (4, None), (None, 1), (1, 1), (2, 0)],
        "doc_id long, quality int",
    )
    examples = LabelledDocuments(make_documents(spark, EDGE_CASE_ROWS), labels_df)
    assert sorted((row.id, row.label) for row in examples.sample(length, 10)) == [
        (1, 1.0),
        (2, 0.0),
        (6, 0.5),
    ]
    assert len(fit_classifier(examples, max_examples=2).labels) == 2


def test_handles_edge_case_rows_and_empty_input(spark, model):
    docs_df = with_clashing_columns(make_documents(spark, EDGE_CASE_ROWS)).withColumn(
        "Score", lit("x")
    )
    scored_df = with_quality_score(docs_df, model)
    scores = np.array([row.score for row in scored_df.collect()])
    assert (
        scores[[0, 1, 2, 9]].tolist() == [0] * 4
        and scores[5] == scores[6]
        and ((0 <= scores) & (scores <= 1)).all()
    )
    assert_clashing_columns_preserved(scored_df)
    assert "Exchange" not in get_executed_plan(scored_df)
    assert collect_quality_scores(spark, [], model) == []
    assert collect_quality_scores(
        spark,
        ["some words", None],
        fit_classifier(make_labelled_documents(spark, [], [])),
    ) == [0.5, 0.0]


def test_predicts_held_out_labels_without_leakage(spark, medium_dir, tmp_path):
    labels_df = load_table(spark, medium_dir, "labels")
    scores_df = quality_scores(spark, medium_dir)
    mean_prediction = dict(
        scores_df.filter("held_out")
        .join(labels_df, "doc_id")
        .groupBy("quality")
        .avg("predicted")
        .collect()
    )
    assert mean_prediction[1] > 0.97 and mean_prediction[0] < 0.1

    flipped_label = when(is_held_out(col("doc_id")), 1 - col("quality")).otherwise(
        col("quality")
    )
    labels_df.withColumn("quality", flipped_label).write.parquet(
        table_path(str(tmp_path), "labels")
    )
    load_table(spark, medium_dir, "documents").repartition(3).write.parquet(
        table_path(str(tmp_path), "documents")
    )
    assert_rows(quality_scores(spark, str(tmp_path)), scores_df.collect())
