"""Per-stage and end-to-end tests for the corpus pipeline, plus the built-in queries on empty tables."""

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from lakegauge.llm import queries
from lakegauge.llm.__main__ import main
from lakegauge.sources.scratch import materialize
from lakegauge.sources.tables import load_table, table_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_clashing_columns_preserved,
    make_documents,
    prose,
    with_clashing_columns,
    with_symbols,
    words_of,
)
from tests.support import assert_rows

FOOTER = "All rights are reserved."


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory) -> str:
    """Write a dataset of 30 clean documents plus documents that each stage should filter out."""
    clean_texts = [prose(seed, 200) for seed in range(30)]
    rows = [
        *(
            (doc_id, f"{text}\n{FOOTER}" if 10 <= doc_id < 20 else text)
            for doc_id, text in enumerate(clean_texts)
        ),
        *((doc_id, with_symbols(prose(doc_id, 200))) for doc_id in range(100, 120)),
        (200, prose(200, 19)),
        (300, clean_texts[0]),
        (301, clean_texts[1].replace("\n", " ")),
        *(
            (400 + n_trimmed_lines, clean_texts[2].rsplit("\n", n_trimmed_lines)[0])
            for n_trimmed_lines in (1, 2)
        ),
    ]
    data_dir = str(tmp_path_factory.mktemp("planted"))
    docs_df = make_documents(spark, rows).selectExpr(
        "*", "'en' AS lang", "'a' AS source", "bigint(length(text)) AS n_chars"
    )
    docs_df.write.parquet(table_path(data_dir, "documents"))
    labels_df = docs_df.filter("doc_id < 200").selectExpr(
        "doc_id", "int(doc_id < 100) AS quality"
    )
    labels_df.write.parquet(table_path(data_dir, "labels"))
    return data_dir


@pytest.fixture(scope="module")
def no_rows_dir(spark, small_dir, tmp_path_factory) -> str:
    data_dir = str(tmp_path_factory.mktemp("no-rows"))
    for table_name in ("documents", "labels", "pages"):
        load_table(spark, small_dir, table_name).limit(0).write.parquet(
            table_path(data_dir, table_name)
        )
    return data_dir


def test_each_stage_removes_only_expected_documents(spark, planted_dir):
    docs_df = load_table(spark, planted_dir, "documents")
    input_dtypes, removed_ids = docs_df.dtypes, {}
    for stage_name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs_df, planted_dir))
        assert output_df.dtypes == input_dtypes
        removed_ids[stage_name] = {row.doc_id for row in docs_df.collect()} - {
            row.doc_id for row in output_df.collect()
        }
        docs_df = output_df
    assert removed_ids == {
        "quality_classifier": set(range(100, 120)),
        "quality_rules": {200},
        "line_dedup": {401, 402},
        "simhash_near_dedup": {300, 301},
    }
    rows = docs_df.collect()
    assert [row.doc_id for row in rows if FOOTER in row.text] == [10]
    assert all(row.n_chars == len(row.text) for row in rows)
    assert all(
        row.text.startswith(prose(row.doc_id, 200)) for row in rows if row.doc_id < 30
    )
    batches_df = corpus_pipeline.run(spark, planted_dir)
    assert_rows(
        batches_df.select("doc_id", "n_tokens"),
        [(row.doc_id, len(words_of(row.text))) for row in rows],
    )


def test_line_dedup_keeps_first_occurrence_of_shared_passage(spark, planted_dir):
    passage = prose(0, 150, line_words=150)
    rows = [(1, f"{passage}\nfirst"), (2, f"second\n{passage}")]
    docs_df = make_documents(spark, rows).withColumn("n_chars", length("text"))
    deduplicated_df = corpus_pipeline.remove_recurring_lines(
        spark, docs_df, planted_dir
    )
    assert_rows(deduplicated_df, [(*rows[0], len(rows[0][1])), (2, "second", 6)])


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stage_handles_edge_case_rows_and_preserves_schema(spark, planted_dir, stage):
    extra_columns = {
        "n_chars": lit(None).cast("bigint"),
        "score": lit("x"),
        "kept": lit(0),
        "n_dropped_lines": lit(""),
    }
    docs_df = with_clashing_columns(make_documents(spark, EDGE_CASE_ROWS)).withColumns(
        extra_columns
    )
    output_df = stage(spark, docs_df, planted_dir)
    assert output_df.dtypes == docs_df.dtypes
    rows = output_df.collect()
    assert set(rows) <= set(docs_df.collect()) and {None, 6, -(2**63)} <= {
        row.doc_id for row in rows
    }
    assert_clashing_columns_preserved(output_df)


@pytest.mark.parametrize(
    "query",
    [
        queries.page_texts,
        queries.document_shards,
        queries.document_pieces,
        queries.texts_without_boilerplate,
        corpus_pipeline.run,
    ],
)
def test_query_returns_no_rows_for_empty_tables(spark, no_rows_dir, query):
    assert query(spark, no_rows_dir).collect() == []


def test_cli_writes_full_query_result(spark, planted_dir, tmp_path):
    main(["rule_verdicts", planted_dir, str(tmp_path / "verdicts")])
    assert_rows(
        spark.read.parquet(str(tmp_path / "verdicts")).groupBy("kept").count(),
        [(True, 34), (False, 21)],
    )
