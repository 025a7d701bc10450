"""Turn raw documents into training batches: two quality filters, line and near-duplicate removal, and packing.

Each stage takes the session, the previous stage's output, and the table directory. Both quality models are trained on
the labelled documents in that directory, since already filtered data has few negative examples left.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from lakegauge.functions.expressions import column
from lakegauge.llm.classifier import fit_classifier, with_quality_score
from lakegauge.llm.columns import split_words
from lakegauge.llm.line_templates import drop_recurring_lines
from lakegauge.llm.packing import pack_documents
from lakegauge.llm.queries import MIN_QUALITY_SCORE, load_training_documents
from lakegauge.llm.rules import apply_rules, learn_rules
from lakegauge.llm.simhash import drop_near_duplicates
from lakegauge.sources.scratch import materialize, create_scratch_folder, scratch_scope
from lakegauge.sources.tables import load_table


def filter_by_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that pass the nearest-neighbour quality classifier. Null and blank texts are dropped."""
    scored_df = with_quality_score(
        _wrap_rows(docs), fit_classifier(load_training_documents(spark, sf_dir))
    )
    return scored_df.filter(col("score") >= MIN_QUALITY_SCORE).select("document.*")


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the base rule and all learned rules. Null and short texts are dropped."""
    evaluated_df = apply_rules(
        _wrap_rows(docs), learn_rules(load_training_documents(spark, sf_dir))
    )
    return evaluated_df.filter("kept").select("document.*")


def remove_recurring_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove recurring lines from all but their first document, and drop documents that become blank as a result.

    Keeping the first occurrence prevents losing an entire group of near-duplicates. Null texts pass through unchanged.
    """
    cleaned_df = drop_recurring_lines(_wrap_rows(docs), keep_first=True).filter(
        r"n_dropped_lines = 0 OR text RLIKE r'\S'"
    )
    n_chars = when(col("n_dropped_lines") > 0, length("text")).otherwise(
        col("document.n_chars")
    )
    updated_document = (
        col("document").withField("text", col("text")).withField("n_chars", n_chars)
    )
    return cleaned_df.withColumn("document", updated_document).select("document.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the row with the lowest id in each SimHash group."""
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each document's sequences into batches, using words as tokens. A null text is an empty sequence."""
    return pack_documents(docs, size(split_words(col("text"))))


STAGES = [
    ("quality_classifier", filter_by_classifier),
    ("quality_rules", filter_by_rules),
    ("line_dedup", remove_recurring_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared scratch directory."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_path = f"{create_scratch_folder(spark, name)}/rows"
        with scratch_scope(spark):
            docs = materialize(stage(spark, docs, sf_dir), output_path)
    return docs


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select the id, the text and the full row as a struct, to avoid name collisions with columns that operators add."""
    return docs.select(
        "doc_id", "text", struct(*map(column, docs.columns)).alias("document")
    )
