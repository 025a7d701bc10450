"""Queries that run the corpus operators with default settings on the ``documents``, ``labels`` and ``pages`` tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, length, lit, size

from lakegauge.functions.expressions import alias_columns
from lakegauge.llm.blocks import encode_utf8
from lakegauge.llm.classifier import fit_classifier, with_quality_score
from lakegauge.llm.columns import split_words
from lakegauge.llm.examples import LabelledDocuments
from lakegauge.llm.extraction import extract_main_text
from lakegauge.llm.line_templates import drop_recurring_lines
from lakegauge.llm.packing import pack_documents
from lakegauge.llm.piece_codec import encode_verified
from lakegauge.llm.piece_model import PieceModel
from lakegauge.llm.rules import apply_rules, learn_rules
from lakegauge.llm.sharding import assign_shards
from lakegauge.llm.simhash import find_near_duplicate_groups
from lakegauge.sources.tables import load_table

MIN_QUALITY_SCORE = 0.3
SHARDS = 16
PIECE_MODEL_FILE = "piece_bpe_32k.model"


def is_held_out(doc_id: Column) -> Column:
    """Return whether the id is in the deterministic 20% holdout set, whose labels are reserved for evaluation."""
    return (crc32(doc_id.cast("string").cast("binary")) % 5).eqNullSafe(0)


def load_training_documents(spark: SparkSession, data_dir: str) -> LabelledDocuments:
    """Load all documents and their labels, excluding the holdout labels."""
    labels_df = load_table(spark, data_dir, "labels").filter(
        ~is_held_out(col("doc_id"))
    )
    return LabelledDocuments(load_table(spark, data_dir, "documents"), labels_df)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted_df = extract_main_text(load_table(spark, data_dir, "pages"))
    return extracted_df.select(
        "page_id", "url", "text", *alias_columns(n_chars="bigint(length(text))")
    )


def word_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document's sequences a bucket, batch and slot, using words as tokens."""
    return pack_documents(
        load_table(spark, data_dir, "documents"), size(split_words(col("text")))
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the minimum id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(load_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", expr("lpad(lower(hex(fingerprint)), 16, '0')")
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts and the result of applying the base rule and the learned rules."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    return apply_rules(
        docs, learn_rules(load_training_documents(spark, data_dir))
    ).drop("text")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a nearest-neighbour classifier."""
    model = fit_classifier(load_training_documents(spark, data_dir))
    return with_quality_score(load_table(spark, data_dir, "documents"), model).select(
        "doc_id",
        is_held_out(col("doc_id")).alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot along a space-filling curve over language, source and size.

    ``law`` records the balancing strategy: equal row counts per shard. Adding a shard would move every boundary, so
    ``grown_shard`` is null. Identical texts are adjacent within a curve cell.
    """
    text_bytes = encode_utf8(col("text"))
    metadata_df = load_table(spark, data_dir, "documents").select(
        "doc_id",
        "lang",
        "source",
        *alias_columns(
            size=length(text_bytes).cast("bigint") + 1, text_crc32=crc32(text_bytes)
        )
    )
    dimensions = ["lang", "source", "size"]
    sharded_df = assign_shards(
        metadata_df,
        dimensions,
        SHARDS,
        tie_breakers=[*dimensions, "text_crc32", "doc_id"],
    )
    result_df = sharded_df.withColumns(
        {"law": lit("rows"), "grown_shard": lit(None).cast("int")}
    )
    return result_df.select(
        "doc_id",
        "size",
        "text_crc32",
        "law",
        "shard",
        "slot",
        "grown_shard",
        "lang",
        "source",
        "curve_index",
    )


def document_pieces(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's piece ids and whether they round-trip. The default model is in ``TOKENIZER_DIR``."""
    model = PieceModel.read(
        model_path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )
    encoding = encode_verified(col("text"), model).alias("encoded")
    encoded_df = load_table(spark, data_dir, "documents").select("doc_id", encoding)
    return encoded_df.select(
        "doc_id",
        "encoded.ids",
        *alias_columns(n_tokens="bigint(size(encoded.ids))"),
        "encoded.round_trips"
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after removing lines whose template recurs across documents."""
    return drop_recurring_lines(
        load_table(spark, data_dir, "documents").select("doc_id", "text")
    )
