"""Bounded sampling of labelled documents for training a quality model."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import broadcast, col

from lakegauge.functions.expressions import column, alias_columns


@dataclass(frozen=True)
class LabelledDocuments:
    """Documents and a table of labels (1 for good, 0 for bad) for a subset of their ids.

    Null ids and labels are ignored, multiple labels for an id are averaged, and documents are deduplicated by id.
    """

    docs: DataFrame
    labels: DataFrame
    id_column: str = "doc_id"
    text_column: str = "text"
    label_column: str = "quality"

    def sample(
        self, extract_features: Callable[[Column], Column], max_examples: int
    ) -> list[Row]:
        """Collect the ``label`` and ``features``, from ``extract_features(text)``, for at most ``max_examples`` ids.

        Examples are selected and ordered by a hash of the id, so the sample does not depend on partitioning.
        """
        doc_id = column(self.id_column)
        valid_labels = self.labels.select(
            *alias_columns(id=doc_id, label=column(self.label_column).cast("double"))
        ).dropna()
        mean_labels = valid_labels.groupBy("id").agg(
            *alias_columns(label="avg(label)", draw="xxhash64(id)")
        )
        # The limit bounds both the broadcast size and the number of rows collected to the driver.
        sampled_labels = broadcast(
            mean_labels.orderBy("draw", "id").limit(max_examples)
        )
        sampled_docs = self.docs.select(
            *alias_columns(id=doc_id, text=column(self.text_column))
        ).join(sampled_labels, "id")
        with_features = sampled_docs.withColumn(
            "features", extract_features(col("text"))
        )
        examples = (
            with_features.groupBy("id", "label", "draw")
            .agg(*alias_columns(features="min(features)"))
            .collect()
        )
        return sorted(examples, key=lambda example: (example.draw, example.id))
