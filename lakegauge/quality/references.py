"""Referential integrity checks: verify that foreign key values exist in the parent table."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from lakegauge.functions.expressions import column, alias_columns, quoted
from lakegauge.operators.combine import merge_summaries, union_by_name
from lakegauge.operators.joins import join_per_key
from lakegauge.quality.checks import FAILURE, SUCCESS, WARNING, with_check_status
from lakegauge.sources.scratch import materialize


class Link(NamedTuple):
    """A foreign key relationship from a child table column to a parent table column."""

    child_table: str
    child_key: str
    parent_table: str
    parent_key: str

    @classmethod
    def between(cls, child_column: str, parent_column: str) -> "Link":
        """Create a link from two qualified column names in ``table.column`` format."""
        return cls(*child_column.split(".", 1), *parent_column.split(".", 1))

    @property
    def labels(self) -> dict[str, str]:
        return {
            "child_column": f"{self.child_table}.{self.child_key}",
            "parent_column": f"{self.parent_table}.{self.parent_key}",
        }


class ForeignKeyResult:
    """The result of a foreign key check. Orphans are child rows whose non-null key has no matching parent row.

    Rows are aggregated by key before the anti join, so key skew adds no cost. Full rows are joined only to the orphan
    keys, which are usually few enough to broadcast.
    """

    def __init__(self, tables: Mapping[str, DataFrame], link: Link):
        self.link = link
        self._children = tables[link.child_table]
        key = column(link.child_key)
        key_counts_df = (
            self._children.filter(key.isNotNull())
            .groupBy(key.alias("key"))
            .agg(*alias_columns(copies="count(*)"))
        )
        parent_keys_df = (
            tables[link.parent_table]
            .select(column(link.parent_key).alias("key"))
            .distinct()
        )
        self._orphan_keys = materialize(
            key_counts_df.join(parent_keys_df, "key", "left_anti")
        )
        self._labels = {name: lit(label) for name, label in link.labels.items()}

    def orphans(self) -> DataFrame:
        """Return all orphan rows, including duplicates, with the link's ``child_column`` and ``parent_column``."""
        keys_df = self._orphan_keys.select(col("key").alias(self.link.child_key))
        return join_per_key(
            self._children, keys_df, [self.link.child_key], "left_semi"
        ).withColumns(self._labels)

    def counts(self) -> DataFrame:
        """Return one row with the counts of child rows, null-key rows, orphan rows and distinct orphan keys."""
        child_counts_df = self._children.agg(
            *alias_columns(
                child_rows="count(*)",
                null_rows=f"count_if({quoted(self.link.child_key)} IS NULL)",
            )
        )
        orphan_counts_df = self._orphan_keys.agg(
            *alias_columns(orphan_rows="nvl(sum(copies), 0)", orphan_keys="count(*)")
        )
        labels = alias_columns(subject_table=lit(self.link.child_table), **self._labels)
        return merge_summaries([child_counts_df, orphan_counts_df]).select(*labels, "*")


def build_foreign_key_check_results(
    results: Sequence[ForeignKeyResult],
    check_name: str = "References",
    level: str = WARNING,
) -> DataFrame:
    """Report the foreign keys as constraints of one check. Each passes if it has non-null values and no orphans."""
    message_expr = """CASE
        WHEN match_share = 1 THEN ''
        WHEN match_share IS NULL THEN 'Value null: no row has a value'
        ELSE orphan_rows || ' rows refer to ' || orphan_keys || ' missing keys' END"""
    match_rates_df = union_by_name(result.counts() for result in results).select(
        "*",
        *alias_columns(
            match_share="try_divide(child_rows - null_rows - orphan_rows, child_rows - null_rows)"
        ),
    )
    constraint_cols = alias_columns(
        check_name=lit(check_name),
        check_level=lit(level),
        constraint_name="'References(' || child_column || ',' || parent_column || ')'",
        constraint_status=f"if(match_share = 1, '{SUCCESS}', '{FAILURE}')",
        constraint_message=message_expr,
    )
    return with_check_status(match_rates_df.select("*", *constraint_cols))
