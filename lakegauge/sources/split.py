"""Route accepted and rejected rows to two outputs that are committed atomically."""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import when

from lakegauge.functions.expressions import column, quoted
from lakegauge.sources.versioned import VersionedTable
from lakegauge.sources.writers import files_kept_open

_OUTCOME = "_outcome"
_IS_REASON = "is_reason"


class SplitOutput:
    """Two outputs stored as partitions of a versioned table, so input is read once and each row goes to exactly one."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        accepted: str = "clean",
        rejected: str = "quarantine",
    ):
        self.table = VersionedTable(spark, root, partition_by=_OUTCOME)
        self._accepted = accepted
        self._rejected = rejected

    def accepted(self) -> DataFrame:
        df = self.table.read([self._accepted])
        return df.drop(
            _OUTCOME,
            *[field.name for field in df.schema if field.metadata.get(_IS_REASON)],
        )

    def rejected(self) -> DataFrame:
        return self.table.read([self._rejected]).drop(_OUTCOME)

    def replace(
        self, df: DataFrame, is_rejected: Column, reasons: Sequence[str] = ()
    ) -> None:
        """Overwrite both outputs. The ``reasons`` columns are kept for rejected rows only."""
        with _enable_concurrent_writers(df.sparkSession):
            self.table.replace(
                self._routed(df, is_rejected, df.columns, reasons), gather=False
            )

    def append(
        self, df: DataFrame, is_rejected: Column, columns: Sequence[str]
    ) -> None:
        """Append the given ``columns`` of each row to the accepted or rejected output."""
        with _enable_concurrent_writers(df.sparkSession):
            self.table.append(self._routed(df, is_rejected, columns, ()), gather=False)

    def _routed(
        self,
        df: DataFrame,
        is_rejected: Column,
        columns: Sequence[str],
        reasons: Sequence[str],
    ) -> DataFrame:
        return df.select(
            *[quoted(name) for name in columns if name not in reasons],
            *[
                when(is_rejected, column(name)).alias(name, metadata={_IS_REASON: True})
                for name in reasons
            ],
            when(is_rejected, self._rejected).otherwise(self._accepted).alias(_OUTCOME),
        )


def _enable_concurrent_writers(spark: SparkSession) -> AbstractContextManager[None]:
    """Let each task write both partitions concurrently to avoid a sort, unless the session sets a writer limit."""
    return files_kept_open(spark, partitions=2)
