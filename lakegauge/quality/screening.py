"""Data quality enforcement: row-level quarantine and delivery-level validation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnull, lit

from lakegauge.functions.expressions import alias_columns, quoted
from lakegauge.operators.combine import union_by_name
from lakegauge.operators.increments import find_new_rows
from lakegauge.operators.joins import (
    join_null_safe,
    join_per_key,
    join_sparse_matches,
    filter_new_keys,
)
from lakegauge.operators.upsert import get_latest_per_key
from lakegauge.quality.analysis import OCCURRENCES
from lakegauge.quality.checks import SUCCESS, Check, verify
from lakegauge.quality.keys import find_duplicate_keys
from lakegauge.quality.metrics import Size
from lakegauge.sources.scratch import scratch_scope
from lakegauge.sources.split import SplitOutput
from lakegauge.sources.versioned import VersionedTable


def quarantine_rows(
    df: DataFrame, key_cols: Sequence[str], amount_col: str, output: SplitOutput
) -> None:
    """Overwrite ``output`` with the valid rows and quarantine the invalid rows, flagged with their failure reasons.

    The flags are ``missing_key``, ``repeated_key`` (set on every row of a duplicate key) and ``negative_<amount_col>``.
    """
    flags = {
        "missing_key": " OR ".join(f"{quoted(name)} IS NULL" for name in key_cols),
        "repeated_key": f"{OCCURRENCES} IS NOT NULL",
        f"negative_{amount_col}": f"({quoted(amount_col)} < 0) IS TRUE",
    }
    flagged_df = join_sparse_matches(
        df, find_duplicate_keys(df, key_cols), key_cols, "left"
    ).select(*map(quoted, df.columns), *alias_columns(**flags))
    output.replace(
        flagged_df, expr(" OR ".join(map(quoted, flags))), reasons=list(flags)
    )


class DeliveryValidator:
    """Publishes deliveries that pass a check and quarantines failing deliveries in full.

    Validation results and rows are stored under ``root``. Each delivery is validated and stored once, so rerunning on
    the same table or after appends never publishes a row twice. Late-arriving rows for a stored delivery were not
    covered by its validation, so they are quarantined and reported as ``late_rows``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        check: Check,
        delivery_col: str = "delivery_id",
    ):
        self._check, self._delivery = check, delivery_col
        self.verdicts = VersionedTable(spark, f"{root}/verdicts")
        self.output = SplitOutput(
            spark, f"{root}/rows", accepted="published", rejected="held_back"
        )

    def admit(self, df: DataFrame) -> None:
        """Validate each new delivery and record the result before writing its rows."""
        key_cols = [self._delivery]
        output_table = self.output.table
        with scratch_scope(df.sparkSession):
            new_rows_df = (
                find_new_rows(df, output_table.read(), key_cols)
                if output_table.exists()
                else df
            )
            unvalidated_df = (
                filter_new_keys(df, output_table.read(), key_cols)
                if output_table.exists()
                else df
            )
            # If a run was interrupted before writing a delivery's rows, revalidate it: more rows may have arrived.
            version = self.verdicts.current.number
            self.verdicts.append(
                self._verdicts(unvalidated_df).withColumn("admission", lit(version))
            )
            passed_df = self.verdicts.read().filter(
                f"admission = {version} AND check_status = '{SUCCESS}'"
            )
            flagged_df = join_per_key(
                new_rows_df,
                passed_df.select(*key_cols, *alias_columns(_passed="true")),
                key_cols,
                "left",
            )
            self.output.append(flagged_df, isnull("_passed"), columns=df.columns)

    def report(self) -> DataFrame:
        """Return each delivery's latest validation result with its published and late-arriving row counts."""
        key_cols = [self._delivery]
        stored_df = union_by_name(
            [
                self.output.accepted().select(
                    *key_cols, *alias_columns(_published="true")
                ),
                self.output.rejected(),
            ]
        )
        counts_df = stored_df.groupBy(*key_cols).agg(
            *alias_columns(published_rows="count(_published)", _stored="count(*)")
        )
        results_df = get_latest_per_key(
            self.verdicts.read(), key_cols, ["admission"]
        ).drop("admission")
        report_df = join_null_safe(results_df, counts_df, key_cols, "left").fillna(
            {"published_rows": 0}
        )
        return report_df.withColumn(
            "late_rows", expr("nvl(_stored - row_count, 0)")
        ).drop("_stored")

    def _verdicts(self, df: DataFrame) -> DataFrame:
        # Append an always-passing Size constraint so the row count is computed along with the check.
        check_with_size = self._check.requires(Size(), lambda size: size >= 0)
        results_df = verify(df, [check_with_size], [self._delivery])
        failures_expr = f"collect_list(constraint_no) FILTER (WHERE constraint_status != '{SUCCESS}')"
        return results_df.groupBy(
            self._delivery, "check_name", "check_level", "check_status"
        ).agg(
            *alias_columns(
                row_count="bigint(max_by(metric_value, constraint_no))",
                failed_constraints=f"array_join(sort_array({failures_expr}), ',')",
            )
        )
