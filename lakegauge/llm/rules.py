"""Quality rules learned as a decision list and applied as a single ``CASE`` expression.

Rules are learned by sequential covering (Cohen, "Fast Effective Rule Induction", 1995). A conjunction of thresholds is
grown on two thirds of the examples until it covers only bad ones, then pruned on the remaining third. The covered
examples are removed, and the next rule is learned from the rest. Executors run only built-in Spark functions.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode_outer, expr, isnull

from lakegauge.functions.expressions import column, unique_column_name
from lakegauge.llm.examples import LabelledDocuments
from lakegauge.llm.text_statistics import text_counts

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Rule features, as (numerator, denominator) pairs of text counts. A ratio is 0 when its denominator is 0.
RATIOS = (
    ("n_symbols", "n_words"),
    ("n_repeat_words", "n_words"),
    ("n_dup_lines", "n_lines"),
    ("word_chars", "n_words"),
    ("n_distinct_words", "n_words"),
    ("n_capitals", "word_chars"),
    ("n_digits", "word_chars"),
    ("n_words", "n_lines"),
)


class Condition(NamedTuple):
    """A threshold test on the feature ``RATIOS[ratio]``: ``>`` if ``above`` is true, otherwise ``<=``."""

    ratio: int
    above: bool
    threshold: float

    def holds(self, ratios: np.ndarray) -> np.ndarray:
        return (ratios[:, self.ratio] > self.threshold) == self.above

    @property
    def sql(self) -> str:
        numerator, denominator = RATIOS[self.ratio]
        return f"{numerator} / greatest({denominator}, 1) {'>' if self.above else '<='} {self.threshold!r}D"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Ordered rejection rules. A document is rejected by the first matching rule, or kept if none matches."""

    rules: tuple[Rule, ...] = ()

    @property
    def sql(self) -> str:
        """Spark SQL expression over the text counts that returns the rejecting rule's number (0 for the base rule)."""
        branches = [
            f"WHEN {' AND '.join(condition.sql for condition in rule)} THEN {number}"
            for number, rule in enumerate(self.rules, start=1)
        ]
        return "\n".join(["CASE WHEN base_failed THEN 0", *branches, "END"])


def learn_rules(
    labelled: LabelledDocuments,
    max_examples: int = 20_000,
    min_precision: float = 0.8,
    min_support: int = 2,
) -> DecisionList:
    """Learn rejection rules for documents that pass the base rule, using at most ``max_examples`` labels.

    Each rule must cover at least ``min_support`` bad examples with a precision of at least ``min_precision``. The
    decision list is empty unless there are both good and bad examples.
    """
    examples = [
        row
        for row in labelled.sample(text_counts, max_examples)
        if not _fails_base_rule(row.features)
    ]
    ratios = [
        [row.features[num] / max(row.features[denom], 1) for num, denom in RATIOS]
        for row in examples
    ]
    is_bad = np.array([row.label < 0.5 for row in examples], bool)
    return fit_sequential_covering(
        np.array(ratios).reshape(len(examples), len(RATIOS)),
        is_bad,
        min_precision,
        min_support,
    )


def apply_rules(
    docs: DataFrame, rules: DecisionList, text_column: str = "text"
) -> DataFrame:
    """Add the ``text_counts`` columns, ``base_failed``, ``rejected_by`` (the rule number, or null) and ``kept``.

    The base rule runs first. It rejects text with fewer than ``MIN_WORDS`` words, including null or empty text, or with
    over ``MAX_REPEAT_PERCENT`` percent of its words in repeated n-grams. Each row's result depends only on its text.
    """
    temp_column = unique_column_name("counts", docs)
    # The generator blocks predicate pushdown. Otherwise a filter on the result would recompute the counts per rule.
    counts_df = docs.withColumn(
        temp_column, explode_outer(array(text_counts(column(text_column))))
    )
    counts = {
        field: col(temp_column)[field]
        for field in counts_df.schema[temp_column].dataType.names
    }
    flagged_df = counts_df.withColumns(
        {**counts, "base_failed": _fails_base_rule(counts)}
    ).drop(temp_column)
    return flagged_df.withColumn("rejected_by", expr(rules.sql)).withColumn(
        "kept", isnull("rejected_by")
    )


def fit_sequential_covering(
    ratios: np.ndarray, is_bad: np.ndarray, min_precision: float, min_support: int
) -> DecisionList:
    """Fit a decision list by sequential covering, given one row of ``RATIOS`` features per example."""
    rules = []
    while True:
        rank_in_class = np.where(is_bad, np.cumsum(is_bad), np.cumsum(~is_bad))
        is_holdout = rank_in_class % 3 == 0
        rule = _prune_rule(
            _grow_rule(ratios[~is_holdout], is_bad[~is_holdout]),
            ratios[is_holdout],
            is_bad[is_holdout],
        )
        covered = _coverage_mask(rule, ratios)
        meets_thresholds = is_bad[covered].sum() >= max(
            min_support, min_precision * covered.sum()
        )
        if (
            not rule
            or not meets_thresholds
            or _score_rule(is_bad[covered & is_holdout]) < 0
        ):
            return DecisionList(tuple(rules))
        rules.append(rule)
        ratios = ratios[~covered]
        is_bad = is_bad[~covered]


def _fails_base_rule(counts) -> Column | bool:
    """Return whether the base rule rejects a text. ``counts`` maps names to columns or to one example's values."""
    n_words = counts["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )


def _coverage_mask(rule: Sequence[Condition], ratios: np.ndarray) -> np.ndarray:
    return np.all(
        [np.ones(len(ratios), bool), *(condition.holds(ratios) for condition in rule)],
        axis=0,
    )


def _score_rule(is_bad: np.ndarray) -> int:
    """Return the number of bad examples a rule rejects minus the number of good ones."""
    return 2 * int(is_bad.sum()) - len(is_bad)


def _grow_rule(ratios: np.ndarray, is_bad: np.ndarray) -> Rule:
    rule = ()
    while is_bad.any() and (condition := _find_best_condition(ratios, is_bad)):
        rule += (condition,)
        covered = condition.holds(ratios)
        ratios, is_bad = ratios[covered], is_bad[covered]
    return rule


def _prune_rule(rule: Rule, ratios: np.ndarray, is_bad: np.ndarray) -> Rule:
    """Return the rule prefix that scores highest on the holdout examples, preferring the shortest on ties."""
    prefixes = [rule[:length] for length in range(1, len(rule) + 1)]
    return max(
        prefixes,
        key=lambda prefix: _score_rule(is_bad[_coverage_mask(prefix, ratios)]),
        default=(),
    )


def _find_best_condition(ratios: np.ndarray, is_bad: np.ndarray) -> Condition | None:
    """Return the midpoint split with the highest FOIL gain, breaking ties by the widest gap between values."""
    candidates = []
    for ratio_index, values in enumerate(ratios.T):
        unique_values, inverse = np.unique(values, return_inverse=True)
        if len(unique_values) < 2:
            continue
        bad_below, total_below = (
            np.bincount(inverse, weights).cumsum()[:-1] for weights in (is_bad, None)
        )
        split_counts = {
            False: (bad_below, total_below),
            True: (is_bad.sum() - bad_below, len(is_bad) - total_below),
        }
        for above, (n_bad, n_covered) in split_counts.items():
            gains = n_bad * np.log2(np.maximum(n_bad, 1) / n_covered / is_bad.mean())
            low, high = unique_values[gains.argmax() :][:2]
            condition = Condition(ratio_index, above, float(low + high) / 2)
            candidates.append(
                (round(gains.max(), 9), (high - low) / values.std(), condition)
            )
    gain, _, condition = max(candidates, default=(0, 0, None))
    return condition if gain > 0 else None
