"""Per-document statistics for quality rules, using only built-in Spark functions and no shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from lakegauge.functions.expressions import alias_columns
from lakegauge.llm.columns import bind_once, null_to_empty, split_words

REPEAT_WINDOW = 8


def text_counts(text: Column) -> Column:
    """Return a struct of counts over the whole text, all 0 if it is null or blank. Words are split on ASCII whitespace.

    - ``n_words``, ``n_distinct_words`` and ``word_chars`` (code points in words);
    - ``n_symbols`` (characters in ``#*$%&|<>``), ``n_capitals`` and ``n_digits``;
    - ``n_lines`` (non-blank lines) and ``n_dup_lines`` (non-blank lines that duplicate an earlier line);
    - ``n_repeat_words`` (words covered by an n-gram of ``REPEAT_WINDOW`` words that occurs more than once).
    """
    text = null_to_empty(text)

    def count_matches(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def build_counts(tokens: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(tokens),
            "word_chars": length(concat_ws("", tokens)),
            "n_symbols": count_matches("[#*$%&|<>]"),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(tokens),
            "n_distinct_words": size(array_distinct(tokens)),
            "n_lines": size(lines),
            "n_capitals": count_matches(r"\p{Lu}"),
            "n_digits": count_matches("[0-9]"),
        }
        return struct(
            *(value.cast("bigint").alias(name) for name, value in counts.items())
        )

    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    return bind_once(
        split_words(text),
        lambda tokens: bind_once(
            non_blank_lines, lambda lines: build_counts(tokens, lines)
        ),
    )


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by repeated windows.

    Most texts have none, which a cheap hash check detects. The rest fall back to an exact comparison of the words.
    """
    n_windows = size(tokens) - (REPEAT_WINDOW - 1)
    starts = sequence(lit(1), n_windows)

    def slice_window(start: Column) -> Column:
        return F.slice(tokens, start, REPEAT_WINDOW)

    hashes = transform(starts, lambda start: xxhash64(slice_window(start)))
    windows = transform(
        starts,
        lambda start: struct(
            *alias_columns(words=concat_ws(" ", slice_window(start)), start=start)
        ),
    )
    return (
        when(n_windows < 2, 0)
        .when(size(array_distinct(hashes)) == n_windows, 0)
        .otherwise(
            _count_covered_words(bind_once(sort_array(windows), _find_repeat_starts))
        )
    )


def _find_repeat_starts(windows: Column) -> Column:
    """Return the sorted start positions of repeated windows. ``windows`` must be sorted so duplicates are adjacent."""

    def is_repeat(window: Column, index: Column) -> Column:
        prev_window = get(windows, index - 1)
        next_window = get(windows, index + 1)
        return (window["words"] == prev_window["words"]) | (
            window["words"] == next_window["words"]
        )

    return sort_array(F.filter(windows, is_repeat)["start"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows at these sorted start positions, counting overlaps once."""

    def add_window(acc: Column, start: Column) -> Column:
        n_new_words = least(start - acc["start"], lit(REPEAT_WINDOW))
        return struct(*alias_columns(start=start, covered=acc["covered"] + n_new_words))

    initial_state = struct(*alias_columns(start=lit(-REPEAT_WINDOW), covered=lit(0)))
    return aggregate(starts, initial_state, add_window)["covered"]
