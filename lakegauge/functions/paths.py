"""Helpers for object paths such as ``bucket/folder/name``. Paths are matched literally, without wildcards."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    left,
    length,
    lit,
    substring,
    substring_index,
    when,
)


def extract_bucket(path_col: str) -> Column:
    """Return the part of the path before the first slash."""
    return substring_index(path_col, "/", 1)


def extract_file_name(path_col: str) -> Column:
    """Return the part of the path after the last slash, which is empty for a folder marker."""
    return substring_index(path_col, "/", -1)


def extract_folder(path_col: str) -> Column:
    """Return the path up to and including the last slash, or an empty string if it has none."""
    return left(path_col, length(path_col) - length(extract_file_name(path_col)))


def is_data_file(path_col: str) -> Column:
    """Check whether the object is a data file rather than a folder marker, job marker or checksum."""
    return ~substring(extract_file_name(path_col), 1, 1).isin("", "_", ".")


def as_folder(prefix: str) -> str:
    """Ensure a prefix has a trailing slash, so that it matches only on a path boundary."""
    if not prefix.strip("/ "):
        raise ValueError("an empty prefix would match the whole store")
    return prefix if prefix.endswith("/") else prefix + "/"


def is_under_prefixes(path_col: str, prefixes: Iterable[str]) -> Column:
    """Check whether the path is under any of the prefixes, in a form that supports predicate pushdown."""
    predicate = lit(False)
    for prefix in prefixes:
        predicate |= col(path_col).startswith(as_folder(prefix))
    return predicate


def first_matching_prefix(path_col: str, prefixes: Iterable[str]) -> Column:
    """Return the first prefix that matches the path, with a trailing slash, or null if none match."""
    matches = [
        when(col(path_col).startswith(folder), folder)
        for folder in map(as_folder, prefixes)
    ]
    return coalesce(*matches, lit(None).cast("string"))
