"""Column expressions shared by the corpus operators."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    coalesce,
    from_json,
    get,
    lit,
    md5,
    replace,
    split,
    transform,
    unhex,
    when,
)


def null_to_empty(text: Column) -> Column:
    return coalesce(text, lit(""))


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace. Null text returns an empty array.

    Splitting on a single literal character avoids the regex engine, which would be several times slower.
    """
    normalised = null_to_empty(text)
    for character in "\t\n\v\f\r":
        normalised = replace(normalised, lit(character), lit(" "))
    return array_remove(split(normalised, " "), "")


def text_hash_key(text: Column) -> Column:
    """Return a 16-byte hash to use as a join key, which avoids shuffling the text itself."""
    return unhex(md5(null_to_empty(text)))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would re-evaluate it per use in an array function."""
    return transform(array(value), lambda x: func(x))[0]


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal of the SQL type ``element_type``, sending all values to the JVM in a single call."""
    return from_json(lit(json.dumps(list(values))), "array<string>").cast(
        f"array<{element_type}>"
    )


def bucket_index(value: Column, boundaries: Sequence, element_type: str) -> Column:
    """Count the sorted ``boundaries`` that are at most ``value``, using binary search. Null returns 0."""
    boundary_array = array_literal(boundaries, element_type)
    strides = array_literal(
        [2**bit for bit in reversed(range(len(boundaries).bit_length()))], "int"
    )

    def advance(index: Column, stride: Column) -> Column:
        return when(
            get(boundary_array, index + stride - 1) <= value, index + stride
        ).otherwise(index)

    return aggregate(strides, lit(0), advance)
