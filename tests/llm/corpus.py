"""Small synthetic text corpora for tests."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names that collide with the operators' internal columns.
CLASHING_NAMES = (
    "id key line leaf word counts identity root member dropped text_key host template rank row_id axis total label "
    "features document _salt _hash _salts _partner_0 a.b"
).split()


def prose(seed: int, n_words: int, line_words: int = 12) -> str:
    """Generate deterministic random text with a different word sequence for each seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("aeioulnrst", k=rng.randint(2, 7))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + line_words]) + "."
        for start in range(0, n_words, line_words)
    )


def with_symbols(text: str) -> str:
    return text.replace(" ", "### ")


def words_of(text: str | None) -> list[str]:
    return re.findall("[^\x20\x09-\x0d]+", text or "")


# Null and duplicate IDs, duplicate rows, and null, empty, blank, very long and non-ASCII texts.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\r\n"),
    (4, "one"),
    (5, "ÄB Cd e f\vg\fH 😀 \0 x\x1cy\x85z"),
    (6, prose(6, 40)),
    (6, prose(6, 40)),
    (6, prose(7, 40)),
    (None, prose(8, 40)),
    (None, None),
    (-(2**63), prose(9, 40_000)),
    (2**63 - 1, "x" * 100_000),
]


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id bigint, text string")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CLASHING_NAMES})


def assert_clashing_columns_preserved(result: DataFrame) -> None:
    assert result.select(
        *(f"`{name}`" for name in CLASHING_NAMES)
    ).distinct().collect() == [tuple(CLASHING_NAMES)]
