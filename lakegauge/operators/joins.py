"""Many-to-one joins that handle skewed join keys."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, broadcast, expr, spark_partition_id

from lakegauge.functions.expressions import alias_columns, quoted, unique_column_name
from lakegauge.operators.hot_keys import SaltingPlan, plan_salting
from lakegauge.session import get_broadcast_threshold
from lakegauge.sources.filesystem import Location
from lakegauge.sources.scratch import materialize, create_scratch_folder

# Salt buckets are hash partitioned, so each task needs many of them to balance the load.
_SALT_BUCKETS_PER_TASK = 32

_MAX_BROADCAST_ROWS = 1_000_000

# With this many keys per 64-bit word, the Bloom filter has a false positive rate of about 1%.
_BLOOM_KEYS_PER_WORD = 4


def join_per_key(
    rows: DataFrame, per_key: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup table with at most one row per key, using null-safe equality.

    ``per_key`` is materialized first, so its size is known rather than estimated. If it fits the session's broadcast
    threshold, it is broadcast and ``rows`` is not shuffled. Otherwise, hot keys are salted across all tasks and only
    their lookup rows are replicated. Detecting hot keys scans the key columns of ``rows`` up to twice.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    return StoredPartners.of(per_key, keys).join(rows, how)


def join_sparse_matches(
    rows: DataFrame, per_key: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like ``join_per_key``, optimized for mostly unmatched rows. Key types must be the same on both sides.

    If the lookup table is too large to broadcast, a Bloom filter of its keys is broadcast instead, and only rows that
    pass it are shuffled and joined. The filter size is capped: beyond a few million keys the false positive rate
    rises, but the result is the same. A ``left`` or ``left_anti`` join rescans ``rows`` for the filtered-out rows.
    """
    return StoredPartners.of(per_key, keys).join_rare(rows, how)


def filter_new_keys(
    rows: DataFrame, seen_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``seen_df``.

    In an incremental load, existing keys grow without bound while new keys stay few. The key columns are therefore
    compared first, and the full rows are joined only to the new keys.
    """
    return join_per_key(
        rows,
        rows.select(*keys).distinct().subtract(seen_df.select(*keys).distinct()),
        keys,
        "left_semi",
    )


@dataclass(frozen=True)
class StoredPartners:
    """The materialized lookup table of ``join_per_key``, reusable across joins."""

    rows: DataFrame
    keys: Sequence[str]
    stored_bytes: int

    @classmethod
    def of(cls, per_key: DataFrame, keys: Sequence[str]) -> "StoredPartners":
        spark = per_key.sparkSession
        path = f"{create_scratch_folder(spark, 'per-key')}/rows"
        return cls(materialize(per_key, path), keys, Location(spark, path).size_bytes())

    def join(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(
                f"a {how} join would repeat the copied partners of hot keys"
            )
        if self._fits_broadcast:
            return join_null_safe(rows, broadcast(self.rows), self.keys, how)
        plan = plan_salting(rows, self.keys, _SALT_BUCKETS_PER_TASK)
        # Without the hint, Spark would broadcast a table that is small on disk but has too many rows.
        if plan is None:
            return join_null_safe(rows, self.rows.hint("merge"), self.keys, how)
        return _join_salted(rows, self.rows, self.keys, how, plan)

    def join_rare(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        if self._fits_broadcast:
            return self.join(rows, how)
        candidates, unmatched = _split_by_bloom_filter(rows, self.rows, self.keys)
        joined = self.join(candidates, how)
        return (
            joined.unionByName(unmatched, allowMissingColumns=True)
            if how in ("left", "left_anti")
            else joined
        )

    @cached_property
    def _fits_broadcast(self) -> bool:
        # A narrow key takes 1-2 bytes on disk but about 100 in memory, so cap the row count too.
        return (
            self.stored_bytes <= get_broadcast_threshold(self.rows.sparkSession)
            and self.rows.count() <= _MAX_BROADCAST_ROWS
        )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join with null-safe equality. Return the columns of ``left``, then the non-key columns of ``right``."""
    right_keys = {
        key: unique_column_name(f"_partner_{index}", left, right)
        for index, key in enumerate(keys)
    }
    condition = " AND ".join(
        f"{quoted(key)} <=> {right_key}" for key, right_key in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), expr(condition), how).drop(
        *right_keys.values()
    )


def _split_by_bloom_filter(
    rows: DataFrame, per_key: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches. Each key sets three bits in one word."""
    # Exclude collated columns: strings that are equal under a collation may have different hashes.
    hash_keys = [
        quoted(key)
        for key, dtype in rows.select(*map(quoted, keys)).dtypes
        if " collate " not in dtype
    ]
    key_hash = f"xxhash64({', '.join(hash_keys) or 'NULL'})"
    num_words = min(per_key.count() // _BLOOM_KEYS_PER_WORD + 1, _MAX_BROADCAST_ROWS)
    word, mask, bitset = (
        unique_column_name(name, rows) for name in ("_word", "_bits", "_taken")
    )
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    bloom_cols = alias_columns(
        **{word: f"pmod(shiftright({key_hash}, 18), {num_words})", mask: mask_expr}
    )
    bloom = materialize(
        per_key.select(*bloom_cols).groupBy(word).agg(bit_or(mask).alias(bitset))
    )
    probed = rows.select("*", *bloom_cols).join(broadcast(bloom), word, "left")
    might_match = expr(f"(nvl({bitset}, 0) & {mask}) = {mask}")
    return probed.filter(might_match).drop(word, mask, bitset), probed.filter(
        ~might_match
    ).drop(word, mask, bitset)


def _join_salted(
    rows: DataFrame,
    per_key: DataFrame,
    keys: Sequence[str],
    how: str,
    plan: SaltingPlan,
) -> DataFrame:
    """Join with each hot key salted in proportion to its row count and its lookup row replicated to every bucket."""
    dtypes = dict(rows.dtypes)
    key_hash = f"xxhash64({', '.join(f'try_cast({quoted(key)} AS {dtypes[key]})' for key in keys)})"
    hash_col, num_salts, salt = (
        unique_column_name(name, rows, per_key) for name in ("_hash", "_salts", "_salt")
    )
    sampled = plan.sample(rows).groupBy(expr(key_hash).alias(hash_col))
    hot_keys = sampled.agg(
        expr(f"int(ceil(count(*) / {plan.samples}))").alias(num_salts)
    ).filter(f"{num_salts} > 1")
    # Materialize so both sides see the same estimates. At most about _SALT_BUCKETS_PER_TASK * MAX_TASKS rows.
    hot_keys = broadcast(materialize(hot_keys))

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        joined = df.withColumn(hash_col, expr(key_hash)).join(
            hot_keys, hash_col, "left"
        )
        return joined.withColumn(salt, expr(salt_expr)).drop(hash_col, num_salts)

    # The partition id spreads duplicate rows and, unlike a random salt, is deterministic across task retries.
    columns = [quoted(name) for name, dtype in dtypes.items() if "map<" not in dtype]
    salted = add_salt(
        rows.withColumn(salt, F.hash(spark_partition_id(), *columns)),
        f"pmod({salt}, nvl({num_salts}, 1))",
    )
    replicated = add_salt(per_key, f"explode(sequence(0, nvl({num_salts}, 1) - 1))")
    return join_null_safe(salted, replicated.hint("merge"), [*keys, salt], how).drop(
        salt
    )
