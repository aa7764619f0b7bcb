"""Skew-resistant joins that broadcast one side if its measured size allows, and otherwise salt hot keys."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tremorlake.sources.scratch import materialize_with_metric

BROADCAST_BYTES = 128 * 2**20
# A join key is split across tasks if its rows on one side, or its output pairs, exceed these thresholds.
ROWS_PER_SALT = 500_000
PAIRS_PER_SALT = 25_000_000

# Per-row overhead in a broadcast hash table, excluding column data.
_ROW_OVERHEAD_BYTES = 64
# Bloom filter size in 64-bit words.
_FILTER_WORDS = 2**19


@dataclass(frozen=True)
class Lookup:
    """A materialised lookup table whose measured size determines the join strategy."""

    rows: DataFrame
    size_bytes: int

    @classmethod
    def of(cls, df: DataFrame, nested_bytes: str = "0") -> "Lookup":
        """Materialise and measure ``df``. ``nested_bytes`` is SQL for the size of a row's arrays and structs."""
        length_exprs = [
            f"coalesce(octet_length(`{name}`), 0)"
            for name, dtype in df.dtypes
            if dtype in ("string", "binary")
        ]
        row_bytes = " + ".join(
            [
                f"{_ROW_OVERHEAD_BYTES + 8 * len(df.columns)}L",
                nested_bytes,
                *length_exprs,
            ]
        )
        return cls(*materialize_with_metric(df, f"coalesce(sum({row_bytes}), 0)"))

    @property
    def is_empty(self) -> bool:
        return self.size_bytes == 0

    @property
    def is_small(self) -> bool:
        return self.size_bytes <= BROADCAST_BYTES

    def where(self, condition: Column | str) -> "Lookup":
        return replace(self, rows=self.rows.where(condition))

    def hinted(self) -> DataFrame:
        """Return the rows with a broadcast hint if they are small enough, or a sort-merge hint otherwise."""
        return self.rows.hint("broadcast" if self.is_small else "merge")

    def join(
        self, rows: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join ``rows`` (the left side) to this lookup. ``rows`` is not shuffled if the lookup can be broadcast."""
        if self.is_small or rows.isStreaming:
            return rows.join(self.hinted(), list(keys), how)
        return salted_join(rows, self.rows, keys, how)


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a single-use :class:`Lookup` built from ``lookup_df``."""
    return Lookup.of(lookup_df).join(rows, keys, how)


def null_safe_anti_join(
    rows: DataFrame, lookup: Lookup, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``lookup``, using null-safe equality. Key types must match on both sides.

    A lookup too large to broadcast is summarised in a fixed-size Bloom filter. Only the rows that
    might match are shuffled for the exact anti join.
    """
    if lookup.is_small:
        return null_safe_join(rows, lookup.hinted(), keys, "left_anti")
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = expr(f"pmod(shiftright({key_hash}, 18), {_FILTER_WORDS}) AS _word")
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    bloom_filter = lookup.rows.groupBy(word_index).agg(
        expr(f"bit_or({bitmask}) AS _bits")
    )
    probed = rows.select("*", word_index).join(broadcast(bloom_filter), "_word", "left")
    may_match = expr(f"(_bits & ({bitmask})) <=> ({bitmask})")
    unmatched, candidates = (
        probed.where(condition).select(rows.columns)
        for condition in (~may_match, may_match)
    )
    return unmatched.union(
        null_safe_join(candidates, lookup.hinted(), keys, "left_anti")
    )


def count_rows_per_key(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count the rows per join key on each side, as ``left_rows`` and ``right_rows``."""
    combined = left.selectExpr(*keys, "true AS on_left").unionByName(
        right.selectExpr(*keys, "false AS on_left")
    )
    counts = expr("count_if(on_left) AS left_rows"), expr(
        "count_if(NOT on_left) AS right_rows"
    )
    return combined.groupBy(*keys).agg(*counts)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Run an inner or left equi-join, salting hot keys to spread them across tasks.

    Rows are counted per key first, unless ``key_counts`` is given. A hot key's rows are salted by row hash,
    which is deterministic across task retries, and replicated once for each salt of the other side.
    Other keys are not salted. Only an inner join can salt its right side. Identical rows get the same
    salt, so rows should include their id.
    """
    if key_counts is None:
        key_counts = count_rows_per_key(left, right, keys)
    pair_salts = f"double(left_rows) * right_rows / {PAIRS_PER_SALT}"
    right_salts = (
        f"ceil(greatest(1, right_rows / {ROWS_PER_SALT}, sqrt({pair_salts})))"
        if how == "inner"
        else "1L"
    )
    left_salts = (
        f"ceil(greatest(1, left_rows / {ROWS_PER_SALT}, {pair_salts} / {right_salts}))"
    )
    salt_counts = key_counts.selectExpr(
        *keys, f"{left_salts} AS _left", f"{right_salts} AS _right"
    )
    hot_keys = Lookup.of(salt_counts.where("_left * _right > 1"))
    if hot_keys.is_empty:
        return left.join(right, list(keys), how)

    def add_salts(df: DataFrame, salt_col: str, other_salt_col: str) -> DataFrame:
        return null_safe_join(df, hot_keys.hinted(), keys, "left").select(
            *df.columns,
            pmod(xxhash64(*df.columns), coalesce(salt_col, lit(1))).alias(salt_col),
            explode(sequence(lit(0), coalesce(other_salt_col, lit(1)) - 1)).alias(
                other_salt_col
            ),
        )

    salted_right = add_salts(right, "_right", "_left").hint("merge")
    return (
        add_salts(left, "_left", "_right")
        .join(salted_right, [*keys, "_left", "_right"], how)
        .drop("_left", "_right")
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. The key columns appear once in the result."""
    key_aliases = {name: f"_twin_{name}" for name in keys}
    condition = " AND ".join(
        f"{name} <=> {alias}" for name, alias in key_aliases.items()
    )
    return left.join(right.withColumnsRenamed(key_aliases), expr(condition), how).drop(
        *key_aliases.values()
    )
