"""Joins and aggregations on the feeds' wide, nullable composite keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countermill.functions.columns import estimate_row_bytes
from countermill.session import small_tasks
from countermill.storage import ScratchSpace, materialize

MAX_BROADCAST_BYTES = 64 * 1024 * 1024
_BITMAP_WORDS = 2**19


def broadcast_if_small(df: DataFrame, n_bytes: float | None = None) -> DataFrame:
    """Add a broadcast hint if the size (estimated unless given) is within ``MAX_BROADCAST_BYTES``.

    Adaptive query execution makes the same choice, but only after shuffling the join's large side.
    """
    if n_bytes is None:
        n_bytes = df.agg(F.sum(estimate_row_bytes(df.schema))).first()[0] or 0
    return F.broadcast(df) if n_bytes <= MAX_BROADCAST_BYTES else df


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join using null-safe equality on the join keys."""
    right_aliases = {key: f"right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def join_with_group_defaults(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """Add the single non-key column of ``lookup``, which has exactly one row per key in ``df``.

    Keys with the same ``group_cols`` usually share a value, which is broadcast as the group
    default. A hash bitmap (a single-hash Bloom filter) of the keys that override their default is
    also broadcast, and only matching rows are shuffled for the lookup. The result is exact
    regardless of how many rows match. ``lookup`` is evaluated eagerly.
    """
    (value_col,) = set(lookup.columns) - set(keys)
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = F.expr(f"pmod(shiftright({key_hash}, 6), {_BITMAP_WORDS})")
    bit_mask = F.expr(f"shiftleft(1L, int({key_hash} & 63))")
    # Equal keys have equal hashes only if they have the same types.
    lookup = lookup.withColumns(
        {key: F.col(key).cast(df.schema[key].dataType) for key in keys}
    )
    with small_tasks(df.sparkSession), ScratchSpace() as scratch:
        lookup = scratch.store(lookup)
        modes = max_by_key(
            lookup.groupBy(*group_cols, value_col).count(),
            group_cols,
            ["count", value_col],
        )
        defaults = broadcast_if_small(materialize(modes.drop("count")))
        overrides = materialize(
            null_safe_join(lookup, defaults, [*group_cols, value_col], "left_anti")
        )
        bitmap = materialize(
            overrides.groupBy(word_index.alias("word")).agg(
                F.bit_or(bit_mask).alias("bits")
            )
        )

    probed = df.withColumn("word", word_index).join(F.broadcast(bitmap), "word", "left")
    is_candidate = F.coalesce("bits", F.lit(0)).bitwiseAND(bit_mask) != 0
    override_structs = overrides.select(*keys, F.struct(value_col).alias("own"))
    candidates = null_safe_join(
        probed.filter(is_candidate), override_structs, keys, "left"
    )
    combined = candidates.unionByName(
        probed.filter(~is_candidate), allowMissingColumns=True
    )
    value = F.when(F.isnotnull("own"), F.col("own")[value_col]).otherwise(
        F.col(value_col)
    )
    return null_safe_join(combined, defaults, group_cols, "left").select(
        *df.columns, value.alias(value_col)
    )


def filter_groups_having(
    df: DataFrame, keys: Sequence[str], condition: Column
) -> DataFrame:
    """Return the rows of groups that satisfy an aggregate condition.

    Use a cheap, selective condition to prune groups before expensive downstream steps.
    """
    matching_keys = (
        df.groupBy(*keys).agg(condition.alias("passes")).filter("passes").drop("passes")
    )
    return null_safe_join(
        df, broadcast_if_small(materialize(matching_keys)), keys, "left_semi"
    )


def aggregate_by(df: DataFrame, keys: Sequence[str], *aggregates: Column) -> DataFrame:
    """Run ``groupBy(keys).agg(aggregates)``, tuned for aggregates over structs, strings or arrays.

    Spark uses sort-based aggregation for these, which is fast only if the first key column has high
    cardinality. The feeds' keys start with low-cardinality network IDs, so a key hash is prepended.
    """
    key_hash = F.xxhash64(*keys).alias("key_hash")
    return df.groupBy(key_hash, *keys).agg(*aggregates).drop("key_hash")


def max_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the lexicographic maximum of the ``order`` columns per key, with nulls sorting lowest.

    Unlike a ranking window, this uses map-side aggregation, so a hot key is shuffled as one row
    per task.
    """
    max_struct = F.max(F.struct(*order)).alias("greatest")
    return aggregate_by(df, keys, max_struct).select(*keys, "greatest.*")


def max_by_key_with_count(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Like ``max_by_key``, but also return each key's input row count as ``n_inputs``."""
    aggregates = F.max(F.struct(*order)).alias("greatest"), F.count("*").alias(
        "n_inputs"
    )
    return aggregate_by(df, keys, *aggregates).select(*keys, "greatest.*", "n_inputs")
