"""Exact quantiles of groups that are too large to sort in one task.

For integers, each distinct value is counted and cumulative counts are computed in chunks by range.

For doubles, a sketch first finds a narrow band of values guaranteed to contain each quantile.
Values outside the bands are then clamped to the nearest band edge below. This preserves the target
ranks and lets map-side aggregation reduce the group to the few values inside the bands.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countermill.operators.keyed import null_safe_join
from countermill.operators.sequences import with_running_total
from countermill.storage import materialize

DEFAULT_ACCURACY = 20_000

_VALUES_PER_CHUNK = 100_000


def rank_integers(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Return one row per group and distinct value, ready for aggregation with ``percentile``.

    Each row has the value as ``level``, its ``count``, its cumulative count as ``last_rank``, and
    the group size as ``n_rows``. The input is scanned once.
    """
    counts = materialize(df.groupBy(*keys, value.alias("level")).count())
    chunk = F.floor(F.col("level") / _VALUES_PER_CHUNK)
    ranked = with_running_total(
        counts, keys, ["level"], chunk, F.col("count"), "last_rank"
    )
    return null_safe_join(
        ranked, counts.groupBy(*keys).agg(F.sum("count").alias("n_rows")), keys
    )


def percentile(percent: int) -> Column:
    """Return an aggregate expression for the nearest-rank percentile of ranked ``level`` values."""
    return _value_at_rank(F.expr(f"(n_rows * {percent} + 99) DIV 100"))


def compute_exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percents: Mapping[str, int],
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """Compute exact nearest-rank percentiles per group, one column per entry in ``percents``.

    The values must not be null. ``accuracy`` affects performance only, never the result.
    """
    ranked = _compute_rank_bands(
        df, keys, value_col, sorted(percents.values()), accuracy
    )
    return ranked.groupBy(*keys).agg(
        *(percentile(p).alias(name) for name, p in percents.items())
    )


def compute_exact_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """Compute the median of non-null values per group, averaging the middle two for even counts."""
    lower = _value_at_rank(F.expr("(n_rows + 1) DIV 2"))
    upper = _value_at_rank(F.expr("n_rows DIV 2 + 1"))
    ranked = _compute_rank_bands(df, keys, value_col, [50], accuracy)
    return ranked.groupBy(*keys).agg((lower / 2 + upper / 2).alias(output_col))


def compute_robust_scores(
    df: DataFrame,
    peer_keys: Sequence[str],
    population_keys: Sequence[str],
    min_rows: int,
) -> DataFrame:
    """Score each ``value`` against its peers using the outlier-robust median absolute deviation.

    ``baseline`` is the median per ``peer_keys``. ``spread`` is the median absolute deviation from
    those baselines per ``population_keys``; populations with fewer than ``min_rows`` rows are
    dropped. ``score`` is the signed deviation divided by the spread, or null if the spread is 0.
    """
    df = materialize(df)
    deviation = F.col("value") - F.col("baseline")
    baselines = compute_exact_median(df, peer_keys, "value", "baseline")
    deviations_df = materialize(
        null_safe_join(df, baselines, peer_keys).withColumn(
            "distance", F.abs(deviation)
        )
    )
    eligible_groups = (
        df.groupBy(*population_keys).count().filter(F.col("count") >= min_rows)
    )
    spreads = compute_exact_median(deviations_df, population_keys, "distance", "spread")
    return (
        null_safe_join(
            deviations_df,
            null_safe_join(spreads, eligible_groups, population_keys, "left_semi"),
            population_keys,
        )
        .withColumn("score", F.try_divide(deviation, "spread"))
        .drop("distance")
    )


def _value_at_rank(rank: Column) -> Column:
    return F.min(F.when(F.col("last_rank") >= rank, F.col("level")))


def _compute_rank_bands(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percents: Sequence[int],
    accuracy: int,
) -> DataFrame:
    """Return each group's ``level`` values near the target percentiles, with their ``last_rank``."""
    margin = 3 / accuracy
    probabilities = [
        min(max(p / 100 + offset, 0.0), 1.0)
        for p in percents
        for offset in (-margin, margin)
    ]
    values = df.select(*keys, value_col)
    bands = values.groupBy(*keys).agg(
        F.percentile_approx(value_col, probabilities, accuracy).alias("edges")
    )

    edges = F.col("edges")
    clamped = edges[0]
    for band in range(len(percents)):
        low, high = edges[2 * band], edges[2 * band + 1]
        clamped = F.when(F.col(value_col) >= low, F.least(value_col, high)).otherwise(
            clamped
        )

    group_window = Window.partitionBy(*keys)
    return (
        null_safe_join(values, bands, keys)
        .groupBy(*keys, clamped.alias("level"))
        .count()
        .withColumn("last_rank", F.sum("count").over(group_window.orderBy("level")))
        .withColumn("n_rows", F.sum("count").over(group_window))
    )
