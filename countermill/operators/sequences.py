"""Order-dependent operations on series that may be too large for one task.

A window function processes its whole partition in one task. These operators split each series into
ordered chunks, such as days, and process each chunk separately. Only each chunk's first and last
rows, or its subtotal, are combined per series. ``chunk`` must be non-decreasing along ``order``,
and ``order`` must be unique within a series.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countermill.operators.keyed import null_safe_join
from countermill.storage import materialize


def with_range_partition(
    df: DataFrame, series_keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``range_no``, an ID of evenly sized chunks for series that cannot be chunked by time.

    Range boundaries are sampled, so the result is materialized to stay stable across task retries.
    """
    partitioned = df.repartitionByRange(*series_keys, *order)
    return materialize(partitioned.withColumn("range_no", F.spark_partition_id()))


def with_previous_row(
    df: DataFrame,
    series_keys: Sequence[str],
    order: Sequence[str],
    chunk: Column,
    where: Column | None = None,
) -> DataFrame:
    """Add ``previous``, a struct of the previous row's non-key columns (null for the first row).

    Only rows matching ``where``, which may reference ``previous``, are returned. Interior rows are
    filtered early, before the chunks' boundary rows are shuffled together.
    """
    predicate = F.lit(True) if where is None else where
    current_row = F.struct(*(name for name in df.columns if name not in series_keys))
    chunk_window = Window.partitionBy(*series_keys, "chunk").orderBy(*order)
    is_interior = F.lag("chunk").over(chunk_window) == F.lead("chunk").over(
        chunk_window
    )
    # Interior rows stay partitioned by chunk. A series' boundary rows share the null ``lane``.
    merge_window = Window.partitionBy(*series_keys, "lane").orderBy(*order)
    return (
        df.withColumn("chunk", chunk)
        .withColumns(
            {
                "previous": F.lag(current_row).over(chunk_window),
                "lane": F.when(is_interior, chunk),
            }
        )
        .filter(F.isnull("lane") | predicate)
        .withColumn(
            "previous", F.coalesce("previous", F.lag(current_row).over(merge_window))
        )
        .filter(predicate)
        .select(*df.columns, "previous")
    )


def with_running_total(
    df: DataFrame,
    series_keys: Sequence[str],
    order: Sequence[str],
    chunk: Column,
    amount: Column,
    output_col: str,
) -> DataFrame:
    """Add the cumulative sum of ``amount`` within each series as ``output_col``.

    The input is scanned twice, so it should be cheap to read.
    """
    chunked = df.withColumn("chunk", chunk)
    chunk_keys = [*series_keys, "chunk"]
    series_window = Window.partitionBy(*series_keys).orderBy("chunk")
    offsets = (
        chunked.groupBy(*chunk_keys)
        .agg(F.sum(amount).alias("subtotal"))
        .select(
            *chunk_keys,
            (F.sum("subtotal").over(series_window) - F.col("subtotal")).alias("offset"),
        )
    )
    chunk_cumsum = F.sum(amount).over(Window.partitionBy(*chunk_keys).orderBy(*order))
    return null_safe_join(
        chunked.withColumn(output_col, chunk_cumsum), offsets, chunk_keys
    ).select(*df.columns, (F.col("offset") + F.col(output_col)).alias(output_col))


def with_row_number(
    df: DataFrame,
    series_keys: Sequence[str],
    order: Sequence[str],
    chunk: Column,
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number within each series, using ``with_running_total``."""
    numbered = with_running_total(df, series_keys, order, chunk, F.lit(1), output_col)
    return numbered.withColumn(output_col, F.col(output_col).cast("int"))


def find_daily_runs(
    points: DataFrame,
    series_keys: Sequence[str],
    label_col: str,
    aggs: Sequence[Column] = (),
) -> DataFrame:
    """Find maximal runs of the same non-null ``label_col`` by ``event_time``, split at midnight.

    Each run has its ``run_date``, its first timestamp ``run_start``, the aggregates in ``aggs``,
    and ``run_end``, the timestamp of the next point that day, if any. ``opens_day`` flags the
    first run of each day.
    """
    day_keys = [*series_keys, "run_date"]
    day_window = Window.partitionBy(*day_keys).orderBy("event_time")
    return (
        points.withColumn("run_date", F.to_date("event_time"))
        .withColumn(
            "starts_run",
            ~F.lag(label_col).over(day_window).eqNullSafe(F.col(label_col)),
        )
        .withColumn("next_time", F.lead("event_time").over(day_window))
        .withColumn("run_no", F.count_if("starts_run").over(day_window))
        .groupBy(*day_keys, "run_no", label_col)
        .agg(
            (F.col("run_no") == 1).alias("opens_day"),
            F.min("event_time").alias("run_start"),
            F.max_by("next_time", "event_time").alias("run_end"),
            *aggs,
        )
        .drop("run_no")
    )


def merge_daily_runs(
    runs: DataFrame,
    series_keys: Sequence[str],
    label_col: str,
    aggs: Sequence[Column] = (),
) -> DataFrame:
    """Merge ``find_daily_runs`` results across midnight; ``aggs`` combine their partial aggregates.

    ``run_end`` becomes the start of the next run in the series, or null for the last run.
    """
    # Runs in the middle of a day are already complete, so they stay partitioned by day.
    inner_day = F.when(~F.col("opens_day") & F.isnotnull("run_end"), F.col("run_date"))
    partition_keys = [*series_keys, "inner_day"]
    merge_window = Window.partitionBy(*partition_keys).orderBy("run_start")
    is_continuation = F.col("opens_day") & F.lag(label_col).over(
        merge_window
    ).eqNullSafe(F.col(label_col))
    return (
        runs.withColumn("inner_day", inner_day)
        .withColumn("starts_run", ~is_continuation)
        .withColumn(
            "next_time", F.coalesce("run_end", F.lead("run_start").over(merge_window))
        )
        .withColumn("run_no", F.count_if("starts_run").over(merge_window))
        .groupBy(*partition_keys, "run_no", label_col)
        .agg(
            F.min("run_start").alias("run_start"),
            F.max_by("next_time", "run_start").alias("run_end"),
            *aggs,
        )
        .drop("inner_day", "run_no")
    )
