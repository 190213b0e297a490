"""Pairwise KPI correlations per network element.

A self-join on object and timestamp would multiply the row count by the number of KPIs. Instead,
observations with the same set of KPIs are stacked into a block, whose Gram matrix gives the
moments of all KPI pairs in one multiplication. Spark then merges the block moments per element.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countermill.operators.keyed import null_safe_join
from countermill.storage import materialize

_BLOCK_MOMENTS_SCHEMA = """
    ne_id string, kpi_a bigint, kpi_b bigint, n_pairs bigint, mean_a double, mean_b double,
    squares_a double, squares_b double, products double, varies_a boolean, varies_b boolean
"""


def compute_kpi_correlations(points: DataFrame, min_pairs: int = 3) -> DataFrame:
    """Compute the Pearson correlation per element and KPI pair, matching on object and time.

    The correlation is null if either KPI is constant.
    """
    points = points.filter(F.isnotnull("kpi_id"))
    # Partitioning by object and day keeps blocks large while spreading big elements across tasks.
    partition_keys = ("ne_id", "object_name", "day")
    observations = (
        points.withColumn("day", F.to_date("event_time"))
        .repartition(*partition_keys)
        .groupBy(*partition_keys, "event_time")
        .agg(F.sort_array(F.collect_list(F.struct("kpi_id", "value"))).alias("kpis"))
        .selectExpr("ne_id", "kpis.kpi_id AS kpi_ids", "kpis.value AS kpi_values")
        .withColumn("block", F.to_json(F.struct("ne_id", "kpi_ids")))
        .sortWithinPartitions("block")
    )
    block_moments = observations.mapInArrow(
        _make_block_moments_udf(), _BLOCK_MOMENTS_SCHEMA
    )
    return _merge_block_moments(block_moments).filter(F.col("n_pairs") >= min_pairs)


def _make_block_moments_udf() -> Callable:
    """Build the UDF as a closure so it is pickled by value and executors need not import countermill."""

    def compute_block_moments(
        first_row: int, kpi_ids: np.ndarray, values: np.ndarray
    ) -> dict[str, np.ndarray]:
        matrix = values.reshape(-1, len(kpi_ids))
        # Shift by the first row so the mean of a constant column has no rounding error.
        shifted = matrix - matrix[0]
        shifted_mean = shifted.mean(axis=0)
        varies = shifted.any(axis=0)
        mean = matrix[0] + shifted_mean
        centred = shifted - shifted_mean
        gram = centred.T @ centred
        a, b = np.nonzero(np.less.outer(kpi_ids, kpi_ids))
        return {
            "row": np.full(len(a), first_row),
            "kpi_a": kpi_ids[a],
            "kpi_b": kpi_ids[b],
            "n_pairs": np.full(len(a), len(matrix)),
            "mean_a": mean[a],
            "mean_b": mean[b],
            "squares_a": gram[a, a],
            "squares_b": gram[b, b],
            "products": gram[a, b],
            "varies_a": varies[a],
            "varies_b": varies[b],
        }

    def compute_batch_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            ids, values = (
                batch[name].flatten().to_numpy() for name in ("kpi_ids", "kpi_values")
            )
            offsets = np.cumsum(np.append(0, batch["kpi_ids"].value_lengths()))
            block_ends = pc.run_end_encode(batch["block"]).run_ends.to_pylist()
            blocks = [
                compute_block_moments(
                    row,
                    ids[offsets[row] : offsets[row + 1]],
                    values[offsets[row] : offsets[end]],
                )
                for row, end in zip([0, *block_ends], block_ends)
            ]
            columns = {
                name: np.concatenate([b[name] for b in blocks]) for name in blocks[0]
            }
            yield pa.record_batch(
                {"ne_id": batch["ne_id"].take(columns.pop("row")), **columns}
            )

    return compute_batch_moments


def _merge_block_moments(block_moments: DataFrame) -> DataFrame:
    """Combine within-block and between-block moments into a correlation per element and KPI pair."""
    keys = ("ne_id", "kpi_a", "kpi_b")
    block_moments = materialize(block_moments)
    n = F.col("n_pairs")
    pooled_means = block_moments.groupBy(*keys).agg(
        *(
            (F.sum(n * F.col(f"mean_{side}")) / F.sum(n)).alias(f"centre_{side}")
            for side in "ab"
        )
    )
    delta_a, delta_b = (
        F.col(f"mean_{side}") - F.col(f"centre_{side}") for side in "ab"
    )
    varies_a, varies_b = (
        F.max(f"varies_{side}") | (F.min(f"mean_{side}") < F.max(f"mean_{side}"))
        for side in "ab"
    )
    correlation = F.try_divide(
        F.sum(F.col("products") + n * delta_a * delta_b),
        F.sqrt(F.sum(F.col("squares_a") + n * delta_a * delta_a))
        * F.sqrt(F.sum(F.col("squares_b") + n * delta_b * delta_b)),
    )
    return (
        null_safe_join(block_moments, pooled_means, keys)
        .groupBy(*keys)
        .agg(
            F.sum(n).alias("n_pairs"),
            F.when(varies_a & varies_b, correlation).alias("correlation"),
        )
    )
