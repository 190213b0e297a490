"""Look up stored rows by a batch's keys, using partition pruning and data skipping."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countermill.functions.columns import (
    all_of,
    null_safe_isin,
    estimate_row_bytes,
    row_hash,
)
from countermill.functions.times import parse_date
from countermill.operators.keyed import broadcast_if_small, null_safe_join
from countermill.schemas import NETWORK_KEY

LOG_DATE = "log_date"

# Files are sorted by these columns, so min/max statistics let a lookup skip most of a day's data.
_TIME_COLUMNS = ("ne_hour", "window_start", "slice_no")
_RANGE_COLUMNS = (*_TIME_COLUMNS, "ne_minute", *NETWORK_KEY, "kpi_id")


def get_date_column(columns: Sequence[str]) -> Column:
    """Parse the first ``*_date`` column as a date, returning null if it is missing or invalid."""
    date_columns = [
        F.col(name).cast("string") for name in columns if name.endswith("_date")
    ]
    return parse_date(date_columns[0]) if date_columns else F.lit(None).cast("date")


def sort_partitions_by_time(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Sort within partitions in table file order: partition columns, then time columns."""
    sort_columns = [
        *partition_by,
        *(name for name in _TIME_COLUMNS if name in df.columns),
    ]
    return df.sortWithinPartitions(*sort_columns) if sort_columns else df


class KeyLookup:
    """Lookup keys with pruning filters derived from their dates and their time and ID ranges."""

    def __init__(self, keys: DataFrame):
        self._keys = keys
        dated_keys = keys.withColumn(LOG_DATE, get_date_column(keys.columns))
        date_columns = [name for name in dated_keys.columns if name.endswith("_date")]
        date_columns = date_columns if len(date_columns) > 1 else []
        range_columns = [name for name in _RANGE_COLUMNS if name in keys.columns]
        # Only distinct keys are broadcast, and millions of rows may share the same few dates.
        row_bytes = estimate_row_bytes(keys.schema)
        n_keys = F.approx_count_distinct(row_hash(keys.columns))
        key_stats = dated_keys.agg(
            F.coalesce(
                F.least(F.sum(row_bytes), n_keys * F.max(row_bytes)), F.lit(0)
            ).alias("n_bytes"),
            *(
                F.expr(f"flatten(collect_set(array(string({name})))) AS {name}")
                for name in date_columns
            ),
            *(
                F.expr(f"array(string(min({n})), string(max({n}))) AS {n}")
                for n in range_columns
            ),
        ).first()
        self._n_bytes = key_stats.n_bytes
        self._filters = {
            name: null_safe_isin(dated_keys.schema[name], key_stats[name])
            for name in date_columns
        }
        for name in range_columns:
            low, high = (
                F.lit(value).cast(keys.schema[name].dataType)
                for value in key_stats[name]
            )
            self._filters[name] = F.col(name).between(low, high) | F.isnull(name)
        for name in (*date_columns, *range_columns):
            # Parquet filter pushdown uses the hybrid calendar, which skips ten days of October 1582.
            if any(value and value.startswith("1582-10") for value in key_stats[name]):
                del self._filters[name]

    def narrow(self, df: DataFrame) -> DataFrame:
        """Apply filters that prune partitions and files without dropping any matching rows."""
        conditions = (
            self._filters[name] for name in df.columns if name in self._filters
        )
        return df.filter(all_of(conditions))

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the rows that match a key, using a null-safe semi join on all key columns."""
        keys = broadcast_if_small(self._keys.distinct(), self._n_bytes)
        return null_safe_join(self.narrow(df), keys, self._keys.columns, "left_semi")
