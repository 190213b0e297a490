"""SparkSession configuration and tuning that the jobs rely on."""

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from functools import reduce
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TRACK_STATE_ROWS_CONF = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"

_OPEN_COST_CONF = "spark.sql.files.openCostInBytes"
_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
_INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

_SPLIT_BYTES = 8 * 1024 * 1024
# Slightly above the row count of a full split of readings.
_ROWS_PER_TASK = 2_000_000
_RUNS_PER_TASK = 100
# After a shuffle, a task may buffer its rows twice: to aggregate, and to sort or regroup them.
_PARTITIONS_PER_SPLIT = 2

# A row that takes a few bytes in a file or a shuffle takes hundreds in a task's sort or hash table.
# These are upper bounds: a smaller value set on the session takes precedence.
_MAX_TASK_BYTES = {
    "spark.sql.files.maxPartitionBytes": _SPLIT_BYTES,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 * 1024 * 1024,
}

# Applied only for keys that are not already set on the session.
_DEFAULTS = {
    # Counter files compress to a few bytes per row, so even small files are worth splitting.
    _OPEN_COST_CONF: "512k",
    # A small batch still writes hundreds of table partitions; spread that work across all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    # A single gateway can skew a join, so always split skewed partitions and use low thresholds.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Files are highly compressed: broadcast only tiny ones up front and let AQE measure the rest.
    "spark.sql.autoBroadcastJoinThreshold": "1m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
    # Use a shuffled hash join to avoid sorting long keys when runtime partitions are this small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Sets and sketches are small; the default of 128 groups would nearly always force a sort.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "16384",
    # The JVM does not JIT-compile longer methods, which a large formula sheet would generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # With an isolated class loader, every stream would recompile all generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Open-window state for a whole network does not fit in executor heap memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count costs a lookup before every write.
    TRACK_STATE_ROWS_CONF: "false",
}

# Parallelism settings whose defaults suit a cluster. Local mode uses one task per core.
_PARALLELISM_CONFS = (
    _SHUFFLE_PARTITIONS_CONF,
    "spark.sql.sources.parallelPartitionDiscovery.parallelism",
)

# Per session, the number of active ``small_tasks`` blocks and the stack that restores its config.
_tuning_lock = Lock()
_tuning_ref_counts: Counter[SparkSession] = Counter()
_conf_restore_stacks: dict[SparkSession, ExitStack] = {}


def configure(spark: SparkSession) -> SparkSession:
    """Set the time zone to UTC and apply missing tuning defaults. Call only on a session you own."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    for key, value in _get_missing_defaults(spark).items():
        spark.conf.set(key, value)
    return spark


@contextmanager
def tuned(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply missing tuning defaults. Streams started inside the block keep them."""
    with small_tasks(spark), ExitStack() as stack:
        for key, value in _get_missing_defaults(spark).items():
            stack.enter_context(setting(spark, key, value))
        yield


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the input size of each task so that tasks do not run out of memory.

    Blocks in different threads may overlap. The last one to exit restores the config.
    """
    with _tuning_lock:
        if not _tuning_ref_counts[spark]:
            _conf_restore_stacks[spark] = stack = ExitStack()
            for key, value in _get_task_size_conf(spark).items():
                stack.enter_context(setting(spark, key, value))
        _tuning_ref_counts[spark] += 1
    try:
        yield
    finally:
        with _tuning_lock:
            _tuning_ref_counts[spark] -= 1
            if not _tuning_ref_counts[spark]:
                del _tuning_ref_counts[spark]
                _conf_restore_stacks.pop(spark).close()


def read_with_small_splits(
    spark: SparkSession, read_fn: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Read files with ``read_fn``, capping the split size no matter when the result is evaluated.

    Spark splits files using the config of the session that opened them. Reading in a cloned
    session and sharing the result through a global temp view leaves the caller's config unchanged.
    """
    read_session = _clone_session(spark, _get_task_size_conf(spark))
    view_name = f"countermill_{uuid4().hex}"
    read_fn(read_session).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def split_large_row_groups(scan: DataFrame) -> DataFrame:
    """Split the large row groups of a Parquet scan across multiple tasks.

    Spark assigns a whole row group to one task regardless of split size. Files with large row
    groups are therefore scanned several times, each scan keeping different chunks of consecutive
    rows. Unlike a shuffle, this needs no buffering, and adjacent rows can still be pre-aggregated.
    """
    is_large_file = F.col("_metadata.file_size") > _SPLIT_BYTES
    large_file_scan = scan.filter(is_large_file)
    max_partition_rows = (
        large_file_scan.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        or 0
    )
    n_scans = math.ceil(max_partition_rows / _ROWS_PER_TASK)
    if n_scans <= 1:
        return scan
    chunk_id = F.expr(f"_metadata.row_index DIV {_ROWS_PER_TASK // _RUNS_PER_TASK}")
    partial_scans = (
        large_file_scan.filter(chunk_id % n_scans == i) for i in range(n_scans)
    )
    return reduce(DataFrame.union, partial_scans, scan.filter(~is_large_file))


def get_session_for_input_size(spark: SparkSession, n_bytes: int) -> SparkSession:
    """Return a session that bounds scan and shuffle task sizes for ``n_bytes`` of compressed input.

    Spark sizes a shuffle at execution time using the DataFrame's session. Inputs larger than one
    split therefore get a cloned session, which leaves the caller's config unchanged.
    """
    n_splits = math.ceil(n_bytes / _SPLIT_BYTES)
    if n_splits <= 1:
        return spark
    return _clone_session(
        spark, _get_task_size_conf(spark) | _get_shuffle_conf(spark, n_splits)
    )


@contextmanager
def shuffles_for(rows: DataFrame) -> Iterator[None]:
    """Temporarily scale the shuffle partition count with the number of input splits in ``rows``."""
    spark = rows.sparkSession
    n_splits = rows.rdd.getNumPartitions()
    with ExitStack() as stack:
        # Spark creates one split per core even for small inputs.
        if n_splits > spark.sparkContext.defaultParallelism:
            for key, value in _get_shuffle_conf(spark, n_splits).items():
                stack.enter_context(setting(spark, key, value))
        yield


def _clone_session(spark: SparkSession, overrides: dict[str, str]) -> SparkSession:
    clone = spark.newSession()
    for key, value in (
        spark.conf.getAll | overrides
    ).items() - clone.conf.getAll.items():
        clone.conf.set(key, value)
    return clone


def _get_shuffle_conf(spark: SparkSession, n_splits: int) -> dict[str, str]:
    """Return shuffle partition counts, never below the session's. AQE coalesces small partitions."""
    configured = spark.conf.get(_SHUFFLE_PARTITIONS_CONF)
    required = _PARTITIONS_PER_SPLIT * n_splits
    return {
        key: str(max(int(spark.conf.get(key, configured)), required))
        for key in (_SHUFFLE_PARTITIONS_CONF, _INITIAL_PARTITIONS_CONF)
    }


def _get_task_size_conf(spark: SparkSession) -> dict[str, str]:
    conf = {
        _OPEN_COST_CONF: spark.conf.get(_OPEN_COST_CONF, _DEFAULTS[_OPEN_COST_CONF])
    }
    for key, max_bytes in _MAX_TASK_BYTES.items():
        number, unit = re.match(
            r"\s*(\d+)(\w?)", spark.conf.get(key, str(max_bytes)).lower()
        ).groups()
        conf[key] = str(min(int(number) * 1024 ** "bkmgtp".index(unit), max_bytes))
    return conf


def require_utc(spark: SparkSession) -> SparkSession:
    """Check that the session time zone is UTC and return the session.

    All feeds use UTC, so any other time zone would produce incorrect dates.
    """
    time_zone = spark.conf.get("spark.sql.session.timeZone")
    if not re.fullmatch(
        r"(Etc/)?(UTC|UCT|GMT|Universal|Zulu|Z)?([+-]?0+(:00)?)?", time_zone
    ):
        raise ValueError(f"set spark.sql.session.timeZone to UTC; it is {time_zone}")
    return spark


def _get_missing_defaults(spark: SparkSession) -> dict[str, str]:
    defaults = dict(_DEFAULTS)
    if is_local(spark):
        defaults |= dict.fromkeys(
            _PARALLELISM_CONFS, str(spark.sparkContext.defaultParallelism)
        )
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a session config value for the duration of a ``with`` block."""
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)
