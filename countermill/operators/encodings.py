"""String encodings of counter groups: packed sets and JSON keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countermill.functions import packed
from countermill.functions.columns import computed_once
from countermill.operators.keyed import aggregate_by
from countermill.schemas import NETWORK_KEY, OBJECT_MINUTE_KEY


def pack_minutes(readings: DataFrame) -> DataFrame:
    """Serialize readings into one ``packed`` set of ``n_pairs`` sorted pairs per object and minute.

    Duplicate readings are counted before the shuffle and only expanded in the final string.
    """
    pair = packed.pair("counter_id", "counter_value")
    counted_pair = F.when(
        pair.isNotNull(), F.struct(pair.alias("pair"), "count")
    ).alias("counted")
    pairs = (
        readings.groupBy(*OBJECT_MINUTE_KEY, "counter_id", "counter_value")
        .count()
        .select(*OBJECT_MINUTE_KEY, counted_pair)
        .repartition(*OBJECT_MINUTE_KEY)
    )
    per_minute = aggregate_by(
        pairs,
        OBJECT_MINUTE_KEY,
        F.sort_array(F.collect_list("counted")).alias("pairs"),
        F.coalesce(F.sum("counted.count"), F.lit(0)).alias("n_pairs"),
    )
    expanded_pairs = F.flatten(
        F.transform(
            "pairs",
            lambda entry: F.array_repeat(entry.pair, entry["count"].cast("int")),
        )
    )
    return per_minute.select(
        *OBJECT_MINUTE_KEY, packed.pack_pairs(expanded_pairs).alias("packed"), "n_pairs"
    )


def unpack_sets(packed_sets: DataFrame) -> DataFrame:
    """Return the first entry's ``value`` and the entry count for each set and name."""
    names = F.transform("entries", lambda entry: F.substring_index(entry, "^", 1))
    return (
        packed_sets.select("set_id", packed.extract_entries("packed").alias("entries"))
        .withColumn("names", names)
        .withColumn("name", F.explode(F.array_distinct("names")))
        .selectExpr(
            "set_id",
            "name",
            "double(substring_index(entries[array_position(names, name) - 1], '^', -1)) AS value",
            "bigint(size(names) - size(array_remove(names, name))) AS n_entries",
        )
    )


def evaluate_sets(packed_sets: DataFrame) -> DataFrame:
    """Evaluate each set's ``raw_formula`` to a ``value``, with a ``status`` that explains nulls."""
    packed.register_formula_functions(packed_sets.sparkSession)
    value = F.expr("evaluate_formula(packed, raw_formula)")
    status = (
        F.when(F.isnotnull("value"), "ok")
        .when(F.expr("is_formula(raw_formula)"), "division_by_zero")
        .otherwise("bad_formula")
    )
    return computed_once(packed_sets, "value", value).select(
        "set_id", "value", status.alias("status")
    )


def minute_keys_as_json(readings: DataFrame) -> DataFrame:
    """Return distinct keys as strings, with a ``json`` array of network IDs and both as JSON."""
    keys = readings.select(*OBJECT_MINUTE_KEY).distinct()
    message = F.to_json(
        F.struct(*OBJECT_MINUTE_KEY, "json"), {"ignoreNullFields": "true"}
    )
    return (
        keys.select(*(F.col(key).cast("string") for key in OBJECT_MINUTE_KEY))
        .withColumn("json", F.to_json(F.array(*NETWORK_KEY)))
        .withColumn("value", message)
    )
