"""The JSON messages that carry window statistics from the first aggregation stage to the second."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from countermill.functions.columns import all_of, computed_once
from countermill.functions.packed import pair
from countermill.functions.times import parse_iso_timestamp
from countermill.schemas import (
    MESSAGE_BODY_SCHEMA,
    STATISTICS,
    WINDOW_KEY,
    build_schema,
)

_MESSAGE_SCHEMA = StructType(
    [
        StructField("window", build_schema("start string, end string")),
        *MESSAGE_BODY_SCHEMA,
    ]
)
_JSON_OPTIONS = {"ignoreNullFields": "true"}

# Maps each declared type to the name prefixes of its compatible variant types.
_COMPATIBLE_VARIANT_TYPES = {
    "int": "'BIGINT'",
    "bigint": "'BIGINT'",
    "double": "'BIGINT', 'DECIMAL', 'DOUBLE'",
    "string": "'STRING'",
}


def encode_statistics(statistics_df: DataFrame) -> DataFrame:
    """Serialize each row of window statistics to a JSON ``msg_value``, omitting null fields."""
    window = F.struct(
        F.col("window_start").alias("start"), F.col("window_end").alias("end")
    )
    packed_columns = {
        f"{statistic}_kpi_name_value": pair("counter_id", f"{statistic}_counter_value")
        for statistic in STATISTICS
    }
    message = F.struct(window.alias("window"), *MESSAGE_BODY_SCHEMA.names)
    payload = F.to_json(message, _JSON_OPTIONS)
    return statistics_df.withColumns(packed_columns).select(payload.alias("msg_value"))


def decode_statistics(messages_df: DataFrame) -> DataFrame:
    """Parse the window and fields of messages known to be valid. Otherwise use ``validate_messages``."""
    window_exprs = (
        f"timestamp(window.{bound}) AS window_{bound}" for bound in ("start", "end")
    )
    decoded_df = messages_df.select(
        F.from_json("msg_value", _MESSAGE_SCHEMA).alias("decoded")
    )
    return decoded_df.select("decoded.*").selectExpr(
        *window_exprs, *MESSAGE_BODY_SCHEMA.names
    )


def validate_messages(messages_df: DataFrame) -> DataFrame:
    """Validate each ``msg_value``, adding ``verdict``, the window bounds and the typed fields.

    The verdict is ``good`` or a rejection reason: ``not_object``, ``bad_window`` or ``bad_type``.
    The typed fields are only meaningful for ``good`` messages.

    ``from_json`` ignores trailing text and accepts any value as a string. A message that
    round-trips to exactly its original text has neither problem, and nearly all do. Only the rest
    are reparsed as variants, which preserve each value's JSON type.
    """
    avg_value = F.coalesce("decoded.avg_counter_value", F.lit(0.0))
    is_canonical = (F.to_json("decoded", _JSON_OPTIONS) == F.col("msg_value")) & (
        F.abs(avg_value) < float("inf")
    )
    non_canonical_payload = F.when(~F.col("is_canonical"), F.col("msg_value"))

    def parse_window_bound(bound: str) -> Column:
        raw_value = F.try_variant_get("sent.window", f"$.{bound}", "string")
        return parse_iso_timestamp(F.coalesce(raw_value, f"decoded.window.{bound}"))

    verdict = (
        F.when(~F.col("is_canonical") & F.isnull("sent"), "not_object")
        .when(F.isnull("window_start") | F.isnull("window_end"), "bad_window")
        .when(
            F.col("is_canonical")
            | F.expr(" AND ".join(map(_type_check_sql, MESSAGE_BODY_SCHEMA))),
            "good",
        )
        .otherwise("bad_type")
    )
    fields = (f"decoded.{name}" for name in MESSAGE_BODY_SCHEMA.names)
    return (
        messages_df.withColumn("decoded", F.from_json("msg_value", _MESSAGE_SCHEMA))
        .withColumn("is_canonical", F.coalesce(is_canonical, F.lit(False)))
        .withColumn("sent", _parse_variant_fields(non_canonical_payload))
        .withColumns(
            {
                "window_start": parse_window_bound("start"),
                "window_end": parse_window_bound("end"),
            }
        )
        .transform(
            computed_once,
            "checked",
            F.struct(verdict.alias("verdict"), *WINDOW_KEY, *fields),
        )
        .select(*messages_df.columns, "checked.*")
    )


def _parse_variant_fields(payload: Column) -> Column:
    """Parse the declared fields as variants. Return null unless the payload is one complete JSON object."""
    # The parser stops after the first JSON value. To detect trailing content, wrap the payload
    # in an array, followed by its own hash as a sentinel.
    sentinel = F.xxhash64(payload)
    variant_ddl = ", ".join(
        f"{name}: variant" for name in (*_MESSAGE_SCHEMA.names, "seal")
    )
    parsed = F.from_json(
        F.concat(F.lit("["), payload, F.format_string(',{"seal":%d}]', sentinel)),
        f"array<struct<{variant_ddl}>>",
        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"},
    )
    return F.when(
        F.get(parsed, 1)["seal"].try_cast("bigint") == sentinel, F.get(parsed, 0)
    )


def _type_check_sql(field: StructField) -> str:
    """Build SQL that checks a field is absent, null, or of its declared type and within range."""
    column = f"sent.{field.name}"
    data_type = field.dataType.simpleString()
    return f"""({column} IS NULL OR is_variant_null({column}) OR (
        substring_index(schema_of_variant({column}), '(', 1) IN ({_COMPATIBLE_VARIANT_TYPES[data_type]})
        AND try_variant_get({column}, '$', '{data_type}') IS NOT NULL
    ))"""


def audit_messages(messages_df: DataFrame, window_minutes: int = 15) -> DataFrame:
    """Return malformed or internally inconsistent messages, each with a ``reason``.

    In addition to the verdicts of ``validate_messages``, the reasons are ``window_size``
    (misaligned or wrong length), ``stats_order`` (minimum, average and maximum out of order) and
    ``packed_mismatch`` (an ``id^value`` string that does not match its numeric field).
    """
    window_micros = window_minutes * 60 * 1_000_000
    start, end = (F.unix_micros(bound) for bound in WINDOW_KEY)
    min_value, avg_value, max_value = (
        F.col(f"{name}_counter_value") for name in ("min", "avg", "max")
    )
    packed_values_match = all_of(
        pair("counter_id", f"{name}_counter_value").eqNullSafe(
            F.col(f"{name}_kpi_name_value")
        )
        for name in ("max", "min", "sum")
    )
    reason = (
        F.when(F.col("verdict") != "good", F.col("verdict"))
        .when(
            (start % window_micros != 0) | (end - start != window_micros), "window_size"
        )
        .when(
            (min_value > avg_value) | (avg_value > max_value) | (min_value > max_value),
            "stats_order",
        )
        .when(~packed_values_match, "packed_mismatch")
    )
    return (
        validate_messages(messages_df)
        .select("topic_partition", "topic_offset", reason.alias("reason"), "msg_value")
        .filter(F.col("reason").isNotNull())
    )
