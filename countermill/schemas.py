"""Schemas and key columns of the feeds and tables."""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TYPES = {
    "int": IntegerType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "string": StringType(),
    "date": DateType(),
    "timestamp": TimestampType(),
}


def build_schema(*parts: str | StructType) -> StructType:
    """Build a schema from ``"name type, ..."`` strings and other schemas, without a SparkSession."""
    fields = []
    for part in parts:
        if isinstance(part, StructType):
            fields += part.fields
        else:
            field_specs = (field.split() for field in part.split(","))
            fields += [
                StructField(name, _TYPES[type_name]) for name, type_name in field_specs
            ]
    return StructType(fields)


# The fields of a counter file, in file order.
COUNTER_FILE_SCHEMA = build_schema("""
    core_id int, vendor_id int, ne_type_id int, ne_id string, ne_name string, object_name string,
    ne_date string, ne_hour int, ne_minute int, ne_datetime string, granularity int,
    measurement_id bigint, measurement_name string, counter_id bigint, counter_name string,
    counter_value int, tag string, sub_ne_type string, counter_string string
""")

# The fields of a KPI file, in file order.
KPI_FILE_SCHEMA = build_schema("""
    ne_id string, ne_name string, sub_ne_type string, ne_hour int, ne_minute int,
    ne_datetime string, customer_id string, region_id int, core_id bigint, vendor_id bigint,
    ne_type_id bigint, ne_date string, kpi_id bigint, kpi_name string, value double,
    object_id string, ipsla_id int, service_id int, object_name string, measurement_name string,
    tag int, value_string string, formula_counters string, qos_id bigint
""")

# The columns of the KPI table, in table order: the five partition columns come last.
KPI_TABLE_SCHEMA = build_schema("""
    ne_id string, measurement_name string, ne_name string, sub_ne_type string, ne_hour int,
    ne_minute int, ne_datetime string, kpi_name string, value double, customer_id string,
    region_id int, object_id string, tag int, object_name string, service_id int, ipsla_id int,
    value_string string, qos_id bigint,
    core_id bigint, vendor_id bigint, ne_type_id bigint, ne_date string, kpi_id bigint
""")

# The fields of a window-statistics message that follow its ``window`` object.
MESSAGE_BODY_SCHEMA = build_schema("""
    core_id int, vendor_id int, ne_type_id int, ne_id string, object_name string,
    counter_id bigint, avg_counter_value double, max_counter_value bigint,
    min_counter_value bigint, sum_counter_value bigint, avg_kpi_name_value string,
    max_kpi_name_value string, min_kpi_name_value string, sum_kpi_name_value string
""")

SIGHTING_FILE_SCHEMA = build_schema("event_time timestamp, animal string, numbers int")

ARRIVAL_SCHEMA = build_schema("file_id bigint, arrived_at timestamp")
COUNTER_READINGS_SCHEMA = build_schema(ARRIVAL_SCHEMA, COUNTER_FILE_SCHEMA)
KPI_RECORDS_SCHEMA = build_schema(ARRIVAL_SCHEMA, KPI_FILE_SCHEMA)
FILE_LINES_SCHEMA = build_schema(ARRIVAL_SCHEMA, "line_no bigint, line string")
TOPIC_MESSAGES_SCHEMA = build_schema("""
    topic_partition bigint, topic_offset bigint, sent_at timestamp, msg_key string, msg_value string
""")
SIGHTINGS_SCHEMA = build_schema("arrived_at timestamp", SIGHTING_FILE_SCHEMA)
COUNTER_SETS_SCHEMA = build_schema("set_id bigint, packed string, raw_formula string")
INVENTORY_SCHEMA = build_schema("""
    ne_id string, ne_name string, sub_ne_type string, core_id int, vendor_id int, ne_type_id int,
    region_id int, customer_id string, parent_ne_id string
""")
FORMULA_SHEET_SCHEMA = build_schema(
    "kpi_id string, kpi_name string, formula string, raw_formula string"
)
FORMULA_SCRIPTS_SCHEMA = build_schema(
    "kpi_id bigint, kpi_name string, raw_formula string"
)
FORMULA_EDITS_SCHEMA = build_schema(
    "edit_id bigint, valid_from timestamp, kpi_id bigint, kpi_name string, raw_formula string"
)
KPI_LIMITS_SCHEMA = build_schema(
    "kpi_id bigint, lower_limit double, upper_limit double"
)

NETWORK_KEY = ("core_id", "vendor_id", "ne_type_id")
ELEMENT_KEY = (*NETWORK_KEY, "ne_id")
OBJECT_KEY = (*ELEMENT_KEY, "object_name")
OBJECT_COUNTER_KEY = (*OBJECT_KEY, "counter_id")
MINUTE_KEY = ("ne_date", "ne_hour", "ne_minute")
OBJECT_MINUTE_KEY = (*OBJECT_KEY, *MINUTE_KEY)
ELEMENT_MINUTE_KEY = (*ELEMENT_KEY, *MINUTE_KEY)
NETWORK_DAY_KEY = (*NETWORK_KEY, "ne_date")
WINDOW_KEY = ("window_start", "window_end")
OBJECT_WINDOW_KEY = (*WINDOW_KEY, *OBJECT_KEY)
KPI_KEY = (*OBJECT_MINUTE_KEY, "kpi_id")
KPI_PARTITION_COLUMNS = (*NETWORK_DAY_KEY, "kpi_id")
KPI_SERIES_KEY = ("ne_id", "object_name", "kpi_id")

STATISTICS = ("avg", "max", "min", "sum")
STATISTIC_COLUMNS = tuple(f"{statistic}_counter_value" for statistic in STATISTICS)

# Sort key for messages: a later message supersedes an earlier one.
MESSAGE_ORDER = ("sent_at", "topic_partition", "topic_offset")

# The KPI table columns that are populated for KPIs computed from counters.
COMPUTED_KPI_SCHEMA = StructType(
    [KPI_TABLE_SCHEMA[name] for name in (*KPI_KEY, "kpi_name", "value")]
)

# Default traffic counters for reports.
SESSION_ATTEMPTS_COUNTER_ID = 6100101
DOWNLINK_KILOBYTES_COUNTER_ID = 6100201
