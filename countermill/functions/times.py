"""Strict parsing of date and timestamp strings in the feeds. The session time zone must be UTC."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countermill.functions.columns import computed_once

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def _strict_cast(text: Column, pattern: str, data_type: str) -> Column:
    """Cast only strings that fully match the pattern; a plain cast also accepts shortened forms."""
    return F.when(text.rlike(rf"^{pattern}\z"), text.try_cast(data_type))


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date, returning null if invalid."""
    return _strict_cast(text, _DATE_PATTERN, "date")


def parse_timestamp(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` timestamp, returning null if invalid."""
    return _strict_cast(text, rf"{_DATE_PATTERN} \d\d:\d\d:\d\d", "timestamp")


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with ``Z`` or an offset and optional seconds; null if invalid."""
    pattern = rf"{_DATE_PATTERN}T\d\d:\d\d:\d\d(?:\.\d+)?{_TIMEZONE_PATTERN}"
    with_seconds = F.regexp_replace(text, r"(T\d\d:\d\d)(?=[Z+-])", "$1:00")
    return F.coalesce(
        *(
            _strict_cast(candidate, pattern, "timestamp")
            for candidate in (text, with_seconds)
        )
    )


def with_event_time(df: DataFrame) -> DataFrame:
    """Add ``event_time`` parsed from ``ne_datetime``, with null for invalid timestamps."""
    return computed_once(df, "event_time", parse_timestamp(F.col("ne_datetime")))


def filter_valid_event_time(df: DataFrame) -> DataFrame:
    """Add ``event_time`` and drop rows without a valid timestamp."""
    return with_event_time(df).filter(F.col("event_time").isNotNull())


def with_hour_start(df: DataFrame) -> DataFrame:
    """Add ``hour_start`` by truncating ``event_time`` to the hour."""
    return df.withColumn("hour_start", F.date_trunc("hour", "event_time"))


def nullify_empty_date(df: DataFrame) -> DataFrame:
    """Replace an empty ``ne_date`` with null, matching how empty partition values are handled."""
    return df.withColumn("ne_date", F.nullif("ne_date", F.lit("")))


def derive_minute_keys(timestamp: Column) -> dict[str, Column]:
    """Derive ``ne_date``, ``ne_hour`` and ``ne_minute`` from a timestamp."""
    return {
        "ne_date": timestamp.cast("date").cast("string"),
        "ne_hour": F.hour(timestamp),
        "ne_minute": F.minute(timestamp),
    }


def timestamp_from_minute_keys() -> Column:
    """Build a timestamp from ``ne_date``, ``ne_hour`` and ``ne_minute``; null if any is invalid."""
    hour = F.col("ne_hour")
    minute = F.col("ne_minute")
    midnight = parse_date(F.col("ne_date")).cast("timestamp")
    return F.when(
        hour.between(0, 23) & minute.between(0, 59),
        F.timestamp_add("MINUTE", hour * 60 + minute, midnight),
    )
