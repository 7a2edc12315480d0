"""Feed timestamp and football season helpers. Timestamps are naive, so the session time zone has no effect."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_add,
    floor,
    lit,
    regexp_replace,
    try_to_timestamp,
    unix_seconds,
    when,
    year,
)

FEED_TIME_FORMAT = "M/d/yyyy H:mm:ss"
COMMON_TIME_FORMATS = (FEED_TIME_FORMAT, "yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss")

_PADDED_TIME = r"\A\d\d/\d\d/(?!0000)\d{4} \d\d:\d\d:\d\d\z"
_ANY_TIME = r"\A(\d\d?)/(\d\d?)/(?!0000)(\d{4}) (\d\d?:\d\d:\d\d)\z"
_ISO_TIME = r"\A(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d\z"

# Seasons start on 1 August. The number of days until 1 January is the same in leap years.
_DAYS_FROM_SEASON_START_TO_NEW_YEAR = 153


def parse_event_time(text: Column, day_first: bool = False) -> Column:
    """Parse ``M/d/yyyy H:mm:ss`` (``d/M/...`` if ``day_first``). Other formats and invalid timestamps return null.

    This runs on every incident. Rearranging the string into ISO order and casting it is several
    times faster than a pattern parser, and zero-padded input only needs byte slicing.
    """
    raw = text.cast("binary")
    dash = lit(b"-")
    month, day = (raw.substr(start, 2) for start in ((4, 1) if day_first else (1, 4)))
    iso_bytes = concat(raw.substr(7, 4), dash, month, dash, day, raw.substr(11, 9))
    iso_text = when(text.rlike(_PADDED_TIME), iso_bytes.cast("string")).when(
        text.rlike(_ANY_TIME),
        regexp_replace(text, _ANY_TIME, "$3-$2-$1 $4" if day_first else "$3-$1-$2 $4"),
    )
    return iso_text.try_cast("timestamp_ntz")


def parse_iso_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd`` and ``HH:mm:ss`` separated by a space or T. Any other input returns null."""
    return when(text.rlike(_ISO_TIME), text.try_cast("timestamp_ntz"))


def format_feed_time(timestamp: Column) -> Column:
    """Convert a timestamp to a string in the feed's format."""
    return regexp_replace(
        timestamp.cast("string"), r"\A(\d{4})-(\d\d)-(\d\d)", "$2/$3/$1"
    )


def normalize_feed_time(text: Column, formats: Sequence[str]) -> Column:
    """Convert ``text`` to the feed's format using the first matching Spark datetime pattern. Null if none match."""

    def parse_timestamp(pattern: str) -> Column:
        if pattern == FEED_TIME_FORMAT:
            return parse_event_time(text)
        # Parse as UTC to avoid DST gaps. Spark ignores case in quoted literals, so check those separately.
        instant = try_to_timestamp(concat(text, lit(" Z")), lit(f"{pattern} X"))
        timestamp = lit("1970-01-01").cast("timestamp_ntz") + unix_seconds(
            instant
        ).cast("interval second")
        for literal in re.findall("'([^']+)'", pattern):
            timestamp = when(text.contains(literal), timestamp)
        return timestamp

    return format_feed_time(coalesce(*map(parse_timestamp, formats), lit(None)))


def season_end_year(timestamp: Column) -> Column:
    """Return the end year of the season containing ``timestamp``."""
    return year(date_add(timestamp.cast("date"), _DAYS_FROM_SEASON_START_TO_NEW_YEAR))


def season_label(timestamp: Column) -> Column:
    """Return a season label such as ``2020-2021``. Seasons run from 1 August to 31 July."""
    end_year = season_end_year(timestamp)
    return concat((end_year - 1).cast("string"), lit("-"), end_year.cast("string"))


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in fractional seconds. Avoids ``timestampdiff``, which applies the session time zone."""
    return (end - start).cast("decimal(18,6)").cast("double")


def time_bucket(timestamp: Column, seconds: int) -> Column:
    """Return the index of the tumbling window of length ``seconds`` that contains ``timestamp``."""
    elapsed = timestamp - lit("0001-01-01").cast("timestamp_ntz")
    return floor(elapsed.cast("bigint") / seconds)
