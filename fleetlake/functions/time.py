"""Event time parsing.

Trigger times arrive as text in three forms: ISO 8601 with ``Z``,
``yyyy-MM-dd HH:mm:ss`` without a zone (meaning UTC), and ISO 8601 with a
numeric offset. Anything else parses to null. Parsing never depends on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"
_SPACE = "yyyy-MM-dd HH:mm:ss[.SSSSSSSSS]XXX"


def parse_utc_time(text: Column) -> Column:
    """Timestamp of an ISO/space-separated UTC/offset time string, null when unparsable."""
    iso = F.try_to_timestamp(text, F.lit(_ISO))
    space = F.when(
        text.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?$"),
        F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(_SPACE)),
    )
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}T"), iso).otherwise(space)


def epoch_ms(ts: Column) -> Column:
    return F.unix_millis(ts)


def ms_to_timestamp(ms: Column) -> Column:
    return F.timestamp_millis(ms)
