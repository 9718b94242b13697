"""Convert epoch seconds to local time, independently of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    from_utc_timestamp,
    lit,
    timestamp_seconds,
    unix_seconds,
)


def local_time(epoch_seconds: Column | str, time_zone: str) -> Column:
    """Convert epoch seconds to a ``timestamp_ntz`` in ``time_zone``, applying daylight saving."""
    local_seconds = unix_seconds(
        from_utc_timestamp(timestamp_seconds(epoch_seconds), time_zone)
    )
    return lit("1970-01-01").cast("timestamp_ntz") + local_seconds.cast(
        "interval second"
    )
