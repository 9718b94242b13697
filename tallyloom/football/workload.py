"""Player rest days and rolling workload before each match date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_sub, datediff, lit, zeroifnull

from tallyloom.operators.as_of import as_of_join
from tallyloom.operators.intervals import sum_over_intervals
from tallyloom.sources.scratch import scratch_table

RECENT_DAYS = 28


def player_workload(
    minutes: DataFrame, sheets: DataFrame, lookback_days: int = RECENT_DAYS
) -> DataFrame:
    """Return every dated appearance of at least one minute, with the player's prior workload.

    ``rest_days`` is the number of days since the last appearance on an earlier date, for any team,
    and is null for the first. ``recent_matches`` and ``recent_minutes`` cover the ``lookback_days``
    days before the match date. Other matches on the same date are excluded.
    """
    match_date = col("match_date")
    appearances = minutes.filter(col("minutes") > 0).select(
        "match_id", "player_id", "minutes"
    )
    appearances = scratch_table(
        appearances.join(sheets["match_id", "match_date"].dropna(), "match_id")
    )
    appearance_dates = appearances.select("player_id", match_date.alias("last_date"))
    with_last_date = as_of_join(
        appearances,
        appearance_dates,
        ["player_id"],
        "match_date",
        "last_date",
        strict=True,
    )
    measures = {"recent_matches": lit(1), "recent_minutes": col("minutes")}
    lookback_intervals = scratch_table(
        with_last_date.withColumn("since", date_sub(match_date, lookback_days))
    )
    workload = sum_over_intervals(
        appearances,
        lookback_intervals,
        ["player_id"],
        "match_date",
        "since",
        "match_date",
        **measures,
    )
    return workload.select(
        *("match_id", "player_id", "match_date", "minutes"),
        datediff(match_date, "last_date").alias("rest_days"),
        *(zeroifnull(name).alias(name) for name in measures),
    )
