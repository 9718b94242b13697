"""Each player's club history as validity intervals (SCD Type 2)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    struct,
    when,
)

from tallyloom.football.results import count_events
from tallyloom.functions import sheets as sheet
from tallyloom.functions.events import is_identified
from tallyloom.operators.intervals import interval_join
from tallyloom.sources.scratch import scratch_table

SPELL_KEYS = ("player_id", "spell_no")


def build_club_spells(sheets: DataFrame) -> DataFrame:
    """Collapse each player's consecutive squad listings for one team into spells, numbered by date.

    A spell is valid until the next one begins, and the last is open-ended. If two teams list a
    player on the same date, the first by name is used. Listings are deduplicated to one row per
    player and date before sorting, so each window partition is bounded by the number of dates.
    """
    side_structs = (
        struct(sheet.team_name(side).alias("team"), sheet.squad(side).alias("squad"))
        for side in sheet.SIDES
    )
    date_window = Window.partitionBy("player_id").orderBy("match_date")
    team_changed = ~lag("team").over(date_window).eqNullSafe(col("team"))
    next_start = lead("valid_from").over(
        Window.partitionBy("player_id").orderBy("spell_no")
    )
    return (
        sheets.filter(isnotnull("match_date"))
        .select("match_date", inline(array(*side_structs)))
        .select("match_date", "team", explode("squad").alias("player_id"))
        .filter(isnotnull("team") & is_identified(col("player_id")))
        .groupBy("player_id", "match_date")
        .agg(F.min("team").alias("team"))
        .withColumn("spell_no", count_if(team_changed).over(date_window).cast("int"))
        .groupBy(*SPELL_KEYS, "team")
        .agg(F.min("match_date").alias("valid_from"), count("*").alias("listed_dates"))
        .select(
            *SPELL_KEYS,
            "team",
            "valid_from",
            next_start.alias("valid_to"),
            "listed_dates",
        )
    )


def with_spell_event_counts(
    spells: DataFrame, events: DataFrame, sheets: DataFrame
) -> DataFrame:
    """Add the player's event counts during each spell, in total and for other teams.

    Event dates come from the match sheet. ``spells`` is read more than once.
    """
    player_team_keys = ["event_player_id", "event_team"]
    daily_counts = scratch_table(
        count_events(
            events.filter(is_identified(col("event_player_id"))),
            ["match_id", *player_team_keys],
            events=lit(True),
        )
        .join(sheets.select("match_id", "match_date"), "match_id")
        .groupBy(*player_team_keys, "match_date")
        .agg(F.sum("events").alias("events"))
    )
    join_keys = {"event_player_id": "player_id"}
    other_team_events = when(col("event_team") != col("team"), col("events"))
    counts = (
        interval_join(
            daily_counts, spells, join_keys, "match_date", "valid_from", "valid_to"
        )
        .groupBy(col("event_player_id").alias("player_id"), "spell_no")
        .agg(
            F.sum("events").alias("events"),
            F.sum(other_team_events).alias("other_team_events"),
        )
    )
    return spells.join(counts, list(SPELL_KEYS), "left").fillna(
        0, ["events", "other_team_events"]
    )
