"""Rosters, on-pitch intervals and minutes played.

Facts are joined to the single sheet row per match before being exploded to players, so the much
larger set of player rows is generated in the same stage that aggregates it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc_nulls_last,
    explode,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    try_add,
    when,
    zeroifnull,
)

from tallyloom.football.register import with_player_details
from tallyloom.football.results import LEAGUE_KEYS, count_events
from tallyloom.functions import events as event
from tallyloom.functions import sheets as sheet
from tallyloom.functions.numeric import finite_or_null, sum_or_zero
from tallyloom.operators.layout import repartition_by_size, task_count
from tallyloom.operators.ranking import top_n_per_group

_PAIRS_PER_PLAYER = 7


def compute_match_lengths(events: DataFrame) -> DataFrame:
    """Compute each match's length in minutes: 45 plus its last second-half time, rounded up."""
    return events.groupBy("match_id").agg(match_length(last_second_half_event_time()))


def last_second_half_event_time() -> Column:
    """Return an aggregate for the time of the last second-half event, or null if there is none."""
    return F.max(
        when(col("event_period") == event.SECOND_HALF, finite_or_null("event_time"))
    )


def match_length(last_event_time: Column) -> Column:
    """Return the match length in minutes, given the last second-half event time in seconds."""
    minutes = ceil(zeroifnull(last_event_time) / 60)
    return try_add(minutes, lit(event.HALF_MINUTES)).alias("match_length")


def roster_entries(sheets: DataFrame) -> DataFrame:
    """Return one row per player entry on a sheet: ``lineup``, ``bench``, ``on`` or ``off``."""
    entries = []
    for side in sheet.SIDES:
        entries.append(
            _build_roster_entry(
                side, "lineup", sheet.listed(side, "lineup"), start=lit(0)
            )
        )
        entries.append(_build_roster_entry(side, "bench", sheet.listed(side, "bench")))
        for slot in sheet.substitution_slot_paths(side):
            minute = col(f"{slot}.sub_minute")
            entries.append(
                _build_roster_entry(
                    side, "on", array(f"{slot}.player_in"), start=minute
                )
            )
            entries.append(
                _build_roster_entry(
                    side, "off", array(f"{slot}.player_out"), end=minute
                )
            )
    return (
        sheets.select("match_id", *LEAGUE_KEYS, inline(array(*entries)))
        .withColumn("player_id", explode("player_id"))
        .filter(isnotnull("player_id"))
    )


def extract_substitutions(sheets: DataFrame) -> DataFrame:
    """Return one row per substitution slot that has at least one non-null field."""
    slots = (
        struct(
            lit(side).alias("side"),
            sheet.team_name(side).alias("team"),
            lit(slot_number).alias("slot"),
            col(slot).alias("change"),
        )
        for side in sheet.SIDES
        for slot_number, slot in enumerate(sheet.substitution_slot_paths(side), 1)
    )
    return (
        sheets.select("match_id", inline(array(*slots)))
        .select("match_id", "side", "team", "slot", "change.*")
        .dropna(how="all", subset=["player_in", "player_out", "sub_minute"])
    )


def build_rosters(sheets: DataFrame) -> DataFrame:
    """Return one row per match with its league keys and flattened roster columns."""
    columns = (column.alias(name) for name, column in sheet.roster_columns().items())
    return sheets.select("match_id", *LEAGUE_KEYS, *columns)


def player_minutes(sheets: DataFrame, match_lengths: DataFrame) -> DataFrame:
    """Return the start minute, end minute and minutes played per listed player and match.

    Unused substitutes get 0 minutes. Players who are not substituted off end at the match length,
    which is null for a match without events. Extra columns of ``match_lengths`` are passed through.
    """
    start = col("start_minute")
    off_minute = col("off_minute")
    end = coalesce(off_minute, when(start.isNotNull(), col("match_length")))
    rosters = build_rosters(sheets).join(match_lengths, "match_id", "left")
    return _explode_roster_players(rosters, array_union("home_ids", "away_ids")).select(
        "match_id",
        "player_id",
        *LEAGUE_KEYS,
        "player_team",
        "start_minute",
        end.alias("end_minute"),
        off_minute.isNotNull().alias("went_off"),
        when(start.isNull(), 0).otherwise(end - start).alias("minutes"),
        *match_lengths.drop("match_id", "match_length").columns,
    )


def players_on_pitch(df: DataFrame, sheets: DataFrame, minute_col: str) -> DataFrame:
    """Join each row to the players who were on the pitch at the minute in ``minute_col``.

    Adds the roster columns, ``player_id`` and ``player_team``. A substitution takes effect at the
    start of its minute, and the interval is open-ended for a player who is never substituted off.
    """
    minute = col(minute_col)
    off_minute = col("off_minute")
    with_roster = df.join(build_rosters(sheets), "match_id")
    fielded = _explode_roster_players(with_roster, col("fielded"))
    return fielded.filter(
        (col("start_minute") <= minute) & (off_minute.isNull() | (minute < off_minute))
    )


def compute_season_minutes(
    minutes: DataFrame, players: DataFrame, season: str
) -> DataFrame:
    """Return each registered player's details and total minutes in ``season``."""
    totals = (
        minutes.filter(col("season") == season)
        .groupBy("player_id")
        .agg(F.sum("minutes").alias("minutes"))
    )
    return with_player_details(totals, players, "inner")


def most_minutes_by_role(
    minutes: DataFrame, players: DataFrame, season: str
) -> DataFrame:
    """Return the registered player with the most minutes in ``season`` for each role."""
    order_by = [desc_nulls_last("minutes"), "player_id"]
    leaders = top_n_per_group(
        compute_season_minutes(minutes, players, season), ["player_role"], order_by, 1
    )
    return leaders.select("player_role", "player_id", "player", "birth_area", "minutes")


def compute_on_pitch_passing(events: DataFrame, sheets: DataFrame) -> DataFrame:
    """Count team and opponent passes made while each player was on the pitch, per season.

    Passes are pre-aggregated per interval between substitutions before being exploded to players.
    """
    by_either_side = event.is_by_side("home") | event.is_by_side("away")
    passes = events.filter(event.is_pass() & event.has_valid_time() & by_either_side)
    per_minute = count_events(
        passes.withColumn("minute", event.match_minute()),
        ["match_id", "event_team", "minute"],
        passes=lit(True),
        successful=event.is_accurate(),
    )
    per_interval = (
        per_minute.join(build_rosters(sheets), "match_id")
        .groupBy(
            "match_id", "event_team", sheet.last_change(col("minute")).alias("since")
        )
        .agg(F.sum("passes").alias("passes"), F.sum("successful").alias("successful"))
    )
    is_own_team = col("event_team") == col("player_team")
    return (
        players_on_pitch(per_interval, sheets, "since")
        .filter(isnotnull("player_team"))
        .groupBy("season", "player_id")
        .agg(
            sum_or_zero(when(is_own_team, col("passes"))).alias("team_passes"),
            sum_or_zero(when(is_own_team, col("successful"))).alias("team_successful"),
            sum_or_zero(when(~is_own_team, col("passes"))).alias("opponent_passes"),
        )
    )


def player_pair_minutes(minutes: DataFrame) -> DataFrame:
    """Aggregate the matches and minutes played together per pair of teammates and season.

    Pairs are generated only among the roughly fourteen players a team fields in a match. A single
    shuffle on season and team serves both aggregations. If any such group is too large for one
    task, the data is repartitioned by match and then by pair instead. Detecting this skew triggers
    an eager count.
    """
    with_team = minutes.filter(isnotnull("player_team")).withColumnRenamed(
        "player_team", "team"
    )
    group_sizes = with_team.groupBy("season", "team").count()
    max_rows, total_rows = group_sizes.agg(
        zeroifnull(F.max("count")), sum_or_zero("count")
    ).first()
    is_skewed = task_count(minutes.sparkSession, max_rows) > 1
    partition_keys = ["match_id"] if is_skewed else ["season", "team"]
    interval = struct("player_id", "start_minute", "end_minute")
    squads = (
        repartition_by_size(
            with_team.filter(col("minutes") > 0), total_rows, *partition_keys
        )
        .groupBy("match_id", "season", "team")
        .agg(sort_array(collect_list(interval)).alias("squad"))
    )
    remaining_teammates = F.slice("squad", col("place") + 2, size("squad"))
    pairs = squads.select("*", posexplode("squad").alias("place", "a")).select(
        "season", "team", "a", explode(remaining_teammates).alias("b")
    )
    overlap_start = greatest("a.start_minute", "b.start_minute")
    overlap = least("a.end_minute", "b.end_minute") - overlap_start
    id_cols = (col(f"{p}.player_id").alias(f"player_{p}") for p in "ab")
    overlaps = pairs.filter(overlap > 0).select(
        "season", "team", *id_cols, overlap.alias("shared")
    )
    keys = overlaps.drop("shared").columns
    if is_skewed:
        overlaps = repartition_by_size(overlaps, _PAIRS_PER_PLAYER * total_rows, *keys)
    return overlaps.groupBy(*keys).agg(
        count("*").alias("matches"), F.sum("shared").alias("minutes_together")
    )


def _explode_roster_players(with_roster: DataFrame, ids: Column) -> DataFrame:
    """Explode the distinct ``ids`` to one row per player, adding team, start and off minute."""
    player_id = col("player_id")
    return (
        with_roster.withColumn("player_id", explode(ids))
        .filter(player_id.isNotNull())
        .withColumns(
            {
                "player_team": sheet.get_player_team(player_id),
                "start_minute": sheet.start_minute(player_id),
                "off_minute": sheet.off_minute(player_id),
            }
        )
    )


def _build_roster_entry(
    side: str,
    kind: str,
    ids: Column,
    start: Column | None = None,
    end: Column | None = None,
) -> Column:
    return struct(
        sheet.team_name(side).alias("player_team"),
        ids.alias("player_id"),
        lit(kind).alias("entry_kind"),
        lit(start).cast("long").alias("start_minute"),
        lit(end).cast("long").alias("end_minute"),
    )
