"""Streaming scores, standings and plus-minus that handle late, duplicate and out-of-order events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    isnotnull,
    isnull,
    struct,
    when,
    xxhash64,
)

from tallyloom.football.goals import filter_goal_events, compute_season_plus_minus
from tallyloom.football.results import (
    LEAGUE_KEYS,
    MATCH_KEYS,
    goal_conditions,
    pass_conditions,
)
from tallyloom.football.standings import season_standings, with_positions
from tallyloom.operators.joins import prefilter, union_all
from tallyloom.operators.repeats import drop_repeats
from tallyloom.sources.changes import ChangeLog
from tallyloom.sources.folders import PartitionSpec
from tallyloom.sources.scratch import checkpoint
from tallyloom.streaming.sinks import LiveTable, sum_stream, upsert_stream

_NAMES = tuple(column for column in MATCH_KEYS if column != "match_id")
_NAMES_HASH = "names_hash"


def keep_scoreboard(
    events: DataFrame, output_dir: str, every: str | None = None
) -> LiveTable:
    """Upsert goal and pass counts per match into ``scoreboard``, partitioned by season."""
    pass_filters = {
        name: pass_conditions()[name] for name in ("home_passes", "away_passes")
    }
    counts_df = _count_per_match(
        events, goal_conditions() | pass_filters, names_apart=True
    )
    empty_scoreboard_df = _merge_names_and_counts(_empty_like(counts_df))
    table = ChangeLog.create(
        empty_scoreboard_df,
        f"{output_dir}/scoreboard",
        MATCH_KEYS,
        PartitionSpec("season"),
    )
    return upsert_stream(counts_df, table, every, prepare=_merge_names_and_counts)


def start_standings_stream(
    events: DataFrame, output_dir: str, every: str | None = None
) -> LiveTable:
    """Maintain the ranked ``standings`` table and the ``scores`` table it is derived from.

    A late goal can turn a win into a draw, so points can't be summed incrementally. After each
    batch, the standings of the affected leagues are recomputed from their current scores.

    Scores are partitioned by season. Partitioning by league would create one small file per league
    and batch, each of which would be reopened whenever its league changes.
    """

    def compute_standings(results_df: DataFrame) -> DataFrame:
        totals_df = season_standings(results_df)
        metric_columns = totals_df.drop(*LEAGUE_KEYS, "team").columns
        return with_positions(totals_df).select(
            *LEAGUE_KEYS, "team", "pos", *metric_columns
        )

    def refresh_standings(changes_df: DataFrame, batch_id: int) -> None:
        leagues_df = checkpoint(changes_df.select(*LEAGUE_KEYS).distinct())
        standings.append(
            compute_standings(
                _filter_by_leagues(scores.read(near=leagues_df), leagues_df)
            ),
            batch_id,
        )

    scores_df = _count_per_match(events, goal_conditions())
    partition_spec = PartitionSpec("season")
    team_keys = (*LEAGUE_KEYS, "team")
    scores = ChangeLog.create(
        scores_df, f"{output_dir}/scores", MATCH_KEYS, partition_spec
    )
    empty_standings_df = compute_standings(_empty_like(scores_df))
    standings = ChangeLog.create(
        empty_standings_df, f"{output_dir}/standings", team_keys, partition_spec
    )
    return LiveTable(
        upsert_stream(scores_df, scores, every, refresh_standings).query, standings.read
    )


def start_plus_minus_stream(
    events: DataFrame, sheets_df: DataFrame, output_dir: str, every: str | None = None
) -> LiveTable:
    """Maintain each player's season plus-minus in ``plus_minus``, partitioned by season.

    A goal is attributed using the match sheets as of its first arrival. Each batch's goals are
    pre-aggregated by match and minute before the join, and only the sheets within the batch's
    ``match_id`` range are read.
    """

    def compute_plus_minus(goals_df: DataFrame) -> DataFrame:
        min_id, max_id = goals_df.agg(F.min("match_id"), F.max("match_id")).first()
        return compute_season_plus_minus(
            goals_df, sheets_df.filter(col("match_id").between(min_id, max_id))
        )

    new_goals_df = drop_repeats(filter_goal_events(events), ["event_id"])
    path = f"{output_dir}/plus_minus"
    keys = ["season", "player_id"]
    table = ChangeLog.create(
        compute_plus_minus(_empty_like(new_goals_df)),
        path,
        keys,
        PartitionSpec("season"),
    )
    return sum_stream(new_goals_df, compute_plus_minus, table, every)


def _empty_like(stream_df: DataFrame) -> DataFrame:
    return stream_df.sparkSession.createDataFrame([], stream_df.schema).limit(0)


def _filter_by_leagues(scores_df: DataFrame, leagues_df: DataFrame) -> DataFrame:
    """Return all scores for the given leagues.

    The filter may return false positives. Any extra league is included in full, so recomputing
    its standings leaves them unchanged.
    """
    keyed_dfs = (
        df.withColumn("league", struct(*LEAGUE_KEYS)) for df in (scores_df, leagues_df)
    )
    return prefilter(*keyed_dfs, "league").drop("league")


def _count_per_match(
    events: DataFrame, conditions: dict[str, Column], names_apart: bool = False
) -> DataFrame:
    """Count the distinct events per match that meet each condition.

    Only the IDs of events that meet a condition are kept in the deduplication state. Other events
    just ensure that the match appears in the output.

    When many events qualify, league and team names dominate the shuffle size. With
    ``names_apart``, events and counts carry a hash instead, and each batch emits a match's names
    in a separate row. ``_merge_names_and_counts`` recombines the two.
    """
    match_keys = ("match_id", _NAMES_HASH) if names_apart else MATCH_KEYS
    flags = {name: condition.eqNullSafe(True) for name, condition in conditions.items()}
    flagged_df = events.withColumns({**flags, _NAMES_HASH: _match_names_hash()}).select(
        *match_keys, *flags, when(greatest(*flags), col("event_id")).alias("event_id")
    )
    fallback_key = when(isnull("event_id"), struct(*match_keys))
    df = drop_repeats(flagged_df, ["event_id"], bare_match=fallback_key)
    if names_apart:
        df = union_all([df, events.select(*MATCH_KEYS)])
    group_keys = df.drop("event_id", *flags).columns
    return df.groupBy(*group_keys).agg(*(count_if(name).alias(name) for name in flags))


def _match_names_hash() -> Column:
    """Hash the name columns to distinguish matches that share an ID.

    ``xxhash64`` skips nulls, so null indicators are included to capture their positions.
    """
    return xxhash64(*_NAMES, *map(isnull, _NAMES))


def _merge_names_and_counts(tallies: DataFrame) -> DataFrame:
    """Merge each match's name and count rows. Matches with no count row are unchanged and dropped."""
    count_columns = tallies.drop(*MATCH_KEYS, _NAMES_HASH).columns
    return (
        tallies.groupBy("match_id", coalesce(_NAMES_HASH, _match_names_hash()))
        .agg(
            *(
                F.max(column).alias(column)
                for column in (_NAMES_HASH, *_NAMES, *count_columns)
            )
        )
        .filter(isnotnull(_NAMES_HASH))
        .select(*MATCH_KEYS, *count_columns)
    )
