"""Build all football result tables in one restartable run."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tallyloom.football.goals import (
    build_goal_timeline,
    compute_season_plus_minus,
    top_plus_minus,
)
from tallyloom.football.lineups import (
    compute_match_lengths,
    most_minutes_by_role,
    player_minutes,
)
from tallyloom.football.passing import (
    match_passes,
    compute_team_pass_ratio,
    worst_passing_teams,
)
from tallyloom.football.results import (
    EVENT_COLUMNS,
    LEAGUE_KEYS,
    MATCH_KEYS,
    match_tallies,
)
from tallyloom.football.standings import best_teams, league_table, season_standings
from tallyloom.functions.numeric import sum_or_zero
from tallyloom.operators.joins import union_all
from tallyloom.session import run_concurrently
from tallyloom.sources import filesystem
from tallyloom.sources.schemas import SCHEMAS
from tallyloom.sources.store import Store
from tallyloom.sources.tables import read_table, table_path

_log = logging.getLogger(__name__)

# Columns to read from each input table.
INPUT_COLUMNS = {
    "match_events": EVENT_COLUMNS,
    "match_sheets": ("match_id", *LEAGUE_KEYS, "home_team_data", "away_team_data"),
    "players": SCHEMAS["players"].names,
}
# Column to sum for each output table's control total.
CONTROL_COLUMNS = {
    "match_results": "home_goals",
    "season_standings": "points",
    "league_table": "pts",
    "match_passes": "successful_passes",
    "worst_passing_teams": None,
    "best_teams": "pts",
    "player_minutes": "minutes",
    "most_minutes_by_role": "minutes",
    "top_plus_minus": "plus_minus",
}
_MATCH_COUNTS_PATH = "work/match_tallies"

Stage = dict[str, Callable[[], DataFrame]]


def run_season(
    spark: SparkSession, data_dir: str, output_dir: str, competition: str, season: str
) -> DataFrame:
    """Write the result tables under ``output_dir`` and return their row counts and control totals.

    Each table is labelled with the parameters and input fingerprints it was built from. A rerun
    skips tables whose label is unchanged and builds the rest.
    """
    inputs = [
        read_table(spark, data_dir, name, columns)
        for name, columns in INPUT_COLUMNS.items()
    ]
    paths = [table_path(data_dir, name) for name in INPUT_COLUMNS]
    label = json.dumps(
        [competition, season, {p: filesystem.fingerprint(spark, p) for p in paths}]
    )

    def read_output(name: str) -> DataFrame:
        return Store(spark, f"{output_dir}/{name}").read()

    def write_if_stale(step: tuple[str, Callable[[], DataFrame]]) -> None:
        name, build = step
        table = Store(spark, f"{output_dir}/{name}")
        if table.label() == label:
            _log.info("Keeping %s, which is up to date", table.path)
        else:
            table.write(build(), label)

    for stage in _build_stages(*inputs, read_output, competition, season):
        run_concurrently(spark, write_if_stale, stage.items())
    return union_all(
        _compute_control_total(name, read_output(name)) for name in CONTROL_COLUMNS
    )


def _build_stages(
    events: DataFrame,
    match_sheets: DataFrame,
    players: DataFrame,
    read_output: Callable[[str], DataFrame],
    competition: str,
    season: str,
) -> list[Stage]:
    """Group the table builders into stages that depend only on the inputs and earlier stages."""
    input_stage = {
        _MATCH_COUNTS_PATH: lambda: match_tallies(events),
        "player_minutes": lambda: player_minutes(
            match_sheets, compute_match_lengths(events)
        ),
        "top_plus_minus": lambda: top_plus_minus(
            compute_season_plus_minus(build_goal_timeline(events), match_sheets),
            players,
            season,
        ),
    }
    match_stage = {
        "match_results": lambda: read_output(_MATCH_COUNTS_PATH).select(
            *MATCH_KEYS, "home_goals", "away_goals"
        ),
        "match_passes": lambda: match_passes(read_output(_MATCH_COUNTS_PATH)),
        "season_standings": lambda: season_standings(read_output(_MATCH_COUNTS_PATH)),
        "most_minutes_by_role": lambda: most_minutes_by_role(
            read_output("player_minutes"), players, season
        ),
    }
    season_stage = {
        "league_table": lambda: league_table(
            read_output("season_standings"), competition, season
        ),
        "worst_passing_teams": lambda: worst_passing_teams(
            read_output("match_passes"), season
        ),
        "best_teams": lambda: best_teams(
            read_output("season_standings"),
            compute_team_pass_ratio(read_output("match_passes")),
            season,
        ),
    }
    return [input_stage, match_stage, season_stage]


def _compute_control_total(table_name: str, df: DataFrame) -> DataFrame:
    column = CONTROL_COLUMNS[table_name]
    total = lit(None) if column is None else sum_or_zero(column)
    return df.agg(
        lit(table_name).alias("table_name"),
        count("*").alias("row_count"),
        total.cast("long").alias("control_total"),
    )
