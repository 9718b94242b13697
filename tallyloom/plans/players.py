"""Player queries: minutes played, goals and plus-minus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyloom.football import goals, lineups, ratings, register, shots
from tallyloom.functions.text import format_signed
from tallyloom.plans.defaults import SEASON
from tallyloom.sources.tables import read_events, read_players, read_match_sheets


def player_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registered player's full name, birth area and role."""
    return register.build_player_directory(read_players(spark, data_dir))


def match_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each match's length in minutes from its last second-half event."""
    return lineups.compute_match_lengths(read_events(spark, data_dir))


def roster_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten match sheets into one row per starter, bench player and player subbed on or off."""
    return lineups.roster_entries(read_match_sheets(spark, data_dir))


def player_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the start minute, end minute and minutes played per player and match."""
    return lineups.player_minutes(
        read_match_sheets(spark, data_dir), match_lengths(spark, data_dir)
    )


def season_minutes(
    spark: SparkSession, data_dir: str, season: str = SEASON
) -> DataFrame:
    """Return each registered player's total minutes in a season, with name, birth area and role."""
    players = read_players(spark, data_dir)
    return lineups.compute_season_minutes(
        player_minutes(spark, data_dir), players, season
    )


def most_minutes_by_role(
    spark: SparkSession, data_dir: str, season: str = SEASON
) -> DataFrame:
    """Return the player with the most minutes per role in a season, across all competitions."""
    players = read_players(spark, data_dir)
    return lineups.most_minutes_by_role(
        player_minutes(spark, data_dir), players, season
    )


def player_pair_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the minutes each pair of teammates played together per season."""
    return lineups.player_pair_minutes(player_minutes(spark, data_dir))


def goal_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per goal with the credited team and the match minute."""
    return goals.build_goal_timeline(read_events(spark, data_dir))


def goal_plus_minus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each goal to the players on the pitch: +1 for the scoring team, -1 for opponents."""
    return goals.goal_plus_minus(
        goal_timeline(spark, data_dir), read_match_sheets(spark, data_dir)
    )


def plus_minus_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return goals for and against per player and season, with plus-minus formatted like ``+5``."""
    return _load_season_plus_minus(spark, data_dir).withColumn(
        "plus_minus", format_signed(col("plus_minus"))
    )


def top_plus_minus(
    spark: SparkSession, data_dir: str, season: str = SEASON, threshold: int = 65
) -> DataFrame:
    """Return the players whose plus-minus in a season exceeds ``threshold``."""
    players = read_players(spark, data_dir)
    return goals.top_plus_minus(
        _load_season_plus_minus(spark, data_dir), players, season, threshold
    )


def player_season_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per player and season with appearances, minutes and plus-minus."""
    events = read_events(spark, data_dir)
    match_sheets = read_match_sheets(spark, data_dir)
    return goals.player_season_stats(
        events, match_sheets, read_players(spark, data_dir)
    )


def top_scorers(spark: SparkSession, data_dir: str, places: int = 3) -> DataFrame:
    """Return the top goal scorers per competition and season, including ties."""
    return goals.rank_top_scorers(
        read_events(spark, data_dir), read_players(spark, data_dir), places
    )


def adjusted_plus_minus(
    spark: SparkSession, data_dir: str, penalty: float = 50.0
) -> DataFrame:
    """Compute plus-minus adjusted for the teammates and opponents on the pitch."""
    match_sheets = read_match_sheets(spark, data_dir)
    return ratings.compute_adjusted_plus_minus(
        goal_timeline(spark, data_dir), match_sheets, penalty
    )


def club_transfer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of clubs, linking two clubs if a player started for both."""
    return ratings.find_club_transfer_groups(read_match_sheets(spark, data_dir))


def approx_active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct player counts per competition and season, per season and overall."""
    return register.estimate_active_players(read_events(spark, data_dir))


def shot_goal_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each shot's goal probability with a model trained on shot locations."""
    return shots.predict_goal_probabilities(read_events(spark, data_dir))


def _load_season_plus_minus(spark: SparkSession, data_dir: str) -> DataFrame:
    return goals.compute_season_plus_minus(
        goal_timeline(spark, data_dir), read_match_sheets(spark, data_dir)
    )
