"""Aggregate the event log to one row per match, and unpivot to one row per team and match."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct

from tallyloom.functions import events as event
from tallyloom.functions.sheets import SIDES
from tallyloom.operators.counting import count_distinct_ids

LEAGUE_KEYS = ("competition", "season")
MATCH_KEYS = ("match_id", *LEAGUE_KEYS, "home_team", "away_team")
SCORE_COLUMNS = (*MATCH_KEYS, "event_id", "event_team", "tags")
# Event log columns required for scores, passing statistics and plus-minus.
EVENT_COLUMNS = (
    *MATCH_KEYS,
    *("event_id", "event_type", "event_team", "event_period", "event_time", "tags"),
)

# Maps each unpivoted column to the name template of its match-level source column.
_SIDE_COLUMN_TEMPLATES = {
    "team": "{own}_team",
    "opponent": "{other}_team",
    "goals_scored": "{own}_goals",
    "goals_conceded": "{other}_goals",
    "total_passes": "{own}_passes",
    "successful_passes": "{own}_successful",
}


def count_events(
    events: DataFrame, keys: Sequence[str], /, **conditions: Column
) -> DataFrame:
    """Count the events matching each condition per group, deduplicated by ``event_id``."""
    return count_distinct_ids(events, "event_id", keys, conditions)


def goal_conditions() -> dict[str, Column]:
    """Return the predicates that identify home and away goals."""
    is_home_goal = event.is_home_goal()
    return {"home_goals": is_home_goal, "away_goals": ~is_home_goal}


def pass_conditions() -> dict[str, Column]:
    """Return the predicates for all passes and for each side's attempted and successful passes."""
    conditions = {"passes": event.is_pass()}
    for side in SIDES:
        conditions[f"{side}_passes"] = event.is_pass() & event.is_by_side(side)
        conditions[f"{side}_successful"] = (
            conditions[f"{side}_passes"] & event.is_accurate()
        )
    return conditions


def match_results(events: DataFrame) -> DataFrame:
    """Return the score of every match, including goalless matches."""
    return count_events(events, MATCH_KEYS, **goal_conditions())


def count_match_passes(events: DataFrame) -> DataFrame:
    """Count both sides' passes for every match with at least one pass."""
    return count_events(events.filter(event.is_pass()), MATCH_KEYS, **pass_conditions())


def match_tallies(events: DataFrame) -> DataFrame:
    """Compute the columns of ``match_results`` and ``count_match_passes`` in a single scan."""
    return count_events(events, MATCH_KEYS, **goal_conditions(), **pass_conditions())


def summarize_matches(results: DataFrame) -> DataFrame:
    """Aggregate all matches into a single row of control totals."""
    goals = col("home_goals") + col("away_goals")
    return results.agg(
        count("*").alias("matches"),
        count_if(goals == 0).alias("goalless_matches"),
        F.max(goals).alias("most_goals"),
        F.sum(goals).alias("total_goals"),
    )


def unpivot_sides(matches: DataFrame) -> DataFrame:
    """Unpivot each match to one row per side, with its ``venue``, teams, goals and passes."""
    available_templates = {
        name: template
        for name, template in _SIDE_COLUMN_TEMPLATES.items()
        if template.format(own="home", other="away") in matches.columns
    }

    def side_struct(own: str, other: str) -> Column:
        columns = (
            col(t.format(own=own, other=other)).alias(n)
            for n, t in available_templates.items()
        )
        return struct(lit(own).alias("venue"), *columns)

    return matches.select(
        "*", inline(array(side_struct("home", "away"), side_struct("away", "home")))
    )


def goal_difference() -> Column:
    """Return goals scored minus goals conceded, for match-level or aggregated rows."""
    return col("goals_scored") - col("goals_conceded")


def compute_head_to_head(results: DataFrame) -> DataFrame:
    """Compute the all-time record of each pair of opponents, with ``team_a`` first by name."""
    margin = goal_difference()
    return (
        unpivot_sides(results)
        .filter(col("team") < col("opponent"))
        .groupBy(col("team").alias("team_a"), col("opponent").alias("team_b"))
        .agg(
            count("*").alias("games"),
            count_if(margin > 0).alias("a_wins"),
            count_if(margin == 0).alias("draws"),
            count_if(margin < 0).alias("b_wins"),
            F.sum("goals_scored").alias("a_goals"),
            F.sum("goals_conceded").alias("b_goals"),
        )
    )
