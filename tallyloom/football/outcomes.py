"""Match outcome forecasts from point-in-time features as of the day before each match."""

from __future__ import annotations

import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, col, lit, when, zeroifnull

from tallyloom.football.results import MATCH_KEYS, unpivot_sides, goal_difference
from tallyloom.functions.sheets import SIDES
from tallyloom.operators.layout import checkpoint_deterministic
from tallyloom.operators.point_in_time import join_prior_totals
from tallyloom.sources.scratch import scratch_table

OUTCOMES = ("home", "draw", "away")
TEST_START_DATE = "2018-01-01"
# Smooth each team's rating with this many pseudo-draws, so small samples shrink towards zero.
PRIOR_GAMES = 5
_REG_PARAM = 0.01


def build_form_features(results: DataFrame, sheets: DataFrame) -> DataFrame:
    """Return the ``outcome`` and form features of each dated match between two different teams.

    ``home_games`` and ``away_games`` count the team's matches on strictly earlier dates, at any
    venue. ``home_form`` and ``away_form`` are its mean goal difference in those matches.
    """
    margin = col("home_goals") - col("away_goals")
    outcome = when(margin > 0, "home").when(margin < 0, "away").otherwise("draw")
    valid_results = results.filter(col("home_team") != col("away_team"))
    dated_results = valid_results.join(
        sheets.select("match_id", "match_date").dropna(), "match_id"
    )
    sides = unpivot_sides(scratch_table(dated_results.withColumn("outcome", outcome)))
    prior_totals = join_prior_totals(
        sides, sides, ["team"], "match_date", games=lit(1), margin=goal_difference()
    )
    features = {"form": col("margin") / col("games"), "games": zeroifnull("games")}
    return prior_totals.groupBy(*MATCH_KEYS, "match_date", "outcome").agg(
        *(
            F.max(when(col("venue") == side, value)).alias(f"{side}_{name}")
            for name, value in features.items()
            for side in SIDES
        )
    )


def forecast_outcomes(form: DataFrame, test_from: str = TEST_START_DATE) -> DataFrame:
    """Add ``is_test`` and the predicted probability of each outcome, and drop the game counts.

    Fits a multinomial logistic regression on the rating gap between the teams, using the matches
    before ``test_from``. The probabilities are null if the training set is empty.
    """
    is_test = col("match_date") >= datetime.date.fromisoformat(test_from)
    matches = scratch_table(form.withColumn("is_test", is_test))
    matches = matches.withColumn("features", array_to_vector(array(_rating_gap())))
    train_df = matches.filter(~col("is_test")).select(
        *MATCH_KEYS, "features", _outcome_label()
    )
    if num_rows := train_df.count():
        estimator = LogisticRegression(family="multinomial", regParam=_REG_PARAM)
        matches = estimator.fit(
            checkpoint_deterministic(train_df, MATCH_KEYS, num_rows)
        ).transform(matches)
        probabilities = vector_to_array(col("probability"))
    else:
        probabilities = lit(None).cast("array<double>")
    return matches.select(
        *form.drop("home_games", "away_games").columns,
        "is_test",
        *(probabilities[i].alias(f"p_{outcome}") for i, outcome in enumerate(OUTCOMES)),
    )


def _rating_gap() -> Column:
    def rating(side: str) -> Column:
        games = col(f"{side}_games")
        return zeroifnull(f"{side}_form") * games / (games + PRIOR_GAMES)

    return rating("home") - rating("away")


def _outcome_label() -> Column:
    """Encode the outcome as a label index.

    The metadata declares all three classes to MLlib, since the training set may be missing one.
    """
    index = array_position(lit(list(OUTCOMES)), col("outcome")) - 1
    return index.alias(
        "label", metadata={"ml_attr": {"type": "nominal", "vals": OUTCOMES}}
    )
