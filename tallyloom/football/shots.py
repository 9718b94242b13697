"""Expected goals (xG) model: the probability that a shot results in a goal."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, hypot, lit

from tallyloom.functions import events as event
from tallyloom.functions.holdout import SEED, is_held_out
from tallyloom.operators.layout import checkpoint_deterministic
from tallyloom.sources.scratch import checkpoint

_NUM_POSITIONS = (event.PITCH_SIZE + 1) ** 2


def predict_goal_probabilities(events: DataFrame, seed: int = SEED) -> DataFrame:
    """Score every shot with a valid position using logistic regression on its location.

    Whole matches are held out for testing. The model is trained on goal and miss counts per
    position, which is exact and keeps the cost of each iteration independent of the log size.
    """
    valid_shots = events.filter(
        event.is_shot() & event.is_inside_pitch("start_position")
    )
    shots = checkpoint(
        valid_shots.select(
            "event_id",
            "match_id",
            (event.is_goal() & ~event.is_own_goal()).alias("is_goal"),
            is_held_out(["match_id"], seed=seed).alias("is_test"),
            "start_position.x",
            "start_position.y",
        ).distinct()
    )
    group_keys = ["x", "y", "is_goal"]
    shot_counts = shots.filter(~col("is_test")).groupBy(*group_keys).count()
    train_df = checkpoint_deterministic(
        shot_counts, group_keys, 2 * _NUM_POSITIONS
    ).withColumns(
        {"features": _distance_features(), "label": col("is_goal").cast("int")}
    )
    if train_df.isEmpty():
        predictions = shots
        probability = lit(None).cast("double")
    else:
        model = LogisticRegression(weightCol="count", family="binomial", tol=1e-5).fit(
            train_df
        )
        predictions = model.transform(
            shots.withColumn("features", _distance_features())
        )
        probability = vector_to_array(col("probability"))[1]
    return predictions.select(
        "event_id",
        "match_id",
        "is_goal",
        "is_test",
        probability.alias("goal_probability"),
    )


def _distance_features() -> Column:
    """Build the feature vector: distance to the goal line, lateral offset and distance to goal."""
    goal_line_distance = event.PITCH_SIZE - col("x")
    lateral_offset = F.abs(col("y") - event.PITCH_SIZE / 2)
    return array_to_vector(
        array(
            goal_line_distance,
            lateral_offset,
            hypot(goal_line_distance, lateral_offset),
        )
    )
