"""Compute absorption probabilities for many small Markov chains in parallel."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType

from tallyloom.operators.tasks import register_pickle_by_value, solve_per_group

register_pickle_by_value(__name__)

# The ``target`` values of the two absorbing states.
SUCCESS, FAILURE = -2, -1
MAX_STATES = 2_048


def absorption_probabilities(
    transitions: DataFrame, keys: Sequence[str], num_states: int
) -> DataFrame:
    """Return the probability (``chance``) of absorption in ``SUCCESS`` for each chain and ``state``.

    Each transition has a ``source``, a ``target`` and a ``weight``; states are numbered from 0.
    Transitions are pre-aggregated, so a task receives at most ``num_states * (num_states + 2)``
    rows per chain.
    """
    if not 0 < num_states <= MAX_STATES:
        raise ValueError(f"A chain has 1 to {MAX_STATES} states, not {num_states}")

    def solve_chain(chain: pa.Table) -> dict[str, np.ndarray]:
        weights = np.zeros((num_states, num_states + 2))
        weights[chain["source"].to_numpy(), chain["target"].to_numpy()] = chain[
            "weight"
        ].to_numpy()
        return {"state": np.arange(num_states), "chance": solve_absorption(weights)}

    aggregated = transitions.groupBy(*keys, "source", "target").agg(
        F.sum("weight").alias("weight")
    )
    return solve_per_group(
        aggregated, keys, solve_chain, state=IntegerType(), chance=DoubleType()
    )


def solve_absorption(weights: np.ndarray) -> np.ndarray:
    """Return the minimal non-negative solution for each state's probability of reaching ``SUCCESS``.

    The last two columns of the transition weight matrix are the absorbing states.

    Uses state elimination (Grassmann, Taksar and Heyman, 1985): each state's self-loop is dropped
    and its incoming transitions are redistributed to its successors. There is no subtraction, so
    the result stays accurate for nearly closed cycles, where iterative methods would stall. States
    with no outgoing transitions, and therefore any closed cycles, are absorbed in ``FAILURE``.
    """
    weights, num_states = weights.astype(float), len(weights)
    for state, outgoing in enumerate(weights):
        outgoing[state] = 0
        if not outgoing.any():
            outgoing[FAILURE] = 1
        outgoing /= outgoing.sum()
        remaining_rows = weights[state + 1 :]
        remaining_rows += np.outer(remaining_rows[:, state], outgoing)
        remaining_rows[:, state] = 0
    probabilities = np.zeros(num_states + 2)
    probabilities[SUCCESS] = 1
    for state in reversed(range(num_states)):
        probabilities[state] = weights[state] @ probabilities
    return probabilities[:num_states]
