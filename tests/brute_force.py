"""In-memory reference implementations of the iterative algorithms."""

import numpy as np


def components(edges):
    """Return the sorted members of each connected component."""
    groups = []
    for edge in map(set, edges):
        overlapping = [group for group in groups if group & edge]
        groups = [group for group in groups if not group & edge] + [
            edge.union(*overlapping)
        ]
    return [sorted(group) for group in groups]


def pagerank(edges, damping=0.85):
    """Return (node, score) pairs for (source, target, weight) edges by solving for the fixed point."""
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[nodes.index(source), nodes.index(target)] += weight
    weights[weights.sum(axis=1) == 0] = 1
    transitions = weights / weights.sum(axis=1, keepdims=True)
    teleport = np.full(len(nodes), (1 - damping) / len(nodes))
    return zip(
        nodes,
        np.linalg.solve(
            np.eye(len(nodes)) - damping * transitions.T, teleport
        ).tolist(),
    )


def ridge(terms, penalty):
    """Return (feature, coefficient) pairs for (observation, target, feature, value) terms."""
    row_index = {name: i for i, name in enumerate({term[0] for term in terms})}
    column_index = {name: i for i, name in enumerate({term[2] for term in terms})}
    design = np.zeros((len(row_index), len(column_index)))
    targets = np.zeros(len(row_index))
    for observation, target, feature, value in terms:
        design[row_index[observation], column_index[feature]] += value
        targets[row_index[observation]] = target
    normal_matrix = design.T @ design + penalty * np.eye(len(column_index))
    return zip(
        column_index, np.linalg.solve(normal_matrix, design.T @ targets).tolist()
    )


def fit_least_squares(rows):
    """Regress the last column on the others; return the intercept, slopes and mean absolute error."""
    rows = np.array(rows, dtype=float)
    means = rows.mean(axis=0)
    features = (rows - means)[:, :-1]
    target = (rows - means)[:, -1]
    slopes = np.linalg.lstsq(features, target)[0]
    return [
        means[-1] - means[:-1] @ slopes,
        *slopes,
        np.abs(features @ slopes - target).mean(),
    ]


def area_under_roc(labels, scores):
    """Return the probability that a positive row outscores a negative one, counting ties as half."""
    labels = np.asarray(labels, dtype=bool)
    scores = np.asarray(scores)
    return (np.sign(np.subtract.outer(scores[labels], scores[~labels])).mean() + 1) / 2
