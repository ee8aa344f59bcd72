"""Single-machine reference implementations of the library's distributed computations."""

import json
from collections import Counter
from decimal import Decimal

import numpy as np
import pandas as pd


def parse_json_object(text):
    """Parse text as a single standard JSON object with exact numbers, or return None if it is not one."""
    try:
        value = json.loads(text, parse_float=Decimal, parse_constant=int)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, a in enumerate(source, start=1):
        prev_row, row = row, [i]
        for j, b in enumerate(target, start=1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def stationary_distribution(nodes, weights, damping=0.85):
    """Solve weighted PageRank as a linear system, with uniform teleportation from dangling nodes."""
    index = {node: i for i, node in enumerate(nodes)}
    out_weights = Counter()
    for (source, _), weight in weights.items():
        out_weights[source] += weight
    transitions = np.zeros((len(index), len(index)))
    for (source, target), weight in weights.items():
        transitions[index[target], index[source]] = weight / out_weights[source]
    transitions[:, transitions.sum(axis=0) == 0] = 1 / len(index)
    ranks = np.linalg.solve(
        np.eye(len(index)) - damping * transitions,
        np.full(len(index), (1 - damping) / len(index)),
    )
    return dict(zip(index, ranks))


def area_under_roc(labels, scores):
    labels = np.array(labels)
    ranks = pd.Series(scores).rank().to_numpy()
    n_positives = labels.sum()
    return (ranks[labels].sum() - n_positives * (n_positives + 1) / 2) / (
        n_positives * (len(labels) - n_positives)
    )
