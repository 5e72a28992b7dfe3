"""Weak supervision: estimate the reliability of noisy labelers and train a classifier on their votes."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Sequence

import numpy as np

FEATURE_BUCKETS = 1 << 16

# Prior: each labeler is 80% accurate, with a pseudo-count of 20 votes.
_ASSUMED_RELIABILITY, _ASSUMED_VOTES = 0.8, 20
_RELIABILITY_RANGE = (0.52, 0.98)
_NUM_ITERATIONS = 200
_WEIGHT_DECAY = 2.0


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def vote_log_odds(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    """Return the log odds of the positive class, given independent votes of 1, -1 or 0 along the last axis."""
    return (votes * np.log(reliabilities / (1 - reliabilities))).sum(axis=-1)


def estimate_reliabilities(
    groups: np.ndarray,
    votes: np.ndarray,
    is_known_positive: np.ndarray,
    counts: np.ndarray,
    n_groups: int,
) -> np.ndarray:
    """Estimate each labeler's accuracy per item group by expectation-maximisation (Dawid and Skene, 1979).

    Each row represents `counts` items with identical votes, whose label is fixed to positive if `is_known_positive`.
    If a labeler has few votes in a group, its estimate shrinks towards its overall reliability.
    """
    group_weights = (groups == np.arange(n_groups)[:, None]) * counts
    vote_counts = group_weights @ (votes != 0)
    reliabilities = np.full(vote_counts.shape, _ASSUMED_RELIABILITY)
    for _ in range(_NUM_ITERATIONS):
        positive_prob = np.where(
            is_known_positive, 1, sigmoid(vote_log_odds(votes, reliabilities[groups]))
        )[:, None]
        correct_counts = group_weights @ (
            (votes > 0) * positive_prob + (votes < 0) * (1 - positive_prob)
        )
        overall_reliability = (
            correct_counts.sum(axis=0) + _ASSUMED_VOTES * _ASSUMED_RELIABILITY
        ) / (vote_counts.sum(axis=0) + _ASSUMED_VOTES)
        reliabilities = np.clip(
            (correct_counts + _ASSUMED_VOTES * overall_reliability)
            / (vote_counts + _ASSUMED_VOTES),
            *_RELIABILITY_RANGE,
        )
    return reliabilities


def feature_buckets(group: str, features: Iterable[str]) -> list[int]:
    """Hash features to weight indices, namespaced by `group`."""
    return [
        zlib.crc32(f"{group} {feature}".encode()) % FEATURE_BUCKETS
        for feature in features
    ]


def train_classifier(
    buckets: Sequence[Sequence[int]], log_odds: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression on soft labels and return feature weights that add to the vote log odds.

    Each example is used both with and without its votes. This forces the features to predict the label on their
    own, so they can classify items on which the labelers abstain or disagree.
    """
    example_idx = np.repeat(
        np.arange(len(buckets)),
        np.array([len(example) for example in buckets], np.int64),
    )
    active_buckets, feature_idx = np.unique(
        np.array([bucket for example in buckets for bucket in example], np.int64),
        return_inverse=True,
    )
    # Dividing the gradient by an upper bound on the curvature ensures that every step reduces the loss.
    curvature = (
        np.bincount(feature_idx) * max(map(len, buckets), default=0) / 2 + _WEIGHT_DECAY
    )
    active_weights = np.zeros(len(active_buckets))
    for _ in range(_NUM_ITERATIONS):
        scores = np.bincount(example_idx, active_weights[feature_idx], len(buckets))
        errors = sigmoid(scores) + sigmoid(scores + log_odds) - 2 * targets
        active_weights -= (
            np.bincount(feature_idx, errors[example_idx])
            + _WEIGHT_DECAY * active_weights
        ) / curvature
    weights = np.zeros(FEATURE_BUCKETS, np.float32)
    weights[active_buckets] = active_weights
    return weights
