"""A generative label model that turns noisy labelling function votes into class probabilities (Ratner et al., 2016).

Each labelling function (LF) has its own firing rate given the latent class, which models its accuracy. LFs
that are correlated beyond what the class explains are linked in a dependency forest (Chow and Liu, 1968),
where an LF's rate also depends on its parent's vote, so correlated votes are not double-counted. The rates
and the forest are fitted by expectation maximisation (EM) on vote pattern counts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

UNLABELLED = -1
PSEUDO_COUNT = 0.1
TOLERANCE = 1e-4
MAX_ITERATIONS = 100
PENALTY_LEVELS = 8


@dataclass(frozen=True)
class LabelModel:
    """Fitted parameters. ``rates[y, j, v]`` is P(LF j fires | class y, parent vote v); roots (parent -1) use v = 0."""

    prior: float
    parents: np.ndarray
    rates: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of class 1 for each row of 0/1 votes."""
        rates = self.rates[
            :, np.arange(len(self.parents)), _get_parent_votes(votes, self.parents)
        ]
        log_lik_neg, log_lik_pos = np.log(np.where(votes, rates, 1 - rates)).sum(axis=2)
        return 0.5 + 0.5 * np.tanh(
            (log_lik_pos - log_lik_neg + np.log(self.prior / (1 - self.prior))) / 2
        )


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> LabelModel:
    """Fit the model to vote patterns, their ``counts`` and their ``labels`` (``UNLABELLED`` where unknown).

    If any rows are labelled, unlabelled rows are downweighted so that their total weight does not exceed that
    of the labelled rows. This keeps the latent class aligned with the labels regardless of corpus size.
    """
    is_labelled = labels != UNLABELLED
    weights = counts.astype(np.float64)
    if 0 < weights[is_labelled].sum() < weights[~is_labelled].sum():
        weights[~is_labelled] *= (
            weights[is_labelled].sum() / weights[~is_labelled].sum()
        )
    posteriors = np.where(is_labelled, labels, 1 - 0.5 ** votes.sum(axis=1))
    # Anneal the edge penalty from a high value, or edges would explain away the agreement that identifies the
    # class. The final value is the Bayesian information criterion (BIC) penalty for an edge's two extra parameters.
    for edge_penalty in np.geomspace(
        weights.sum() + 2, np.log(weights.sum() + 2), PENALTY_LEVELS
    ):
        for _ in range(MAX_ITERATIONS):
            class_weights = np.stack([1 - posteriors, posteriors]) * weights
            model = _estimate_parameters(
                votes,
                class_weights,
                learn_dependency_forest(votes, class_weights, edge_penalty),
            )
            prev_posteriors = posteriors
            posteriors = np.where(is_labelled, labels, model.posterior(votes))
            if np.abs(posteriors - prev_posteriors).max(initial=0) < TOLERANCE:
                break
    return model


def learn_dependency_forest(
    votes: np.ndarray, class_weights: np.ndarray, edge_penalty: float
) -> np.ndarray:
    """Return each LF's parent in the forest maximising class-conditional mutual information minus edge penalties."""
    n_lfs = votes.shape[1]
    one_hot = (
        np.stack([1 - votes, votes], axis=2)
        .reshape(len(votes), 2 * n_lfs)
        .astype(np.float64)
    )
    gains = np.full((n_lfs, n_lfs), -edge_penalty)
    for weights in class_weights:
        joint = (one_hot.T * weights) @ one_hot + 1e-9
        expected = np.outer(joint.diagonal(), joint.diagonal()) / (weights.sum() + 1e-9)
        gains += (
            (joint * np.log(joint / expected))
            .reshape(n_lfs, 2, n_lfs, 2)
            .sum(axis=(1, 3))
        )

    parents = np.full(n_lfs, -1)
    best_gains = np.zeros(n_lfs)
    unvisited = np.ones(n_lfs, bool)
    while unvisited.any():
        node = np.where(unvisited, best_gains, -1).argmax()
        unvisited[node] = False
        improved = unvisited & (gains[node] > best_gains)
        parents[improved], best_gains[improved] = node, gains[node, improved]
    return parents


def _estimate_parameters(
    votes: np.ndarray, class_weights: np.ndarray, parents: np.ndarray
) -> LabelModel:
    parent_masks = [_get_parent_votes(votes, parents) == vote for vote in (0, 1)]
    rates = [
        (class_weights @ (mask * votes) + PSEUDO_COUNT)
        / (class_weights @ mask + 2 * PSEUDO_COUNT)
        for mask in parent_masks
    ]
    prior = (class_weights[1].sum() + PSEUDO_COUNT) / (
        class_weights.sum() + 2 * PSEUDO_COUNT
    )
    return LabelModel(float(prior), parents, np.stack(rates, axis=2))


def _get_parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return np.where(parents >= 0, votes[:, parents], 0)
