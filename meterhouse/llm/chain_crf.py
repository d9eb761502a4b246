"""A linear-chain conditional random field with binary labels (Lafferty et al., ICML 2001).

Chains are batched by concatenating their items, with ``bounds`` holding the chain offsets.
"""

from dataclasses import dataclass

import numpy as np

from meterhouse.llm.support.arrays import concat_ranges
from meterhouse.llm.support.fitting import minimise

# Cap on each item's absolute log-odds, so that products of potentials do not underflow to zero.
MAX_LOG_ODDS = 30.0


@dataclass(frozen=True)
class ChainCrf:
    """Parameters of a binary linear-chain CRF.

    An item's log-odds of label 1 are ``bias`` plus ``weights`` times the features of the previous
    item (row 0), the current item (row 1) and the next item (row 2). ``transitions[a, b]`` is the
    score added when label ``b`` follows label ``a``.
    """

    weights: np.ndarray
    bias: float
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        bounds: np.ndarray,
        l2_penalty: float = 1.0,
    ) -> "ChainCrf":
        """Fit the model by maximising the L2-regularised conditional log-likelihood."""
        has_prev = _chain_positions(bounds) > 0
        one_hot = np.array([1 - labels, labels], float)
        observed_pairs = (
            np.roll(one_hot, 1, axis=1)[:, has_prev] @ one_hot[:, has_prev].T
        )

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            model = cls._of(params)
            log_odds = model.log_odds(features, bounds)
            marginals, expected_pairs, log_partition = model._infer(log_odds, bounds)
            score = (
                log_odds @ (labels - 0.5) + (model.transitions * observed_pairs).sum()
            )
            error = (marginals - labels) * (1 - (log_odds / MAX_LOG_ODDS) ** 2)
            errors = np.array(
                [np.roll(error * has_prev, -1), error, np.roll(error, 1) * has_prev]
            )
            gradient = errors @ features, error.sum(), expected_pairs - observed_pairs
            return (
                log_partition - score + l2_penalty * (params @ params) / 2,
                np.concatenate(gradient, axis=None) + l2_penalty * params,
            )

        return cls._of(minimise(objective, np.zeros(3 * features.shape[1] + 5)))

    @classmethod
    def _of(cls, params: np.ndarray) -> "ChainCrf":
        return cls(params[:-5].reshape(3, -1), params[-5], params[-4:].reshape(2, 2))

    def log_odds(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return each item's log-odds from its own and adjacent features, excluding transitions."""
        has_prev = _chain_positions(bounds) > 0
        for_next, for_self, for_prev = self.weights @ features.T
        neighbour_scores = np.roll(for_next, 1) * has_prev + np.roll(
            for_prev * has_prev, -1
        )
        return MAX_LOG_ODDS * np.tanh(
            (self.bias + for_self + neighbour_scores) / MAX_LOG_ODDS
        )

    def marginals(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return each item's marginal probability of label 1, given its whole chain."""
        return self._infer(self.log_odds(features, bounds), bounds)[0]

    def _infer(
        self, log_odds: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, float]:
        """Run forward-backward. Return marginals, expected transitions and the log partition."""
        positions = _chain_positions(bounds)
        reverse_positions = _chain_positions(bounds[-1] - bounds[::-1])[::-1]
        has_prev = positions > 0
        is_last = reverse_positions == 0
        emissions = np.exp(np.outer([-0.5, 0.5], log_odds))
        transitions = np.exp(self.transitions)

        forward, log_totals = _forward_messages(emissions, transitions, positions)
        backward = _forward_messages(
            emissions[:, ::-1], transitions.T, reverse_positions[::-1]
        )[0][:, ::-1]
        beliefs = forward * backward / emissions

        left_msgs = np.roll(forward, 1, axis=1)[:, has_prev]
        right_msgs = backward[:, has_prev]
        pair_totals = ((transitions.T @ left_msgs) * right_msgs).sum(axis=0)
        expected_pairs = transitions * ((left_msgs / pair_totals) @ right_msgs.T)
        return (
            beliefs[1] / beliefs.sum(axis=0),
            expected_pairs,
            log_totals[is_last].sum(),
        )


def _chain_positions(bounds: np.ndarray) -> np.ndarray:
    return concat_ranges(0, np.diff(bounds))


def _forward_messages(
    emissions: np.ndarray, transitions: np.ndarray, places: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's normalised forward message and its log normalising constant.

    ``places`` holds each item's position within its chain. The messages come from prefix products
    of 2x2 matrices, computed by recursive doubling in O(log n) vectorised steps for a chain of
    length n.
    """
    products = np.where(places > 0, transitions[:, :, None], 0.5) * emissions[None]
    totals = products.sum(axis=(0, 1))
    products = products / totals
    log_totals = np.log(totals)
    stride = 1
    while len(indices := np.flatnonzero(places >= stride)):
        left = products.take(indices - stride, axis=2)
        right = products.take(indices, axis=2)
        combined = left[:, :1] * right[:1] + left[:, 1:] * right[1:]
        totals = combined.sum(axis=(0, 1))
        products[:, :, indices] = combined / totals
        log_totals[indices] += log_totals[indices - stride] + np.log(totals)
        stride *= 2
    return products.sum(axis=0), log_totals
