"""A second-order factorization machine for binary classification of sparse rows (Rendle, 2010)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from aidlake.llm.arrays import distinct, lengths_to_offsets, concat_ranges, sum_segments

_BATCH_SIZE = 256
_MIN_STEPS = 600
_DROPOUT = 0.3
_LEARNING_RATE = 0.5
_FACTOR_LEARNING_RATE = 0.1
_INIT_SCALE = 0.05


@dataclass
class FactorizationMachine:
    """logit = bias + sum_i w_i x_i + sum_{i<j} <v_i, v_j> x_i x_j, with weights w and factors v.

    x_i is ``values[i]`` if a row has feature i, and 0 otherwise. Rows use a CSR-style layout: a
    flat array of each row's distinct feature indices, plus row offsets.
    """

    values: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def untrained(
        cls, values: np.ndarray, rank: int, seed: int = 0
    ) -> FactorizationMachine:
        factors = np.random.default_rng(seed).normal(
            0, _INIT_SCALE, (rank, len(values))
        )
        return cls(values, np.zeros(1), np.zeros(len(values)), factors)

    def probabilities(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        submodel, _, local_features = self._narrowed(features)
        return submodel._forward(local_features, offsets)[0]

    def fit(
        self,
        features: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        epochs: int,
        regularisation: float,
        seed: int = 0,
    ) -> None:
        """Minimize log loss with an L2 penalty, using AdaGrad on random mini-batches.

        Feature dropout is applied at each step so that features that usually co-occur are also
        predictive on their own. Updates are sparse: a step only updates the features in its batch,
        lazily applying the penalty for the steps they missed. Unseen features get zero factors.
        """
        num_rows = len(labels)
        row_lengths = np.diff(offsets)
        rng = np.random.default_rng(seed)
        self.bias[0] = np.log((labels.sum() + 0.5) / (num_rows - labels.sum() + 1))
        params = (self.bias, self.weights, self.factors)
        learning_rates = (_LEARNING_RATE, _LEARNING_RATE, _FACTOR_LEARNING_RATE)
        penalties = (0, regularisation, 10 * regularisation)
        accumulators = [np.full(param.shape, 1e-4) for param in params]
        last_seen = np.full(len(self.values), -1)
        for step in range(
            max(_MIN_STEPS, epochs * num_rows // _BATCH_SIZE) if num_rows else 0
        ):
            batch = rng.integers(num_rows, size=_BATCH_SIZE)
            batch_features = features[concat_ranges(offsets[batch], row_lengths[batch])]
            keep_mask = rng.random(len(batch_features)) >= _DROPOUT
            batch_offsets = lengths_to_offsets(keep_mask)[
                lengths_to_offsets(row_lengths[batch])
            ]
            submodel, active_features, local_features = self._narrowed(
                batch_features[keep_mask]
            )
            grads = submodel._gradients(local_features, batch_offsets, labels[batch])
            elapsed_steps = step - last_seen[active_features]
            last_seen[active_features] = step
            updates = (
                ([0], 1),
                (active_features, elapsed_steps),
                (active_features, elapsed_steps),
            )
            for (
                param,
                grad,
                accumulator,
                learning_rate,
                penalty,
                (indices, steps),
            ) in zip(params, grads, accumulators, learning_rates, penalties, updates):
                current = param.take(indices, axis=-1)
                grad = grad + penalty / num_rows * steps * current
                accumulator[..., indices] = sum_sq = (
                    accumulator.take(indices, axis=-1) + grad**2
                )
                param[..., indices] = current - learning_rate * grad / np.sqrt(sum_sq)
        self.factors[:, last_seen < 0] = 0

    def _narrowed(self, features: np.ndarray) -> tuple:
        """Return a submodel of the active features, their indices, and reindexed ``features``."""
        active = distinct(features).astype(np.intp)
        index_map = np.empty(len(self.values), np.intp)
        index_map[active] = np.arange(len(active))
        submodel = FactorizationMachine(
            self.values[active],
            self.bias,
            self.weights[active],
            self.factors.take(active, 1),
        )
        return submodel, active, index_map[features]

    def _forward(
        self, features: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the predicted probability and the factor sums for each row.

        The pairwise term is computed in linear time as ((sum v_i x_i)^2 - sum (v_i x_i)^2) / 2.
        """
        scaled = self.factors * self.values
        unary = self.weights * self.values - (scaled**2).sum(axis=0) / 2
        factor_sums = sum_segments(scaled.take(features, axis=1), offsets)
        logits = (
            self.bias
            + sum_segments(unary[features], offsets)
            + (factor_sums**2).sum(axis=0) / 2
        )
        return np.exp(-np.logaddexp(0, -logits)), factor_sums

    def _gradients(
        self, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> tuple:
        probabilities, factor_sums = self._forward(features, offsets)
        errors = (probabilities - labels) / len(labels)

        def sum_by_feature(row_values: np.ndarray) -> np.ndarray:
            return np.bincount(
                features, np.repeat(row_values, np.diff(offsets)), len(self.values)
            )

        weight_grad = sum_by_feature(errors) * self.values
        cross_terms = np.array(
            [sum_by_feature(errors * factor_sum) for factor_sum in factor_sums]
        )
        factor_grad = (
            cross_terms.reshape(self.factors.shape) - self.factors * weight_grad
        ) * self.values
        return errors.sum(), weight_grad, factor_grad
