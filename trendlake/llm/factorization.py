"""A sparse factorization machine for binary classification (Rendle, "Factorization Machines", 2010).

A row's log-odds are the sum of a bias, a linear weight per term and the dot product of the factor vectors of each
pair of terms, scaled by the term values. The pairwise sum equals half the difference between the squared sum of the
vectors and the sum of their squares, so it is computed in a single pass over the terms.

A text has thousands of terms and hence millions of pairs, whose small spurious weights would mask the few informative
ones. Forward feature selection therefore adds a term only if it explains a significant part of the residuals.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_ENTRIES_PER_BATCH = 1 << 21
# Test all pairs among this many frequent and selected terms to find terms that are predictive only in combination.
_COMMON_TERMS = 256
_STEPS = 300
_STEP_SIZE = 0.15
_MOMENTUM = 0.9
_MEMORY = 0.99


class Bags(NamedTuple):
    """A sparse document-term matrix with ``size`` rows in coordinate (COO) format, sorted by row."""

    size: int
    rows: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def only(self, selection: np.ndarray, terms: np.ndarray) -> "Bags":
        """Return the entries in ``selection``, with ``terms`` as their new term indices."""
        return Bags(self.size, self.rows[selection], terms, self.values[selection])


@dataclass(frozen=True)
class TrainingConfig:
    rank: int = 4  # dimension of the factor vectors; 0 gives a linear model
    weight_penalty: float = 0.5  # L1 penalty on the weights
    # L2 penalty on half the squared factors. If lower, interactions among a word's six terms would replace its weight.
    factor_penalty: float = 3.0
    stages: int = 6
    terms_per_stage: int = 200
    seed: int = 0


@dataclass(frozen=True)
class FactorizationMachine:
    terms: np.ndarray  # hashes of the selected terms, sorted ascending
    bias: float
    weights: np.ndarray
    factors: np.ndarray  # one row per term

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """Return the index of each hash in the model's terms, or -1 if it is absent."""
        return pc.index_in(hashes, pa.array(self.terms)).fill_null(-1).to_numpy()

    def probabilities(self, bags: Bags) -> np.ndarray:
        """Return each row's positive-class probability. Term indices must come from ``places``."""
        return _forward(bags, self.bias, self.weights, self.factors)[0]


def fit(
    bags: Bags,
    hashes: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    config: TrainingConfig,
) -> FactorizationMachine:
    """Fit a factorization machine on rows weighted by ``sample_weights``, whose terms are indices into ``hashes``.

    Each stage selects the terms that best explain the current residuals, refits all parameters and prunes the terms
    that regularization has shrunk to near zero. A term is selected at most once.
    """
    rng = np.random.default_rng(config.seed)
    was_selected = np.zeros(len(hashes), bool)
    frequent_terms = np.argsort(
        -_sums(bags, sample_weights, len(hashes)), kind="stable"
    )[: _COMMON_TERMS if config.rank else 0]
    active_terms = np.zeros(0, int)
    params = np.zeros((0, 1 + config.rank))
    bias = np.log((sample_weights @ labels + 0.5) / (sample_weights @ (1 - labels) + 1))
    probs = np.full(bags.size, 1 / (1 + np.exp(-bias)))
    for _ in range(config.stages):
        residuals = sample_weights * (labels - probs)
        variances = sample_weights * probs * (1 - probs)
        scores = _significance(
            _sums(bags, residuals, len(hashes)), _sums(bags, variances, len(hashes))
        )
        # Exclude individually significant terms, since any pair containing one would look like an interaction.
        pair_terms = np.union1d(frequent_terms, active_terms[: len(frequent_terms)])
        pair_terms = pair_terms[scores[pair_terms] <= 0]
        scores[pair_terms] = _pair_significance(
            bags, pair_terms, len(hashes), residuals, variances
        )
        candidates = np.flatnonzero((scores > 0) & ~was_selected)
        if not len(candidates):
            break
        new_terms = candidates[np.lexsort((hashes[candidates], -scores[candidates]))][
            : config.terms_per_stage
        ]
        was_selected[new_terms], active_terms = True, np.append(active_terms, new_terms)
        active_terms = active_terms[np.argsort(hashes[active_terms])]
        initial_params = rng.normal(0, 0.1, (len(active_terms), 1 + config.rank))
        bias, params, probs = _optimize_adam(
            _select_terms(bags, active_terms, len(hashes)),
            labels,
            sample_weights,
            bias,
            initial_params,
            config,
        )
        is_used = np.abs(params).max(axis=1) > 0.01
        active_terms = active_terms[is_used]
        params = params[is_used]
    return FactorizationMachine(
        hashes[active_terms], float(bias), params[:, 0], params[:, 1:]
    )


def _forward(
    bags: Bags, bias: float, weights: np.ndarray, factors: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each row's predicted probability and the per-row weighted sum of each factor."""

    def sum_by_row(coefficients: np.ndarray) -> np.ndarray:
        return np.bincount(bags.rows, coefficients * bags.values, bags.size)

    factor_sums = [sum_by_row(factor[bags.terms]) for factor in factors.T]
    self_interactions = np.square(factors).sum(axis=1)[bags.terms] * bags.values
    log_odds = (
        bias
        + sum_by_row(weights[bags.terms] - self_interactions / 2)
        + sum(map(np.square, factor_sums)) / 2
    )
    return np.exp(-np.logaddexp(0, -log_odds)), factor_sums


def _optimize_adam(
    bags: Bags,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    bias: float,
    initial_params: np.ndarray,
    config: TrainingConfig,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Minimize regularized log loss with Adam and learning rate decay. Return the bias, parameters and probabilities."""

    def sum_by_term(values: np.ndarray) -> np.ndarray:
        return np.bincount(bags.terms, values, len(initial_params))

    # Each term's row holds its weight followed by its factors. The last row holds the bias.
    params = np.vstack([initial_params, np.append(bias, np.zeros(config.rank))])
    gradient, first_moment, second_moment = np.zeros((3, *params.shape))
    weights, factors = params[:-1, 0], params[:-1, 1:]
    for step in range(1, _STEPS + 1):
        probs, factor_sums = _forward(bags, params[-1, 0], weights, factors)
        errors = sample_weights * (probs - labels)
        entry_gradients = errors[bags.rows] * bags.values
        gradient[:, 0] = np.append(sum_by_term(entry_gradients), errors.sum())
        gradient[:-1, 1:] = (
            factors
            * (config.factor_penalty - sum_by_term(entry_gradients * bags.values))[
                :, None
            ]
        )
        for column, factor_sum in enumerate(factor_sums, 1):
            gradient[:-1, column] += sum_by_term(
                entry_gradients * factor_sum[bags.rows]
            )

        first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
        second_moment += (1 - _MEMORY) * (gradient**2 - second_moment)
        step_sizes = (
            _STEP_SIZE
            * min(1, 2 * (1 - step / _STEPS))
            / (np.sqrt(second_moment / (1 - _MEMORY**step)) + 1e-3)
        )
        params -= step_sizes * first_moment
        weights -= np.clip(
            weights,
            -config.weight_penalty * step_sizes[:-1, 0],
            config.weight_penalty * step_sizes[:-1, 0],
        )
    return params[-1, 0], params[:-1], probs


def _select_terms(bags: Bags, terms: np.ndarray, n_terms: int) -> Bags:
    index_map = np.full(n_terms, -1, np.int32)
    index_map[terms] = np.arange(len(terms))
    selection = np.flatnonzero((index_map >= 0)[bags.terms])
    return bags.only(selection, index_map[bags.terms[selection]])


def _sums(bags: Bags, row_values: np.ndarray, n_terms: int) -> np.ndarray:
    """For each term, sum ``row_values`` over the rows that contain it."""
    sums = np.zeros(n_terms)
    for start in range(0, len(bags.terms), _ENTRIES_PER_BATCH):
        batch = slice(start, start + _ENTRIES_PER_BATCH)
        sums += np.bincount(bags.terms[batch], row_values[bags.rows[batch]], n_terms)
    return sums


def _significance(residuals: np.ndarray, variances: np.ndarray) -> np.ndarray:
    """Score the significance of summed ``residuals`` as the negative log of Bennett's tail bound.

    To correct for multiple testing, subtract the log of the number of viable tests, so few scores exceed 0 by chance.
    """
    residuals = np.abs(residuals)
    variances = variances + 0.01
    n_tests = 1 + np.count_nonzero(variances > 0.5)
    return (
        (variances + residuals) * np.log1p(residuals / variances)
        - residuals
        - max(np.log(n_tests) - 2, 4)
    )


def _pair_significance(
    bags: Bags,
    terms: np.ndarray,
    n_terms: int,
    residuals: np.ndarray,
    variances: np.ndarray,
) -> np.ndarray:
    """Return each term's highest pairwise significance score within ``terms``."""
    selected = _select_terms(bags, terms, n_terms)
    indicators = np.zeros((bags.size, len(terms)), np.float32)
    indicators[selected.rows, selected.terms] = 1
    pair_sums = (
        (indicators.T * row_values.astype(np.float32)) @ indicators
        for row_values in (residuals, variances)
    )
    return _significance(*pair_sums).max(axis=1, initial=-np.inf)
