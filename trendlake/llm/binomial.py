"""Exact binomial tail probabilities and confidence bounds, as column expressions."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_BISECTION_STEPS = 30
# At or above this threshold, two terms of Stirling's series approximate a factorial to 13 digits.
_STIRLING_THRESHOLD = 100


def cdf(successes: Column, trials: Column, prob: Column) -> Column:
    """Return the probability of at most ``successes`` in ``trials``, for ``prob`` strictly between 0 and 1.

    The sum includes every term that is significant at double precision, so the number of terms grows with the square
    root of the counts. Terms are computed in log space, so the result stays accurate when the leading terms underflow.
    """

    def add_term(acc: Column, count: Column) -> Column:
        log_next = acc.log_term + F.log(
            (trials - count) / (count + 1) * prob / (1 - prob)
        )
        return F.struct(
            log_next.alias("log_term"), (acc.total + F.exp(acc.log_term)).alias("total")
        )

    peak = F.least(successes, F.floor(trials * prob))
    half_width = F.ceil(12 * F.sqrt(peak)) + 40
    first_count = F.when(
        peak - half_width >= _STIRLING_THRESHOLD, peak - half_width
    ).otherwise(0)
    log_first = F.when(first_count == 0, trials * F.log1p(-prob)).otherwise(
        _log_pmf(first_count, trials, prob)
    )
    initial = F.struct(log_first.alias("log_term"), F.lit(0.0).alias("total"))
    counts = F.sequence(first_count, F.least(successes, peak + half_width))
    return F.aggregate(
        counts, initial, add_term, lambda acc: F.least(acc.total, F.lit(1.0))
    )


def upper_bound(successes: Column, trials: Column, significance: float) -> Column:
    """Return the one-sided Clopper-Pearson upper bound: the smallest probability rejected at ``significance``."""

    def bisect_step(bound: Column, step: Column) -> Column:
        candidate = bound - F.pow(F.lit(0.5), step)
        return F.when(
            cdf(successes, trials, candidate) <= significance, candidate
        ).otherwise(bound)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_BISECTION_STEPS)), F.lit(1.0), bisect_step
    )


def _log_pmf(successes: Column, trials: Column, prob: Column) -> Column:
    """Return the binomial log PMF at ``successes``, with large terms cancelled analytically for numerical stability.

    See Loader, "Fast and Accurate Computation of Binomial Probabilities" (2000).
    """

    def stirling_error(count: Column) -> Column:
        return 1 / (12.0 * count) - 1 / (360 * F.pow(count, 3))

    failures, mean = trials - successes, trials * prob
    deviance = successes * F.log1p((successes - mean) / mean) + failures * F.log1p(
        (mean - successes) / (trials - mean)
    )
    return (
        stirling_error(trials)
        - stirling_error(successes)
        - stirling_error(failures)
        - deviance
        + F.log(trials / successes / failures / math.tau) / 2
    )
