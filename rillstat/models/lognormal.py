"""Maximum-likelihood estimation for left-censored lognormal data.

The log-likelihood is parameterised by ``shift`` = mu / sigma and ``scale`` = 1 / sigma, which makes
it concave (Olsen, Econometrica 46, 1978), so Newton's method finds its unique maximum. All log
values are centred on the mean of the observed ones. Arrays have one entry per group.
"""

import math
from collections.abc import Callable

import numpy as np

from rillstat.session import register_pickle_by_value

register_pickle_by_value(__name__)

N_CENSORED_SUMS = 6

_LOG_ROOT_TWO_PI = math.log(2 * math.pi) / 2
_TAIL_THRESHOLD = -25.0
_TOLERANCE = 1e-10
_MAX_EVALUATIONS = 500


def normal_tail(z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return log(CDF) and log(CDF / PDF) of the standard normal, numerically stable in both tails."""
    z_clipped = np.maximum(z, _TAIL_THRESHOLD)
    z_tail = -np.minimum(z, _TAIL_THRESHOLD)
    tail_prob = (
        np.frompyfunc(math.erfc, 1, 1)(np.abs(z_clipped) / math.sqrt(2)).astype(float)
        / 2
    )
    log_cdf = np.log(tail_prob, where=z_clipped < 0, out=np.log1p(-tail_prob))
    # Where the CDF underflows, compute PDF / CDF with Laplace's continued fraction.
    fraction = z_tail
    for depth in range(8, 0, -1):
        fraction = z_tail + depth / fraction
    log_density = -(z**2) / 2 - _LOG_ROOT_TWO_PI
    use_erfc = z > _TAIL_THRESHOLD
    log_ratio = np.where(use_erfc, log_cdf - log_density, -np.log(fraction))
    return np.where(use_erfc, log_cdf, log_density + log_ratio), log_ratio


def truncated_mean(limit: np.ndarray, mu: np.ndarray, sigma: np.ndarray) -> np.ndarray:
    """Return the mean of a lognormal variable, conditional on it being below ``limit``."""
    z = (np.log(limit) - mu) / sigma
    (log_cdf, log_ratio), (log_cdf_shifted, log_ratio_shifted) = normal_tail(
        z
    ), normal_tail(z - sigma)
    # The two forms are equivalent. Use each where its log terms are small, to avoid catastrophic cancellation.
    cdf_form = mu + sigma**2 / 2 + (log_cdf_shifted - log_cdf)
    ratio_form = np.log(limit) + (log_ratio_shifted - log_ratio)
    return np.minimum(np.exp(np.where(z > 0, cdf_form, ratio_form)), limit)


def censored_terms(
    limit: np.ndarray, count: np.ndarray, shift: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    """Return each limit's contribution to the log-likelihood, the two gradient sums and the three Hessian sums."""
    z = scale * limit - shift
    log_cdf, log_ratio = normal_tail(z)
    inv_mills = np.exp(-log_ratio)
    curvature = np.clip(inv_mills * (inv_mills + z), 0, 1)
    return count * np.array(
        [
            log_cdf,
            inv_mills,
            inv_mills * limit,
            curvature,
            curvature * limit,
            curvature * limit**2,
        ]
    )


def maximize_likelihood(
    n: np.ndarray,
    variance: np.ndarray,
    initial_sigma: np.ndarray,
    sum_censored_terms: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate ``mu`` and ``sigma`` for groups with ``n`` observed log values and the given population ``variance``.

    Newton's method starts from ``initial_sigma``. ``sum_censored_terms(shift, scale)`` sums
    ``censored_terms`` per group. A step that lowers a group's likelihood is halved and retried.
    """

    def evaluate(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        shift, scale = params
        (
            log_cdf,
            inv_mills,
            inv_mills_limit,
            curvature,
            curvature_limit,
            curvature_limit_sq,
        ) = sum_censored_terms(shift, scale)
        loglik = n * (np.log(scale) - (scale**2 * variance + shift**2) / 2) + log_cdf
        grad_shift = -n * shift - inv_mills
        grad_scale = n / scale - n * scale * variance + inv_mills_limit
        a = n + curvature
        b = -curvature_limit
        c = n / scale**2 + n * variance + curvature_limit_sq
        step = np.array(
            [c * grad_shift - b * grad_scale, a * grad_scale - b * grad_shift]
        ) / (a * c - b * b)
        # The scale must stay positive, so a step may at most halve it.
        return loglik, step / np.maximum(1, -2 * step[1] / scale)

    params = np.array([np.zeros(len(n)), 1 / initial_sigma])
    best_loglik, step = evaluate(params)
    for _ in range(_MAX_EVALUATIONS):
        if np.all(
            np.abs(step) <= _TOLERANCE * np.array([1 + np.abs(params[0]), params[1]])
        ):
            shift, scale = params + step
            return shift / scale, 1 / scale
        loglik, next_step = evaluate(params + step)
        accepted = loglik >= best_loglik - 1e-12 * (np.abs(best_loglik) + n)
        params, best_loglik = np.where(accepted, params + step, params), np.where(
            accepted, loglik, best_loglik
        )
        step = np.where(accepted, next_step, step / 2)
    raise ArithmeticError("The censored lognormal fit did not converge")
