"""Two-component log-normal mixture model of claim amounts.

Expectation-maximisation (EM) needs dozens of iterations, so it runs on binned statistics instead
of raw claims. Spark computes the count, mean and variance of narrow bins in one pass, which is all
EM needs (Verbeek, Nunnink and Vlassis, "Accelerated EM-based clustering of large data sets").
"""

import logging

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

MIN_DEVIATION = 0.01

# Log amounts range from -42 to 47, so there are fewer than 18,000 bins.
_BIN_WIDTH = MIN_DEVIATION / 2
_MIN_STEPS = 50
_MAX_STEPS = 2000
_TOLERANCE = 1e-9
_COMPONENTS_SCHEMA = pa.schema(
    {
        "component": pa.int32(),
        "weight": pa.float64(),
        "mean_log": pa.float64(),
        "sd_log": pa.float64(),
        "claim_count": pa.int64(),
    }
)


def fit_amount_mixture(claims: DataFrame) -> DataFrame:
    """Fit the baseline and inflated components; empty if fewer than two distinct amounts are > 0."""
    log_amount = F.log("amount")
    bins = (
        claims.filter(F.col("amount") > 0)
        .groupBy(F.floor(log_amount / _BIN_WIDTH).alias("bin"))
        .agg(
            F.count("*").alias("count"),
            F.avg(log_amount).alias("mean"),
            F.var_pop(log_amount).alias("variance"),
            (F.min("amount") < F.max("amount")).alias("is_mixed"),
        )
        .toArrow()
        .sort_by("bin")
    )
    if len(bins) < 2 and not any(bins["is_mixed"].to_pylist()):
        return claims.sparkSession.createDataFrame(_COMPONENTS_SCHEMA.empty_table())
    count, mean, variance = (
        bins[name].to_numpy() for name in ("count", "mean", "variance")
    )
    params = _fit_components(count / count.sum(), mean, variance)
    sorted_params = params[:, np.argsort(params[1])]
    columns = [[1, 2], *sorted_params, [count.sum()] * 2]
    return claims.sparkSession.createDataFrame(
        pa.table(columns, schema=_COMPONENTS_SCHEMA)
    )


def _fit_components(
    bin_weight: np.ndarray, mean: np.ndarray, variance: np.ndarray
) -> np.ndarray:
    """Return rows of component weights, means and standard deviations fitted to the bins.

    `bin_weight` is each bin's fraction of the claims. EM is initialised with the far upper tail as
    the inflated component. Without such a tail, it tries both a split at the mean and equal
    responsibilities, which are equivalent to a single distribution.
    """
    overall_mean = bin_weight @ mean
    overall_std = np.sqrt(bin_weight @ ((mean - overall_mean) ** 2 + variance))
    in_tail = mean > overall_mean + 2 * overall_std
    initial_splits = (
        [in_tail] if in_tail.any() else [mean > overall_mean, np.full(len(mean), 0.5)]
    )
    fits = [
        _run_em(bin_weight, mean, variance, np.stack([1.0 - upper, upper]))
        for upper in initial_splits
        if upper.any() and (1.0 - upper).any()
    ]
    return max(fits, key=lambda fit: fit[0])[1]


def _run_em(
    bin_weight: np.ndarray,
    mean: np.ndarray,
    variance: np.ndarray,
    responsibilities: np.ndarray,
) -> tuple[float, np.ndarray]:
    """Run EM from the initial `responsibilities` until the log-likelihood converges."""
    log_likelihood = -np.inf
    for step in range(_MAX_STEPS):
        mass = np.maximum(responsibilities * bin_weight, np.finfo(float).tiny)
        weight = mass.sum(axis=1, keepdims=True)
        component_mean = (mass * mean).sum(axis=1, keepdims=True) / weight
        squared_error = (mean - component_mean) ** 2 + variance
        component_std = np.sqrt(
            (mass * squared_error).sum(axis=1, keepdims=True) / weight
        )
        component_std = np.maximum(component_std, MIN_DEVIATION)
        log_joint = np.log(weight / component_std) - squared_error / (
            2 * component_std**2
        )
        log_marginal = np.logaddexp(*log_joint)
        responsibilities = np.exp(log_joint - log_marginal)
        gain = bin_weight @ log_marginal - log_likelihood
        log_likelihood = bin_weight @ log_marginal
        if step >= _MIN_STEPS and gain < _TOLERANCE:
            break
    else:
        log.warning("The mixture was still improving after %d steps", _MAX_STEPS)
    return log_likelihood, np.hstack([weight, component_mean, component_std]).T
