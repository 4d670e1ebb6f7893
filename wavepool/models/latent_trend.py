"""Estimate a smoothed yearly series of a latent attitude from items that are not asked every year."""

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavepool.functions.estimators import Z_95
from wavepool.models.item_effects import remove_item_effects
from wavepool.runtime import checkpoint, register_pickle_by_value

# Prior standard deviations, in logits, of the item effects and of the per-year item noise.
ITEM_SPREAD, ITEM_NOISE = 1.0, 0.1
# Item effects are refitted per country, so the common effects need not be exact.
COMMON_EFFECTS_PENALTY = 0.2**2
COMMON_EFFECTS_TOLERANCE = 1e-3

# Candidate standard deviations, in logits, for yearly drift and for survey noise.
DRIFT_GRID = np.geomspace(0.01, 1.0, 12)
NOISE_GRID = np.geomspace(0.01, 1.0, 10)


def estimate_latent_series(shares: DataFrame) -> DataFrame:
    """Estimate each country's latent level (0 to 1) for every year from its first survey to its last.

    ``shares`` has one row per ``country``, ``year`` and ``var`` with the ``mean`` (0 to 1) of
    ``n_valid`` answers. On the logit scale, each mean is modelled as the country's level in that
    year plus an item effect plus error, and the level follows a random walk.

    Item effects common to all countries are removed first, which makes the levels comparable. The remaining
    item effects are then estimated per country, jointly with the random walk. The walk therefore links items
    that are never asked in the same year, and years with weakly linked items or with sparse or missing data
    get wider intervals. ``converged`` indicates whether the first step reached its tolerance.
    """
    n = F.col("n_valid")
    # Add a pseudocount of 0.5 to each side to keep the logit finite when the mean is 0 or 1.
    share = (F.col("mean") * n + 0.5) / (n + 1)
    logit = F.log(share / (1 - share))
    variance = 1 / ((n + 1) * share * (1 - share))
    observed = checkpoint(
        shares.select(
            "country",
            "year",
            "var",
            n,
            logit.alias("value"),
            variance.alias("variance"),
        )
    )
    common_fit = remove_item_effects(
        observed, ["country", "year"], COMMON_EFFECTS_PENALTY, COMMON_EFFECTS_TOLERANCE
    )
    register_pickle_by_value()
    smoothed = common_fit.adjusted.groupBy("country").applyInArrow(
        _smooth_country,
        "country string, year int, n_items bigint, n_answers bigint, level double, sd double",
    )
    level, sd = F.col("level"), F.col("sd")
    return smoothed.select(
        "country",
        "year",
        "n_items",
        "n_answers",
        _logistic(level).alias("estimate"),
        (sd * _logistic(level) * _logistic(-level)).alias("se"),
        _logistic(level - Z_95 * sd).alias("ci_low"),
        _logistic(level + Z_95 * sd).alias("ci_high"),
        F.lit(common_fit.report.first().converged).alias("converged"),
    )


def _logistic(logit: Column) -> Column:
    return 1 / (1 + F.exp(-logit))


def _smooth_country(observed: pa.Table) -> pa.Table:
    """Smooth one country's series, given one row per year and item."""
    survey_years, year_index = np.unique(
        observed["year"].to_numpy(), return_inverse=True
    )
    item_index = observed["var"].combine_chunks().dictionary_encode().indices.to_numpy()

    def pivot_column(name: str, fill_value: float) -> np.ndarray:
        values = np.full((len(survey_years), item_index.max() + 1), fill_value)
        values[year_index, item_index] = observed[name].to_numpy()
        return values

    def fill_missing_years(values: np.ndarray, fill_value: float) -> np.ndarray:
        filled = np.full(survey_years[-1] - survey_years[0] + 1, fill_value)
        filled[survey_years - survey_years[0]] = values
        return filled

    levels, covariance = estimate_yearly_levels(
        pivot_column("adjusted", 0.0), pivot_column("variance", np.inf)
    )
    level, sd = smooth_random_walk(fill_missing_years(levels, np.nan), covariance)
    answer_counts = pivot_column("n_valid", 0)
    return pa.table(
        {
            "country": pa.repeat(observed["country"][0], len(level)),
            "year": np.arange(survey_years[0], survey_years[-1] + 1, dtype=np.int32),
            "n_items": fill_missing_years(np.count_nonzero(answer_counts, axis=1), 0),
            "n_answers": fill_missing_years(answer_counts.sum(axis=1), 0),
            "level": level,
            "sd": sd,
        }
    )


def estimate_yearly_levels(
    values: np.ndarray, variances: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate yearly levels and their covariance from a year-by-item matrix, marginalizing over item effects.

    An infinite variance marks an item that was not asked. To make the levels identifiable, the item
    effects are constrained to have a precision-weighted mean of 0.
    """
    weights = 1 / (variances + ITEM_NOISE**2)
    item_precision = weights.sum(axis=0) + ITEM_SPREAD**-2
    weighted_values = weights * values
    item_means = weighted_values.sum(axis=0) / item_precision
    loadings = weights / item_precision
    covariance = np.linalg.inv(np.diag(weights.sum(axis=1)) - loadings @ weights.T)
    levels = covariance @ (weighted_values.sum(axis=1) - weights @ item_means)
    item_weights = weights.sum(axis=0) / weights.sum()
    year_weights = loadings @ item_weights
    gain = (
        covariance
        @ year_weights
        / (
            item_weights @ (item_weights / item_precision)
            + year_weights @ covariance @ year_weights
        )
    )
    # All items share the same respondents, so a year can be no more precise than its most precise item.
    sampling_cov = np.diag(variances.min(axis=1))
    constrained_cov = covariance - np.outer(gain, covariance @ year_weights)
    return (
        levels + gain * (item_weights @ item_means - year_weights @ levels),
        constrained_cov + sampling_cov,
    )


def smooth_random_walk(
    levels: np.ndarray, errors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the posterior mean and standard deviation of a noisily observed random walk. NaN marks missing levels.

    ``errors`` is either the variance of each level or the covariance matrix of the non-missing levels.
    Results are averaged over the drift and noise grids, weighted by likelihood, so that a short series
    is not treated as if both parameters were known.
    """
    times = np.arange(len(levels))
    obs_times = np.flatnonzero(~np.isnan(levels))
    errors = np.diag(errors[obs_times]) if errors.ndim == 1 else errors
    kernel = np.minimum.outer(obs_times, times)
    means, variances, log_likelihoods = [], [], []
    for drift_var, noise_var in product(DRIFT_GRID**2, NOISE_GRID**2):
        walk_cov = drift_var * kernel
        precision = np.linalg.inv(
            walk_cov[:, obs_times] + errors + noise_var * np.eye(len(obs_times))
        )
        initial_level = (precision @ levels[obs_times]).sum() / precision.sum()
        residuals = levels[obs_times] - initial_level
        gain = precision @ walk_cov
        means.append(initial_level + residuals @ gain)
        variances.append(
            drift_var * times
            - (walk_cov * gain).sum(axis=0)
            + (1 - gain.sum(axis=0)) ** 2 / precision.sum()
        )
        fit_penalty = residuals @ precision @ residuals + np.log(precision.sum())
        log_likelihoods.append((np.linalg.slogdet(precision)[1] - fit_penalty) / 2)
    weights = np.exp(np.array(log_likelihoods) - max(log_likelihoods))
    weights /= weights.sum()
    posterior_mean = weights @ means
    return posterior_mean, np.sqrt(
        weights @ (variances + (means - posterior_mean) ** 2)
    )
