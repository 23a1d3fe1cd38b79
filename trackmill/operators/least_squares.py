"""Ordinary least squares for many groups in one pass.

Spark aggregates each group to its means and covariances. The solver receives only these sufficient
statistics, so its cost is independent of group size.
"""

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    collect_list,
    count,
    covar_pop,
    flatten,
    get,
    pandas_udf,
    posexplode,
    sort_array,
    struct,
)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Eigenvalues of the feature correlation matrix below this are treated as zero. The solver scales
# the tolerance, since rounding error grows with a feature's |mean| / standard deviation.
_SINGULARITY_TOLERANCE = 1e-13


def fit_per_group(
    df: DataFrame, keys: Sequence[str], features: Sequence[str], target: str
) -> DataFrame:
    """Fit OLS per group, returning ``nb_rows``, ``intercept``, ``coef_<feature>`` and ``r2``.

    Inputs must be non-null. The fit is null when there is no unique solution, and ``r2`` is also
    null when the target is constant.
    """
    solve_udf = pandas_udf(_solve_batch, "array<double>")
    fit = solve_udf("moments.mean", flatten("moments.covariances"), "moments.varies")
    fitted_df = _compute_moments(df, keys, [*features, target]).withColumn("fit", fit)
    fit_columns = ["intercept", *(f"coef_{feature}" for feature in features), "r2"]
    return fitted_df.select(
        *keys,
        "nb_rows",
        *(get("fit", index).alias(name) for index, name in enumerate(fit_columns)),
    )


def _compute_moments(
    df: DataFrame, keys: Sequence[str], variables: Sequence[str]
) -> DataFrame:
    """Compute each group's ``nb_rows`` and ``moments``, with one covariance matrix row per variable.

    The matrix is aggregated row by row. Aggregating it all at once would exceed Spark's 100-field
    limit for whole-stage code generation.
    """
    exploded = df.select("*", posexplode(array(*variables)).alias("_place", "_value"))
    variable_stats = exploded.groupBy(*keys, "_place").agg(
        count("*").alias("nb_rows"),
        avg("_value").alias("mean"),
        array(*(covar_pop("_value", other) for other in variables)).alias(
            "covariances"
        ),
        (F.min("_value") < F.max("_value")).alias("varies"),
    )
    moments = sort_array(
        collect_list(struct("_place", "mean", "covariances", "varies"))
    )
    return variable_stats.groupBy(*keys, "nb_rows").agg(moments.alias("moments"))


def _solve_batch(
    means: pd.Series, covariances: pd.Series, varies: pd.Series
) -> pd.Series:
    return pd.Series(list(map(_solve, means, covariances, varies)), dtype=object)


def _solve(
    means: np.ndarray, covariances: np.ndarray, varies: np.ndarray
) -> list[float]:
    """Return the intercept, coefficients and ``r2``, omitting any that are undefined."""
    covariance = covariances.reshape(len(means), len(means))
    stddev = np.sqrt(np.diag(covariance)[:-1])
    if not (varies[:-1].all() and np.isfinite(covariance).all() and stddev.all()):
        return []
    correlation = covariance[:-1, :-1] / np.outer(stddev, stddev)
    if np.linalg.eigvalsh(correlation)[0] < _SINGULARITY_TOLERANCE * (
        1 + np.max(np.abs(means[:-1]) / stddev)
    ):
        return []
    if not varies[-1]:
        return [means[-1], *np.zeros(len(stddev))]
    target_cov = covariance[:-1, -1]
    slopes = np.linalg.solve(correlation, target_cov / stddev) / stddev
    return [
        means[-1] - slopes @ means[:-1],
        *slopes,
        slopes @ target_cov / covariance[-1, -1],
    ]
