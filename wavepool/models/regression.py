"""Per-group weighted least-squares regression for low-cardinality predictors."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavepool.runtime import register_pickle_by_value


def fit_grouped_regression(
    respondents: DataFrame,
    target: str,
    predictors: Sequence[str],
    by: Sequence[str],
    min_n: int,
) -> DataFrame:
    """Return ``n``, ``intercept`` and ``b_PREDICTOR`` for each group. The ``weight`` column must be positive.

    The coefficients are null for groups with fewer than ``min_n`` rows or with collinear predictors.

    Respondents with identical predictors are pre-aggregated into one row, which does not change the fit.
    A task therefore sees at most one row per combination of predictor values, regardless of group size.
    This requires discrete predictors, such as codes or whole years, rather than continuous measurements.
    """
    coef_names = ["intercept", *(f"b_{name}" for name in predictors)]
    aggregated = respondents.groupBy(*by, *predictors).agg(
        F.count("*").alias("n"),
        F.sum("weight").alias("weight"),
        F.sum(F.col("weight") * F.col(target)).alias("total"),
    )

    def fit_group(group: pa.Table) -> pa.Table:
        n, weight, total = (group[name].to_numpy() for name in ("n", "weight", "total"))
        design = np.column_stack(
            [np.ones(len(n)), *(group[name].to_numpy() for name in predictors)]
        )
        coefficients = [None] * len(coef_names)
        if n.sum() >= min_n and np.linalg.matrix_rank(design) == len(coef_names):
            sqrt_weight = np.sqrt(weight)
            coefficients = np.linalg.lstsq(
                design * sqrt_weight[:, None], total / sqrt_weight, rcond=0
            )[0]
        coef_columns = {
            name: pa.array([coef], pa.float64())
            for name, coef in zip(coef_names, coefficients)
        }
        return pa.table(
            {key: group[key][:1] for key in by} | {"n": [n.sum()]} | coef_columns
        )

    schema_fields = [
        *aggregated.select(*by, "n").dtypes,
        *((name, "double") for name in coef_names),
    ]
    register_pickle_by_value()
    return aggregated.groupBy(*by).applyInArrow(
        fit_group, ", ".join(map(" ".join, schema_fields))
    )
