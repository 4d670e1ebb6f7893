"""Survey estimators as aggregate expressions. Null answers are treated as non-response."""

from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from wavepool.functions.weights import total_weight

Z_95 = 1.96


def weighted_mean(
    answer: Column, weight: Column, denominator: Literal["count", "weight"] = "count"
) -> Column:
    """Return the weighted sum of answers divided by their count or by their total weight.

    Use ``count`` when weights average 1 over the non-null answers. If they average 1 over a sample
    that includes non-response, the result can fall outside the scale's range; with ``weight`` it cannot.
    """
    divisors = {
        "count": F.count(answer * weight),
        "weight": total_weight(F.when(answer.isNotNull(), weight)),
    }
    return F.try_divide(F.sum(answer * weight), divisors[denominator])


def standard_error(answer: Column, n: Literal["all", "valid"] = "all") -> Column:
    """Return the unweighted standard error, using all respondents or only valid answers as the sample size."""
    sample_sizes = {"all": F.count("*"), "valid": F.count(answer)}
    return F.try_divide(F.stddev_samp(answer), F.sqrt(sample_sizes[n]))


def weighted_missing_share(answer: Column, weight: Column) -> Column:
    """Return the weighted proportion of respondents with a null answer."""
    return F.sum(F.when(answer.isNull(), weight).otherwise(0.0)) / total_weight(weight)


def confidence_interval(mean: Column, se: Column, z: float = Z_95) -> dict[str, Column]:
    """Return the ``ci_low`` and ``ci_high`` bounds of a normal confidence interval, for ``withColumns``."""
    return {"ci_low": mean - z * se, "ci_high": mean + z * se}
