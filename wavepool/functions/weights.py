"""Column expressions for validating, imputing and aggregating sampling weights."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A sum this small relative to its terms is floating-point error from weights that cancel out.
_CANCELLATION_TOLERANCE = 1e-13


def is_positive_weight(weight: Column) -> Column:
    """Return whether a weight is finite and positive. Spark orders NaN above infinity."""
    return (weight > 0) & (weight < float("inf"))


def is_absent_weight(weight: Column) -> Column:
    """Return whether a weight is null, NaN, infinite or 0."""
    return weight.isNull() | ~is_positive_weight(F.abs(weight))


def impute_weight(weight: Column, default: float = 1.0) -> Column:
    """Replace an absent weight. Negative weights are kept so that validation can still report them."""
    return F.when(is_positive_weight(F.abs(weight)), weight).otherwise(default)


def positive_weight(weight: Column, default: float = 1.0) -> Column:
    """Replace an absent or negative weight, for methods that require positive weights."""
    return F.when(is_positive_weight(weight), weight).otherwise(default)


def total_weight(weight: Column) -> Column:
    """Aggregate the weights into a sum for use as a denominator; null if they cancel out.

    Weights like 0.1, 0.2 and -0.3 leave a floating-point residual that depends on summation order.
    It is treated as 0 so that results do not depend on partitioning.
    """
    total = F.sum(weight)
    return F.when(F.abs(total) > _CANCELLATION_TOLERANCE * F.sum(F.abs(weight)), total)


def effective_sample_size(weight: Column) -> Column:
    """Aggregate the weights into the size of an equally precise unweighted sample (Kish's formula)."""
    return F.try_divide(F.sum(weight) * F.sum(weight), F.sum(weight * weight))
