"""Separate each group's overall trust level from the item effect of each institution."""

import logging
import math
from collections.abc import Sequence
from dataclasses import replace
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wavepool.operators.joins import Lookup
from wavepool.runtime import checkpoint_with_aggregates

log = logging.getLogger(__name__)


class ItemEffectsFit(NamedTuple):
    """Observations with ``adjusted`` values, and a one-row report of ``n_passes``, ``residual`` and ``converged``."""

    adjusted: DataFrame
    report: DataFrame


def remove_item_effects(
    observations: DataFrame,
    by: Sequence[str],
    penalty: float = 1.0,
    tolerance: float = 1e-11,
) -> ItemEffectsFit:
    """Add an ``adjusted`` column: each ``value`` minus the effect of its item ``var``.

    Expects one observation per group and item. With one level per group, the effects minimize
    ``sum((value - level - effect) ** 2) + penalty * sum(effect ** 2)``, and a group's level is then
    the mean of its adjusted values.

    Eliminating the levels leaves one equation per item. The preconditioned conjugate gradient method solves
    this system until the relative residual norm reaches ``tolerance``. The solver's vectors are columns of an
    item table, so only a few sums reach the driver. Every iteration scans ``observations``, so checkpoint it first.
    """
    group_window = Window.partitionBy(*by)
    centred = observations.select(
        "var",
        (F.col("value") - F.avg("value").over(group_window)).alias("excess"),
        F.count("*").over(group_window).alias("k"),
    )
    residual, direction, matvec, diagonal = map(
        F.col, ("residual", "direction", "image", "diagonal")
    )
    items = Lookup.of(
        centred.groupBy("var")
        .agg(
            (penalty + F.sum(1 - 1 / F.col("k"))).alias("diagonal"),
            F.sum("excess").alias("residual"),
        )
        .withColumns({"effect": F.lit(0.0), "direction": residual / diagonal})
    )
    products = (
        residual * residual / diagonal,
        residual * matvec / diagonal,
        matvec * matvec / diagonal,
    )
    for n_passes in count(1):
        state, totals = checkpoint_with_aggregates(
            _with_matvec_product(items, observations, by, penalty),
            *map(F.sum, products),
            F.sum(direction * matvec)
        )
        sq_norm, cross_term, matvec_sq_norm, curvature = (
            total or 0.0 for total in totals
        )
        initial_sq_norm = sq_norm if n_passes == 1 else initial_sq_norm
        rel_residual = math.sqrt(sq_norm / initial_sq_norm) if initial_sq_norm else 0.0
        if rel_residual <= tolerance or math.isnan(rel_residual):
            break
        alpha = sq_norm / curvature
        # Derive the next squared residual norm from these sums to avoid an extra pass over the data.
        beta = (
            max(sq_norm - 2 * alpha * cross_term + alpha**2 * matvec_sq_norm, 0.0)
            / sq_norm
        )
        updated = state.withColumns(
            {
                "effect": F.col("effect") + alpha * direction,
                "residual": residual - alpha * matvec,
            }
        )
        next_state = updated.withColumn(
            "direction", residual / diagonal + beta * direction
        )
        items = replace(items, table=next_state.drop("image"))
    log.info(
        "Fitted %d item effects in %d passes, to a residual of %.1e",
        items.n_rows,
        n_passes,
        rel_residual,
    )
    adjusted = (F.col("value") - F.col("effect")).alias("adjusted")
    report = {
        "n_passes": n_passes,
        "residual": rel_residual,
        "converged": rel_residual <= tolerance,
    }
    return ItemEffectsFit(
        items.select("var", "effect")
        .join_onto(observations, ["var"])
        .select(*observations.columns, adjusted),
        observations.sparkSession.range(1).select(
            *(F.lit(value).alias(name) for name, value in report.items())
        ),
    )


def _with_matvec_product(
    items: Lookup, observations: DataFrame, by: Sequence[str], penalty: float
) -> DataFrame:
    """Add ``image`` to the items: the system matrix times ``direction``, without materializing the matrix."""
    direction = F.col("direction")
    joined = items.join_onto(observations.select(*by, "var"), ["var"])
    centred = joined.withColumn(
        "excess", direction - F.avg(direction).over(Window.partitionBy(*by))
    )
    state_columns = (
        F.first(name).alias(name) for name in items.table.columns if name != "var"
    )
    return centred.groupBy("var").agg(
        *state_columns, (F.sum("excess") + penalty * F.first(direction)).alias("image")
    )
