"""Fill the context windows of many seeds in parallel, resolving conflicts over shared neighbours."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wavepool.llm.blocks import materialize
from wavepool.operators.joins import Lookup


def assign_neighbours_to_seeds(neighbours: DataFrame, window: int) -> DataFrame:
    """Assign ``find_top_neighbours`` results to seeds, returning ``row``, ``seed``, ``seed_id`` and ``turn``.

    In each round, every seed claims enough of its top unassigned neighbours to fill its window. A document goes
    to the seed with the highest score, with ties broken by the smaller id, and the other seeds move on to their
    next candidates. The number of rounds is thus bounded by the length of a neighbour list, and only a seed's
    last document can overflow its window. ``turn`` orders the documents within a seed.
    """
    preceding_length = F.sum("length").over(
        Window.partitionBy("seed").orderBy("rank")
    ) - F.col("length")
    best_claim = F.min(
        F.struct((-F.col("score")).alias("cost"), "seed_id", "seed", "turn", "length")
    )
    assignments = []
    candidates = Lookup.of(materialize(neighbours.drop("doc_id")))
    while candidates.n_rows or not assignments:
        claims = candidates.table.withColumn(
            "offset", F.col("filled") + preceding_length
        ).filter(F.col("offset") < window)
        claims = claims.withColumn("turn", len(assignments) * window + F.col("offset"))
        accepted = Lookup.of(
            claims.groupBy("row")
            .agg(best_claim.alias("claim"))
            .select("row", "claim.*")
        )
        assignments.append(accepted.table.select("row", "seed", "seed_id", "turn"))
        added_lengths = accepted.narrowed(
            lambda df: df.groupBy("seed").agg(F.sum("length").alias("gained"))
        )
        unassigned = added_lengths.join_onto(
            accepted.select("row").join_onto(candidates.table, ["row"], "left_anti"),
            ["seed"],
            "left",
        )
        updated = unassigned.withColumn(
            "filled", F.col("filled") + F.coalesce("gained", F.lit(0))
        ).drop("gained")
        candidates = Lookup.of(updated.filter(F.col("filled") < window))
    return reduce(DataFrame.union, assignments)
