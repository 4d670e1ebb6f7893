"""Distributed global ranking for large DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavepool.llm.arrays import lengths_to_offsets
from wavepool.runtime import stored

# Number of low bits in which ``monotonically_increasing_id`` stores the row index within a partition.
_ROW_BITS = 33


def compute_global_ranks(df: DataFrame, order_by: list[str], key: str) -> DataFrame:
    """Return the zero-based ``rank`` of each unique ``key``, breaking ties by key. Avoids a single-partition sort."""
    numbered = stored(
        df.orderBy(*order_by, key).select(
            key, F.monotonically_increasing_id().alias("number")
        )
    )
    numbered = numbered.withColumn("part", F.shiftright("number", _ROW_BITS))
    partition_sizes = numbered.groupBy("part").count().toArrow().sort_by("part")
    partition_offsets = partition_sizes.select(["part"]).append_column(
        "first", [lengths_to_offsets(partition_sizes["count"].to_numpy())[:-1]]
    )
    rank = F.col("first") + F.col("number") % (1 << _ROW_BITS)
    with_offsets = numbered.join(
        F.broadcast(df.sparkSession.createDataFrame(partition_offsets)), "part"
    )
    return with_offsets.select(key, rank.alias("rank"))
