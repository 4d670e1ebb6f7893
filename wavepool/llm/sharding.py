"""K-d tree sharding: split documents into shards of nearly equal byte size, each a bounding box in metadata space."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from wavepool.llm.blocks import materialize_with_totals
from wavepool.operators.joins import Lookup, join_by_hash
from wavepool.runtime import checkpoint

# Bytes that a document occupies in a shard in addition to its text.
RECORD_OVERHEAD_BYTES = 8

# Number of histogram bins per pass of the median search.
_N_BINS = 1024
# Tie-breakers for equal coordinates: the text checksum, then the id as two halves that each fit exactly in a double.
_TIE_BREAKERS = ("text_crc32", "shiftright(doc_id, 32)", "doc_id & 4294967295")
_NODE_BYTES, _NODES_PER_TASK = 200, 1000


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[Column | str],
    target_bytes: int = 256 << 20,
    n_shards: int | None = None,
) -> DataFrame:
    """Return a manifest with the ``size``, ``text_crc32``, ``shard`` and ``slot`` of each ``doc_id``.

    The shard count is derived from ``target_bytes`` unless ``n_shards`` is given. Each tree node is split
    along its widest dimension at the exact byte-weighted median, or off-centre if it has an odd number of
    leaves, so no shard deviates from the mean size by more than one document. Numeric dimensions are
    compared by value and all others by hash. Widths are relative to the range over all documents.

    Duplicate texts are colocated at their minimum position, so they are separated only when a split
    falls among them. Ties are broken by text checksum and then by ``doc_id``, so even a single source
    or duplicate group is spread over as many shards as its size requires.

    Null texts are treated as empty, texts are never truncated, and null dimensions sort first. Duplicate
    rows count once, rows with a null id are dropped, and other columns are ignored. Shards may be empty
    if there are few documents, and empty input returns no rows.
    """
    points, total_bytes = _to_normalized_points(docs, dimensions)
    n_shards = n_shards or max(-(-total_bytes // target_bytes), 1)
    root_columns = {
        "shard": F.lit(0),
        "n_leaves": F.lit(n_shards),
        "bytes_before": F.lit(0).cast("bigint"),
    }
    points = _colocate_duplicates(points).withColumns(root_columns)
    for _ in range((n_shards - 1).bit_length()):
        points = _split_nodes(
            checkpoint(points), len(dimensions), n_shards, total_bytes / n_shards
        )
    return _assign_slots(
        checkpoint(points.select("doc_id", "size", "text_crc32", "shard"))
    )


def write_shards(docs: DataFrame, manifest: DataFrame, folder: str) -> None:
    """Write the documents to a new folder, with one Parquet file per ``shard=N`` partition, sorted by slot."""
    assigned_docs = join_by_hash(
        docs.drop("shard", "slot"),
        manifest.select("doc_id", "shard", "slot"),
        ["doc_id"],
    )
    sorted_docs = (
        assigned_docs.repartition("shard")
        .dropDuplicates(["shard", "slot"])
        .sortWithinPartitions("shard", "slot")
    )
    sorted_docs.write.partitionBy("shard").parquet(folder)


def _to_normalized_points(
    docs: DataFrame, dimensions: Sequence[Column | str]
) -> tuple[DataFrame, int]:
    """Return the documents without text, with ``position`` min-max scaled to [0, 1], and their total size in bytes."""
    coordinates = []
    for dimension in dimensions:
        column = F.col(dimension) if isinstance(dimension, str) else dimension
        is_numeric = isinstance(docs.select(column).schema[0].dataType, NumericType)
        value = (
            column if is_numeric else F.when(column.isNotNull(), F.xxhash64(column))
        ).cast("double")
        coordinates.append(F.when(F.abs(value) < float("inf"), value))
    text_bytes = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    metadata = docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("bigint"),
        (F.length(text_bytes).cast("bigint") + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.xxhash64(text_bytes).alias("text_hash"),
        F.array(*coordinates).alias("position"),
    )
    axes = [F.col("position")[axis] for axis in range(len(coordinates))]
    min_max_exprs = [agg_fn(axis) for axis in axes for agg_fn in (F.min, F.max)]
    points, (total_bytes, *min_max_values) = materialize_with_totals(
        metadata.distinct(), F.sum("size"), *min_max_exprs
    )
    normalized = [
        # Halve the values first so that the subtraction cannot overflow.
        F.coalesce(
            F.try_divide(axis / 2 - F.lit(low) / 2, F.lit(high) / 2 - F.lit(low) / 2),
            F.lit(0.0),
        )
        for axis, low, high in zip(axes, min_max_values[::2], min_max_values[1::2])
    ]
    return points.withColumn("position", F.array(*normalized)), total_bytes or 0


def _colocate_duplicates(points: DataFrame) -> DataFrame:
    """Move documents with identical text to the minimum position of their group."""
    groups = points.groupBy("text_hash").agg(
        F.min("position").alias("lowest"), F.max("position").alias("highest")
    )
    min_positions = Lookup.of(groups.filter("lowest < highest").drop("highest"))
    position = F.coalesce("lowest", "position").alias("position")
    return min_positions.join_onto(points, ["text_hash"], "left").select(
        "doc_id", "size", "text_crc32", position
    )


def _axis_sort_key() -> Column:
    """Return the key that sorts documents along a node's ``axis``."""
    return F.array(F.get("position", "axis"), *map(F.expr, _TIE_BREAKERS))


def _split_nodes(
    points: DataFrame, n_axes: int, n_shards: int, bytes_per_shard: float
) -> DataFrame:
    """Add one level to the tree. Each node is identified by its first ``shard`` and spans ``n_leaves`` shards."""
    n_left = F.shiftright("n_leaves", 1)
    lows, highs = (
        [agg_fn(F.col("position")[axis]) for axis in range(n_axes)]
        for agg_fn in (F.min, F.max)
    )
    widths = F.array(*(high - low for low, high in zip(lows, highs)))
    split_axis = (F.array_position(widths, F.array_max(widths)) - 1).cast("int")
    nodes = (
        points.filter(F.col("n_leaves") > 1)
        .groupBy("shard", "n_leaves", F.col("bytes_before").alias("below"))
        .agg(
            split_axis.alias("axis"),
            F.array(
                F.get(F.array(*lows), split_axis),
                *(F.min(F.expr(expr)) for expr in _TIE_BREAKERS)
            ).alias("low"),
            F.array(
                F.get(F.array(*highs), split_axis),
                *(F.max(F.expr(expr)) for expr in _TIE_BREAKERS)
            ).alias("high"),
            F.count("*").alias("n"),
        )
        # Target a fraction of the global byte total rather than the node's, so that errors do not accumulate.
        .withColumn("goal", (F.col("shard") + n_left) * bytes_per_shard)
        .drop("n_leaves")
    )
    goes_left = F.col("below") + F.col("bytes") / 2 <= F.col("goal")
    splits = _find_weighted_medians(points, nodes, n_shards).select(
        "shard",
        "axis",
        F.col("low").alias("median"),
        goes_left.alias("goes_left"),
        (F.col("below") + goes_left.cast("int") * F.col("bytes")).alias("bytes_to_cut"),
    )
    is_right = F.when(F.col("goes_left"), _axis_sort_key() > F.col("median")).otherwise(
        _axis_sort_key() >= F.col("median")
    )
    child_columns = {
        "shard": F.when(is_right, F.col("shard") + n_left).otherwise(F.col("shard")),
        "n_leaves": F.when(is_right, F.col("n_leaves") - n_left).otherwise(
            F.greatest(n_left, F.lit(1))
        ),
        "bytes_before": F.when(is_right, F.col("bytes_to_cut")).otherwise(
            F.col("bytes_before")
        ),
    }
    return (
        _as_node_lookup(splits, n_shards)
        .join_onto(points, ["shard"], "left")
        .withColumns(child_columns)
        .select(points.columns)
    )


def _find_weighted_medians(
    points: DataFrame, nodes: DataFrame, n_shards: int
) -> DataFrame:
    """Find each node's key ``low`` at which the cumulative bytes reach ``goal``, and the bytes ``below`` that key.

    Each pass builds a byte-weighted histogram of the keys between ``low`` and ``high`` and narrows the range
    to the bin containing ``goal``. Only the bin aggregates are shuffled, never the documents. Once few enough
    keys remain, each gets its own bin.
    """
    key, low, high = (
        [F.col(name)[i] for i in range(1 + len(_TIE_BREAKERS))]
        for name in ("key", "low", "high")
    )
    # width_bucket is null for a key component that is constant over the range, so the next component is used.
    coarse_bin = F.coalesce(
        *(
            F.width_bucket(*component, F.lit(_N_BINS))
            for component in zip(key, low, high)
        )
    )
    exact_bin = F.when(F.col("n") <= _N_BINS, F.col("key"))
    bin_window = Window.partitionBy("shard").orderBy("low")
    while True:
        bins = (
            _as_node_lookup(nodes, n_shards)
            .join_onto(points, ["shard"])
            .withColumn("key", _axis_sort_key())
            .filter(F.col("key").between(F.col("low"), F.col("high")))
            .groupBy(
                "shard",
                "axis",
                "goal",
                "below",
                F.struct(coarse_bin, exact_bin).alias("bin"),
            )
            .agg(
                F.array(*map(F.min, key)).alias("low"),
                F.array(*map(F.max, key)).alias("high"),
                F.count("*").alias("n"),
                F.sum("size").alias("bytes"),
            )
            .withColumn(
                "below",
                F.col("below") + F.sum("bytes").over(bin_window) - F.col("bytes"),
            )
        )
        starts_before_goal = (F.col("below") < F.col("goal")) | F.lag("low").over(
            bin_window
        ).isNull()
        reaches_goal = (F.col("below") + F.col("bytes") >= F.col("goal")) | F.lead(
            "low"
        ).over(bin_window).isNull()
        median_bins = (
            bins.withColumn("chosen", starts_before_goal & reaches_goal)
            .filter("chosen")
            .drop("chosen", "bin")
        )
        nodes, (n_unconverged,) = materialize_with_totals(
            median_bins, F.count_if(F.col("low") < F.col("high"))
        )
        if not n_unconverged:
            return nodes


def _as_node_lookup(nodes: DataFrame, n_shards: int) -> Lookup:
    """Wrap a per-node table in a ``Lookup`` without measuring it, since there are fewer nodes than shards."""
    return Lookup(
        nodes.coalesce(1 + n_shards // _NODES_PER_TASK),
        n_shards,
        n_shards * _NODE_BYTES,
    )


def _assign_slots(points: DataFrame) -> DataFrame:
    """Number each shard's n documents from 0, using hash buckets so that each sort covers only about sqrt(n) rows."""
    bucket_counts = points.groupBy("shard").agg(
        F.ceil(F.sqrt(F.count("*"))).alias("n_cells")
    )
    bucket = F.pmod(F.xxhash64("doc_id"), F.col("n_cells"))
    points = (
        Lookup.of(bucket_counts).join_onto(points, ["shard"]).withColumn("cell", bucket)
    )
    offset = F.sum("count").over(Window.partitionBy("shard").orderBy("cell")) - F.col(
        "count"
    )
    bucket_offsets = (
        points.groupBy("shard", "cell")
        .count()
        .select("shard", "cell", offset.alias("first"))
    )
    bucket_window = Window.partitionBy("shard", "cell").orderBy("text_crc32", "doc_id")
    slot = (F.col("first") + F.row_number().over(bucket_window) - 1).alias("slot")
    return (
        Lookup.of(bucket_offsets)
        .join_onto(points, ["shard", "cell"])
        .select("doc_id", "size", "text_crc32", "shard", slot)
    )
