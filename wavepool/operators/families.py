"""Cluster variable labels into families of spelling variants of the same question."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavepool.functions.labels import plain_form
from wavepool.keys import VARIABLE_KEY
from wavepool.operators.joins import Lookup
from wavepool.runtime import checkpoint, map_batches


def group_label_families(labelled_variables: DataFrame) -> DataFrame:
    """Return each distinct ``var_label`` with its ``family`` (the smallest label) and ``family_size``.

    Two labels are connected if they have the same normalized form or label the same variable.
    """
    variable_nodes = checkpoint(
        labelled_variables.select(
            *VARIABLE_KEY, "var_label", plain_form(F.col("var_label")).alias("node")
        )
    ).filter(F.col("node") != "")
    relabelled = (
        variable_nodes.groupBy(*VARIABLE_KEY)
        .agg(F.min("node").alias("root"), F.max("node").alias("last"))
        .filter(F.col("root") != F.col("last"))
        .drop("last")
    )
    edges = (
        Lookup.of(relabelled)
        .join_onto(variable_nodes, VARIABLE_KEY)
        .select("node", "root")
        .distinct()
    )
    roots = Lookup.of(connected_components(edges))
    labels = checkpoint(
        roots.join_onto(
            variable_nodes.select("var_label", "node").distinct(), ["node"], "left"
        ).select("var_label", F.coalesce("root", "node").alias("root"))
    )
    families = labels.groupBy("root").agg(
        F.min("var_label").alias("family"), F.count("*").alias("family_size")
    )
    return Lookup.of(families).join_onto(labels, ["root"]).drop("root")


def connected_components(edges: DataFrame) -> DataFrame:
    """Given (``node``, ``root``) edges, map each node to the smallest node in its component.

    The smallest node has no row of its own. Each iteration repoints every edge to its root's
    smallest parent (pointer jumping), then repartitions by node and contracts each partition.
    These are the large-star and small-star steps of Kiveris et al. (2014), so the iteration count
    is polylogarithmic in the path length, and a component never has to fit in one task.
    """
    edges = edges.select("node", "root").filter(F.col("node") != F.col("root"))
    edges = checkpoint(map_batches(edges, _contract_partition, edges.schema))
    while not _is_star_forest(edges):
        parents = edges.groupBy(F.col("node").alias("via")).agg(
            F.min("root").alias("parent")
        )
        shortcut_edges = (
            Lookup.of(parents)
            .join_onto(edges.withColumnRenamed("root", "via"), ["via"], "left")
            .select("node", F.coalesce("parent", "via").alias("root"))
        )
        edges = checkpoint(
            map_batches(
                shortcut_edges.repartition("node"), _contract_partition, edges.schema
            )
        )
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints = edges.select(F.posexplode(F.array("node", "root")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), F.count("*").alias("n")
    )
    return degrees.filter((F.col("side") == 0) & (F.col("n") > 1)).isEmpty()


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to the smallest node reachable from it within the partition."""
    batches = list(batches)
    if not batches:
        return
    edges = pa.Table.from_batches(batches)
    nodes = pc.unique(
        pa.chunked_array(edges["node"].chunks + edges["root"].chunks)
    ).sort()
    src, dst = (
        pc.index_in(edges[column], nodes).to_numpy() for column in ("node", "root")
    )
    root = np.arange(len(nodes))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    non_roots = np.flatnonzero(root != np.arange(len(nodes)))
    yield pa.record_batch(
        {"node": nodes.take(non_roots), "root": nodes.take(root[non_roots])}
    )
