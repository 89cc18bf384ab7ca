"""Connected components for graphs whose edges connect nodes that are close in sort order."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripsieve.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list with its ``root``, the smallest node in its component.

    ``edges`` has the non-null struct columns ``node`` and ``other``. Edges are range-partitioned and
    sorted, and each batch is solved independently. A node that appears in several batches connects
    their local roots, forming a much smaller graph that is solved recursively. A chain of millions
    of nodes therefore takes two or three passes, and no task holds more than one batch in memory.
    """
    edges = materialize(edges, "links")
    if edges.isEmpty():
        return edges.select("node", F.col("other").alias("root"))

    sorted_edges = edges.repartitionByRange("node").sortWithinPartitions("node")
    schema = edges.select("node", F.col("other").alias("root")).schema
    min_root = F.min("root").over(Window.partitionBy("node"))
    local_roots = materialize(
        sorted_edges.mapInArrow(_label_batches, schema).withColumn(
            "smallest", min_root
        ),
        "components",
    )

    is_min_root = F.col("root") == F.col("smallest")
    root_edges = local_roots.where(~is_min_root).select(
        F.col("smallest").alias("node"), F.col("root").alias("other")
    )
    merged_roots = connected_components(root_edges.distinct()).toDF(
        "root", "final_root"
    )
    labelled = local_roots.where(is_min_root).join(merged_roots, "root", "left")
    return labelled.select(
        "node", F.coalesce("final_root", "root").alias("root")
    ).distinct()


def _label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        endpoints = pa.concat_arrays([batch["node"], batch["other"]])
        endpoints_pdf = pa.Table.from_struct_array(endpoints).to_pandas()
        node_ids = (
            endpoints_pdf.groupby(list(endpoints_pdf.columns), sort=True)
            .ngroup()
            .to_numpy()
        )
        nodes = endpoints.take(np.unique(node_ids, return_index=True)[1])
        roots = find_component_roots(*np.split(node_ids, 2), len(nodes))
        yield pa.record_batch({"node": nodes, "root": nodes.take(roots)})


def find_component_roots(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the smallest node ID in each node's component, using vectorised union-find. IDs start at 0."""
    parent = np.arange(num_nodes)
    while (parent[src] != parent[dst]).any():
        np.minimum.at(
            parent,
            np.maximum(parent[src], parent[dst]),
            np.minimum(parent[src], parent[dst]),
        )
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return parent
