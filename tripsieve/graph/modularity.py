"""Community detection by modularity optimization on DataFrames.

``links`` is the edge list: ``node``, ``other`` and the weight ``trips``, with every route in both directions.
``members`` assigns each ``node``, with its weighted degree ``ends``, to a community ``group``.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripsieve.sources.scratch import IterationCheckpoint, materialize

# Refinement stops when no modularity gain exceeds this threshold, which bounds the number of iterations.
_MIN_GAIN = 5e-4


def modularity(links: DataFrame, members: DataFrame) -> float:
    """Return the fraction of trips within communities minus the fraction expected by chance from their degrees."""
    internal_weight = F.sum(
        F.when(F.col("node") == F.col("other"), F.col("trips")).otherwise(0)
    ).alias("inside")
    communities = (
        _community_edges(links, members)
        .groupBy("node")
        .agg(internal_weight, F.sum("trips").alias("ends"))
    )
    return communities.agg(
        F.sum("inside") / F.sum("ends")
        - F.sum(F.pow("ends", 2)) / F.pow(F.sum("ends"), 2)
    ).first()[0]


def find_initial_communities(
    links: DataFrame, nodes: DataFrame, total_degree: int
) -> DataFrame:
    """Build communities from singletons with parallel moves of nodes, then whole communities, then nodes again.

    Parallel moves can conflict, so the result approximates a local optimum but is not guaranteed to be one.
    """
    members = _move_nodes_in_parallel(
        links, nodes.withColumn("group", F.col("node")), total_degree, range(6)
    )
    merged = _move_nodes_in_parallel(
        *_contract_graph(links, members), total_degree, range(6, 10)
    )
    members = _apply_moves(members, "group", merged.select("node", "group"))
    return _move_nodes_in_parallel(links, members, total_degree, range(10, 14))


def refine_communities(
    links: DataFrame, members: DataFrame, total_degree: int
) -> DataFrame:
    """Apply non-conflicting moves and merges until none exceeds the minimum gain and modularity is non-negative."""
    member_checkpoint = IterationCheckpoint("districts")
    move_checkpoint = IterationCheckpoint("moves")
    min_merge_gain = _MIN_GAIN
    while True:
        if not (
            moves := move_checkpoint.keep(
                _select_independent_moves(
                    _best_moves(links, members, total_degree), _MIN_GAIN
                )
            )
        ).isEmpty():
            members = member_checkpoint.keep(_apply_moves(members, "node", moves))
            continue
        merges = _best_moves(*_contract_graph(links, members), total_degree)
        if not (
            merges := move_checkpoint.keep(
                _select_independent_moves(merges, min_merge_gain)
            )
        ).isEmpty():
            members = member_checkpoint.keep(_apply_moves(members, "group", merges))
        elif min_merge_gain and modularity(links, members) < 0:
            min_merge_gain = 0
        else:
            return members


def _community_edges(links: DataFrame, members: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their community IDs."""
    labels = members.select("node", "group")
    joined = links.join(labels.toDF("node", "own_group"), "node").join(
        labels.toDF("other", "other_group"), "other"
    )
    return joined.select(
        F.col("own_group").alias("node"), F.col("other_group").alias("other"), "trips"
    )


def _contract_graph(
    links: DataFrame, members: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Contract each community into a single node and return the resulting links and members."""
    communities = (
        members.groupBy("group")
        .agg(F.sum("ends").alias("ends"))
        .withColumn("node", F.col("group"))
    )
    return (
        _community_edges(links, members).where(F.col("node") != F.col("other")),
        communities,
    )


def _best_moves(links: DataFrame, members: DataFrame, total_degree: int) -> DataFrame:
    """Return each node's best ``target`` community, its current one or a neighbour's, and the modularity ``gain``.

    A new singleton is never best, because a node's excess weights over all communities have a positive sum.
    ``members`` appears only once in the query plan, so that iterations can be chained.
    """
    targets = members.selectExpr("node AS other", "ends", "group AS target")
    targets = targets.withColumn(
        "target_ends", F.sum("ends").over(Window.partitionBy("target"))
    )
    with_self_loops = links.select("node", "other", "trips").union(
        links.selectExpr("node", "node", "0")
    )
    candidates = targets.join(with_self_loops, "other", "left").withColumn(
        "node", F.coalesce("node", "other")
    )
    candidates = candidates.repartition("node").groupBy("node", "target", "target_ends")
    candidates = candidates.agg(
        F.expr("sum(coalesce(trips, 0)) AS pull"),
        F.expr("max(IF(node = other, ends, NULL)) AS own"),
    )

    degree = F.col("ends")
    is_current = F.col("own").isNotNull()
    excess_weight = F.col("pull") - degree / total_degree * (
        F.col("target_ends") - F.coalesce("own", F.lit(0))
    )
    by_node = candidates.withColumn(
        "ends", F.max("own").over(Window.partitionBy("node"))
    ).groupBy("node", "ends")
    return by_node.agg(
        F.max(F.when(is_current, F.col("target"))).alias("group"),
        F.max(F.struct(excess_weight, is_current, "target"))["target"].alias("target"),
        (
            (F.max(excess_weight) - F.max(F.when(is_current, excess_weight)))
            * 2
            / total_degree
        ).alias("gain"),
    )


def _move_nodes_in_parallel(
    links: DataFrame, members: DataFrame, total_degree: int, steps: Iterable[int]
) -> DataFrame:
    """Move nodes to their best community. Each pair of steps hashes them into two buckets and moves one per step."""
    links = materialize(
        links.groupBy("node", "other").agg(F.sum("trips").alias("trips")), "links"
    )
    for step in steps:
        is_active = F.pmod(F.xxhash64("node", F.lit(step // 2)), F.lit(2)) == step % 2
        community = (
            F.when(is_active, F.col("target")).otherwise(F.col("group")).alias("group")
        )
        members = _best_moves(links, members, total_degree).select(
            "node", "ends", community
        )
    return materialize(members, "members")


def _select_independent_moves(moves: DataFrame, min_gain: float) -> DataFrame:
    """Select moves that are best for both their source and target. No two share a community, so gains are additive."""
    move = F.struct("gain", "node", "target").alias("move")
    candidates = moves.where(F.col("gain") > min_gain).select(
        F.explode(F.array("group", "target")).alias("touched"), move
    )
    best_per_community = candidates.groupBy("touched").agg(F.max("move").alias("move"))
    return (
        best_per_community.groupBy("move.node", "move.target")
        .count()
        .where(F.col("count") == 2)
        .drop("count")
    )


def _apply_moves(members: DataFrame, join_key: str, moves: DataFrame) -> DataFrame:
    joined = members.join(moves.toDF(join_key, "target"), join_key, "left")
    return joined.select("node", "ends", F.coalesce("target", "group").alias("group"))
