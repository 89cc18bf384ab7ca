"""Exact metric-space Jaccard self-join of documents, reduced to connected components and link counts.

1. Documents with identical shingle sets are deduplicated into one equivalence class.
2. Candidate classes are blocked into neighbourhoods, within which distances are useful for pruning.
3. Pivots partition each neighbourhood into Voronoi regions, triangle-inequality windows replicate boundary classes
   to the regions they may match in, and each region is joined recursively (Jacox and Samet, "Metric space
   similarity joins", 2008). If a neighbourhood is too large for one task, its first split is distributed.
4. Tasks emit spanning trees and counts instead of all matching pairs.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripsieve.llm.corpus import select_id_and_text, row_key, make_text_udf
from tripsieve.llm.neighbourhoods import profile_sets, with_anchors
from tripsieve.llm.shingles import shingle_sets
from tripsieve.llm.skew import sized
from tripsieve.llm.voronoi import ROUNDING_TOLERANCE, join_tile, locate
from tripsieve.operators.components import connected_components
from tripsieve.operators.joins import join_salted, broadcast_or_salted_join
from tripsieve.sources.scratch import materialize

_SAMPLES = 7
_ROW_COST = 64

_NODE_TYPE = "struct<doc_id: long, key: long>"
_MEMBER_COLUMNS = ("doc_id", "key", "size", "copies", "earlier", "shingles")
_REGION_KEYS = ["anchor", "region"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts are linked if the Jaccard similarity of their ``width``-word shingle sets is at least ``threshold``.

    ``tile_shingles`` is the approximate shingle limit for each side of a tile. It does not affect the result.
    """

    width: int = 5
    threshold: Fraction = Fraction(3, 4)
    tile_shingles: int = 2**19

    def __post_init__(self) -> None:
        if (
            self.width < 1
            or not isinstance(self.threshold, Fraction)
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                "the width must be positive, and the threshold a Fraction above 0 and at most 1"
            )


def find_similar_documents(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for every input row.

    Text is split on ASCII whitespace and A-Z is lowercased. ``component_id`` is the smallest id in the connected
    component, and ``n_links`` counts the other directly linked rows, including exact duplicates. A text with fewer
    words than the width forms one shingle. A row with no words, no text or no id has no links and is its own
    component. Duplicate rows each get a result and are linked to each other. Shingles are compared by their
    length and a 53-bit hash.
    """
    return _assign_components(docs, config).select(
        "doc_id", "n_shingles", "component_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per component, the one with the smallest id. All columns and all unlinked rows are preserved."""
    linked = _assign_components(docs, config).where(F.col("n_links") > 0)
    linked = materialize(
        linked.groupBy("doc_id", "text_hash", "key", "leads").count(), "linked"
    )
    canonical = linked.where("leads").groupBy("doc_id", "key")
    canonical = canonical.agg(
        F.min("text_hash").alias("text_hash"),
        F.min_by("count", "text_hash").alias("count"),
    )

    # Full rows only need to be grouped when the canonical row is itself duplicated.
    key = F.struct("doc_id", "text_hash").alias("row_key")
    drop_keys = sized(
        linked.select(key).subtract(canonical.where(F.col("count") == 1).select(key)),
        "unsettled",
    )
    dup_keys = sized(canonical.where(F.col("count") > 1).select(key), "repeated")
    deduped = docs.join(
        dup_keys, row_key(docs) == dup_keys["row_key"], "left_semi"
    ).dropDuplicates(["doc_id", "text"])
    return docs.join(
        drop_keys, row_key(docs) == drop_keys["row_key"], "left_anti"
    ).union(deduped)


def _assign_components(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's result plus its ``text_hash``, shingle set ``key`` and canonical-row flag ``leads``."""
    docs = select_id_and_text(docs).withColumn("text_hash", F.xxhash64("text"))
    profiles = profile_sets(docs, config.width)
    is_eligible = F.col("doc_id").isNotNull() & (F.col("size") > 0)
    classes = profiles.where(is_eligible).groupBy("key", "check", "size")
    classes = classes.agg(
        F.min("doc_id").alias("doc_id"),
        F.min_by("text_hash", "doc_id").alias("text_hash"),
        F.count("*").alias("copies"),
    )
    candidates = with_anchors(classes, docs, profiles, config.width, config.threshold)
    members = _build_neighbourhood_members(
        materialize(candidates, "candidates"), docs, config
    )
    join_results = materialize(_join_neighbourhoods(members, config), "findings")

    edges = join_results.where(F.col("node") != F.col("root")).selectExpr(
        "node", "root AS other"
    )
    class_results = (
        classes.withColumn("node", _node_struct())
        .join(
            join_results.groupBy("node").agg(F.sum("links").alias("links")),
            "node",
            "left",
        )
        .join(connected_components(edges), "node", "left")
        .select(
            "key",
            "check",
            F.coalesce("root.doc_id", "doc_id").alias("component_id"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            (F.coalesce("root", "node") == F.col("node")).alias("is_root"),
        )
        .where(F.col("n_links") > 0)
    )
    return join_salted(
        profiles.drop("repeats"),
        class_results,
        ["key", "check"],
        F.col("doc_id"),
        "left",
    ).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce(F.when(is_eligible, F.col("component_id")), "doc_id").alias(
            "component_id"
        ),
        F.coalesce(F.when(is_eligible, F.col("n_links")), F.lit(0)).alias("n_links"),
        "text_hash",
        "key",
        (F.col("is_root") & (F.col("doc_id") == F.col("component_id"))).alias("leads"),
    )


def _node_struct() -> Column:
    return F.struct("doc_id", "key")


def _hash_partition_id(num_partitions_col: str) -> Column:
    return F.pmod(F.xxhash64("key"), num_partitions_col)


def _explode_partition_ids(num_partitions_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.col(num_partitions_col) - 1))


def _build_neighbourhood_members(
    candidates: DataFrame, docs: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return one row with ``shingles`` per class and neighbourhood. ``chunks`` is the neighbourhood size in tiles.

    A pair is counted only in the first neighbourhood that contains it, so each class lists its ``earlier`` anchors.
    A neighbourhood is skipped if it has one class, or if all its classes share another ``first`` neighbourhood.
    """
    first_anchor = F.col("anchors")[0].alias("first")
    exploded = candidates.select(
        "*", first_anchor, F.posexplode("anchors").alias("place", "anchor")
    ).drop("anchors")
    neighbourhoods = exploded.groupBy("anchor").agg(
        F.ceil(F.sum(F.col("size") + _ROW_COST) / config.tile_shingles).alias("chunks"),
        (
            (F.count("*") > 1)
            & ((F.min("place") == 0) | (F.min("first") < F.max("first")))
        ).alias("has_work"),
    )
    memberships = join_salted(
        exploded, neighbourhoods.where("has_work"), ["anchor"], F.col("key")
    ).groupBy("doc_id", "key")
    memberships = memberships.agg(
        F.collect_list(F.struct("anchor", "place", "chunks")).alias("visits")
    )

    texts = docs.join(
        sized(candidates.join(memberships, ["doc_id", "key"]), "visitors"),
        ["doc_id", "text_hash"],
    )
    shingle_udf = make_text_udf(
        docs.sparkSession,
        config.width,
        lambda width, batch: shingle_sets(width, batch).to_lists(),
        "array<long>",
    )
    sets = (
        texts.dropDuplicates(["doc_id", "key"])
        .withColumn("shingles", shingle_udf("text"))
        .drop("text")
    )
    members = materialize(sets, "sets").select("*", F.inline("visits"))
    members = members.withColumn("earlier", F.slice("anchors", 1, F.col("place")))
    return members.select("anchor", "chunks", first_anchor, *_MEMBER_COLUMNS)


def _join_neighbourhoods(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return rows of a ``node``, a ``root`` it is connected to, and a partial count of ``links`` to other classes."""
    unsplit = members.where(F.col("chunks") == 1).withColumns(
        dict.fromkeys(("region", "row", "column"), F.lit(0))
    )
    build_df, probe_df, guaranteed_links = _split_into_regions(
        members.where(F.col("chunks") > 1), config
    )

    def tag_side(df: DataFrame, is_build: bool, is_probe: bool) -> DataFrame:
        side_flags = F.lit(is_build).alias("is_home"), F.lit(is_probe).alias("is_guest")
        return df.select(*_REGION_KEYS, "row", "column", *_MEMBER_COLUMNS, *side_flags)

    tiles = (
        tag_side(unsplit, True, True)
        .union(tag_side(build_df, True, False))
        .union(tag_side(probe_df, False, True))
    )
    tile_links = tiles.groupBy(*_REGION_KEYS, "row", "column").applyInArrow(
        lambda tile: join_tile(tile, config.threshold),
        f"node {_NODE_TYPE}, root {_NODE_TYPE}, links long",
    )
    # Subtract self-matches: a class matches itself in its first neighbourhood, unless that one was skipped.
    self_matches = members.where(F.col("first") == F.col("anchor")).select(
        _node_struct(), _node_struct(), -F.col("copies")
    )
    return tile_links.union(guaranteed_links).union(self_matches)


def _compute_pivot_distances(members: DataFrame) -> DataFrame:
    """Compute distances from the members of large neighbourhoods to sampled pivots, one chunk at a time."""
    rank = F.row_number().over(
        Window.partitionBy("anchor").orderBy(F.xxhash64("key"), "doc_id")
    )
    samples = members.select("anchor", "chunks", "shingles", rank.alias("rank")).where(
        F.col("rank") <= _SAMPLES
    )
    samples = samples.withColumn("chunk", _explode_partition_ids("chunks")).groupBy(
        "anchor", "chunk"
    )
    chunked = members.withColumn("chunk", _hash_partition_id("chunks"))
    schema = chunked.withColumn("distances", F.lit(None).cast("array<double>")).schema
    return materialize(
        chunked.groupBy("anchor", "chunk")
        .cogroup(samples)
        .applyInArrow(locate, schema),
        "located",
    )


def _split_into_regions(
    members: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the build and probe sides of size-bounded tiles, and the guaranteed links that need no comparison.

    A region's build rows are those assigned to it, and its probe rows are those in its window. If a probe row's
    pivot distance plus the region's radius is within the distance threshold, it matches every build row. To make
    that common, build rows within half the threshold get a separate region, as do those for which this is the
    first neighbourhood. A tight cluster of near-duplicates of any size then takes linear work.
    """
    max_distance = float(1 - config.threshold)
    region = F.col("region")
    key = F.col("key")
    nearest_distance = F.array_min("distances")
    is_first = F.col("first") == F.col("anchor")
    distances_df = _compute_pivot_distances(members).withColumn(
        "cost", F.size("shingles") + _ROW_COST
    )
    pivot = (F.array_position("distances", nearest_distance) - 1).cast("int")
    build_df = distances_df.withColumn(
        "region",
        4 * pivot
        + 2 * (2 * nearest_distance < max_distance).cast("int")
        + is_first.cast("int"),
    )
    regions = build_df.groupBy(*_REGION_KEYS).agg(
        F.max(nearest_distance).alias("radius"),
        F.min(_node_struct()).alias("hub"),
        F.ceil(F.sum("cost") / config.tile_shingles).alias("rows"),
        F.when(F.min("first") == F.max("first"), F.min("first")).alias("common_first"),
    )

    distance = F.get("distances", F.shiftright(region, 2))
    in_window = (
        distance
        <= F.least(F.col("radius") + max_distance, nearest_distance + 2 * max_distance)
        + ROUNDING_TOLERANCE
    )
    already_compared = ~is_first & F.col("first").eqNullSafe(F.col("common_first"))
    is_first_comparison = is_first | F.col("anchor").eqNullSafe(F.col("common_first"))
    is_guaranteed = is_first_comparison & (
        distance + F.col("radius") <= max_distance - ROUNDING_TOLERANCE
    )
    windows = broadcast_or_salted_join(
        distances_df, materialize(regions, "regions"), ["anchor"], key
    ).where(in_window & ~already_compared)
    layout = windows.groupBy(*_REGION_KEYS, "hub", "rows").agg(
        F.sum(F.when(is_guaranteed, F.col("copies"))).alias("links"),
        F.ceil(
            F.sum(F.when(~is_guaranteed, F.col("cost"))) / config.tile_shingles
        ).alias("columns"),
    )
    layout = materialize(layout, "layout")
    build_df = broadcast_or_salted_join(build_df, layout, _REGION_KEYS, key)
    probe_df = broadcast_or_salted_join(
        windows.where(~is_guaranteed).drop("hub", "rows"), layout, _REGION_KEYS, key
    )

    tiled_build_df = build_df.dropna(subset="columns").withColumn(
        "row", _hash_partition_id("rows")
    )
    tiled_probe_df = probe_df.withColumn("column", _hash_partition_id("columns"))
    guaranteed_build_links = build_df.dropna(subset="links").select(
        _node_struct(), "hub", "links"
    )
    return (
        tiled_build_df.withColumn("column", _explode_partition_ids("columns")),
        tiled_probe_df.withColumn("row", _explode_partition_ids("rows")),
        guaranteed_build_links.union(
            windows.where(is_guaranteed).select(_node_struct(), "hub", F.lit(0))
        ),
    )
