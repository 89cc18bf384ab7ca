"""Sessionise ordered rows into episodes without shuffling a key's entire sequence to one task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK_SIZE = 2**16

# (aggregate function, input column). The function must be able to merge its own partial results (sum, min or max).
Measure = tuple[Callable[[Column], Column], Column]


def find_episodes(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    is_start: Column,
    is_end: Column,
    measures: Mapping[str, Measure],
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Return one row per episode with the keys, ``opened_at``, ``closed_at`` and the measures.

    Rows are ordered by ``order_col``, an integer that must be unique within each key. An ``is_start`` row
    opens an episode if none is open. The next ``is_end`` row closes it and is excluded from it;
    ``closed_at`` is null if there is no such row. No row may match both conditions.

    Each sequence is split into chunks by ``order_col``, and each chunk into segments that end at a closing
    row. Only a chunk's first and last segments can continue in another chunk, so at most two rows per
    chunk take part in the cross-chunk merge.
    """
    segments = _aggregate_segments(
        df, keys, order_col, is_start, is_end, measures, chunk_size
    )
    return _merge_segments(segments, keys, measures)


def _aggregate_segments(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    is_start: Column,
    is_end: Column,
    measures: Mapping[str, Measure],
    chunk_size: int,
) -> DataFrame:
    """Aggregate each segment twice: in full, in case it continues an episode, and from its first opening row."""
    start_pos = F.when(is_start, F.col(order_col))
    end_pos = F.when(is_end, F.col(order_col))
    chunk_window = Window.partitionBy(*keys, "chunk").orderBy(order_col)
    marked = df.withColumn("chunk", F.floor(F.col(order_col) / chunk_size)).withColumns(
        {
            "previous_closing": F.max(end_pos).over(
                chunk_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "latest_opening": F.max(start_pos).over(
                chunk_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        }
    )
    has_opened = F.col("latest_opening") == F.greatest(
        "latest_opening", "previous_closing"
    )
    return marked.groupBy(*keys, "chunk", "previous_closing").agg(
        F.min(order_col).alias("starts_at"),
        F.min(start_pos).alias("opened_at"),
        F.min(end_pos).alias("closed_at"),
        *(
            agg_fn(F.when(~is_end, value)).alias(f"whole_{name}")
            for name, (agg_fn, value) in measures.items()
        ),
        *(
            agg_fn(F.when(has_opened & ~is_end, value)).alias(name)
            for name, (agg_fn, value) in measures.items()
        ),
    )


def _merge_segments(
    segments: DataFrame, keys: Sequence[str], measures: Mapping[str, Measure]
) -> DataFrame:
    """Merge segments that end at the same closing row. Chunk-boundary segments share the null ``lane`` partition."""
    is_interior = F.col("previous_closing").isNotNull() & F.col("closed_at").isNotNull()
    desc_window = Window.partitionBy(*keys, "lane").orderBy(F.desc("starts_at"))
    episode_keys = [*keys, "lane", "closed_at"]
    episode_segments = (
        segments.where(~is_interior | F.col("opened_at").isNotNull())
        .withColumn("lane", F.when(is_interior, F.col("chunk")))
        .withColumn("closed_at", F.min("closed_at").over(desc_window))
        .withColumn(
            "episode_start",
            F.min("opened_at").over(
                Window.partitionBy(episode_keys).orderBy("starts_at")
            ),
        )
        .where(F.col("episode_start").isNotNull())
    )
    is_continuation = F.col("episode_start") < F.col("starts_at")
    agg_exprs = (
        agg_fn(
            F.when(is_continuation, F.col(f"whole_{name}")).otherwise(F.col(name))
        ).alias(name)
        for name, (agg_fn, _) in measures.items()
    )
    episodes = episode_segments.groupBy(episode_keys).agg(
        F.min("episode_start").alias("opened_at"), *agg_exprs
    )
    return episodes.select(*keys, "opened_at", "closed_at", *measures)
