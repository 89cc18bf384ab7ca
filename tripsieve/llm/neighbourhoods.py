"""Block a corpus into overlapping neighbourhoods so that every pair of similar sets shares at least one.

Unrelated texts are all at Jaccard distance 1 from each other and from any pivot, so pivots cannot separate them.
Prefix filtering can, with no false negatives: under a global shingle order, similar sets share several prefix
shingles (Wang, Li and Feng, "Can we beat the prefix filtering?", 2012). Each such shingle's anchor is the smallest
key among the sets indexed under it, and sets that share an anchor form a neighbourhood. No pairs are generated here.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripsieve.llm.arrays import RaggedArray, run_starts, split_batches
from tripsieve.llm.corpus import share
from tripsieve.llm.shingles import (
    SHINGLE_BITS,
    exceeds_size_ratio,
    shingle_set_checksums,
    shingle_set_keys,
    shingle_sets,
)
from tripsieve.llm.skew import with_group_minimum
from tripsieve.operators.joins import shuffle_partitions
from tripsieve.sources.scratch import materialize

_NUM_HASH_CELLS = 2**20
_MAX_FREQUENCY_LEVEL = 2 ** (63 - SHINGLE_BITS) - 1
_ENTRIES_PER_BUCKET = 2**19

# A hash cell with this many repeats above the baseline may contain a hot shingle.
_HOT_SHINGLE_REPEATS = 200

# Extend each prefix by one shingle per this many in the set, to filter out chance matches.
_SURPLUS = 20


@dataclass(frozen=True)
class _RareFirstOrder:
    """A global shingle order that puts boilerplate last. It affects performance only, never the result.

    Repeats are counted in a fixed number of hash cells. Cells up to the 90th percentile have level 0; above that,
    the level rises each time the count doubles. The level is stored in the bits above the shingle's value.
    """

    levels: np.ndarray
    first_hot: int

    @classmethod
    def of(cls, profiles: DataFrame) -> Self:
        cell_counts = (
            profiles.select(F.explode("repeats").alias("cell"))
            .groupBy("cell")
            .count()
            .toArrow()
        )
        repeats = np.bincount(
            cell_counts["cell"].to_numpy(),
            cell_counts["count"].to_numpy(),
            _NUM_HASH_CELLS,
        )
        baseline = np.quantile(repeats, 0.9)

        def to_level(count: np.ndarray) -> np.ndarray:
            return np.minimum(
                np.frexp(count // (baseline + 1))[1], _MAX_FREQUENCY_LEVEL
            )

        return cls(
            to_level(repeats).astype(np.uint8),
            int(to_level(baseline + _HOT_SHINGLE_REPEATS)) << SHINGLE_BITS,
        )

    def ranked(self, shingles: np.ndarray) -> np.ndarray:
        return (
            self.levels[shingles & (_NUM_HASH_CELLS - 1)].astype(np.int64)
            << SHINGLE_BITS
            | shingles
        )


def profile_sets(docs: DataFrame, width: int) -> DataFrame:
    """Return each row's ``doc_id`` and ``text_hash`` with its shingle set's ``size`` and hashes ``key`` and ``check``.

    ``repeats`` lists the hash cells of shingles already seen in another text of the same batch.
    """

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            sets = shingle_sets(width, batch["text"])
            order = np.argsort(sets.values)
            is_repeat = np.empty(len(sets.values), bool)
            is_repeat[order] = ~run_starts(sets.values[order])
            repeats = RaggedArray(
                (sets.values & (_NUM_HASH_CELLS - 1)).astype(np.int32), sets.offsets
            ).where(is_repeat)
            id_columns = {name: batch[name] for name in ("doc_id", "text_hash")}
            hashes = {
                "key": shingle_set_keys(sets),
                "check": shingle_set_checksums(sets),
            }
            yield pa.record_batch(
                {
                    **id_columns,
                    "size": sets.lengths,
                    **hashes,
                    "repeats": repeats.to_lists(),
                }
            )

    schema = "doc_id long, text_hash long, size long, key long, check long, repeats array<int>"
    return materialize(docs.mapInArrow(profile_batches, schema), "profiles")


def with_anchors(
    classes: DataFrame,
    docs: DataFrame,
    profiles: DataFrame,
    width: int,
    threshold: Fraction,
) -> DataFrame:
    """Return the classes (``key``, ``size``, ...) that may be similar to another, each with its sorted ``anchors``."""
    order = _RareFirstOrder.of(profiles)
    num_entries = (profiles.agg(F.sum("size")).first()[0] or 0) * (
        1 - threshold + Fraction(1, _SURPLUS)
    )
    buckets = max(4 * shuffle_partitions(docs), num_entries // _ENTRIES_PER_BUCKET)
    build_index = partial(
        _index_prefixes, width, threshold, share(docs.sparkSession, order), buckets
    )
    prefixes = docs.select("text").mapInArrow(
        build_index, "bucket long, shingles array<long>, keys array<long>"
    )
    first_hot = order.first_hot
    postings = prefixes.groupBy("bucket").applyInArrow(
        lambda bucket: _label_shared_shingles(bucket, first_hot, threshold),
        "label long, key long, shared long",
    )
    anchored_postings = with_group_minimum(
        materialize(postings, "holders"), ["label"], F.col("key"), "anchor"
    )
    return _prune_anchors(classes, anchored_postings, threshold)


def _prune_anchors(
    classes: DataFrame, anchored_postings: DataFrame, threshold: Fraction
) -> DataFrame:
    """Prune classes and anchors using the minimum prefix overlap of similar sets, which rules out most of both.

    Two similar sets can each drop anchors covering less than half of that overlap and still share an anchor.
    """
    counts = anchored_postings.groupBy("key", "anchor").agg(
        F.sum("shared").alias("shared")
    )
    counts = counts.withColumn(
        "so_far",
        F.sum("shared").over(Window.partitionBy("key").orderBy("shared", "anchor")),
    )
    anchors = counts.groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("anchor", "so_far"))).alias("anchors")
    )

    def meets_min_overlap(overlap: Column) -> Column:
        return (
            overlap * _SURPLUS * threshold.denominator
            >= F.col("size") * threshold.numerator
        )

    candidates = classes.join(anchors, "key").where(
        meets_min_overlap(F.array_max("anchors.so_far"))
    )
    return candidates.withColumn(
        "anchors", F.filter("anchors", lambda x: meets_min_overlap(2 * x.so_far)).anchor
    )


def _index_prefixes(
    width: int,
    threshold: Fraction,
    order: Broadcast,
    buckets: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Hash-partition (shingle, key) prefix entries by shingle. Hot shingles are salted with the key to avoid skew."""
    for batch in split_batches(batches):
        sets = shingle_sets(width, batch["text"])
        sizes = sets.lengths
        max_missing = (
            sizes
            * (threshold.denominator - threshold.numerator)
            // threshold.denominator
        )
        lengths = max_missing + (sizes + _SURPLUS - 1) // _SURPLUS
        ranked = RaggedArray(order.value.ranked(sets.values), sets.offsets)
        prefixes = RaggedArray.of_rows(
            [np.sort(row)[:length] for row, length in zip(ranked.rows(), lengths)],
            np.int64,
        )

        shingles, keys = prefixes.values, np.repeat(
            shingle_set_keys(sets), prefixes.lengths
        )
        bucket_ids = (
            np.where(shingles >= order.value.first_hot, shingles ^ keys, shingles)
            % buckets
        )
        sort_idx = np.argsort(bucket_ids)
        starts = np.flatnonzero(run_starts(bucket_ids[sort_idx]))
        lists = (
            RaggedArray(col[sort_idx], np.append(starts, len(sort_idx))).to_lists()
            for col in (shingles, keys)
        )
        yield pa.record_batch(
            [bucket_ids[sort_idx[starts]], *lists], ["bucket", "shingles", "keys"]
        )


def _label_shared_shingles(
    bucket: pa.Table, first_hot: int, threshold: Fraction
) -> pa.Table:
    """Drop shingles that occur in only one set, and label the rest so that their postings can be grouped.

    All postings of a non-hot shingle are in this bucket. They are split wherever the gap in set size rules out a
    match, and each group is labelled directly with its anchor. A hot shingle is used as its own label.
    """
    shingles, keys = (
        RaggedArray.of_lists(bucket[name]).values for name in ("shingles", "keys")
    )
    order = np.lexsort((keys, shingles))
    order = order[run_starts(shingles[order]) | run_starts(keys[order])]
    shingles, keys = shingles[order], keys[order]
    starts = np.flatnonzero(
        run_starts(shingles)
        | exceeds_size_ratio(keys, threshold) & (shingles < first_hot)
    )
    counts = np.diff(starts, append=len(shingles))
    is_hot = shingles[starts] >= first_hot
    postings = pa.table(
        {
            "label": np.repeat(
                np.where(is_hot, shingles[starts], keys[starts]), counts
            ),
            "key": keys,
        }
    )
    shared = postings.filter(np.repeat(is_hot | (counts > 1), counts)).group_by(
        ["label", "key"], use_threads=False
    )
    return shared.aggregate([([], "count_all")]).rename_columns(
        ["label", "key", "shared"]
    )
