"""Detect benchmark contamination in training documents, allowing for word substitutions.

A spaced seed hashes only the tokens at the ``1`` positions of its mask, so a substitution at a ``0`` leaves the hash
unchanged (Ma, Tromp and Li, "PatternHunter", 2002). Matching hashes give candidate alignments between a document
and a benchmark item, which are verified by comparing the surrounding tokens. Uses only built-in Spark functions.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripsieve.llm.corpus import select_id_and_text, row_key
from tripsieve.llm.skew import sized
from tripsieve.operators.joins import broadcast_or_salted_join
from tripsieve.sources.scratch import materialize

_BLOOM_FILTER_BITS = 21


@dataclass(frozen=True)
class SpacedSeeds:
    """Seed configuration for finding overlaps of ``window`` tokens with at most ``substitutions`` mismatches.

    The masks must be lossless: for any set of substitutions, some mask must fit in the window and avoid them all.
    An item shorter than the window must match exactly and in full, and have at least ``shortest_item`` tokens.
    Shorter items would cause false positives by matching clean texts by chance.
    """

    masks: tuple[str, ...] = ("1011111", "1110001101")
    window: int = 13
    substitutions: int = 2
    shortest_item: int = 8

    def __post_init__(self) -> None:
        if all(len(mask) > self.shortest_item for mask in self.masks):
            raise ValueError(f"the masks miss an item of {self.shortest_item} tokens")
        placements = [
            {shift + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(
                    f"the masks miss a window with substitutions at {mismatches}"
                )


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return every alignment of a document and a benchmark item (``item_id``, ``text``) that contains an overlap.

    Tokens are lowercased runs of letters and digits. Each row has the document's ``row_key``, ``item_id``, the
    zero-based token positions ``doc_start`` and ``item_start``, the ``length`` from the first overlapping window to
    the end of the last, and the number of ``matches`` in that span. Texts that are null or too short (see
    :class:`SpacedSeeds`) never match, and duplicate rows count once.
    """
    items = materialize(
        benchmark.select("item_id", _tokenize().alias("tokens")).distinct(), "items"
    )
    items = items.withColumn("item", F.xxhash64("item_id", "tokens"))
    item_seeds = materialize(
        _seed_hashes(items, "item", seeds).withColumnRenamed(
            "position", "item_position"
        ),
        "seeds",
    )

    docs = select_id_and_text(docs)
    docs = docs.select(row_key(docs).alias("row_key"), "text")
    doc_seeds = _seed_hashes(docs.withColumn("tokens", _tokenize()), "row_key", seeds)
    hits = broadcast_or_salted_join(
        _apply_bloom_filter(doc_seeds, item_seeds),
        item_seeds,
        ["seed"],
        F.col("row_key"),
    )
    alignments = hits.groupBy(
        "row_key", "item", (F.col("position") - F.col("item_position")).alias("shift")
    ).agg(
        (F.min("position") - seeds.window).alias("start"),
        (F.max("position") + seeds.window).alias("stop"),
    )
    candidates = alignments.groupBy("row_key").agg(
        F.collect_list(F.struct("item", "shift", "start", "stop")).alias("alignments")
    )

    # Tokenise each candidate document once, and join only the token slices around its hits to the items.
    start = F.greatest("start", "shift", F.lit(0))
    doc_slices = (
        docs.join(sized(candidates, "suspects"), "row_key")
        .withColumn("tokens", _tokenize())
        .select("row_key", "tokens", F.inline("alignments"))
        .withColumns(
            {
                "start": start,
                "stretch": F.slice("tokens", start + 1, F.col("stop") - start),
            }
        )
        .drop("tokens")
    )
    return _verify_alignments(
        broadcast_or_salted_join(doc_slices, items, ["item"], F.col("row_key")), seeds
    ).distinct()


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Report each row's ``doc_id``, ``contaminated`` flag, ``n_items`` overlapped and best overlap's ``matches``."""
    overlaps = find_overlaps(docs, benchmark, seeds).groupBy("row_key")
    overlaps = overlaps.agg(
        F.count_distinct(F.struct("item_id")).alias("n_items"),
        F.max("matches").alias("matches"),
    )
    keys = docs.select(row_key(docs).alias("row_key"))
    return keys.join(sized(overlaps, "overlaps"), "row_key", "left").select(
        "row_key.doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        F.coalesce("matches", F.lit(0)).alias("matches"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop rows that overlap any benchmark item, preserving all columns."""
    contaminated_keys = sized(
        find_overlaps(docs, benchmark, seeds).select("row_key").distinct(),
        "contaminated",
    )
    return docs.join(
        contaminated_keys, row_key(docs) == contaminated_keys["row_key"], "left_anti"
    )


def _tokenize() -> Column:
    return F.regexp_extract_all(
        F.lower(F.col("text").cast("string")), F.lit(r"[\p{L}\p{N}]+"), 0
    )


def _seed_hashes(texts: DataFrame, key: str, seeds: SpacedSeeds) -> DataFrame:
    """Return the key, ``position`` and ``seed`` hash for every position at which a mask fits in ``tokens``.

    Generators stay within whole-stage codegen, unlike higher-order functions. The outer variants prevent
    Spark from inferring a filter that would tokenise each text a second time.
    """
    tokens = F.col("tokens")
    position = F.col("position")
    exploded = texts.select(
        key, "tokens", F.posexplode_outer("tokens").alias("position", "token")
    )
    hashes = (
        F.when(
            position + len(mask) <= F.size(tokens),
            F.xxhash64(
                F.lit(mask_index),
                *(F.get(tokens, position + offset) for offset in _mask_offsets(mask)),
            ),
        )
        for mask_index, mask in enumerate(seeds.masks)
    )
    return exploded.select(
        key, "position", F.explode_outer(F.array(*hashes)).alias("seed")
    )


def _apply_bloom_filter(doc_seeds: DataFrame, item_seeds: DataFrame) -> DataFrame:
    """Drop nearly all seeds that match no item, to reduce the shuffle when the benchmark is too large to broadcast.

    The Bloom filter has a fixed number of 64-bit words, and each seed sets three bits of one word.
    """
    word = F.shiftrightunsigned("seed", 64 - _BLOOM_FILTER_BITS)
    bits = F.expr(
        " | ".join(
            f"shiftleft(1L, CAST(shiftright(seed, {shift}) & 63 AS INT))"
            for shift in (0, 6, 12)
        )
    )
    bloom = F.broadcast(
        item_seeds.dropna(subset="seed")
        .groupBy(word.alias("word"))
        .agg(F.bit_or(bits).alias("bits"))
    )
    return doc_seeds.join(
        bloom,
        (word == F.col("word")) & (F.col("bits").bitwiseAND(bits) == bits),
        "left_semi",
    )


def _verify_alignments(alignments: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Verify candidate alignments by comparing each document slice (``stretch``) with the aligned item ``tokens``.

    Both ends count as mismatches. A run extends between two mismatches with up to ``substitutions`` others in
    between, and contains an overlap if it is at least as long as the window or exactly matches a whole short item.
    """
    item_slice = F.slice(
        "tokens", F.col("start") - F.col("shift") + 1, F.size("stretch")
    )
    compared = alignments.withColumn(
        "same", F.array_compact(F.zip_with("stretch", item_slice, lambda a, b: a == b))
    )
    mismatches = F.array_compact(
        F.transform("same", lambda is_match, position: F.when(~is_match, position))
    )
    with_boundaries = compared.withColumn(
        "fences",
        F.concat(
            F.array(F.lit(-1)),
            mismatches,
            F.array_repeat(F.size("same"), seeds.substitutions + 1),
        ),
    )

    def build_run(boundary: Column, index: Column) -> Column:
        return F.struct(
            (boundary + 1).alias("start"),
            F.get("fences", index + seeds.substitutions + 1).alias("stop"),
        )

    is_short_match = F.size("tokens").between(
        seeds.shortest_item, seeds.window
    ) & ~F.array_contains("same", False)
    min_length = F.when(is_short_match, F.size("tokens")).otherwise(seeds.window)
    runs = F.filter(
        F.transform("fences", build_run),
        lambda run: run["stop"] - run["start"] >= min_length,
    )
    start = F.array_min("runs.start")
    stop = F.array_max("runs.stop")
    spans = with_boundaries.withColumn("runs", runs).where(F.size("runs") > 0)
    return spans.select(
        "row_key",
        "item_id",
        (F.col("start") + start).alias("doc_start"),
        (F.col("start") + start - F.col("shift")).alias("item_start"),
        (stop - start).alias("length"),
        F.size(F.array_remove(F.slice("same", start + 1, stop - start), False)).alias(
            "matches"
        ),
    )
